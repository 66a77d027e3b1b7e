"""Compare queries that have a SQL definition against that SQL, on a regular corpus and a synthetic edge-case one."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelhouse.llm import queries
from reelhouse.llm.definitions import load_query_sql
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    text = generate_text(0, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        f"\v{text}\f end \r".replace(" ", " \t"),
        replace_random_words(text, 0, 2),
    ]
    items = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 12),
        generate_text(0, 3),
        generate_text(0, 10).replace(" ", "-"),
        generate_text(0, 11),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("fixture", ["corpus", "odd_corpus"])
@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicate_groups", "benchmark_overlap"]
)
def test_query_matches_reference_sql(request, spark, name, fixture):
    corpus_dir = request.getfixturevalue(fixture)
    result = getattr(queries, name)(spark, corpus_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        assert result.columns == [
            column
            for column, *_ in conn.execute(
                f"DESCRIBE {load_query_sql(name)}"
            ).fetchall()
        ]
        assert_rows_equal(result, conn.execute(load_query_sql(name)).fetchall())
