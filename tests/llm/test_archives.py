"""Tests for WARC archives and replica audits, using synthetic pages and simulated corruption."""

from __future__ import annotations

import gzip
import shutil

import pytest

from reelhouse.llm.fixity import (
    audit_replicas,
    build_merkle_forest,
    find_mismatched_nodes,
)
from reelhouse.llm.tables import TABLE_SCHEMAS
from reelhouse.llm.warc import RECORD_SCHEMA, extract_pages, read_records, write_archive
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, fail_first_task_attempts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_extra_columns

PAGES = [
    (page_id, f"http://site.test/{page_id}", f"<p>{generate_text(page_id, 200)}</p>")
    for page_id in range(120)
]


def create_pages_df(spark, rows):
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["pages"]).coalesce(2)


def create_records_df(spark, contents):
    return create_small_dataframe(
        spark,
        [(file, offset, stored, stored) for (file, offset), stored in contents.items()],
        RECORD_SCHEMA,
    )


def test_edge_case_pages_round_trip_with_task_retries(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
        generate_text(1, 900_000),
    ]
    rows = [
        (page_id, "http://site.test/é", body) for page_id, body in enumerate(bodies)
    ] + [(None, None, "x")] * 2
    pages = add_extra_columns(
        create_pages_df(spark, [*rows, (99, "http://a b/\r\nWARC-Page-ID: 1", "y")]),
        "file",
        "offset",
    )
    folder = tmp_path / "the archive"
    index = write_archive(fail_first_task_attempts(pages), str(folder))
    records = read_records(spark, str(folder))
    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    assert_rows_equal(
        extract_pages(records),
        [*expected, (99, "http://a%20b/%0D%0AWARC-Page-ID:%201", "y")],
    )
    assert_rows_equal(
        records.selectExpr("file", "offset", "length(stored)"),
        index.select("file", "offset", "length").collect(),
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in folder.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(folder))


def test_audit_locates_bit_flips_truncation_and_missing_file(spark, tmp_path):
    index = (
        write_archive(
            create_pages_df(spark, PAGES), str(tmp_path / "a"), file_bytes=20_000
        )
        .orderBy("page_id")
        .collect()
    )
    for name in "bc":
        shutil.copytree(tmp_path / "a", tmp_path / name)
    bit_flips = [("a", index[3], index[3].length // 2), ("b", index[7], 0)]
    for name, entry, relative_offset in bit_flips:
        content = bytearray((tmp_path / name / entry.file).read_bytes())
        content[entry.offset + relative_offset] ^= 0x40
        (tmp_path / name / entry.file).write_bytes(content)
    truncated = index[-1]
    missing_file = index[30].file
    (tmp_path / "b" / truncated.file).write_bytes(
        (tmp_path / "b" / truncated.file).read_bytes()[:-9]
    )
    (tmp_path / "c" / missing_file).unlink()

    expected = [
        ("a", *index[3][2:], "damaged", "b"),
        ("b", *index[7][2:], "damaged", "a"),
        ("b", *truncated[2:], "damaged", "a"),
    ]
    expected += [
        ("c", *entry[2:], "missing", "a")
        for entry in index
        if entry.file == missing_file
    ]
    replicas = {name: read_records(spark, str(tmp_path / name)) for name in "abc"}
    assert_rows_equal(
        audit_replicas(build_merkle_forest(replicas, range_bytes=4096, shelves=2)),
        expected,
    )


def test_audit_traverses_only_mismatched_branch_and_uses_majority_vote(spark, at_scale):
    original = {
        (f"file{file}", 100 * i): b"%d %d" % (file, i)
        for file in range(30)
        for i in range(40)
    }
    replicas = {
        "a": original | {("file7", 2100): b"forged"},
        "b": original,
        "c": original,
    }
    forest = build_merkle_forest(
        {
            name: create_records_df(spark, contents)
            for name, contents in replicas.items()
        },
        1000,
        shelves=4,
    )
    assert [level.count() for level in find_mismatched_nodes(forest)] == [1, 1, 1, 1]
    assert_rows_equal(audit_replicas(forest), [("a", "file7", 2100, 4, "altered", "b")])


def test_merkle_roots_ignore_row_order_duplicates_and_extra_columns_but_detect_swapped_records(
    spark,
):
    baseline = create_records_df(spark, {("f", 0): b"one", ("f", 3): b"two"})
    incomplete = create_records_df(
        spark, {(None, 0): b"x", ("f", None): b"y", ("f", 9): None}
    )
    noisy = add_extra_columns(
        baseline.union(baseline).union(incomplete).repartition(3),
        "replica",
        "digest",
        "range",
    )
    swapped = create_records_df(spark, {("f", 0): b"two", ("f", 3): b"one"})
    roots = build_merkle_forest(
        {"plain": baseline, "untidy": noisy, "swapped": swapped}
    ).roots()
    assert roots["plain"] == roots["untidy"] != roots["swapped"]


def test_empty_archives(spark, tmp_path):
    assert (
        write_archive(create_pages_df(spark, []), str(tmp_path / "none")).count() == 0
    )
    empty_df = read_records(spark, str(tmp_path / "none"))
    single_record_df = create_records_df(spark, {("f", 0): b"one"})
    assert (
        audit_replicas(build_merkle_forest({"a": empty_df, "b": empty_df})).collect()
        == []
    )
    assert_rows_equal(
        audit_replicas(build_merkle_forest({"a": empty_df, "b": single_record_df})),
        [("a", "f", 0, 3, "missing", "b")],
    )
