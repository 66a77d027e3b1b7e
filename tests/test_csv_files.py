"""Tests for reading CSV files from disk. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import random
import re
from unittest import mock

import pytest

from reelhouse.plans.csv_load import CsvExport, MissingHeadersError, load_csv
from reelhouse.schemas import CSV_LINES
from reelhouse.session import with_settings
from reelhouse.sources import csv_files, line_archive, text_files
from tests.helpers import assert_rows_equal, create_table_df, rows_of, work_done


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "b.csv").write_text('title,note,movieId\n"Beta, The",x,2\n')
    (tmp_path / "a +%41.csv").write_text("movieId,title,genres\n1,NA, Drama\n3\n")
    (tmp_path / "only a header.csv").write_text("movieId,title,genres\n")
    (tmp_path / "nothing.csv").write_text("")
    assert_rows_equal(
        csv_files.scan_movies(spark, tmp_path).drop("line_text"),
        [
            (1, "a +%41.csv", 2, 1, "NA", " Drama", False),
            (2, "a +%41.csv", 3, 3, None, None, False),
            (3, "b.csv", 2, 2, "Beta, The", None, False),
        ],
    )


def test_scans_mix_of_plain_nested_and_multipart_files(spark, tmp_path):
    contents = {
        "a.csv": "movieId\n1",
        "file=b.csv/0": "movieId\n2",
        "file=b.csv/1": "3",
        "more/c.csv": "movieId\n4",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    movies_df = csv_files.scan_movies(spark, tmp_path).select(
        "src_order", "file_name", "movie_id"
    )
    assert_rows_equal(
        movies_df, [(1, "a.csv", 1), (2, "b.csv", 2), (3, "b.csv", 3), (4, "c.csv", 4)]
    )


def test_malformed_lines_are_flagged_without_affecting_other_rows(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title\n1,"Open\n\n \t\n2,Too,long\nmovieId,title\n3,Fine'
    )
    assert_rows_equal(
        csv_files.scan_movies(spark, tmp_path / "movies.csv").drop(
            "file_name", "genres"
        ),
        [
            (1, 2, None, None, True, '1,"Open'),
            (2, 5, None, None, True, "2,Too,long"),
            (3, 6, None, "title", False, "movieId,title"),
            (4, 7, 3, "Fine", False, "3,Fine"),
        ],
    )


def test_line_text_round_trips_and_is_materialized_only_if_not_reconstructible(
    spark, tmp_path
):
    regular = ["4.5,1,2", "3.0,-1,9007199254740993", "2.0"]
    irregular = ["4,1,2", '"4.5",1,2', "4.5,01,2", "4.5,,2", "x,y"]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["rating,userId,movieId", *regular, *irregular])
    )
    with mock.patch.object(
        csv_files, "materialize", wraps=csv_files.materialize
    ) as materialize_spy:
        ratings_df = csv_files.scan_ratings(spark, tmp_path)
    assert_rows_equal(
        ratings_df.select("src_order", "line_text"),
        enumerate([*regular, *irregular], 1),
    )
    materialized_df = materialize_spy.call_args.args[0].select("line_text").dropna()
    assert_rows_equal(
        materialized_df, [(line,) for line in ("rating,userId,movieId", *irregular)]
    )


def test_handles_bom_crlf_and_gzip(spark, tmp_path):
    content = "\ufeffuserId,movieId,rating,timestamp\r\n1,2,3.5,4\r\n\r\n".encode()
    (tmp_path / "1.csv").write_bytes(content)
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(content))
    ratings_df = csv_files.scan_ratings(spark, tmp_path)
    assert_rows_equal(
        ratings_df.select("src_order", "user_id", "rating", "epoch_seconds"),
        [(1, 1, 3.5, 4), (2, 1, 3.5, 4)],
    )


def test_multiline_mode_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'title,movieId\r\n" Two\n\n""Lines"", ",1\r\n#Back\\,2\r\nToo,3,long\r\n'
    )
    (tmp_path / "b.csv").write_text("movieId,title,genres\n4,,Drama\n")
    assert_rows_equal(
        csv_files.scan_movies(spark, tmp_path, multiline=True).drop(
            "file_name", "line_no", "line_text"
        ),
        [
            (1, 1, ' Two\n\n"Lines", ', None, False),
            (2, 2, "#Back\\", None, False),
            (3, None, None, None, True),
            (4, 4, None, "Drama", False),
        ],
    )


def test_source_order_is_preserved_across_input_splits(spark, tmp_path, at_scale):
    expected = []
    for name, length in (("a.csv", 3_000), ("b.csv", 7), ("c.csv", 500)):
        lines = [
            "" if line_no % 7 == 0 else f"{line_no},1,4" for line_no in range(2, length)
        ]
        (tmp_path / name).write_text("\n".join(["userId,movieId,rating", *lines]))
        expected += [
            (name, line_no, line_no) for line_no in range(2, length) if line_no % 7
        ]
    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        ratings_df = csv_files.scan_ratings(spark, tmp_path)
    assert_rows_equal(
        ratings_df.select("src_order", "file_name", "line_no", "user_id"),
        [(src_order, *row) for src_order, row in enumerate(expected, start=1)],
    )


def test_large_archived_file_is_unpacked_in_parts_and_read_as_one_file(spark, tmp_path):
    lines = [
        ("007", 0, "title,movieId"),
        *(("007", i * 10, f"T,{i}") for i in range(1, 400)),
    ]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        csv_dir = line_archive.unpack(
            create_table_df(spark, CSV_LINES, reversed(lines)), tmp_path / "csv"
        )
    assert len(list(tmp_path.glob("csv/*/part-*"))) > 1
    assert_rows_equal(
        csv_files.scan_movies(spark, csv_dir).select(
            "src_order", "file_name", "movie_id"
        ),
        [(i, "007", i) for i in range(1, 400)],
    )


def test_header_read_falls_back_to_scan_only_when_arrow_cannot_access_path(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "é %41.csv").write_text("\ufeffmovieId,title\r\n" + "1,T\r\n" * 100_000)
    with work_done(spark) as metrics:
        parts_df = text_files.list_parts(spark, str(tmp_path)).drop("part_id")
    assert metrics["read"] < 5 and parts_df.first().first_line == "movieId,title"
    monkeypatch.setattr(text_files, "_arrow_can_reach", lambda spark, path: False)
    assert_rows_equal(
        text_files.list_parts(spark, str(tmp_path)).drop("part_id"), rows_of(parts_df)
    )


def test_load_fails_and_reports_all_missing_required_headers(spark, store, tmp_path):
    headers = {
        "m/a": 'title,x,"movieId",title',
        "m/b": "MovieId, title,genres",
        "r/c": 'userId,movieId,"rating',
        "r/d": "rating,userId,movieId",
    }
    for name, header in headers.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(header)
    assert_rows_equal(
        CsvExport(spark, tmp_path / "m", tmp_path / "r").heading_report(),
        [
            ("movies", "a", None, "genres", True),
            ("movies", "b", "movieId|title", None, True),
            ("ratings", "c", "movieId|rating|userId", "timestamp", True),
            ("ratings", "d", None, "timestamp", True),
        ],
    )
    with pytest.raises(
        MissingHeadersError,
        match=re.escape(
            "b lacks movieId|title; ratings file c lacks movieId|rating|userId"
        ),
    ):
        load_csv(spark, tmp_path / "m", tmp_path / "r", store.root)
    assert not (tmp_path / "the store").exists()


def test_scan_records_handles_wide_rows_and_recovers_from_unclosed_quote(
    spark, tmp_path
):
    padding = "x," * 100
    (tmp_path / "wide.csv").write_text(
        f'movieId,title,{padding}genres\n1,"Open\n2,"A\r\nB",{padding}Drama\n3,"Shut"\n'
    )
    records_df = (
        csv_files.CsvFiles(spark, tmp_path, csv_files.MOVIE_FIELDS)
        .scan_records()
        .drop("file_name", "line_text")
    )
    expected = [
        (1, 2, None, None, None, True, 1),
        (2, 3, 2, "A\r\nB", "Drama", False, 2),
        (3, 5, 3, "Shut", None, False, 1),
    ]
    assert_rows_equal(records_df, expected)


def test_scan_records_matches_sequential_parser(spark, tmp_path, at_scale):
    cell_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
    record_regex = re.compile(rf"{cell_pattern}(?:,{cell_pattern})*(?=\n)|[^\n]*")
    rng = random.Random(4)
    expected = []
    for name, tokens in (
        ("a", ['"', '"', ",", "x", "\n", "\n"]),
        ("b", ['"\n'] * 9 + ['"x\n', "x\n", '",x\n']),
    ):
        text = "title\n" + "".join(rng.choices(tokens, k=1_500)) + "\n"
        (tmp_path / name).write_text(text)
        offset, line_no = len("title\n"), 2
        while offset < len(text):
            record = record_regex.match(text, offset)[0]
            expected += (
                [(name, line_no, record.count("\n") + 1, record)] if record else []
            )
            offset = offset + len(record) + 1
            line_no = line_no + record.count("\n") + 1
    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = csv_files.CsvFiles(
            spark, tmp_path, csv_files.MOVIE_FIELDS
        ).scan_records()
    assert_rows_equal(
        records_df.select("file_name", "line_no", "line_count", "line_text"), expected
    )
