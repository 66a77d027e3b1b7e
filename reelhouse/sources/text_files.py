"""Read and number the lines of many text files without shuffling the lines.

Folders are read recursively. A very large file may be split into parts under a `file=<URL-encoded name>` folder; any
other file is treated as a single part. As usual in Spark, empty files and files whose names start with a dot or an
underscore are skipped.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import is_blank
from reelhouse.operators.ranking import running_total
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.files import resolve_arrow_path, qualify_path
from reelhouse.workspace import materialize

PARTS_COLUMN = "file"

# Spark's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BLOCK_KEY = ["part_id", "block_start"]
# File extensions of the compression codecs that only Hadoop can decompress.
_HADOOP_CODEC_PATTERN = r"\.(deflate|lz4|snappy)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line_text` with its `part` and block. Per block, `line_id` numbers all lines, `row_id` non-blank ones.

    The only line separator is a line feed; see `strip_carriage_return`. A byte order mark is dropped.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("line_id"),
        F.when(~is_blank("value"), F.monotonically_increasing_id()).alias("row_id"),
    )


def strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing carriage return of a CRLF line ending. Other carriage returns are preserved."""
    return F.expr(
        f"IF(endswith({line_col}, char(13)), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def list_parts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `part` with a `part_id`, its `file` and `file_name`, and the file's `first_line`.

    `opens_file` flags the part that contains that line.
    """
    file_window = Window.partitionBy("file").orderBy(*_part_sort_order())
    first_line_columns = {
        "first_line": F.first(strip_carriage_return("first_line")).over(file_window),
        "opens_file": F.row_number().over(file_window) == 1,
    }
    parts_df = _with_file_columns(_get_first_lines(spark, path)).withColumns(
        first_line_columns
    )
    return materialize(
        parts_df.withColumn("part_id", F.monotonically_increasing_id()), "parts"
    )


def number_lines(lines_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add `file_id`, `file_name` and `line_no` to materialized lines that already have a `part_id`.

    `src_order` numbers the non-blank lines from 1, ordered by file name and then by line, skipping each file's first
    line. Lines are counted per file block, so only those counts are shuffled.
    """
    has_header = (
        F.col("opens_file") & ~is_blank("first_line") & (F.col("block_start") == 0)
    )
    file_window = Window.partitionBy("file").orderBy(*_part_sort_order(), "block_start")
    blocks_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("line_id").alias("lines"),
            F.max("line_id").alias("last_line_id"),
            F.count("row_id").alias("rows"),
            F.max("row_id").alias("last_row_id"),
        )
        .join(parts_df, "part_id")
        .withColumn("rows", F.col("rows") - has_header.cast("int"))
        .withColumns(
            {
                "lines_to_block_end": F.sum("lines").over(file_window),
                "file_id": F.first("part_id").over(file_window),
            }
        )
        .drop("first_line")
    )
    cumulative_df = running_total(
        blocks_df,
        ["file_name", "file", *_part_sort_order(), "block_start"],
        "rows",
        "rows_to_block_end",
    )
    offsets_df = cumulative_df.selectExpr(
        *_BLOCK_KEY,
        "file_id",
        "file_name",
        "lines_to_block_end - last_line_id AS line_offset",
        "rows_to_block_end - last_row_id AS row_offset",
    )
    joined_df = lookup_join(
        lines_df, materialize(offsets_df, "blocks"), _BLOCK_KEY, spread_by="line_id"
    )
    return joined_df.withColumns(
        {
            "line_no": F.expr("line_id + line_offset"),
            "src_order": F.expr("row_id + row_offset"),
        }
    )


def _get_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each part's `first_line`. Where possible, tasks open files directly, since a scan cannot stop early."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    hadoop_only_df = files_df.filter(
        F.col("_metadata.file_name").rlike(_HADOOP_CODEC_PATTERN)
    )
    if _arrow_can_reach(spark, path) and hadoop_only_df.isEmpty():
        return files_df.select("_metadata.file_path").mapInArrow(
            _read_first_lines, "part string, first_line string"
        )
    lines_df = read_lines(spark, path).filter("block_start = 0")
    return lines_df.groupBy("part").agg(
        F.min_by("line_text", "line_id").alias("first_line")
    )


def _arrow_can_reach(spark: SparkSession, path: str) -> bool:
    """Check whether Arrow can access `path`. It lacks some Hadoop file systems and does not use Hadoop's credentials."""
    try:
        file_system, fs_path = resolve_arrow_path(qualify_path(spark, path))
        file_system.get_file_info(fs_path)
    except (pa.ArrowException, OSError, ImportError, ValueError):
        return False
    return True


def _read_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_first_line(uri: str) -> str:
        file_system, fs_path = resolve_arrow_path(unquote(uri))
        with io.BufferedReader(file_system.open_input_stream(fs_path)) as stream:
            return (
                stream.readline()
                .removesuffix(b"\n")
                .decode("utf-8-sig", errors="replace")
            )

    for batch in batches:
        lines = pa.array(
            map(read_first_line, batch["file_path"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"part": batch["file_path"], "first_line": lines})


def _with_file_columns(parts_df: DataFrame) -> DataFrame:
    """Add the path of the `file` that each part belongs to, and its `file_name`."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    folder, encoded_name = (
        F.regexp_extract("part", rf"(.*/{PARTS_COLUMN}=([^/]*))/[^/]*\z", n)
        for n in (1, 2)
    )
    # Spark escapes a partition folder's name twice: once on write and again when it reports the path.
    partition_value = F.url_decode(
        percent_decode(
            percent_decode(F.replace(encoded_name, F.lit(_HIVE_DEFAULT_PARTITION)))
        )
    )
    basename = percent_decode(F.substring_index("part", "/", -1))
    return parts_df.withColumns(
        {
            "file": F.when(folder != "", folder).otherwise(F.col("part")),
            "file_name": F.when(folder != "", partition_value).otherwise(basename),
        }
    )


def _part_sort_order() -> list[Column]:
    """Return sort keys that order parts by path length first, so that part 99999 precedes part 100000."""
    return [F.length("part"), F.col("part")]
