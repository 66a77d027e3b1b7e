"""Assemble CSV lines into records when quoted cells contain line breaks.

Whether a line starts a record depends on all preceding lines, but no task reads a whole file. Each line is therefore
classified both as the start of a record and as the continuation of an open quoted cell. A line that would terminate
such a cell, validly or not, is a boundary (`is_stop`). A cell that opens between two boundaries can only be closed by
the second, so each segment (`stretch`) between boundaries is evaluated independently, and only the few that could
contain a multiline record are resolved together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.csv_cells import ends_in_open_cell, is_strict_record
from reelhouse.operators.ranking import running_total
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.text_files import strip_carriage_return
from reelhouse.workspace import materialize

_LINE_KEY = ["file_id", "line_no"]


def assemble_records(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into records, each with its first line's `line_no` and `src_order`, and a `line_count`.

    A quoted cell closes at the next unescaped quote, which must be followed by a comma or the end of the line.
    Otherwise, the record is limited to its first line and parsing resumes on the next line.
    """
    spans = materialize(_find_multiline_records(lines), "long-records")
    span_lines = spans.selectExpr(
        "file_id", "explode(sequence(first_line, last_line)) AS line_no", "first_line"
    )
    single_line = lines.join(span_lines, _LINE_KEY, "left_anti").withColumn(
        "line_count", F.lit(1).cast("bigint")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged = (
        lines.join(span_lines, _LINE_KEY)
        .groupBy("file_id", "file_name", "first_line")
        .agg(
            F.min("src_order").alias("src_order"),
            F.count("*").alias("line_count"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    return (
        single_line.select(*merged.columns)
        .union(merged)
        .withColumn("line_text", strip_carriage_return("line_text"))
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record."""
    line = strip_carriage_return("line_text")
    continuation = F.concat(F.lit('"'), line)
    classified = lines.filter(line.contains('"') | (F.col("line_no") == 1)).select(
        *_LINE_KEY,
        ends_in_open_cell(line).alias("opens"),
        (is_strict_record(continuation) & (F.col("line_no") > 1)).alias("closes"),
        (~ends_in_open_cell(continuation) | (F.col("line_no") == 1))
        .cast("int")
        .alias("is_stop"),
    )
    # Segment n runs from boundary n to boundary n + 1 inclusive, so adjacent segments share a boundary line.
    classified = running_total(classified, _LINE_KEY, "is_stop", "stretch")
    opening_lines = classified.filter("opens").selectExpr(
        "file_id",
        "stretch",
        "IF(is_stop = 1, line_no, NULL) AS on_stop",
        "IF(is_stop = 0, line_no, NULL) AS inside",
    )
    closing_lines = classified.filter("closes").selectExpr(
        "file_id", "stretch - 1 AS stretch", "line_no AS last_line"
    )
    candidates = (
        opening_lines.unionByName(closing_lines, allowMissingColumns=True)
        .groupBy("file_id", "stretch")
        .agg(*(F.min(name).alias(name) for name in ("on_stop", "inside", "last_line")))
        .filter("last_line IS NOT NULL AND coalesce(on_stop, inside) IS NOT NULL")
    )
    candidates = _flag_consecutive_segments(materialize(candidates, "stretches"))

    # A boundary that closes one record cannot also open the next. In a run of consecutive segments whose only opening
    # line is their boundary, only every other segment therefore contains a record.
    candidates = candidates.withColumn(
        "is_free", F.expr("int(inside IS NOT NULL OR NOT follows)")
    )
    chained = running_total(candidates.drop("follows"), ["stretch"], "is_free", "chain")
    chain_heads = chained.filter("is_free = 1").selectExpr("chain", "stretch AS head")
    selected = lookup_join(chained, chain_heads, "chain", spread_by="stretch").filter(
        "(stretch - head) % 2 = 0"
    )
    selected = _flag_consecutive_segments(materialize(selected, "stretches"))
    return selected.selectExpr(
        "file_id",
        "IF(follows, inside, coalesce(on_stop, inside)) AS first_line",
        "last_line",
    )


def _flag_consecutive_segments(segments: DataFrame) -> DataFrame:
    """Add a `follows` flag that is true when the immediately preceding segment is also in `segments`."""
    successors = segments.selectExpr("stretch + 1 AS stretch", "true AS follows")
    return segments.join(successors, "stretch", "left").fillna({"follows": False})
