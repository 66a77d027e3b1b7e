"""Read movie and rating CSV files, each with its own header.

Spark's CSV reader applies one file's header to all files, does not expose line numbers, and does not reliably flag
unclosed quotes. The load needs all three handled, so files are read as splittable text in three steps, which avoid
shuffling the lines as long as one row per block fits in a broadcast:

1. parse each file's header into a small lookup table of field positions;
2. split and cast each line using that table, and materialize the result so it is parsed only once; the raw text is
   stored only if it cannot be reconstructed exactly from the typed fields;
3. count the lines in each file block, and derive row numbers from the running totals of those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.csv_cells import is_strict_record, split_cells
from reelhouse.functions.numbers import to_finite_double, to_integer, to_whole_number
from reelhouse.functions.text import join_sorted_names, null_if_empty
from reelhouse.operators.ranking import number_rows
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.csv_records import assemble_records
from reelhouse.sources.text_files import (
    list_parts,
    number_lines,
    read_lines,
    strip_carriage_return,
)
from reelhouse.workspace import materialize


@dataclass(frozen=True)
class CsvField:
    """An output column with its CSV header name, its cell parser, and whether a load requires it."""

    column: str
    heading: str
    read: Callable[[Column], Column]
    required: bool = True


MOVIE_FIELDS = (
    CsvField("movie_id", "movieId", to_integer),
    CsvField("title", "title", null_if_empty),
    CsvField("genres", "genres", null_if_empty, required=False),
)
RATING_FIELDS = (
    CsvField("user_id", "userId", to_integer),
    CsvField("movie_id", "movieId", to_integer),
    CsvField("rating", "rating", to_finite_double),
    CsvField("epoch_seconds", "timestamp", to_whole_number, required=False),
)


class CsvFiles:
    """A reader for a CSV file or folder (see `text_files`). The constructor reads each file's first line."""

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[CsvField]):
        self.spark = spark
        self.path = str(path)
        self.fields = fields
        self.parts = list_parts(spark, self.path)

    def missing_headings(self) -> DataFrame:
        """Return each `file_name` with its missing header names in `missing_required` and `missing_optional`.

        Names must match exactly, and a header with an unclosed quote is treated as empty. Each list is "|"-delimited,
        or null if nothing is missing.
        """
        actual = F.coalesce(split_cells(F.col("first_line")), F.array())

        def find_missing(required: bool) -> Column:
            names = F.lit(
                [field.heading for field in self.fields if field.required == required]
            ).cast("array<string>")
            return join_sorted_names(F.array_except(names, actual))

        missing_cols = find_missing(True).alias("missing_required"), find_missing(
            False
        ).alias("missing_optional")
        return self.parts.filter("opens_file").select("file_name", *missing_cols)

    def scan(self) -> DataFrame:
        """Parse non-blank data lines into `src_order`, `file_name`, `line_no`, the fields, `malformed` and `line_text`.

        `src_order` is a 1-based row number, ordered by file name and then line. Cells are mapped by header name; empty,
        missing or unparseable cells become null. A line with an unclosed quote or more cells than its header is
        malformed, and all its fields are null.
        """
        header = split_cells(F.col("first_line"))
        layouts = self.parts.select(
            "part", "part_id", *self._layout(header), *self._fields_by_cell(header)
        )
        lines = read_lines(self.spark, self.path).withColumn(
            "line_text", strip_carriage_return("line_text")
        )
        parsed = self._typed(
            lookup_join(lines, layouts, "part", spread_by="line_id"),
            split_cells(F.col("line_text")),
        )
        parsed = parsed.withColumn("line_text", F.nullif("line_text", self._spelled()))
        numbered = number_lines(
            materialize(parsed.drop("part"), "csv-rows"), self.parts
        )
        rows = numbered.filter("row_id IS NOT NULL AND line_no > 1")
        return rows.withColumn(
            "line_text", F.coalesce("line_text", self._spelled())
        ).select(*self._columns)

    def scan_records(self) -> DataFrame:
        """Like `scan`, but allow line breaks in quoted cells and add each record's `line_count`.

        A record may have any number of cells and lines. A record with an improperly closed quote is malformed and is
        limited to its first line, so later records are unaffected. Unlike `scan`, this shuffles the rows.
        """
        part_ids = self.parts.select("part", "part_id")
        lines = lookup_join(
            read_lines(self.spark, self.path), part_ids, "part", spread_by="line_id"
        )
        lines = number_lines(materialize(lines.drop("part"), "csv-lines"), self.parts)
        records = materialize(assemble_records(lines), "csv-records")
        cells = F.when(
            is_strict_record(F.col("line_text")), split_cells(F.col("line_text"))
        )
        layouts = materialize(
            records.filter("line_no = 1").select("file_id", *self._layout(cells)),
            "csv-headers",
        )
        rows = number_rows(
            records.filter("src_order IS NOT NULL AND line_no > 1"),
            ["src_order"],
            "src_order",
        )
        parsed = self._typed(
            lookup_join(rows, layouts, "file_id", spread_by="line_no"), cells
        )
        return parsed.select(*self._columns, "line_count")

    @property
    def _columns(self) -> list[str]:
        return [
            "src_order",
            "file_name",
            "line_no",
            *(field.column for field in self.fields),
            "malformed",
            "line_text",
        ]

    def _layout(self, header: Column) -> list[Column]:
        """Return the header's cell count (`width`) and each field's index in it (`positions`)."""
        positions = F.array(
            *(F.array_position(header, field.heading) - 1 for field in self.fields)
        )
        return [
            F.coalesce(F.array_size(header), F.lit(0)).alias("width"),
            positions.alias("positions"),
        ]

    def _fields_by_cell(self, header: Column) -> list[Column]:
        """Map each leading header cell to the 1-based index of its field, or to 0 or null if there is no match."""
        names = F.lit([field.heading for field in self.fields])
        cell_indices = range(len(self.fields))
        return [
            F.array_position(names, F.get(header, i)).cast("int").alias(f"field_in_{i}")
            for i in cell_indices
        ]

    def _spelled(self) -> Column:
        """Reconstruct a CSV line from a row's typed fields, in the source file's column order."""
        values = [
            F.lit(None).cast("string"),
            *(F.col(field.column).cast("string") for field in self.fields),
        ]
        return F.concat_ws(
            ",",
            *(
                F.elt(F.col(f"field_in_{i}") + 1, *values)
                for i in range(len(self.fields))
            ),
        )

    def _typed(self, rows: DataFrame, cells: Column) -> DataFrame:
        """Parse cells into typed fields, add the `malformed` flag and drop the layout columns."""
        values = {
            field.column: field.read(F.get("cells", F.col("positions")[i].cast("int")))
            for i, field in enumerate(self.fields)
        }
        return (
            rows.withColumn("cells", cells)
            .withColumn(
                "cells", F.when(F.array_size("cells") <= F.col("width"), F.col("cells"))
            )
            .withColumns({**values, "malformed": F.isnull("cells")})
            .drop("cells", "width", "positions")
        )


def scan_movies(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Parse `movie_id`, `title` and `genres` from each line, or each record if `multiline` is set; see `CsvFiles`."""
    movie_files = CsvFiles(spark, path, MOVIE_FIELDS)
    return (
        movie_files.scan_records().drop("line_count")
        if multiline
        else movie_files.scan()
    )


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Parse `user_id`, `movie_id`, `rating` and `epoch_seconds` from each line; see `CsvFiles.scan`."""
    return CsvFiles(spark, path, RATING_FIELDS).scan()
