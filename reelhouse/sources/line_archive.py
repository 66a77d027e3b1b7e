"""Unpack CSV files that were delivered as a table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.text_files import PARTS_COLUMN


def unpack(lines: DataFrame, folder: str) -> str:
    """Write rows of `file_name`, `line_no` and `line_text` as CSV files in a new folder and return its path.

    Each file is split into consecutive part files that `csv_files.scan` reads as one, so a large file is not written
    by a single task.
    """
    sort_cols = [PARTS_COLUMN, "line_no"]
    (
        lines.withColumn(PARTS_COLUMN, F.url_encode("file_name"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(PARTS_COLUMN, "line_text")
        .write.partitionBy(PARTS_COLUMN)
        .text(str(folder), compression="none")
    )
    return str(folder)
