"""Spark SQL over the stored tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.keyed import union_all

# Semicolons inside comments or quotes do not terminate a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""


@dataclass(frozen=True)
class Report:
    """The SQL for a small, sorted report, with the names of its label and count columns."""

    name: str
    sql: str
    label_column: str
    count_column: str


def standard_reports() -> list[Report]:
    """Load the four standard reports. They round means twice, matching `functions.numbers.reported_mean`."""
    report_columns = {
        "top_rated_movie": ("title", "rating_count"),
        "top_genres": ("genre", "rating_count"),
        "top_director": ("director", "movie_count"),
        "rating_by_year": ("release_year", "rating_count"),
    }
    sql_dir = resources.files(__package__) / "report_sql"
    return [
        Report(name, (sql_dir / f"{name}.sql").read_text(), *columns)
        for name, columns in report_columns.items()
    ]


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any existing view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query over the tables. `parameters` are bound to `:name` markers, never interpolated into the SQL."""
    register_temp_views(tables)
    return spark.sql(sql, args=dict(parameters or {}))


def run_script(
    spark: SparkSession, tables: Mapping[str, DataFrame], script: str
) -> Iterator[DataFrame]:
    """Run a script's semicolon-separated statements in order, yielding each result."""
    register_temp_views(tables)
    for statement in re.findall(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", script, re.DOTALL):
        if re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip():
            yield spark.sql(statement)


def combine_reports(
    spark: SparkSession, tables: Mapping[str, DataFrame], reports: Iterable[Report]
) -> DataFrame:
    """Run the reports and union their results in a common schema. `place` is the row number within each report."""
    register_temp_views(tables)

    def run_report(report: Report) -> DataFrame:
        df = spark.sql(report.sql)
        optional_cols = {"movie_id": "bigint", "avg_rating": "double"}
        return df.select(
            F.lit(report.name).alias("report"),
            F.monotonically_increasing_id().alias("place"),
            F.col(report.label_column).cast("string").alias("label"),
            *(
                (F.col(c) if c in df.columns else F.lit(None)).cast(dtype).alias(c)
                for c, dtype in optional_cols.items()
            ),
            F.col(report.count_column).cast("bigint").alias("row_count"),
        )

    row_number = F.row_number().over(Window.partitionBy("report").orderBy("place"))
    return union_all(run_report(report) for report in reports).withColumn(
        "place", row_number
    )
