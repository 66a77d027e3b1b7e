"""Load movie and rating exports from CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.keyed import union_all
from reelhouse.plans.export import Export, Responses
from reelhouse.plans.full_load import LoadOptions, load_export
from reelhouse.session import run_concurrently
from reelhouse.sources.csv_files import MOVIE_FIELDS, RATING_FIELDS, CsvFiles
from reelhouse.sources.store import Snapshot, Store
from reelhouse.workspace import scratch_scope


class MissingHeadersError(ValueError):
    """Raised when files in an export lack required headers, without which none of their rows can be loaded."""


class CsvExport:
    """The movie and rating CSV files of a single export."""

    def __init__(self, spark: SparkSession, movies_path: str, ratings_path: str):
        self.spark = spark
        sources = [(movies_path, MOVIE_FIELDS), (ratings_path, RATING_FIELDS)]
        self.movies, self.ratings = run_concurrently(
            spark, [partial(CsvFiles, spark, *source) for source in sources]
        )

    def heading_report(self) -> DataFrame:
        """Report missing headers per `source` and file. `delivery_refused` is true if any file lacks a required one."""
        sources = {
            "movies": self.movies.missing_headings(),
            "ratings": self.ratings.missing_headings(),
        }
        report = union_all(
            df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
        )
        return report.withColumn(
            "delivery_refused", report.agg(F.count("missing_required") > 0).scalar()
        )

    def require_headings(self) -> None:
        """Raise `MissingHeadersError` if required headers are missing, listing them for each affected file."""
        invalid_files = (
            self.heading_report()
            .select("source", "file_name", "missing_required")
            .dropna()
            .collect()
        )
        if invalid_files:
            messages = (
                f"{source} file {name} lacks {missing}"
                for source, name, missing in sorted(invalid_files)
            )
            raise MissingHeadersError("; ".join(messages))

    def export(
        self, responses: Responses | None = None, *, multiline_titles: bool = False
    ) -> Export:
        """Scan the files for a full or incremental load. See `CsvFiles.scan_records` for multiline handling."""
        scans = [
            self.movies.scan_records if multiline_titles else self.movies.scan,
            self.ratings.scan,
        ]
        return Export(*run_concurrently(self.spark, scans), responses)


def load_csv(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    responses: Responses | None = None,
    options: LoadOptions = LoadOptions(),
    *,
    check_headings: bool = True,
) -> Snapshot:
    """Load CSV files or directories into the store at `output`, using `full_load.load_export`.

    Rows are ordered by file name, then line number. Rejected lines are written to the `rejected_lines`
    table so that the data producer can locate and fix them.

    If a file lacks a required header, `MissingHeadersError` is raised before any row is read. With `check_headings`
    disabled, that file's rows are rejected individually and the other files are loaded.
    """
    with scratch_scope(spark):
        csv_export = CsvExport(spark, movies_path, ratings_path)
        if check_headings:
            csv_export.require_headings()
        return load_export(csv_export.export(responses), Store(spark, output), options)


def malformed_lines(scanned: DataFrame) -> DataFrame:
    """Return the location and raw text of the scanned lines that could not be parsed into fields."""
    return scanned.filter("malformed").select(
        "src_order", "file_name", "line_no", "line_text"
    )
