"""Command-line interface. See `python -m reelhouse --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.analytics import sql
from reelhouse.operators import audit, quality
from reelhouse.plans import (
    csv_load,
    fetch,
    full_load,
    housekeeping,
    incremental,
    integrity,
    maintenance,
    quarantine,
)
from reelhouse.plans.export import Export, Responses
from reelhouse.queries.index import all_queries
from reelhouse.session import build_session
from reelhouse.sources import files
from reelhouse.sources.dataset import read_parquet
from reelhouse.sources.service import create_http_service
from reelhouse.sources.store import NotInStoreError, PublishConflictError, Store
from reelhouse.streaming.index import JOBS, StreamInputs

API_KEY_VARIABLE = "REELHOUSE_API_KEY"

# Errors caused by invalid arguments or data, which do not need a traceback.
_EXPECTED_ERRORS = (
    PySparkException,
    OSError,
    NotInStoreError,
    PublishConflictError,
    quality.ConstraintError,
    ValueError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except _EXPECTED_ERRORS as error:
        if options.verbose:
            raise
        print(f"reelhouse: {error}", file=sys.stderr)
        return 1
    return 0


def load(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the store's tables with an export and show row counts by outcome."""
    load_options = full_load.LoadOptions(max_error_share=options.max_error_share)
    snapshot = full_load.load_export(
        _read_export(spark, options), Store(spark, options.store), load_options
    )
    snapshot.read("summary").show(vertical=True)
    audit.count_row_outcomes(snapshot.tables()).orderBy("source", "fate").show()


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge an export into the store's tables, and show what changed."""
    export = _read_export(spark, options)
    store = Store(spark, options.store)
    if options.format == "csv":
        export = export.after(incremental.get_max_src_order(store.snapshot()))
    incremental.merge_export(
        export, store, only_newer=options.only_newer
    ).report().show()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Reprocess quarantined ratings whose movies have since been loaded."""
    quarantine.replay_quarantine(Store(spark, options.store)).groupBy(
        "outcome"
    ).count().show()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill metadata for stored movies that have none."""
    lookup_results = maintenance.backfill_metadata(
        Store(spark, options.store), _load_responses(spark, options)
    )
    lookup_results.groupBy("outcome").count().show()


def report(spark: SparkSession, options: Namespace) -> None:
    """Show the four standard reports."""
    tables = (
        Store(spark, options.store)
        .snapshot(options.version)
        .tables(schemas.STORED_TABLES)
    )
    for standard_report in sql.standard_reports():
        print(standard_report.name)
        sql.run_sql(spark, tables, standard_report.sql).show(
            options.rows, truncate=False
        )


def run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL statements over the store's tables. With --output, write the result of the last statement."""
    tables = Store(spark, options.store).snapshot(options.version).tables()
    script = (
        Path(options.statements).read_text("utf-8")
        if options.file
        else options.statements
    )
    results = sql.run_script(spark, tables, script)
    for df in list(results)[-1:] if options.output else results:
        _write_or_show(df, options)


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate keys, required columns and referential integrity. Exit with status 1 on any violation."""
    snapshot = Store(spark, options.store).snapshot()
    quality.validate_constraints(
        {name: snapshot.read_by_key(name) for name in schemas.STORED_TABLES}
    )
    print(f"version {snapshot.version} is sound")


def repair(spark: SparkSession, options: Namespace) -> None:
    """Add missing users, and quarantine links and ratings that reference missing movies or genres."""
    integrity.repair_references(Store(spark, options.store)).groupBy(
        "table_name", "action"
    ).count().show()


def delete(spark: SparkSession, options: Namespace) -> None:
    """Delete movies, genres and users, cascading to dependent links and ratings."""
    requests = read_parquet(spark, options.requests, schemas.DELETE_REQUESTS)
    integrity.cascade_delete(Store(spark, options.store), requests).groupBy(
        "table_name"
    ).count().show()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact fragmented tables and list the folders that the latest version does not reference."""
    store = Store(spark, options.store)
    housekeeping.compact(store)
    for folder in housekeeping.find_unused_folders(store):
        print(folder)


def roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll the store back to an earlier version."""
    published = housekeeping.roll_back(Store(spark, options.store), options.version)
    print(f"version {published.version} has the tables of version {options.version}")


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over folders of Parquet files, resuming from its last checkpoint."""
    input_paths = options.movies, options.ratings, options.responses, options.catalogue
    inputs = StreamInputs(
        spark,
        *input_paths,
        max_files=options.max_files,
        expected_ratings=options.expected_ratings,
    )
    job = JOBS[options.job](inputs)
    store = Store(spark, options.store)
    if options.every:
        job.start(store, options.every).awaitTermination()
    else:
        job.catch_up(store)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a store or dataset folder without modifying it."""
    query_fn = all_queries()[options.name]
    if options.keep:
        if "output" not in inspect.signature(query_fn).parameters:
            raise ValueError(f"{options.name} has no model or mart to keep")
        query_fn = partial(query_fn, output=options.keep)
    _write_or_show(query_fn(spark, options.dataset), options)


def _read_export(spark: SparkSession, options: Namespace) -> Export:
    responses = _load_responses(spark, options)
    if options.format == "csv":
        csv_export = csv_load.CsvExport(spark, options.movies, options.ratings)
        csv_export.require_headings()
        return csv_export.export(responses, multiline_titles=options.multiline_titles)
    raw_movies = read_parquet(spark, options.movies, schemas.RAW_MOVIES)
    return Export(
        raw_movies, read_parquet(spark, options.ratings, schemas.RAW_RATINGS), responses
    )


def _load_responses(spark: SparkSession, options: Namespace) -> Responses | None:
    """Return logged metadata responses or a function that fetches them, or None if no source is configured.

    Fetched responses are cached in the store's `lookups` folder, so later runs fetch incrementally.
    """
    if options.responses:
        return read_parquet(spark, options.responses, schemas.RESPONSES)
    if not options.service_url:
        return None
    if not os.environ.get(API_KEY_VARIABLE):
        raise ValueError(f"--service-url needs the service's key in {API_KEY_VARIABLE}")
    service = create_http_service(options.service_url, os.environ[API_KEY_VARIABLE])
    lookup_store = Store(spark, files.join(options.store, "lookups"))
    return partial(
        fetch.fetch_replies, service=service, store=lookup_store, retry_failures=True
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "reelhouse",
        description="Load, maintain and analyse film catalogues and user ratings.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit or the defaults name it"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log every table that is written, and show tracebacks",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *, requires_store: bool = True, **kwargs
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        command_parser.set_defaults(run=handler)
        if requires_store:
            command_parser.add_argument("store", help="the root folder of the store")
        return command_parser

    load_parser = add_command("load", load)
    merge_parser = add_command("merge", merge)
    load_parser.add_argument(
        "--max-error-share",
        type=float,
        help="keep the old tables if more of the rows are errors",
    )
    merge_parser.add_argument(
        "--only-newer",
        action="store_true",
        help="never replace a rating of a greater src_order",
    )
    for subparser in (load_parser, merge_parser):
        subparser.add_argument(
            "--movies", required=True, help="a file or folder of movies"
        )
        subparser.add_argument(
            "--ratings", required=True, help="a file or folder of ratings"
        )
        subparser.add_argument("--format", choices=["csv", "parquet"], default="csv")
        subparser.add_argument(
            "--multiline-titles",
            action="store_true",
            help="allow line breaks in quoted movie cells",
        )
        _add_metadata_options(subparser, required=False)
    _add_metadata_options(add_command("backfill", backfill), required=True)

    report_parser = add_command("report", report)
    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("statements", help="one or more SQL statements")
    sql_parser.add_argument(
        "--file",
        action="store_true",
        help="take the argument as the path of a file of statements",
    )

    add_command("check", check)
    add_command("repair", repair)
    add_command("replay", replay)
    add_command("delete", delete).add_argument(
        "requests", help="Parquet rows of movie_id, genre_id and user_id"
    )
    add_command("compact", compact)
    add_command("roll-back", roll_back).add_argument("version", type=int)
    _add_stream_options(add_command("stream", stream))

    query_help = "\n".join(
        f"  {name}: {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in all_queries().items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    query_parser = add_command(
        "query",
        query,
        requires_store=False,
        epilog=f"queries:\n{query_help}",
        formatter_class=formatter,
    )
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    query_parser.add_argument("dataset", help="a store, or a folder of Parquet tables")
    query_parser.add_argument(
        "--keep",
        metavar="STORE",
        help="publish the query's model or mart in this store",
    )

    for subparser in (report_parser, sql_parser):
        subparser.add_argument(
            "--version", type=int, help="read this version instead of the newest"
        )
    for subparser in (report_parser, sql_parser, query_parser):
        subparser.add_argument(
            "--rows", type=int, default=200, help="how many rows to print"
        )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
    return parser


def _add_metadata_options(parser: ArgumentParser, required: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--responses", help="take metadata from this Parquet log of replies"
    )
    source_group.add_argument(
        "--service-url",
        help=f"fetch metadata from this service, with the key in {API_KEY_VARIABLE}",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=list(JOBS))
    for name in ("movies", "ratings", "responses"):
        parser.add_argument(f"--{name}", help=f"the folder in which {name} arrive")
    parser.add_argument(
        "--catalogue", help="the store that has the genres and their links"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )
    parser.add_argument(
        "--expected-ratings",
        type=int,
        help="roughly how many ratings movie_averages will ever see",
    )
    parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute", instead of catching up',
    )
