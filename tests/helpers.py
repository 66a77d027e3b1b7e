"""Test helpers for building inputs, comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import STORED_TABLES, Table
from reelhouse.session import create_small_dataframe
from reelhouse.sources.dataset import DATASET_TABLES, Dataset
from reelhouse.sources.store import Snapshot

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's schema, padding missing trailing columns with nulls."""
    num_columns = len(table.columns)
    return create_small_dataframe(
        spark, [(*row, *[None] * (num_columns - len(row))) for row in rows], table.ddl
    )


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def get_query_plan(result: DataFrame) -> str:
    """Return the `explain("formatted")` output. Capturing stdout instead would interleave concurrent tests' output."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the number of rows the block `read` from files, `shuffled` and `wrote`."""
    sc = spark._jsc.sc()
    metrics = {"read": 0, "shuffled": 0, "wrote": 0}
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["wrote"] += stage.outputRecords()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of each action in the block, including writes."""
    bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    yield plans
    executions = map(status_store.execution, range(start_id + 1, run_marker_query()))
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: Snapshot, expected: Snapshot) -> None:
    """Assert that the five stored tables match, skipping any that are absent from `expected`."""
    for name in STORED_TABLES:
        if name in expected:
            assert_rows_equal(actual.read(name), rows_of(expected.read(name)))


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_duckdb(sql: str, dataset: Dataset) -> list[tuple]:
    """Run a query against the dataset's tables in an in-process DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for name in DATASET_TABLES:
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{dataset.path(name)}'")
        return conn.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, dataset: Dataset) -> None:
    """Assert that column names, types and rows match the result of running `sql` on the dataset in DuckDB."""
    duckdb_types = [
        (name, dtype.lower())
        for name, dtype, *_ in run_duckdb(f"DESCRIBE {sql}", dataset)
    ]
    expected_types = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert (
        actual.dtypes == expected_types
    ), f"found {actual.dtypes}, expected {expected_types}"
    assert_rows_equal(actual, run_duckdb(sql, dataset))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows using floats only as tiebreakers, so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (1, 0) if value is None or isinstance(value, float) else (0, value)
            for value in row
        ]
        return exact_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
