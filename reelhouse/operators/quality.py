"""Data quality checks: database-style constraint validation for whole tables, and profiling of raw inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import is_number
from reelhouse.operators.keyed import get_new_records, union_all
from reelhouse.schemas import STORED_TABLES, Table


class ConstraintError(RuntimeError):
    """Raised when tables cannot be published because of a constraint violation or too many input errors."""


def _is_missing(df: DataFrame, column: str) -> Column:
    """Check for null, or a value that a database would store as null: NaN or an empty string."""
    dtype = dict(df.dtypes)[column]
    if dtype == "double":
        return ~is_number(column)
    return (
        F.isnull(F.nullif(column, F.lit(""))) if dtype == "string" else F.isnull(column)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1").withColumn(
        "violation", F.lit("duplicate_key")
    )


def count_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return a `violation`, such as "null_title", and its `row_count` for each required column with missing values."""
    counts = df.agg(
        *(
            F.count_if(_is_missing(df, column)).alias(f"null_{column}")
            for column in required_columns
        )
    )
    return counts.unpivot([], counts.columns, "violation", "row_count").filter(
        "row_count > 0"
    )


def find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find violations of the unique and not-null constraints of `table`."""
    keys = [table.key, *((column,) for column in table.also_unique)]
    return union_all(
        [
            *(find_duplicate_keys(df, key) for key in keys),
            count_missing_values(df, table.required),
        ]
    )


def _find_orphans_per_foreign_key(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    orphan_dfs = []
    for child in STORED_TABLES.values():
        for column, parent in child.parents.items():
            if child.name in tables and parent in tables:
                # Aggregate to one row per id first, so hot keys cannot skew the join. The result is already
                # partitioned by id, so shuffle the parent table instead of broadcasting it through the driver.
                id_counts = (
                    tables[child.name]
                    .groupBy(column)
                    .agg(F.count("*").alias("row_count"))
                )
                orphan_dfs.append(
                    get_new_records(
                        tables[parent].hint("merge"), id_counts, [column]
                    ).select(
                        F.lit(child.name).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.col(column).alias("missing_id"),
                        "row_count",
                    )
                )
    return orphan_dfs


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each foreign key value in the link and ratings tables that has no parent row, with its row count."""
    return union_all(_find_orphans_per_foreign_key(tables))


def _count_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the violating rows of a stored table, checking its primary key and required columns in one pass.

    Unlike in an export, an empty string in a stored table does not count as missing.
    """
    presence_checks = {
        column: is_number if table.types[column] == "double" else F.isnotnull
        for column in table.required
    }
    null_counts = {
        f"null_{column}": F.count_if(~is_present(column))
        for column, is_present in presence_checks.items()
    }
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in table.key))
    counts = null_counts | {
        "duplicate_key": F.when(has_key & (F.count("*") > 1), F.count("*"))
    }
    per_key = df.groupBy(*table.key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    totals = per_key.agg(*(F.sum(name).alias(name) for name in counts))
    violations = totals.unpivot([], list(counts), "violation", "row_count").filter(
        "row_count > 0"
    )
    return union_all(
        [
            violations,
            *(find_duplicate_keys(df, [column]) for column in table.also_unique),
        ]
    )


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violating rows per table and constraint, for whichever of the five stored tables are provided."""
    key_violations = [
        _count_key_violations(df, STORED_TABLES[name]).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
        if name in STORED_TABLES
    ]
    fk_violations = [
        df.withColumn("violation", F.concat(F.lit("dangling_"), "column_name"))
        for df in _find_orphans_per_foreign_key(tables)
    ]
    violations = union_all(
        df.select("table_name", "violation", "row_count")
        for df in key_violations + fk_violations
    )
    return violations.groupBy("table_name", "violation").agg(
        F.sum("row_count").alias("row_count")
    )


def validate_constraints(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` if any constraint is violated. Collects at most one row per constraint."""
    violations = sorted(count_violations(tables).collect())
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{table}: {rule} in {count} rows" for table, rule, count in violations
            )
        )


def validate_error_rate(summary: DataFrame, max_error_rate: float) -> None:
    """Raise `ConstraintError` if a load's movie or rating error rate exceeds `max_error_rate`.

    An empty input, such as one from a truncated export, counts as a 100% error rate.
    """
    counters = summary.first()
    for source in ("movies", "ratings"):
        errors = counters[f"{source}_err"]
        total = counters[f"{source}_total"]
        if total == 0 and max_error_rate < 1:
            raise ConstraintError(f"{source}: the export has no rows")
        if errors > max_error_rate * total:
            raise ConstraintError(
                f"{source}: {errors} of {total} rows are errors, which is more than {max_error_rate:.0%}"
            )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null/NaN count, and the distinct count and top frequency of its other values."""
    dtypes = dict(df.dtypes)

    def profile_column(column: str) -> DataFrame:
        is_present = (
            is_number(column) if dtypes[column] == "double" else F.isnotnull(column)
        )
        return (
            df.groupBy(column)
            .agg(F.count("*").alias("n"), is_present.alias("present"))
            .selectExpr(
                f"'{column}' AS column_name",
                "coalesce(sum(n), 0) AS row_count",
                "coalesce(sum(n) FILTER (WHERE NOT present), 0) AS missing_count",
                "count_if(present) AS distinct_count",
                "coalesce(max(n) FILTER (WHERE present), 0) AS top_count",
            )
        )

    return union_all(profile_column(column) for column in columns)


def summarize_orphans(orphans: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Count affected ratings and users per movie missing from an export, and flag whether it is in the store."""
    orphan_stats = orphans.groupBy("movie_id").agg(
        F.count("*").alias("rating_rows"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("src_order").alias("first_src_order"),
    )
    stored_ids = stored_movies.select("movie_id", F.lit(True).alias("in_store"))
    return orphan_stats.join(stored_ids, "movie_id", "left").fillna({"in_store": False})
