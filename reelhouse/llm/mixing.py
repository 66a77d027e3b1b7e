"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

A document's sampling rate is its expected number of copies in the mix. Among all rates that meet each source's
target token count, entropy balancing (Hainmueller, 2012) picks those closest to a uniform rate of 1:

    minimise  sum(rate * log(rate) - rate)  such that  sum(rate * size) = target for each source  and  rate <= cap.

The solution is `rate = min(cap, exp(tilt * size))`, where `cap` is `max_copies` and each source has one `tilt`. The
tilts minimise the convex dual, whose gradient is the expected token count minus the target and whose Hessian is
diagonal. Each Newton step is therefore one aggregation, and per-source state stays in a DataFrame regardless of the
number of sources.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.frames import (
    materialise_frame,
    deterministic_uniform,
    unused_column_name,
    with_fields,
)
from reelhouse.llm.words import word_count
from reelhouse.operators.skew import lookup_join
from reelhouse.session import CODEGEN_REUSE_SETTINGS, with_settings

# Rounding to whole copies corrects the residual rate error, and single precision cannot always meet a tighter bound.
RELATIVE_TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100
PRIORITY_BINS = 256


def balance_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, its sampling `rate` and integer `copies`.

    A token budget of `share` times the corpus size is allocated to sources by their `weight` in `weights`. Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. Each source's sampled
    token count is within half a document of its target, and the result is deterministic. `size` is a row's token
    count and defaults to the number of whitespace-separated words in `text`.

    A null source is treated as a regular source. Duplicate weights are summed. Sources without a positive weight and
    documents without tokens get no copies. Duplicate rows are counted separately and rounded identically. Existing
    output columns are overwritten.
    """
    mix_col = unused_column_name(documents, "mix")
    mixed = _with_copies(documents, weights, share, max_copies, size, mix_col)
    return with_fields(
        mixed, F.col(mix_col), ["size", "source_size", "target", "rate", "copies"]
    ).drop(mix_col)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row by the number of `copies` that `balance_sources` assigns it, leaving its columns unchanged."""
    mix_col = unused_column_name(documents, "mix")
    mixed = _with_copies(documents, weights, share, max_copies, size, mix_col)
    return mixed.withColumn(
        mix_col, F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"]))
    ).drop(mix_col)


def _with_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    size: Column | None,
    mix_col: str,
) -> DataFrame:
    if share < 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "the share must not be negative, and max_copies must be a whole number from 1"
        )
    size = (
        word_count("text") if size is None else F.greatest(size, F.lit(0)).cast("long")
    )
    # Encode the source as a null-safe join key.
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")
    sampling_columns = [join_key, size.alias("size"), F.col("doc_id")]
    doc_sizes = materialise_frame(documents.select(*sampling_columns), "sizes")
    with with_settings(documents.sparkSession, CODEGEN_REUSE_SETTINGS):
        tokens_by_length = materialise_frame(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("tokens")),
            "lengths",
        )
        sources = _compute_source_targets(
            tokens_by_length,
            weights.groupBy(join_key).agg(F.sum("weight").alias("weight")),
            share,
            max_copies,
        )
        sampling_plan = _compute_priority_cutoffs(
            doc_sizes, _solve_tilts(tokens_by_length, sources, max_copies), max_copies
        )

    df = documents.select(F.struct("*").alias("row"), *sampling_columns)
    df = _with_rate_and_priority(
        lookup_join(
            df,
            sampling_plan,
            "key",
            "left",
            spread_by=["doc_id", "size"],
            keys_like=doc_sizes,
        ),
        max_copies,
    )
    copies = F.expr(
        "int(floor(rate)) + IF(priority < cutoff OR priority = cutoff AND takes_cutoff, 1, 0)"
    )
    return df.select(
        "row.*",
        F.struct("size", "source_size", "target", "rate", copies.alias("copies")).alias(
            mix_col
        ),
    )


def _compute_source_targets(
    tokens_by_length: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's token target as its weight times a shared scale, which grows as sources hit their cap."""
    source_stats = tokens_by_length.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        F.max("size").alias("longest"),
        F.try_divide(
            F.sum(F.col("tokens") * F.col("size").cast("double")), F.sum("tokens")
        ).alias("typical"),
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialise_frame(
        source_stats.join(weights, "key", "left").withColumn("weight", weight),
        "sources",
    )
    max_tokens = max_copies * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_tokens
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (share * total_tokens - capped_tokens) / uncapped_weight <= scale
        ):
            return sources.withColumn(
                "target", F.least(F.col("weight") * scale, max_tokens)
            )
        scale = (share * total_tokens - capped_tokens) / uncapped_weight


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.expr("size = 0 OR target = 0"), 0.0)
        .when(exponent >= math.log(max_copies), max_copies)
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(
    tokens_by_length: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for all tilts at once with Newton's method, aggregating over each source's distinct document lengths.

    Steps use the log of the token count, which is nearly linear in the tilt. Each tilt is bracketed by `low` and
    `high`, which undershoot and overshoot the target; a step outside the bracket falls back to geometric bisection.
    """
    log_ratio = F.coalesce(F.log(F.try_divide("target", "source_size")), F.lit(0.0))
    min_magnitude_tilt = F.try_divide(log_ratio, "longest")
    initial_tilt = F.when(
        F.col("target") >= max_copies * F.col("source_size"), math.log(max_copies)
    ).otherwise(log_ratio / F.col("typical"))
    bracket = {
        "low": F.least(log_ratio, min_magnitude_tilt),
        "high": F.greatest(log_ratio, min_magnitude_tilt),
    }
    state = sources.withColumns({"tilt": initial_tilt, **bracket})
    state_columns = ["key", "source_size", "target", "tilt", "low", "high"]

    tilt = F.col("tilt")
    expected_tokens = F.col("taken")
    target = F.col("target")
    rate = _sampling_rate(max_copies)
    aggregations = [
        F.sum(rate * F.col("tokens")).alias("taken"),
        F.sum(F.when(rate < max_copies, rate * F.col("tokens") * F.col("size"))).alias(
            "curvature"
        ),
    ]
    converged = F.abs(expected_tokens - target) <= RELATIVE_TOLERANCE * target
    low = F.when(expected_tokens < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_tokens > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(
        F.log(F.try_divide(expected_tokens, target)) * expected_tokens, "curvature"
    )
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise(F.signum(low) * F.sqrt(low * high))
    # Round to single precision to remove noise from Spark's summation order, so reruns produce identical rates.
    next_tilt = next_tilt.cast("float").cast("double")
    updates = {
        "tilt": F.when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
        "solved": converged,
    }

    for _ in range(MAX_NEWTON_STEPS):
        joined = lookup_join(
            tokens_by_length, state.select(*state_columns), "key", spread_by="size"
        )
        state = materialise_frame(
            joined.groupBy(*state_columns).agg(*aggregations).withColumns(updates),
            "tilts",
        )
        if state.filter("NOT solved").count() == 0:
            return state.select("key", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _with_rate_and_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling `rate` and a `priority` from 0 to 1. Fractional copies are rounded up lowest value first.

    Uses Pareto sampling (Rosén, 1997): the probability of a priority below 0.5 equals the rate's fractional part.
    """
    uniform = deterministic_uniform("doc_id", "size")
    fraction = F.col("rate") % 1
    numerator = uniform * (1 - fraction)
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", numerator / (numerator + fraction * (1 - uniform))
    )


def _compute_priority_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add the priority `cutoff` for rounding up that brings each source closest to its token target.

    Uses histogram refinement to avoid sorting a source's documents. Tokens are summed per priority bin, and the bin
    that reaches the target is subdivided until one priority remains. `owed` is the token deficit at that bin's start.
    """
    doc_rates = _with_rate_and_priority(
        lookup_join(doc_sizes, tilts, "key", spread_by=["doc_id", "size"]), max_copies
    )
    candidates = materialise_frame(
        doc_rates.filter("priority < 1").select("key", "priority", "size"), "contested"
    )
    deficits = doc_rates.groupBy("key", "target").agg(
        F.expr("target - sum(floor(rate) * size) AS owed")
    )
    cutoff_bins = materialise_frame(
        deficits.selectExpr("key", "owed", "0D AS low", "1D AS high", "0L AS tokens"),
        "reached",
    )
    bin_index = F.expr(
        f"floor(try_divide(priority - low, high - low) * {PRIORITY_BINS})"
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy("low")
    ) - F.col("tokens")

    while cutoff_bins.filter("low < high").count():
        bin_candidates = lookup_join(
            candidates, cutoff_bins, "key", spread_by="priority"
        ).filter("priority BETWEEN low AND high")
        bins = bin_candidates.groupBy("key", "owed", bin_index).agg(
            F.min("priority").alias("low"),
            F.max("priority").alias("high"),
            F.sum("size").alias("tokens"),
        )
        deficit_bins = bins.withColumn("owed", F.col("owed") - preceding_tokens).filter(
            "owed > 0"
        )
        last_bins = deficit_bins.groupBy("key").agg(
            F.max(F.struct("low", "high", "owed", "tokens")).alias("last")
        )
        cutoff_bins = materialise_frame(last_bins.select("key", "last.*"), "reached")
    cutoffs = cutoff_bins.selectExpr(
        "key", "low AS cutoff", "tokens / 2 <= owed AS takes_cutoff"
    )
    return materialise_frame(tilts.join(cutoffs, "key", "left"), "mix-plan")
