"""Association rules: users who like one or two given movies also like another.

Frequent itemsets are built level by level from smaller frequent itemsets, up to size three. When accounts copy each
other's lists, the cost is therefore at worst cubic in the list length, as is the output size. Mining all frequent
itemsets, as FP-growth does, would be exponential.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.affinity import likes
from reelhouse.operators.cooccurrence import co_occurrences
from reelhouse.operators.skew import lookup_join
from reelhouse.session import get_shuffle_partitions
from reelhouse.workspace import materialize


def liked_together_rules(
    ratings: DataFrame,
    min_users: int = 10,
    min_share: Fraction = Fraction(1, 1000),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the association rules that meet the support and confidence thresholds.

    A rule must be supported by at least `min_users` users and at least `min_share` of the users with any likes.
    The antecedent is `first_id`, plus `second_id` when it is not null. The consequent is `then_id`.
    """
    user_likes = likes(ratings)
    basket_count = user_likes.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(basket_count * min_share))

    frequent_items = (
        user_likes.groupBy("movie_id")
        .agg(F.count("*").alias("fans"))
        .filter(F.col("fans") >= min_support)
    )
    frequent_items = materialize(frequent_items, "frequent-movies")
    user_items = lookup_join(
        user_likes, frequent_items, "movie_id", spread_by="user_id"
    ).selectExpr(
        "movie_id AS item", "user_id AS holder", "1D AS value", "fans AS popularity"
    )
    user_items = materialize(user_items, "likes")
    pairs = co_occurrences(user_items.selectExpr("0L AS scope", "*"), min_support)
    triples = _frequent_triples(
        user_items, _order_pairs_by_support(pairs, frequent_items), min_support
    )

    confident_rules = (
        _rules_from_pairs(pairs, frequent_items)
        .unionByName(_rules_from_triples(triples, pairs), allowMissingColumns=True)
        .withColumn("confidence", F.expr("user_count / leading_count"))
        .filter(F.col("confidence") >= min_confidence)
    )
    consequent_counts = frequent_items.withColumnRenamed("movie_id", "then_id")
    lift = F.col("confidence") * basket_count / F.col("fans")
    return lookup_join(
        confident_rules, consequent_counts, "then_id", spread_by="first_id"
    ).select(
        "first_id",
        "second_id",
        "then_id",
        "user_count",
        "confidence",
        lift.alias("lift"),
    )


def _order_pairs_by_support(pairs: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Order each pair so that `scope` is the movie with lower support and `item` is the other movie."""
    for item_col, other_col in (("item", "other"), ("other", "item")):
        ranks = frequent_items.selectExpr(
            f"movie_id AS {item_col}", f"struct(fans, movie_id) AS {item_col}_rank"
        )
        pairs = lookup_join(pairs, ranks, item_col, spread_by=other_col)
    ordered_pairs = pairs.selectExpr(
        "least(item_rank, other_rank).movie_id AS scope",
        "greatest(item_rank, other_rank).movie_id AS item",
    )
    return materialize(ordered_pairs, "partners")


def _frequent_triples(
    user_items: DataFrame, ordered_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Find frequent triples by counting pairs among the users who like the lowest-support movie (`scope`)."""
    scope_users = user_items.selectExpr("item AS scope", "holder").repartition(
        get_shuffle_partitions(user_items.sparkSession), "holder"
    )
    candidates = lookup_join(scope_users, ordered_pairs, "scope", spread_by="holder")
    return co_occurrences(
        materialize(candidates.join(user_items, ["holder", "item"]), "liked-partners"),
        min_support,
    )


def _rules_from_pairs(pairs: DataFrame, frequent_items: DataFrame) -> DataFrame:
    rules = pairs.selectExpr(
        "stack(2, item, other, other, item) AS (first_id, then_id)",
        "shared AS user_count",
    )
    antecedent_counts = frequent_items.selectExpr(
        "movie_id AS first_id", "fans AS leading_count"
    )
    return lookup_join(rules, antecedent_counts, "first_id", spread_by="then_id")


def _rules_from_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(3, scope, item, other, scope, other, item, item, other, scope) AS (one, two, then_id)"
    rules = triples.selectExpr(stack_expr, "shared").selectExpr(
        "least(one, two) AS first_id",
        "greatest(one, two) AS second_id",
        "then_id",
        "shared AS user_count",
    )
    antecedent_counts = pairs.selectExpr(
        "item AS first_id", "other AS second_id", "shared AS leading_count"
    )
    return lookup_join(
        rules, antecedent_counts, ["first_id", "second_id"], spread_by="then_id"
    )
