"""Check the optimized similarity searches against brute-force all-pairs comparisons."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from unittest import mock

import pytest

from reelhouse.analytics import content
from reelhouse.operators import cooccurrence
from reelhouse.operators.cooccurrence import Limits, co_occurrences
from reelhouse.operators.graph import connected_components
from reelhouse.operators.matching import find_similar_sets, find_pairs_within_one_edit
from reelhouse.schemas import GENRES, MOVIE_GENRES, MOVIES
from reelhouse.session import create_small_dataframe
from reelhouse.workspace import materialize
from tests.helpers import (
    assert_rows_equal,
    create_table_df,
    get_query_plan,
    rows_of,
    work_done,
)

LIMITS = {
    "one_group": Limits(),
    "short_runs_and_many_groups": Limits(run_length=3, usual_products=500),
    "shards_and_a_dominant_holder": Limits(
        run_length=4, usual_products=50, most_products=30
    ),
}


@pytest.mark.parametrize("case", LIMITS)
def test_co_occurrences(spark, case, at_scale):
    rng = random.Random(1)
    items = [2**63 - 1, *range(-10, 190)]
    baskets = {
        (scope, holder): {items[0], *rng.sample(items[:25], 6)}
        for scope in (0, 1)
        for holder in range(50)
    }
    baskets[0, -1] = set(items)
    values = {
        (*key, item): rng.choice([0.0, -1.5, 4.0])
        for key, basket in baskets.items()
        for item in basket
    }

    products = defaultdict(list)
    for (scope, holder), basket in baskets.items():
        for left, right in combinations(sorted(basket), 2):
            products[scope, left, right].append(
                values[scope, holder, left] * values[scope, holder, right]
            )
    schema = "scope long, holder long, item long, value double, popularity long"
    entries_df = create_small_dataframe(
        spark, [(*entry, values[entry], entry[2] % 5) for entry in values], schema
    )
    with mock.patch.object(
        cooccurrence, "lookup_join", wraps=cooccurrence.lookup_join
    ) as join_spy:
        actual_df = co_occurrences(entries_df, 3, LIMITS[case])
    lookup_columns = {
        column for call in join_spy.call_args_list for column in call.args[1].columns
    }
    assert ({"shards", "of_item"} <= lookup_columns) == (
        case == "shards_and_a_dominant_holder"
    )
    assert_rows_equal(
        actual_df,
        [
            (*pair, len(terms), sum(terms))
            for pair, terms in products.items()
            if len(terms) >= 3
        ],
    )


def test_equally_large_baskets_are_all_split_into_runs(spark):
    rows = [
        (0, holder, item, 1.0, item % 7)
        for holder in range(10)
        for item in range(holder, holder + 120)
    ]
    entries_df = create_small_dataframe(
        spark, rows, "scope long, holder long, item long, value double, popularity long"
    )
    runs_df = cooccurrence._pack_runs(entries_df, run_length=10)
    assert (
        "Window" not in get_query_plan(runs_df)
        and max(len(run["items"]) for run in runs_df.collect()) <= 25
    )

    pair_counts = Counter(
        pair
        for holder in range(10)
        for pair in combinations(range(holder, holder + 120), 2)
    )
    actual_df = co_occurrences(entries_df, 3, Limits(run_length=10))
    assert_rows_equal(
        actual_df,
        [
            (0, *pair, count, float(count))
            for pair, count in pair_counts.items()
            if count >= 3
        ],
    )


def test_basket_is_replicated_once_per_group_regardless_of_item_count(spark):
    rows = [
        (0, holder, item, 1.0, item % 7) for holder in range(5) for item in range(200)
    ]
    entries_df = create_small_dataframe(
        spark, rows, "scope long, holder long, item long, value double, popularity long"
    )
    tiles_df = cooccurrence._build_tiles(
        cooccurrence._pack_runs(entries_df, run_length=1_000)
    )
    stripes = cooccurrence._build_stripes(tiles_df, groups=3).collect()
    assert Counter(stripe.group for stripe in stripes) == {0: 5, 1: 5, 2: 5}
    assert sum(len(stripe.owners) for stripe in stripes) == len(rows)
    assert sum(len(stripe.others) for stripe in stripes) < 3 * len(rows)


def test_large_basket_pairings_are_not_recomputed_per_item(spark):
    basket_size = 2_500
    entries_df = spark.range(basket_size).selectExpr(
        "0L AS scope",
        "0L AS holder",
        "id AS item",
        "1D AS value",
        "id % 7 AS popularity",
    )
    runs_df = materialize(
        cooccurrence._pack_runs(entries_df, Limits().run_length), "runs"
    )
    stripes_df = cooccurrence._build_stripes(
        cooccurrence._build_tiles(runs_df), groups=3
    )
    assert not [
        line
        for line in get_query_plan(stripes_df).splitlines()
        if line.startswith("Condition") and "lambda" in line
    ]
    assert sum(
        owner.partners for stripe in stripes_df.collect() for owner in stripe.owners
    ) == math.comb(basket_size, 2)


def test_finds_pairs_within_one_edit(spark, at_scale):
    def is_within_one_edit(a, b):
        positions = range(max(len(a), len(b)))
        return any(
            a[:i] == b[:i] and a[i + x :] == b[i + y :]
            for i in positions
            for x, y in ((1, 1), (1, 0), (0, 1))
        )

    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("a🎞é", repeat=length)
    ]
    texts += [
        "a",
        "a",
        "",
        "x" * 600 + "1",
        "x" * 600 + "2",
        "x" * 600 + "21",
        "x" * 600 + "12",
    ]
    assert_rows_equal(
        find_pairs_within_one_edit(
            create_small_dataframe(spark, enumerate(texts), "id long, text string")
        ),
        [
            (i, j, int(a != b))
            for (i, a), (j, b) in combinations(enumerate(texts), 2)
            if a == b or is_within_one_edit(a, b)
        ],
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "1"])
def test_finds_sets_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(2)
    base_sets = [rng.sample(range(size * 2), size) for size in (2, 5, 5, 8, 20, 400)]
    sets = [
        {e for e in rng.choice(base_sets) if rng.random() < 0.85}
        | {0, rng.randrange(3)}
        for _ in range(120)
    ]
    entries_df = create_small_dataframe(
        spark,
        [(i, e) for i, elements in enumerate(sets) for e in elements],
        "id long, element long",
    )
    assert_rows_equal(
        find_similar_sets(entries_df, float(threshold), min_size=3),
        [
            (i, j, len(a & b), len(a & b) / len(a | b))
            for (i, a), (j, b) in combinations(enumerate(sets), 2)
            if min(len(a), len(b)) >= 3
            and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
        ],
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((2_000, leaf) for leaf in range(1_000, 1_100))]
    actual_df = connected_components(
        create_small_dataframe(
            spark, [(max(e), min(e)) for e in edges], "node long, parent long"
        )
    )
    assert_rows_equal(
        actual_df,
        [
            *((n, 0) for n in range(1, 300)),
            *((n, 1_000) for n in [*range(1_001, 1_100), 2_000]),
        ],
    )


def brute_force_content_neighbours(movies, movie_genres, genres):
    """Yield each movie's ten nearest neighbours by cosine similarity over all TF-IDF features, in plain Python."""
    features, genre_names = {}, dict(genres)
    for movie, *_, directors, plot, _, _ in movies:
        names = {name.strip() for name in (directors or "").lower().split(",")} - {""}
        features[movie] = Counter(
            [
                *(("director", name) for name in names),
                *re.findall(r"\w+", (plot or "").lower()),
            ]
        )
    for movie, genre in movie_genres:
        if movie in features and genre in genre_names:
            features[movie]["genre", genre] += 1
    doc_freq = Counter(feature for counts in features.values() for feature in counts)
    vectors = {
        m: {t: n * math.log((len(movies) + 1) / doc_freq[t]) for t, n in counts.items()}
        for m, counts in features.items()
    }
    norms = {movie: math.hypot(*vector.values()) for movie, vector in vectors.items()}
    for movie, vector in vectors.items():
        dot_products = {
            other: sum(
                vector[t] * other_vector[t] for t in vector.keys() & other_vector.keys()
            )
            for other, other_vector in vectors.items()
        }
        scored = [
            (-round(p / norms[movie] / norms[other], 10), other)
            for other, p in dot_products.items()
            if p and other != movie
        ]
        yield from (
            (movie, rank, other, -score)
            for rank, (score, other) in enumerate(sorted(scored)[:10], 1)
        )


def find_similar_movies(spark, metadata, k):
    movies_df = create_table_df(
        spark,
        MOVIES,
        [
            (movie, "T", None, None, None, *fields)
            for movie, fields in enumerate(metadata, 1)
        ],
    )
    return content.find_top_k_similar(
        content.compute_tfidf_features(
            movies_df,
            create_table_df(spark, MOVIE_GENRES, []),
            create_table_df(spark, GENRES, []),
        ),
        k,
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_similar_movies_match_brute_force(request, dataset):
    tables = request.getfixturevalue(dataset).stored("movies", "movie_genres", "genres")
    actual_df = content.find_top_k_similar(content.compute_tfidf_features(*tables))
    assert_rows_equal(
        actual_df.drop("shared_traits"),
        brute_force_content_neighbours(*map(rows_of, tables)),
    )


def test_split_buckets_cover_all_movies_with_high_recall(sample):
    tables = sample.stored("movies", "movie_genres", "genres")
    actual = rows_of(
        content.find_top_k_similar(
            content.compute_tfidf_features(*tables), block_size=40
        )
    )
    expected = list(brute_force_content_neighbours(*map(rows_of, tables)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)


def test_split_buckets_return_exact_nearest_neighbours(sample):
    tables = sample.stored("movies", "movie_genres", "genres")
    actual_df = content.find_top_k_similar(
        content.compute_tfidf_features(*tables), block_size=40
    )
    assert_rows_equal(
        actual_df.drop("shared_traits"),
        brute_force_content_neighbours(*map(rows_of, tables)),
    )


def test_ties_and_short_lists_are_exact_when_all_features_are_frequent(spark, at_scale):
    rng = random.Random(5)
    vocabulary = ["ship", "storm", "king", "thief", "river", "ghost"]
    plots = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 6))) for _ in range(250)
    ] + ["ship king"] * 150
    movies_df = create_table_df(
        spark,
        MOVIES,
        [
            (movie, "T", None, None, None, None, plot)
            for movie, plot in enumerate(plots, -9)
        ],
    )
    tables = (
        movies_df,
        create_table_df(spark, MOVIE_GENRES, []),
        create_table_df(spark, GENRES, []),
    )
    actual_df = content.find_top_k_similar(
        content.compute_tfidf_features(*tables), block_size=6
    )
    assert_rows_equal(
        actual_df.drop("shared_traits"),
        brute_force_content_neighbours(*map(rows_of, tables)),
    )


def create_catalogue_dfs(spark, plots):
    movies_df = create_table_df(
        spark,
        MOVIES,
        [
            (movie, "T", None, None, None, None, plot)
            for movie, plot in enumerate(plots)
        ],
    )
    return (
        movies_df,
        create_table_df(spark, MOVIE_GENRES, []),
        create_table_df(spark, GENRES, []),
    )


def test_multi_run_buckets_return_exact_nearest_neighbours(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(150)]
    plots = [
        " ".join(rng.choices(vocabulary[:4], k=3) + rng.choices(vocabulary, k=2))
        for _ in range(300)
    ]
    tables = create_catalogue_dfs(spark, plots)
    actual_df = content.find_top_k_similar(
        content.compute_tfidf_features(*tables), block_size=2
    )
    assert_rows_equal(
        actual_df.drop("shared_traits"),
        brute_force_content_neighbours(*map(rows_of, tables)),
    )


def test_terms_in_every_plot_generate_no_candidate_pairs(spark):
    common_terms = " ".join(f"w{i}" for i in range(30))
    plots = [f"{common_terms} series{movie % 20}" for movie in range(400)]
    features_df = materialize(
        content.compute_tfidf_features(*create_catalogue_dfs(spark, plots)), "traits"
    )
    with work_done(spark) as metrics:
        assert len(
            rows_of(content.find_top_k_similar(features_df, block_size=50))
        ) == 10 * len(plots)
    assert metrics["shuffled"] < 5 * features_df.count()


def test_each_co_director_contributes_to_similarity(spark):
    credits = ["Ann, Zed", "Bob, Zed", "Ann", "Bob", "Zed"]
    shared_director_df = find_similar_movies(
        spark, [(credit,) for credit in credits], 10
    ).filter("shared_traits = 'director: zed'")
    assert_rows_equal(
        shared_director_df.select("movie_id", "other_id"),
        [(1, 2), (1, 5), (2, 1), (2, 5), (5, 1), (5, 2)],
    )


def test_rare_term_at_end_of_long_plot_contributes_to_similarity(spark):
    plots = ["a story " * 5_000 + "with a Zeppelin", "a tale", "a tale", "zeppelin"]
    similar_df = find_similar_movies(spark, [(None, plot) for plot in plots], 1).filter(
        "movie_id = 4"
    )
    assert_rows_equal(
        similar_df.select("other_id", "shared_traits"), [(1, "plot: zeppelin")]
    )
