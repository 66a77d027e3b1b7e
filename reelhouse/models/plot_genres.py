"""Predict a movie's genre from its plot text.

As in naive Bayes, a genre's score is its prior log odds among labelled movies plus the weights of the plot's words.
Weights use only the part of a word's count that exceeds chance, which filters out stop words that would otherwise
add substantial noise. Training only requires counts, and the model is stored as two tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import words
from reelhouse.models.holdout import TEST, movie_split, scorecard
from reelhouse.operators.genres import collect_genres_per_movie
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize

UNLABELLED = "unlabelled"

# Number of standard deviations subtracted from a word's per-genre count to discount sampling noise.
CHANCE_DEVIATIONS = 1
# Pseudo-count of plots added per word, distributed by the genre priors, to shrink the weights of rare words.
SMOOTHING_PLOTS = 2

# Log odds are fixed-point integers, so sums are exact in any order and identical plots get identical predictions.
_LOG_ODDS_SCALE = 1_000_000


def labelled_plots(
    movies: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the movies that have a plot, with their `genre_names` and `split`."""
    plots = (
        movies.select("movie_id", "omdb_plot")
        .dropna()
        .join(collect_genres_per_movie(movie_genres, genres), "movie_id", "left")
    )
    return materialize(
        plots.withColumn("split", movie_split(F.isnotnull("genre_names"), UNLABELLED)),
        "plots",
    )


@dataclass(frozen=True)
class GenreModel:
    """Bag-of-words genre classifier. `genres` holds each `genre` and its `share` of the movies.

    `cues` holds the `weight` that each `word` adds to the `prior` log odds of a `genre`.
    """

    genres: DataFrame
    cues: DataFrame

    @classmethod
    def fit(cls, plots: DataFrame) -> GenreModel:
        """Fit on `omdb_plot` and `genre_names`. A movie with several genres is a training example for each."""
        genres = (
            plots.select(F.explode("genre_names").alias("genre"))
            .groupBy("genre")
            .count()
        )
        genres = materialize(
            genres.select(
                "genre", (F.col("count") / (plots.count() + 1)).alias("share")
            ),
            "genres",
        )

        # Use a null genre as a sentinel for all movies to get per-genre and overall word counts in one pass.
        counts = (
            _with_words(plots)
            .select(
                "word", F.explode(F.array_append("genre_names", None)).alias("genre")
            )
            .groupBy("word", "genre")
            .count()
        )
        counts = materialize(counts, "word-counts")
        doc_frequencies = counts.filter("genre IS NULL").selectExpr(
            "word", "count AS plots"
        )
        per_genre = lookup_join(counts, genres, "genre", spread_by="word").join(
            doc_frequencies, "word"
        )

        share = F.col("share")
        expected = F.col("plots") * F.col("share")
        excess = (
            F.col("count")
            - expected
            - CHANCE_DEVIATIONS * F.sqrt(expected * (1 - share) + 0.25)
        )
        weight = _log_odds(
            share + excess / (F.col("plots") + SMOOTHING_PLOTS)
        ) - _log_odds(share)
        word_weights = per_genre.filter(excess > 0).withColumns(
            {"prior": _log_odds(share), "weight": weight}
        )
        return cls(genres, word_weights.select("word", "genre", "prior", "weight"))

    def save(self, store: Store) -> None:
        store.replace_all({"genre_shares": self.genres, "genre_cues": self.cues})

    @classmethod
    def load(cls, store: Store) -> GenreModel:
        tables = store.snapshot()
        return cls(tables.read("genre_shares"), tables.read("genre_cues"))

    def predict(self, plots: DataFrame) -> DataFrame:
        """Add `predicted_genre` from `omdb_plot`, falling back to the most common genre when evidence is weak."""
        scores = (
            lookup_join(
                _with_words(plots).select("movie_id", "word"),
                self.cues,
                "word",
                spread_by="movie_id",
            )
            .groupBy("movie_id", "genre", "prior")
            .agg((F.col("prior") + F.sum("weight")).alias("odds"))
        )
        top_genres = scores.groupBy("movie_id").agg(
            F.max(F.struct("odds", "genre")).alias("best_cued")
        )
        prediction = F.greatest("best_cued", self._commonest())["genre"].alias(
            "predicted_genre"
        )
        return plots.join(top_genres, "movie_id", "left").select(
            *plots.columns, prediction
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute test accuracy for the model and a majority-class baseline. Any of a movie's genres is correct."""
        test_set = predictions.filter(F.col("split") == TEST).withColumn(
            "commonest", self._commonest()["genre"]
        )
        matches = (
            F.array_contains("genre_names", F.col(name))
            for name in ("predicted_genre", "commonest")
        )
        return scorecard(
            test_set,
            "share_right",
            *(F.avg(is_match.cast("int")) for is_match in matches),
        )

    def _commonest(self) -> Column:
        return self.genres.agg(
            F.max(F.struct(_log_odds(F.col("share")).alias("odds"), "genre"))
        ).scalar()


def _with_words(plots: DataFrame) -> DataFrame:
    """Explode each plot into words, deduplicated per plot so that long plots do not dominate the counts."""
    return plots.withColumn("word", F.explode(F.array_distinct(words("omdb_plot"))))


def _log_odds(probability: Column) -> Column:
    return F.floor(_LOG_ODDS_SCALE * F.log(probability / (1 - probability)))
