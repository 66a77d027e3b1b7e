"""Registry of streaming jobs by name, each wired to its input folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS, RESPONSES
from reelhouse.sources.dataset import read_parquet
from reelhouse.sources.store import Store
from reelhouse.streaming import activity, averages, loading, lookups
from reelhouse.streaming.job import StreamJob, read_stream

_INPUT_SCHEMAS = {"movies": RAW_MOVIES, "ratings": RAW_RATINGS, "responses": RESPONSES}


@dataclass(frozen=True)
class StreamInputs:
    """Input folders and the root of a populated store. A job requires only the inputs that it reads."""

    spark: SparkSession
    movies: str | None = None
    ratings: str | None = None
    responses: str | None = None
    catalogue: str | None = None
    max_files: int | None = None
    expected_ratings: int | None = None

    def given(self, name: str) -> str | int:
        if getattr(self, name) is None:
            raise ValueError(f"this stream needs the input {name}")
        return getattr(self, name)

    def arriving(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, self.given(name), _INPUT_SCHEMAS[name], self.max_files
        )

    def complete(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.given(name), _INPUT_SCHEMAS[name])

    def stored(self, *names: str) -> list[DataFrame]:
        return list(
            Store(self.spark, self.given("catalogue")).snapshot().tables(names).values()
        )


JOBS: dict[str, Callable[[StreamInputs], StreamJob]] = {
    "load_ratings": lambda inputs: loading.load_ratings(
        inputs.arriving("ratings"), inputs.complete("movies")
    ),
    "dedup_movies": lambda inputs: loading.dedup_movies(inputs.arriving("movies")),
    "early_ratings": lambda inputs: loading.hold_early_ratings(
        inputs.arriving("ratings"), inputs.arriving("movies")
    ),
    "movie_averages": lambda inputs: averages.movie_averages(
        inputs.arriving("ratings"), inputs.given("expected_ratings")
    ),
    "genre_daily": lambda inputs: activity.genre_daily(
        inputs.arriving("ratings"), inputs.stored
    ),
    "trending_movies": lambda inputs: activity.trending_movies(
        inputs.arriving("ratings")
    ),
    "rating_sessions": lambda inputs: activity.rating_sessions(
        inputs.arriving("ratings")
    ),
    "metadata_updates": lambda inputs: lookups.metadata_updates(
        inputs.arriving("responses")
    ),
    "lookup_health": lambda inputs: lookups.lookup_health(inputs.arriving("responses")),
}
