"""Input schemas, and the schemas and constraints of the five stored tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    `parents` maps each foreign key column to the table it references. The referenced column has the same name.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Select and cast this table's columns in schema order, followed by any `extra_columns`."""
        return df.select(
            *(
                F.expr(f"CAST({name} AS {dtype}) AS {name}")
                for name, dtype in self.types.items()
            ),
            *extra_columns,
        )


METADATA_TYPES = {
    "omdb_imdb_id": "string",
    "omdb_director": "string",
    "omdb_plot": "string",
    "omdb_box_office": "bigint",
    "omdb_runtime_minutes": "int",
}
METADATA_COLUMNS = list(METADATA_TYPES)

MOVIES = Table(
    "movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "release_year": "int",
        "decade": "string",
        **METADATA_TYPES,
    },
    key=("movie_id",),
    required=("movie_id", "title"),
)
GENRES = Table(
    "genres",
    {"genre_id": "bigint", "name": "string"},
    key=("genre_id",),
    required=("genre_id", "name"),
    also_unique=("name",),
)
MOVIE_GENRES = Table(
    "movie_genres",
    {"movie_id": "bigint", "genre_id": "bigint"},
    key=("movie_id", "genre_id"),
    required=("movie_id", "genre_id"),
    parents={"movie_id": "movies", "genre_id": "genres"},
)
USERS = Table("users", {"user_id": "bigint"}, key=("user_id",), required=("user_id",))
RATINGS = Table(
    "ratings",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "string",
    },
    key=("user_id", "movie_id"),
    required=("user_id", "movie_id", "rating"),
    parents={"movie_id": "movies", "user_id": "users"},
)
STORED_TABLES = {
    table.name: table for table in (MOVIES, GENRES, MOVIE_GENRES, USERS, RATINGS)
}
# The ratings files also store the maximum src_order seen per key, to distinguish late-arriving rows from new ones.
RATING_ORDER_COLUMN = "_order"

# In an export, src_order is the row's unique position in file order. It determines which duplicate is kept.
RAW_MOVIES = Table(
    "raw_movies",
    {
        "src_order": "bigint",
        "movie_id": "bigint",
        "title": "string",
        "genres": "string",
        "received_at": "timestamp_ntz",
    },
)
RAW_RATINGS = Table(
    "raw_ratings",
    {
        "src_order": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_seconds": "bigint",
        "received_at": "timestamp_ntz",
    },
)
# The log of calls to the metadata service. A null status indicates a transport error.
RESPONSES = Table(
    "responses",
    {
        "reply_id": "bigint",
        "lookup_title": "string",
        "lookup_year": "int",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
)
CSV_LINES = Table(
    "csv_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
DELETE_REQUESTS = Table(
    "delete_requests",
    {
        "request_id": "bigint",
        "movie_id": "bigint",
        "genre_id": "bigint",
        "user_id": "bigint",
    },
)

# Auxiliary tables that a load writes alongside the five stored tables.
REJECTS = Table(
    "rejects",
    {
        "source": "string",
        "src_order": "bigint",
        "level": "string",
        "reason": "string",
        "movie_id": "bigint",
        "user_id": "bigint",
        "canonical_id": "bigint",
        "detail": "string",
    },
)
# Rating rows that were not loaded, kept in raw form for later reprocessing.
QUARANTINE = Table(
    "quarantined_ratings",
    {
        "src_order": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_seconds": "bigint",
        "reason": "string",
    },
)
# Duplicate-to-canonical movie id mappings found by merges since the last full load, used to remap later ratings.
REDIRECTS = Table("movie_redirects", {"movie_id": "bigint", "canonical_id": "bigint"})
SUMMARY = Table(
    "summary",
    {
        "movies_total": "bigint",
        "movies_ok": "bigint",
        "movies_err": "bigint",
        "genre_links_ok": "bigint",
        "genre_links_err": "bigint",
        "ratings_total": "bigint",
        "ratings_ok": "bigint",
        "ratings_err": "bigint",
        "users_ok": "bigint",
        "users_err": "bigint",
    },
)
