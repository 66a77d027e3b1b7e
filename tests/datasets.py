"""Generators for small test datasets. All values are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelhouse.sources.dataset import DATASET_TABLES

Rows = list[tuple]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

START_TIME = datetime(2024, 3, 1)
START_EPOCH_SECONDS = 1_709_251_200
WEEK_SECONDS = 7 * 86_400

MOVIE_IDS = [-(2**63), -5, 0, 2**31, 2**53 + 1, 2**63 - 1, *range(1, 35)]
USER_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1, *range(1, 60)]
BASE_TITLES = [
    "Alpha",
    "alpha",
    "Alphas",
    "Beta, The",
    "Été",
    "E\u0301té",
    "🎞 Reel",
    "🎥 Reel",
    'Say "Hi"',
    "NA",
    "A\\B",
]
TITLE_TEMPLATES = [
    "{} (1995)",
    "{} (1995)",
    " {} (1995)",
    "{} (1995) ",
    "\xa0{} (1995)\t",
    "{}  (1995)",
    "{} (Alias) (2001)",
    "{} (b (c)) (1999)",
    "{}(1995)",
    "{} ( 1995 ))",
    "{} (0)",
    "{} (-5)",
    "{} (2147483648)",
    "{} (-2147483648)",
    "{} (2006-2007)",
    "{}\n(line) (1995)",
    "{}",
]
EDGE_CASE_TITLES = [None, "", " ", "\u3000", "(1995)", " (1995)", ")", "()", "Untitled"]
GENRE_NAMES = [
    "Comedy",
    "comedy",
    "Drama",
    "Sci  Fi",
    "Sci Fi",
    "Ａnime",
    "😀",
    "(Unknown)",
]
RAW_GENRE_VALUES = [
    *GENRE_NAMES,
    " Drama\xa0",
    "",
    " ",
    "(No Genres Listed)",
    "New",
    "Newer",
]
RATING_VALUES = [4.0, 4.0, 4.5, 5.0, 5.0, 0.5, 3.25, -1.0, 10.0, 0.0]
EDGE_CASE_EPOCH_SECONDS = [
    None,
    0,
    -1,
    9_223_372_036,
    9_223_372_037,
    -9_223_372_036,
    -(2**63),
    2**63 - 1,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "x",
    "2021-02-30T00:00:00",
    "2021-01-01T24:00:00",
    "2021-01-01 10:00:00",
    "0001-01-01T00:00:00",
]
DIRECTORS = [
    None,
    "",
    " , ",
    "(Unknown)",
    "A. One",
    "A. One, B. Two",
    " A. One,A. One\xa0",
    "a. one",
]
PLOTS = [
    None,
    "",
    "A ghost haunts the castle.",
    "A clown tells a joke.",
    "A ghost tells a joke!",
    "…",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"True"',
    '[{"Response":"True"}]',
    '{"Response":"True"',
    '{"Response":"True"} trailing',
    '{"Response":"True"},{"Response":"True"}',
    "{'Response':'True'}",
    '{"Plot":"unclosed\t,"Response":"True"}',
    '{"Response":[}]}',
    '{"Response":true}',
    '{"response":"True"}',
    '{"Response":"True","Response":"False"}',
    '{"Inner":{"Response":"True"}}',
    ' {"Response":"False","Response":"True","Director":"First","Director":"Last","Runtime":81,"BoxOffice":5}\n',
    '{"Response":"False","Error":"no film for ?apikey=made-up&t=A"}',
    "<html>sign in</html>",
]
DELETE_REQUESTS = [
    (1, 1, None, None),
    (2, 1, 3, None),
    (3, None, None, None),
    (4, 34, 99, 59),
    (5, None, None, 0),
]
FILE_NAMES = [
    "b.csv",
    "a 1.csv",
    "a+1.csv",
    "_a.csv",
    ".a",
    "a/%41=:*.csv",
    "Ａ.csv",
    "😀.csv",
    "10",
    "9",
    "",
]


def write_dataset(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> Path:
    """Write each dataset table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, table in DATASET_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
        )
        records = [
            dict(zip(table.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return folder


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate all dataset tables with frequent duplicate keys, boundary values and random row order."""
    rng = random.Random(seed)
    tables = {
        "raw_movies": _generate_raw_movies(rng),
        "raw_ratings": _generate_raw_ratings(rng),
        "responses": _generate_responses(rng),
        "movie_csv_lines": _generate_movie_lines(rng),
        "rating_csv_lines": _generate_rating_lines(rng),
        "delete_requests": DELETE_REQUESTS,
        **_generate_stored_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _title(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TITLES)
        if rng.random() < 0.2
        else rng.choice(TITLE_TEMPLATES).format(rng.choice(BASE_TITLES))
    )


def _random_genre_list(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else "|".join(rng.choices(RAW_GENRE_VALUES, k=rng.randrange(5)))
    )


def _generate_raw_movies(rng: random.Random) -> Rows:
    ids = [None, *MOVIE_IDS[:28], *range(100, 160)]
    return [
        (
            src_order,
            rng.choice(ids),
            _title(rng),
            _random_genre_list(rng),
            START_TIME + timedelta(days=rng.randrange(50)),
        )
        for src_order in [-(2**63), 2**63 - 1, *range(-200, 200, 3)]
    ]


def _generate_raw_ratings(rng: random.Random) -> Rows:
    rows = []
    for src_order in [-(2**63), 2**63 - 1, *range(-900, 900, 2)]:
        day = rng.randrange(40)
        delay = rng.choice(
            [
                -1,
                0,
                1800,
                3600,
                5401,
                86_400,
                WEEK_SECONDS - 1800,
                WEEK_SECONDS,
                WEEK_SECONDS + 1,
            ]
        )
        seconds = (
            rng.choice(EDGE_CASE_EPOCH_SECONDS)
            if rng.random() < 0.1
            else START_EPOCH_SECONDS + day * 86_400 - delay
        )
        user_id, movie_id = (
            1 if rng.random() < 0.4 else rng.choice([None, 77, *ids])
            for ids in (USER_IDS, MOVIE_IDS)
        )
        rating = rng.choice([*RATING_VALUES, None, float("nan"), -0.0])
        rows.append(
            (
                src_order,
                user_id,
                movie_id,
                rating,
                seconds,
                START_TIME + timedelta(days=day),
            )
        )
    return rows + [(1001 + i, *row[1:]) for i, row in enumerate(rng.sample(rows, 60))]


def _generate_responses(rng: random.Random) -> Rows:
    def generate_body() -> str | None:
        fields = {
            "Response": rng.choice(["True", "True", "True", "False"]),
            "imdbID": rng.choice(["id1", "id2", " n/a ", None]),
            "Director": rng.choice(DIRECTORS),
            "Plot": rng.choice([*PLOTS, "N/A"]),
            "BoxOffice": rng.choice(
                [
                    "$1,234",
                    "-$7",
                    " $ 5 ",
                    "$12.50",
                    "$9,223,372,036,854,775,808",
                    7,
                    None,
                ]
            ),
            "Runtime": rng.choice(
                [
                    "81 min",
                    " 81 MIN ",
                    "81",
                    "81min",
                    "81 min min",
                    "2147483648 min",
                    81,
                ]
            ),
        }
        return (
            rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.3 else json.dumps(fields)
        )

    return [
        (
            reply_id,
            rng.choice([*BASE_TITLES, "", "Untitled"]),
            rng.choice([1995, 1995, 2001, None, 0, -5]),
            rng.choice([200] * 8 + [None, 429, 500]),
            generate_body(),
            START_TIME + timedelta(hours=rng.randrange(0, 400, 23)),
        )
        for reply_id in range(-100, 100)
    ]


def _generate_csv_lines(
    rng: random.Random,
    headers: Sequence[str],
    column_values: Mapping[str, Sequence[str]],
) -> Rows:
    rows = []
    for file_name in FILE_NAMES:
        header = rng.choice(headers)
        lines = [header]
        for _ in range(rng.choice([0, 5, 40])):
            line = ",".join(
                rng.choice(column_values.get(name.strip('"'), ["x"]))
                for name in header.split(",")
            )
            edge_cases = [
                "",
                " \t",
                header,
                f"{line},",
                f'{line},"open',
                f'"{line}',
                line.split(",")[0],
                ",,",
                "# note",
            ]
            lines.append(rng.choice(edge_cases) if rng.random() < 0.25 else line)
        rows += [(file_name, 3 * i - 7, line) for i, line in enumerate(lines)]
    return rows


_ID_CELLS = [
    *"123456",
    "",
    " 2\xa0",
    '"3"',
    "+4",
    "-5",
    "1.0",
    "1e1",
    "٣",
    str(2**53 + 1),
    str(2**63),
]


def _generate_movie_lines(rng: random.Random) -> Rows:
    titles = [
        title.replace("\n", " ").replace('"', '""')
        for title in filter(None, (_title(rng) for _ in range(40)))
    ]
    column_values = {
        "movieId": _ID_CELLS,
        "title": [
            *(f'"{title}"' for title in titles),
            "",
            '""',
            "NA",
            " Bare (1995) ",
            "Back\\",
        ],
        "genres": [_random_genre_list(rng) or "" for _ in range(20)],
    }
    headers = [
        "movieId,title,genres",
        '"genres",note,"title",movieId',
        "movieId,title",
        "MovieId,title",
    ]
    return _generate_csv_lines(rng, headers, column_values)


def _generate_rating_lines(rng: random.Random) -> Rows:
    column_values = {
        "userId": _ID_CELLS,
        "movieId": _ID_CELLS,
        "rating": [
            "4.0",
            "4",
            ".5",
            "5.",
            " -1e0 ",
            '"3,5"',
            "NaN",
            "Infinity",
            "1e999",
            "4d",
            "good",
            "",
        ],
        "timestamp": [
            "0",
            "86400",
            "-1.9",
            "1.5e3",
            "9223372036854775807.9",
            str(2**63),
            "2024-03-09",
            "",
        ],
    }
    headers = [
        "userId,movieId,rating,timestamp",
        "timestamp,rating,movieId,userId",
        "userId,movieId,rating",
    ]
    return _generate_csv_lines(rng, headers, column_values)


def _generate_stored_tables(rng: random.Random) -> dict[str, Rows]:
    """Generate the stored tables, omitting the last movie and user to leave orphaned genre links and ratings."""

    def generate_movie(movie_id: int) -> tuple:
        year, decade = rng.choice(
            [(1995, "1990s"), (1995, "1990s"), (2001, "2000s"), (0, "0s"), (None, None)]
        )
        metadata = [
            rng.choice([None, "id1", "id2", f"own{movie_id}"]),
            rng.choice(DIRECTORS),
            rng.choice(PLOTS),
            rng.choice([None, 0, -7, 1234, 2**63 - 1, rng.randrange(10**9)]),
            rng.choice([None, 0, 81, 2**31 - 1]),
        ]
        return (
            movie_id,
            _title(rng) or "",
            year,
            decade,
            *(metadata if rng.random() < 0.7 else [None] * 5),
        )

    def generate_timestamp() -> str | None:
        valid_time = START_TIME + timedelta(
            days=rng.choice([0, 0, 0, 1, 28, 29, 45, 400]),
            seconds=rng.choice([0, 86_399]),
        )
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else valid_time.isoformat()
        )

    movie_lists = [rng.sample(MOVIE_IDS, size) for size in (1, 4, 10, 12, 15, 40)]
    rating_keys = {
        (user_id, movie_id)
        for user_id in USER_IDS
        for movie_id in [*rng.choice(movie_lists), rng.choice(MOVIE_IDS)]
    }
    genre_ids = [-2, 3, 4, 8, 9, 15, 16, 2**40]
    return {
        "stored_movies": [
            generate_movie(movie_id) for movie_id in [*MOVIE_IDS[:-1], 500, 501]
        ],
        "stored_genres": list(zip(genre_ids, GENRE_NAMES)),
        "stored_movie_genres": [
            (m, g)
            for m in MOVIE_IDS
            for g in rng.sample([*genre_ids, 99], rng.randrange(5))
        ],
        "stored_users": [(user_id,) for user_id in [*USER_IDS[:-1], 500]],
        "stored_ratings": [
            (*key, rng.choice(RATING_VALUES), generate_timestamp())
            for key in sorted(rating_keys)
        ],
    }
