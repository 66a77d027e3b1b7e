"""A small synthetic export with hand-computed expected results. Nearly every row covers a specific load rule."""

from __future__ import annotations

import json

MOVIES_CSV = """movieId,title,genres
10,Alpha (1995),Comedy|Drama
2,"Beta, The (La Beta) (2001)",Drama| Action ||Drama
3," Alpha (1995)",Horror
4,"Alpha (1995) ",Comedy
5,Gamma,(no genres listed)
6,Delta (2006-2007),Action
7,Old Name (1980),Drama
7,"New ""Name"" (1989)",Sci-Fi
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,4.0,1000000000
1,3,2.0,900000000
2,10,5.0,0
2,2,3.5,86400
2,2,,172800
3,99,4.0,1
4,2,,1
5,5,4.5,
5,7,4.5,9999999999
6,7,4.5,-1
"""


def _success_body(**fields: str) -> str:
    return json.dumps({"Response": "True", **fields})


RESPONSES = [
    (
        1,
        "Alpha",
        1995,
        200,
        _success_body(
            imdbID="id1",
            Director="A. One",
            BoxOffice="$2,900,000,000",
            Runtime="81 min",
        ),
    ),
    (
        2,
        "Beta, The",
        2001,
        200,
        _success_body(
            imdbID="id2", Director="A. One, B. Two", Plot=" n/a ", Runtime="1 h 30 min"
        ),
    ),
    (
        3,
        "Gamma",
        None,
        200,
        _success_body(imdbID="id5", Director="A. One", Plot="Third.", Runtime="90"),
    ),
    (4, "Delta", None, 200, '{"Response":"False","Error":"not found"}'),
    (5, "Old Name", 1980, 200, _success_body(Director="C. Three")),
    (6, 'New "Name"', 1989, 401, _success_body(Director="D. Four")),
]

NO_METADATA = (None,) * 5
EXPECTED_TABLES = {
    "movies": [
        (
            2,
            "Beta, The (La Beta) (2001)",
            2001,
            "2000s",
            "id2",
            "A. One, B. Two",
            None,
            None,
            None,
        ),
        (4, "Alpha (1995) ", None, None, *NO_METADATA),
        (5, "Gamma", None, None, "id5", "A. One", "Third.", None, 90),
        (6, "Delta (2006-2007)", None, None, *NO_METADATA),
        (7, 'New "Name" (1989)', 1989, "1980s", *NO_METADATA),
        (10, "Alpha (1995)", 1995, "1990s", "id1", "A. One", None, 2_900_000_000, 81),
    ],
    "genres": [(1, "Comedy"), (2, "Drama"), (3, "Action"), (4, "Sci-Fi")],
    "movie_genres": [(2, 2), (2, 3), (4, 1), (6, 3), (7, 2), (7, 4), (10, 1), (10, 2)],
    "users": [(1,), (2,), (5,), (6,)],
    "ratings": [
        (1, 10, 2.0, "1998-07-09T16:00:00"),
        (2, 2, 3.5, "1970-01-02T00:00:00"),
        (2, 10, 5.0, "1970-01-01T00:00:00"),
        (5, 5, 4.5, None),
        (5, 7, 4.5, None),
        (6, 7, 4.5, "1969-12-31T23:59:59"),
    ],
}
