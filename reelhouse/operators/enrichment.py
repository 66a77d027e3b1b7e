"""Matching movies with the replies of the metadata service and reading those replies."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles
from reelhouse.functions.numbers import box_office_dollars, runtime_minutes
from reelhouse.functions.text import null_if_unavailable
from reelhouse.operators.keyed import get_latest_per_key
from reelhouse.operators.skew import lookup_join
from reelhouse.schemas import METADATA_COLUMNS, METADATA_TYPES

HIT = "hit"
MISS = "miss"
HTTP_ERROR = "http_error"
EXCEPTION = "exception"
NO_REPLY = "no_reply"

# What the service is asked for, and how it says that it found the film.
LOOKUP_TYPE = "movie"
REPLY_FORMAT = "json"
HTTP_OK = 200
FOUND = "True"

# The reply fields that are read. Two are variants because only their string form is valid, and a field
# declared as a string would turn the JSON number 81 into "81".
REPLY_FIELDS = "Response string, Error string, imdbID string, Director string, Plot string, BoxOffice variant, Runtime variant"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# No reply can know this mark, so none can forge it.
_SENTINEL = uuid.uuid4().hex

# JSON's grammar (RFC 8259), up to arrays and objects that have no others inside.
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_SCALAR = rf"{_JSON_WHITESPACE}(?:{_JSON_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null){_JSON_WHITESPACE}"
_JSON_MEMBER = f"{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_SCALAR}"
_JSON_FLAT_CONTAINER = rf"(?<!\A)(?:\[(?:{_JSON_SCALAR}(?:,{_JSON_SCALAR})*+|{_JSON_WHITESPACE})\]|\{{(?:{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+|{_JSON_WHITESPACE})\}})"


def movie_request_key() -> Column:
    """What a row with `title` and `release_year` asks. As a struct, it matches on missing years too."""
    return F.struct(
        titles.lookup_title("title").alias("lookup_title"),
        titles.lookup_year("release_year").alias("lookup_year"),
    )


def response_request_key() -> Column:
    """What a row with `lookup_title` and `lookup_year` answers, comparable with `request_of_movie`."""
    return F.struct("lookup_title", "lookup_year")


def lacks_metadata() -> Column:
    """Whether all five metadata columns of a movie are null."""
    return F.expr(" AND ".join(f"{column} IS NULL" for column in METADATA_COLUMNS))


def is_definitive_outcome() -> Column:
    """Whether an `outcome` is the service's word on the film. Any other may change when the call is made again."""
    return F.col("outcome").isin(HIT, MISS)


def build_lookup_requests(movies: DataFrame) -> DataFrame:
    """The distinct requests that the movies need, with the number of `movie_rows` that share each."""
    return (
        movies.groupBy(movie_request_key().alias("request"))
        .agg(F.count("*").alias("movie_rows"))
        .select(
            "request.*",
            F.lit(LOOKUP_TYPE).alias("lookup_type"),
            F.lit(REPLY_FORMAT).alias("reply_format"),
            "movie_rows",
        )
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """The reply logged last for each `request`, even if an earlier one was better."""
    replies = responses.select(
        response_request_key().alias("request"), "reply_id", "status", "body"
    )
    return get_latest_per_key(replies, ["request"], "reply_id")


def get_requests_to_retry(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The requests whose last call, if there was one, ended in neither a hit nor a miss."""
    last_calls = parse_replies(get_latest_responses(responses)).select(
        "request", "outcome", "status"
    )
    asked = (
        requests.withColumn("request", response_request_key())
        .join(last_calls, "request", "left")
        .drop("request")
    )
    unanswered = asked.fillna({"outcome": NO_REPLY}).filter(~is_definitive_outcome())
    return unanswered.withColumnsRenamed(
        {"outcome": "last_outcome", "status": "last_status"}
    )


def _with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add `_reply`: the fields of `body`, or null unless that is exactly one valid JSON object."""
    body = F.col("body")
    looks_like_object = body.rlike(rf"(?s)\A{_JSON_WHITESPACE}\{{.*\}}")
    reply = F.coalesce(
        _parse_json_object(body),
        F.when(looks_like_object, _parse_json_object(_simplify_json(body))),
    )
    # A generator is never copied into a later filter, so each body is parsed exactly once.
    return replies.withColumn(
        "_reply", F.explode_outer(F.when(F.col("status") == HTTP_OK, F.array(reply)))
    )


def _parse_json_object(body: Column) -> Column:
    # from_json ignores whatever follows the first value. Inside an array between two marks, such trailing text either
    # breaks the syntax or displaces a mark. It also reads on after some errors, which only `_corrupt` gives away.
    mark = f'{{"Response":"{_SENTINEL}"}}'
    wrapped = F.concat(F.lit(f'{{"items":[{mark},'), body, F.lit(f",{mark}]}}"))
    read = F.from_json(
        wrapped, f"items array<struct<{REPLY_FIELDS}>>, _corrupt string", _STRICT_JSON
    )

    def if_whole(parsed: Column) -> Column:
        opening, reply, closing = (F.get(parsed["items"], place) for place in range(3))
        is_marked = (opening["Response"] == _SENTINEL) & (
            closing["Response"] == _SENTINEL
        )
        return F.when(parsed["_corrupt"].isNull() & is_marked, reply)

    return F.transform(F.array(read), if_whole)[0]


def _simplify_json(body: Column) -> Column:
    """An object with 0 in the place of every nested value and with long numbers shortened. Invalid JSON stays invalid.

    The parser gives up on deep nesting, on very long numbers and on some repeated keys, none of which is in a field
    that counts. So the few bodies that it refuses get a second reading in this form.
    """

    def peel(state: Column, _: Column) -> Column:
        peeled = F.regexp_replace(
            state[1],
            rf'\G((?:{_JSON_STRING}|(?!{_JSON_FLAT_CONTAINER})[^"])*+){_JSON_FLAT_CONTAINER}',
            "$1 0 ",
        )
        return F.when(state[0] == state[1], state).otherwise(F.array(state[1], peeled))

    text = F.regexp_replace(
        F.ltrim(body, F.lit(" \t\n\r")), f"({_JSON_STRING})|([0-9]{{2}})[0-9]++", "$1$2"
    )
    brackets = F.array_repeat(F.lit(0), F.regexp_count(body, F.lit(r"[\[{]")))
    return F.aggregate(brackets, F.array(F.lit(""), text), peel)[1]


def _extract_string_field(name: str) -> Column:
    return F.expr(
        f"IF(schema_of_variant(_hit.{name}) = 'STRING', CAST(_hit.{name} AS string), NULL)"
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace `body` by the reply's `outcome`, its `service_error` and, for a hit, the five metadata columns."""
    outcome = (
        F.when(F.col("status") != HTTP_OK, HTTP_ERROR)
        .when(F.isnull("_reply"), EXCEPTION)
        .when(F.isnotnull("_hit"), HIT)
        .otherwise(MISS)
    )
    return (
        _with_parsed_body(replies)
        .withColumn("_hit", F.when(F.col("_reply.Response") == FOUND, F.col("_reply")))
        .withColumns(
            {
                "outcome": outcome,
                "service_error": F.col("_reply.Error"),
                "omdb_imdb_id": null_if_unavailable(F.col("_hit.imdbID")),
                "omdb_director": null_if_unavailable(F.col("_hit.Director")),
                "omdb_plot": null_if_unavailable(F.col("_hit.Plot")),
                "omdb_box_office": box_office_dollars(
                    _extract_string_field("BoxOffice")
                ),
                "omdb_runtime_minutes": runtime_minutes(
                    _extract_string_field("Runtime")
                ),
            }
        )
        .drop("body", "_reply", "_hit")
    )


def enrich(movies: DataFrame, responses: DataFrame | None) -> DataFrame:
    """Add the metadata columns, and the `reply_id`, `status` and `outcome` of the reply they come from.

    The metadata is null unless the reply is a hit. Without `responses`, enrichment is off: nothing is looked
    up and every added column is null.
    """
    if responses is None:
        added = {
            "reply_id": "bigint",
            "status": "int",
            "outcome": "string",
            **METADATA_TYPES,
        }
        return movies.selectExpr(
            "*", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in added.items())
        )
    asking = movies.withColumn("request", movie_request_key())
    # Only replies that are asked for are parsed, each once however many movies share it, and no body enters the join.
    # There are about as many requests and answers as movies, so neither is broadcast.
    requests = asking.select("request").distinct().hint("merge")
    asked_for = get_latest_responses(responses).join(requests, "request", "left_semi")
    answers = parse_replies(asked_for).drop("service_error")
    answered = lookup_join(
        asking,
        answers,
        "request",
        "left",
        spread_by=["movie_id", "title"],
        broadcast=False,
    )
    return answered.fillna({"outcome": NO_REPLY}).drop("request")
