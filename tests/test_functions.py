"""Tests for column expressions: explicit edge cases and property-based comparisons with plain Python."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import csv_cells, numbers, text, times, titles
from reelhouse.session import create_small_dataframe

# Each example checks a batch of values in one Spark job, so few examples are needed.
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=120)


def apply(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


TEXT_CASES = {
    titles.release_year: {
        "A (1995)": 1995,
        " A (1995)": 1995,
        "A(1995)": 1995,
        "A (b) (1995)": 1995,
        "A ( 1995\xa0))": 1995,
        "A ()1995)": 1995,
        "A (2)": 2,
        "A (-5)": -5,
        "A (1995) ": None,
        "A (1995)\n": None,
        "A (1995) (b)": None,
        "A (2006-2007)": None,
        "A (2147483648)": None,
        "A (١٩٩٥)": None,
        "1995)": None,
        None: None,
    },
    titles.lookup_title: {
        "A (b) (1995)": "A",
        "\tA (1995) ": "A",
        "Beta, The (2001)": "Beta, The",
        "(9) Lives (2009)": "(9) Lives",
        "A (b (c)) (1999)": "A (b",
        "A (b)  (1999)": "A (b) ",
        "A(1995)": "A(1995)",
        "(1995)": "(1995)",
        "🎞" + " (x)" * 20_000: "🎞",
        None: None,
    },
    titles.normalised: {" ÉTÉ\t\xa0 (1995)\n": "été (1995)", "": ""},
    text.genre_names: {
        "A| B\xa0||A": ["A", "B", "A"],
        "(No Genres Listed)": [],
        " ": [],
        None: [],
    },
    text.director_names: {"A, B ,A,": ["A", "B"], " , ": [], None: None},
    text.null_if_unavailable: {
        "N/A": None,
        "\u2003n/a ": None,
        " ": None,
        "": None,
        " x ": " x ",
        "NA": "NA",
    },
    text.words: {"The Été, the END!": ["the", "été", "the", "end"], "…": []},
    numbers.box_office_dollars: {
        "$1,234": 1234,
        "$2,900,000,000": 2_900_000_000,
        "-$7": -7,
        " $ 5 ": 5,
        "$12.50": None,
        "£5": None,
        "1_000": None,
        "N/A": None,
        str(2**63): None,
    },
    numbers.runtime_minutes: {
        "81 min": 81,
        " 81\t MIN ": 81,
        "81": 81,
        "81min": None,
        "81\tmin": None,
        "81 min min": None,
        "1 h 30 min": None,
        "1,200 min": None,
    },
    numbers.to_integer: {
        "+7": 7,
        "\xa0007 ": 7,
        str(2**53 + 1): 2**53 + 1,
        "7.0": None,
        "\x017": None,
        "": None,
    },
    numbers.to_finite_double: {
        ".5": 0.5,
        "5.": 5.0,
        " -1E2 ": -100.0,
        "NaN": None,
        "1e999": None,
        "4d": None,
    },
    numbers.to_whole_number: {
        "12.9": 12,
        "-12.9": -12,
        "1.5e3": 1500,
        "." + "9" * 30: 0,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "1e400": None,
        "1e-1000": 0,
        "0e1000": 0,
        "0.99999999999999999999999e0": 0,
        "-0." + "0" * 2000 + "75e2001": -7,
        "1e" + "9" * 400: None,
        "-9.223372036854775808E+18": -(2**63),
        "2024-03-09": None,
    },
    times.iso_date: {
        "2024-02-29T23:59:59": date(2024, 2, 29),
        "2023-02-29T00:00:00": None,
        "2024-01-01T24:00:00": None,
        "2024-01-01 00:00:00": None,
        "2024-01-01": None,
    },
    csv_cells.split_cells: {
        'a,"b,""c""",,d\\': ["a", 'b,"c"', "", "d\\"],
        'a,"open': None,
        'a,"open""': None,
        '"' + "x" * 100_000 + '"': ["x" * 100_000],
        "": [""],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_decade_rounds_down(spark):
    years = [1995, 2000, 2, -5, -(2**31), None]
    assert apply(spark, titles.decade, years, "int") == [
        "1990s",
        "2000s",
        "0s",
        "-10s",
        "-2147483650s",
        None,
    ]


def test_iso_time_is_utc_and_null_out_of_range(spark):
    cases = {
        0: "1970-01-01T00:00:00",
        -1: "1969-12-31T23:59:59",
        1_710_037_800: "2024-03-10T02:30:00",
        9_223_372_036: "2262-04-11T23:47:16",
        -9_223_372_036: "1677-09-21T00:12:44",
        9_223_372_037: None,
        -(2**63): None,
        None: None,
    }
    assert apply(spark, times.iso_time, cases, "bigint") == list(cases.values())


def test_reported_mean_rounds_half_away_from_zero(spark):
    means = apply(
        spark,
        lambda total: numbers.reported_mean(total, F.lit(40)),
        [161.5, -161.5, 161.49],
        "double",
    )
    assert means == [4.038, -4.038, 4.037]


def test_trim_and_is_blank_agree_on_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    expected = [character in text.WHITE_SPACE for character in characters]
    assert apply(spark, text.is_blank, characters) == expected
    assert apply(spark, lambda value: text.trim(value) == "", characters) == expected


@batch_settings
@given(batch_strategy(st.text("a1 ()\t", max_size=12)))
def test_lookup_title_strips_all_trailing_parenthesised_groups(spark, values):
    def strip_trailing_groups(title):
        match = re.fullmatch(r"(.*) \(.*\)", title)
        return strip_trailing_groups(match[1]) if match else title

    assert apply(spark, titles.lookup_title, values) == [
        strip_trailing_groups(value.strip()) for value in values
    ]


@batch_settings
@given(
    batch_strategy(st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=5)),
    st.booleans(),
)
def test_split_cells_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert (
        apply(spark, csv_cells.split_cells, buffer.getvalue().splitlines()) == records
    )


@batch_settings
@given(batch_strategy(st.decimals(-(10**19), 10**19, places=4)), st.sampled_from("fe"))
def test_to_whole_number_truncates_without_precision_loss(spark, values, notation):
    strings = [format(value, notation) for value in values]
    expected = [
        truncated if -(2**63) <= (truncated := int(Decimal(value))) < 2**63 else None
        for value in strings
    ]
    assert apply(spark, numbers.to_whole_number, strings) == expected
