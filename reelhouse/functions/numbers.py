"""Numeric parsing for dirty text, and arithmetic shared by the reports.

Text is validated against a regex before casting. This rejects extra formats that a cast would accept, such as
"NaN" or "1d", and avoids the cost of a Spark exception for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import ColumnOrName

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

REPORT_DECIMALS = 3
# Beyond this many decimal places, a mean of values such as 3.7 only shows floating-point summation error.
TRUSTED_DECIMALS = 12


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of a full match as an array, or an empty array if the text does not match.

    Surrounding whitespace is ignored. Using an array references the text only once, whereas `when` or `nullif`
    would evaluate the regex twice.
    """
    return F.regexp_extract_all(text, F.lit(rf"(?U)\A\s*+{pattern}\s*+\z"), 1)


def to_integer(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer of type `kind`. Return null on invalid input or overflow."""
    return F.get(_extract_full_match(text, f"({_INTEGER})"), 0).try_cast(kind)


def to_finite_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent. Return null on invalid input or overflow."""
    values = _extract_full_match(text, f"({_DECIMAL}(?:[eE]{_INTEGER})?)").cast(
        "array<double>"
    )
    return F.get(F.array_remove(F.array_remove(values, float("inf")), float("-inf")), 0)


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero without floating-point precision loss.

    Return null on invalid input or overflow.
    """
    simple_parse = F.get(_extract_full_match(text, rf"({_INTEGER})(?:\.[0-9]*+)?"), 0)
    fallback_parse = F.get(
        F.transform(
            _extract_full_match(text, f"({_DECIMAL}(?:[eE]{_INTEGER})?)"),
            _extract_integer_part,
        ),
        0,
    )
    return F.coalesce(
        simple_parse.try_cast("bigint"), fallback_parse.try_cast("bigint")
    )


def _extract_integer_part(number: Column) -> Column:
    """Extract the signed integer part by shifting the decimal point in the string. Return null beyond 19 digits."""
    pattern = r"([+-]?)([0-9]*+\.?([0-9]*+))[eE]?(.*)"
    sign, mantissa, fraction, exponent = (
        F.regexp_extract(number, pattern, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    # Cast the exponent to double to preserve its magnitude even when it would overflow an integer.
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    integer_part = F.concat(sign, F.rpad(digits, integer_length.try_cast("int"), "0"))
    return F.when((digits == "") | (integer_length <= 0), "0").when(
        integer_length <= 19, integer_part
    )


def box_office_dollars(text: ColumnOrName) -> Column:
    """Parse whole dollars from text such as "$1,234". Return null for amounts with cents or in other currencies."""
    return to_integer(F.translate(text, "$,", ""))


def runtime_minutes(text: ColumnOrName) -> Column:
    """Parse minutes from text such as "81 min" or "81"."""
    return F.get(
        _extract_full_match(text, rf"({_INTEGER})(?:\s* [mM][iI][nN])?"), 0
    ).try_cast("int")


def is_number(value: ColumnOrName) -> Column:
    """Check whether a double is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def mean(
    total: ColumnOrName = "rating_sum", count: ColumnOrName = "rating_count"
) -> Column:
    """Compute a mean from a sum and count, which unlike means are additive. Return null for an empty group."""
    return F.try_divide(total, count)


def reported_mean(
    total: ColumnOrName = "rating_sum", count: ColumnOrName = "rating_count"
) -> Column:
    """Compute the mean to three decimal places, rounding ties away from zero."""
    return F.round(F.round(mean(total, count), TRUSTED_DECIMALS), REPORT_DECIMALS)
