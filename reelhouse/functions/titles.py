"""What can be read from a title such as "Beta, The (La Beta) (2001)"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.numbers import to_integer
from reelhouse.functions.text import WHITE_SPACE, ColumnOrName, trim


def release_year(title: ColumnOrName) -> Column:
    """Extract the year from the title's trailing parentheses, or return null if there is none.

    Any 32-bit integer is accepted as a year. The title is not trimmed, so trailing whitespace results in null.
    """
    year_text = F.btrim(F.substring_index(title, "(", -1), F.lit(")"))
    has_trailing_parens = F.endswith(title, F.lit(")")) & F.contains(title, F.lit("("))
    return F.when(has_trailing_parens, to_integer(year_text, "int"))


def decade(year: Column) -> Column:
    """Return the year's decade label, e.g. "1990s" for 1995 and "-10s" for -5."""
    decade_start = year.cast("bigint") - F.pmod(year, 10)
    return F.concat(decade_start.cast("string"), F.lit("s"))


def lookup_title(title: ColumnOrName) -> Column:
    """Trim the title and strip trailing " (...)" groups to match the metadata service's title format."""
    # Reversing turns the groups into a prefix, so one anchored regex pass removes them regardless of title length.
    return F.reverse(
        F.regexp_replace(F.reverse(trim(title)), r"(?s)\A(?:\).*?\( )++", "")
    )


def lookup_year(year: ColumnOrName) -> Column:
    """Return the year to send in a metadata lookup. Year 0 becomes null and is not sent."""
    return F.nullif(year, F.lit(0))


def identity(title: ColumnOrName, year: Column) -> Column:
    """Build a movie's deduplication key from its title and year. Using a struct makes null years compare equal."""
    return F.struct(trim(title).alias("title"), year.alias("year"))


def normalised(title: ColumnOrName) -> Column:
    """Lowercase the title, collapse each run of whitespace to a single space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(title), f"[{WHITE_SPACE}]+", " "))
