"""Column expressions for cleaning text and handling missing-value placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property, equivalent to the regex (?U)\s.
# Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for a missing field in the metadata service, a movie without genres in an export,
# and a missing director or decade in reports, respectively.
NOT_AVAILABLE = "N/A"
NO_GENRES = "(no genres listed)"
UNKNOWN = "(Unknown)"

LIST_SEPARATOR = "|"

# Matches a URL parameter that looks like a credential. The capture group is the prefix that is safe to display.
CREDENTIAL = r"(?i)((?:key|token|secret|password)=)[^&\s'\"]+"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return F.rlike(text, F.lit(r"(?U)\A\s*+\z"))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank_or(text: ColumnOrName, placeholder: str) -> Column:
    """Check whether the trimmed text is empty or equals `placeholder`, ignoring case."""
    return F.rlike(text, F.lit(rf"\A(?U:\s*+)(?i:\Q{placeholder}\E)?(?U:\s*+)\z"))


def null_if_unavailable(text: Column) -> Column:
    """Replace blank text and "N/A" with null. Other values are unchanged, including their whitespace."""
    return F.when(~is_blank_or(text, NOT_AVAILABLE), text)


def or_unknown(text: ColumnOrName) -> Column:
    """Replace null with the label "(Unknown)"."""
    return F.coalesce(text, F.lit(UNKNOWN))


def redact_credentials(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, CREDENTIAL, "$1***")


def genre_names(genres: ColumnOrName) -> Column:
    """Split a pipe-delimited genre list into trimmed names, keeping order and duplicates. Null gives an empty array."""
    parts = F.split(F.coalesce(genres, F.lit("")), f"[{LIST_SEPARATOR}]")
    return F.transform(
        F.filter(parts, lambda part: ~is_blank_or(part, NO_GENRES)), trim
    )


def director_names(directors: ColumnOrName) -> Column:
    """Split a comma-separated director list into distinct, trimmed names."""
    return F.array_distinct(
        F.array_remove(F.transform(F.split(directors, ","), trim), "")
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, keeping order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0)


def join_sorted_names(names: Column) -> Column:
    """Sort names by code point and join them with "|". Return null for an empty array."""
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), LIST_SEPARATOR))
