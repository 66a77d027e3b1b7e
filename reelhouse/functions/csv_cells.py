"""Column expressions for parsing a CSV line into cells.

Unlike `from_csv`, these support a variable number of columns and detect unclosed quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted cell needs a closing quote, with inner quotes escaped by doubling. An unquoted cell ends at the next comma.
# Possessive quantifiers prevent backtracking, so matching takes linear time and long lines cannot overflow the stack.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_CELL = rf'({_QUOTED}[^,]*+|(?!")[^,]*+),'
_STRICT_CELL = rf'(?:{_QUOTED}|(?!")[^,]*+)'


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if a quote is unclosed. Backslashes are treated literally."""
    terminated_line = F.concat(line, F.lit(","))
    parsed_cells = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_CELL), 1), _unquote
    )
    is_well_formed = terminated_line.rlike(rf"\A(?:{_CELL})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, parsed_cells
    )


def is_strict_record(text: Column) -> Column:
    """Check whether every quoted cell has a closing quote immediately before a comma or the end of the record."""
    return text.rlike(rf"\A(?:{_STRICT_CELL},)*+{_STRICT_CELL}\z")


def ends_in_open_cell(text: Column) -> Column:
    """Check whether the text is a strict record except for a missing closing quote in its last cell."""
    return text.rlike(rf'\A(?:{_STRICT_CELL},)*+"(?:[^"]++|"")*+\z')


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
