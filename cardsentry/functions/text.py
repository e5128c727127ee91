"""Text clean-up expressions.

Feed values arrive as raw text.  A value that is null, empty or only white space is
treated as missing; any other text is kept exactly (case, inner and trailing spaces
and leading zeros all matter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
# What may follow the white space of blank text: nothing, or one line end of another script.
BLANK_ENDS = ("", "\x85", "\u2028", "\u2029")


def is_blank(col: Column) -> Column:
    """True when the text is null, empty or only white space."""
    # Most text starts with a printable ASCII character, which one comparison settles.
    printable = (col >= "!") & (col < "\x7f")
    return F.coalesce(~printable & F.ltrim(col, F.lit(WHITE_SPACE)).isin(*BLANK_ENDS), F.lit(True))


def blank_to_null(col: Column) -> Column:
    """Null for blank text, the exact text otherwise."""
    return F.when(~is_blank(col), col)


def too_long(col: Column, limit: int) -> Column:
    """True when non-null text has more than ``limit`` characters."""
    return F.coalesce(F.length(col) > F.lit(limit), F.lit(False))


def full_name(last: Column, first: Column, patronymic: Column) -> Column:
    """Last, first and patronymic joined by single spaces; null if any part is null."""
    return F.concat(last, F.lit(" "), first, F.lit(" "), patronymic)
