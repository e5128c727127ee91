"""Parsing of transaction amount text into exact two-decimal values.

Amounts come in several styles: ``12 345,67`` (space groups, decimal comma),
``12345,67`` and ``12345.67``; refunds are negative.  The rule is: drop ASCII
spaces, turn every comma into a point, and require what is left to be an optionally
signed decimal number (an exponent is allowed) that fits ``decimal(18,2)``.  The
value is rounded to two decimals with halves away from zero, straight from the text,
so no binary floating point is involved.  ``1.234,56`` (two points after the comma
swap), letters and no-break spaces are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.functions.text import is_blank

AMOUNT_TYPE = "decimal(18,2)"

# Optionally signed decimal number with an optional exponent, after clean-up.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def normalized_amount_text(raw: Column) -> Column:
    """Amount text with ASCII spaces removed and commas turned into points."""
    return F.replace(F.replace(raw, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))


def parse_amount(raw: Column) -> Column:
    """Exact ``decimal(18,2)`` value of amount text; null when blank or malformed."""
    # The match is empty for anything but a number, and empty text has no value.
    return F.regexp_extract(normalized_amount_text(raw), NUMBER_PATTERN, 0).try_cast(AMOUNT_TYPE)


def amount_is_valid(raw: Column) -> Column:
    """False only for non-blank text that is not a number fitting ``decimal(18,2)``."""
    return is_blank(raw) | parse_amount(raw).isNotNull()
