"""Time expressions.

All warehouse times are ``timestamp_ntz`` (wall-clock, no zone), so every
expression here is free of the session time zone: parsing goes through a strict
pattern check plus ``try_cast`` to ``timestamp_ntz``, and elapsed time is computed
from calendar fields rather than epoch conversions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction times must be exactly ``YYYY-MM-DD HH:MM:SS``.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def parse_timestamp(raw: Column) -> Column:
    """``timestamp_ntz`` of ``YYYY-MM-DD HH:MM:SS`` text; null for anything else.

    Impossible calendar values (``2024-02-30 00:00:00``) are null as well.
    """
    return F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))


def parse_file_date(ddmmyyyy: Column) -> Column:
    """Date of a ``DDMMYYYY`` file-name stamp; null when it is not a real date."""
    return F.try_to_date(ddmmyyyy, "ddMMyyyy")


def epoch_seconds(ts: Column) -> Column:
    """Exact seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, as a decimal.

    Differences of these values are exact elapsed wall-clock seconds, including
    fractions, and never depend on the session time zone.
    """
    since = ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("decimal(24,6)")


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp (a long)."""
    days = F.datediff(F.to_date(ts), _epoch()).cast("long")
    return days * F.lit(1440) + F.hour(ts) * F.lit(60) + F.minute(ts)
