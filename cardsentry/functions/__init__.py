"""Column expressions shared by the readers, merges and rules."""

from cardsentry.functions.amount import amount_is_valid, parse_amount
from cardsentry.functions.text import blank_to_null, full_name, is_blank, too_long
from cardsentry.functions.timeparse import (
    epoch_seconds,
    minute_index,
    parse_file_date,
    parse_timestamp,
)

__all__ = [
    "amount_is_valid",
    "blank_to_null",
    "full_name",
    "is_blank",
    "too_long",
    "epoch_seconds",
    "minute_index",
    "parse_file_date",
    "parse_timestamp",
]
