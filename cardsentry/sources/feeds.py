"""Typed, checked lines of the three feeds, with file lineage.

Each function joins the raw lines of a feed with the delivery manifest (so only
lines of valid deliveries of that kind are kept), cleans the text (blank means
missing; other text is kept exactly), parses typed values and adds one boolean per
check the load applies.  The manifest side is one row per file, so adaptive query
execution broadcasts it when it is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.amount import parse_amount
from cardsentry.functions.text import blank_to_null, is_blank, too_long
from cardsentry.functions.timeparse import parse_timestamp
from cardsentry.operators.lineage import materialize
from cardsentry.schemas import (
    BLACKLIST_LIMITS,
    TERMINAL_LIMITS,
    TRANSACTION_FILE_COLUMNS,
    TRANSACTION_LIMITS,
)

_FILE_COLUMNS = ("file_id", "file_name", "file_date", "kind_rank", "delivered_at")


def _files_of_kind(manifest: DataFrame, kind: str) -> DataFrame:
    return manifest.where(F.col("kind") == kind).select(*_FILE_COLUMNS)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def first_reason(flags: list[tuple[str, Column]]) -> Column:
    """Name of the first true flag, null when none is true."""
    out = None
    for name, cond in flags:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def transaction_lines(manifest: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Checked lines (``check_lines``) of the transaction deliveries in ``manifest``."""
    return check_lines(txn_lines.join(_files_of_kind(manifest, "transactions"), "file_id"), _FILE_COLUMNS)


def check_lines(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Columns ``keep`` of transaction lines, their raw text, parsed values and line checks.

    Raw text stays in ``raw_*`` columns.  Parsed columns: transaction_id,
    transaction_date (timestamp_ntz), amount (decimal(18,2)), card_num, oper_type,
    oper_result, terminal.  ``ok`` is true when time and amount parse;
    ``line_reason`` is the first failed line check (bad_id, bad_time, bad_amount,
    too_long) or null.
    """
    raw = {c: F.col(c) for c in TRANSACTION_FILE_COLUMNS}
    cleaned = {c: blank_to_null(raw[c]) for c in TRANSACTION_FILE_COLUMNS}
    parsed_time = parse_timestamp(raw["transaction_date"])
    parsed_amount = parse_amount(raw["amount"])
    out = lines.select(
        *keep,
        *[raw[c].alias("raw_" + c) for c in TRANSACTION_FILE_COLUMNS],
        cleaned["transaction_id"].alias("transaction_id"),
        parsed_time.alias("transaction_date"),
        parsed_amount.alias("amount"),
        cleaned["card_num"].alias("card_num"),
        cleaned["oper_type"].alias("oper_type"),
        cleaned["oper_result"].alias("oper_result"),
        cleaned["terminal"].alias("terminal"),
    )
    amount_ok = F.col("amount").isNotNull() | is_blank(F.col("raw_amount"))
    too_long_any = _any([too_long(F.col(c), n) for c, n in TRANSACTION_LIMITS.items()])
    flags = [
        ("bad_id", F.col("transaction_id").isNull()),
        ("bad_time", F.col("transaction_date").isNull()),
        ("bad_amount", ~amount_ok),
        ("too_long", too_long_any),
    ]
    ok = F.col("transaction_date").isNotNull() & amount_ok
    return out.select("*", ok.alias("ok"), first_reason(flags).alias("line_reason"))


def store_lines(lines: DataFrame) -> DataFrame:
    """Store checked lines for the run, without raw text that follows from the value."""
    raw = {f"raw_{c}": F.col(c) for c in TRANSACTION_FILE_COLUMNS if c != "amount"}
    # Times are written one way only, but text of years before 1000 is not relied on.
    told = {r: c.isNotNull() & (F.col(r) >= "1000" if r == "raw_transaction_date" else F.lit(True)) for r, c in raw.items()}
    stored = materialize(lines.withColumns({r: F.when(~known, F.col(r)) for r, known in told.items()}))
    return stored.withColumns({r: F.coalesce(r, c.cast("string")) for r, c in raw.items()})


def terminal_lines(manifest: DataFrame, terminal_rows: DataFrame) -> DataFrame:
    """Rows of terminal deliveries with cleaned text and row checks.

    ``row_reason`` is bad_id (blank terminal id) or too_long, else null.
    """
    rows = terminal_rows.join(_files_of_kind(manifest, "terminals"), "file_id")
    cols = list(TERMINAL_LIMITS)
    out = rows.select(*_FILE_COLUMNS, *[blank_to_null(F.col(c)).alias(c) for c in cols])
    too_long_any = _any([too_long(F.col(c), n) for c, n in TERMINAL_LIMITS.items()])
    return out.withColumn(
        "row_reason",
        first_reason([("bad_id", F.col("terminal_id").isNull()), ("too_long", too_long_any)]),
    )


def blacklist_lines(manifest: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """Rows of blacklist deliveries: passport renamed to passport_num, date cell to a date.

    ``row_reason`` is bad_id (blank passport), bad_time (no date) or too_long.
    """
    rows = blacklist_rows.join(_files_of_kind(manifest, "passport_blacklist"), "file_id")
    out = rows.select(
        *_FILE_COLUMNS,
        blank_to_null(F.col("passport")).alias("passport_num"),
        F.to_date(F.col("entry_date")).alias("entry_dt"),
    )
    return out.withColumn(
        "row_reason",
        first_reason(
            [
                ("bad_id", F.col("passport_num").isNull()),
                ("bad_time", F.col("entry_dt").isNull()),
                ("too_long", too_long(F.col("passport_num"), BLACKLIST_LIMITS["passport_num"])),
            ]
        ),
    )
