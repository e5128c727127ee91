"""Table schemas, keys, length limits and fixed codes of the warehouse.

The warehouse holds a keyed, insert-only transaction fact (partitioned by
transaction day), an insert-only passport blacklist fact, a current-state terminal
dimension (SCD type 1), a cumulative fraud report, per-feed load marks, a ledger of
consumed deliveries and quarantine tables for rejected files and lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed kinds in processing order within one file date.
KIND_ORDER = ("passport_blacklist", "terminals", "transactions")
KINDS = KIND_ORDER

# Valid delivery names: anchored and case-sensitive, with a DDMMYYYY stamp.
FILE_NAME_PATTERNS = {
    "transactions": r"^transactions_([0-9]{8})\.txt\z",
    "terminals": r"^terminals_([0-9]{8})\.xlsx\z",
    "passport_blacklist": r"^passport_blacklist_([0-9]{8})\.xlsx\z",
}

# Maximum text lengths of the staged feed columns.
TRANSACTION_LIMITS = {
    "transaction_id": 20,
    "card_num": 30,
    "oper_type": 20,
    "oper_result": 20,
    "terminal": 10,
}
TERMINAL_LIMITS = {
    "terminal_id": 10,
    "terminal_type": 20,
    "terminal_city": 100,
    "terminal_address": 255,
}
BLACKLIST_LIMITS = {"passport_num": 20}

# Rejection reasons of transaction files, in the order they are judged.
TRANSACTION_REASONS = ("bad_id", "bad_time", "bad_amount", "too_long", "repeated_new_id", "bad_date")
# Rejection reasons of reference files, in the order they are judged.
TERMINAL_REASONS = ("bad_id", "too_long", "conflict", "bad_date")
BLACKLIST_REASONS = ("bad_id", "bad_time", "too_long", "bad_date")

# Result strings the amount rule looks for (case-sensitive).
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Event codes of the four rules, and readable labels for reports.
EVENT_PASSPORT = "passport"
EVENT_CONTRACT = "contract"
EVENT_CITY = "city"
EVENT_AMOUNT = "amount"
EVENT_CODES = (EVENT_PASSPORT, EVENT_CONTRACT, EVENT_CITY, EVENT_AMOUNT)
EVENT_LABELS = {
    EVENT_PASSPORT: "passport expired or blacklisted",
    EVENT_CONTRACT: "contract ended",
    EVENT_CITY: "two cities within an hour",
    EVENT_AMOUNT: "amount guessing",
}

# Default rule thresholds.
CITY_LIMIT_MINUTES = 60
AMOUNT_LIMIT_MINUTES = 20

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("trans_id", T.StringType(), False),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("load_dt", T.TimestampNTZType()),
    ]
)

FACT_BLACKLIST = T.StructType(
    [
        T.StructField("passport_num", T.StringType(), False),
        T.StructField("entry_dt", T.DateType(), False),
        T.StructField("load_dt", T.TimestampNTZType()),
    ]
)

DIM_TERMINALS = T.StructType(
    [
        T.StructField("terminal_id", T.StringType(), False),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("terminal_city", T.StringType()),
        T.StructField("terminal_address", T.StringType()),
        T.StructField("create_dt", T.TimestampNTZType()),
        T.StructField("update_dt", T.TimestampNTZType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
    ]
)

LOAD_MARKS = T.StructType(
    [
        T.StructField("entity_name", T.StringType(), False),
        T.StructField("last_processed_dt", T.TimestampNTZType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("file_id", T.StringType(), False),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_after", T.TimestampNTZType()),
    ]
)

QUARANTINE_FILES = T.StructType(
    [
        T.StructField("file_id", T.StringType(), False),
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_lines", T.LongType()),
    ]
)

QUARANTINE_LINES = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("reason", T.StringType()),
        # Known for lines of imported histories only.
        T.StructField("line_no", T.LongType()),
    ]
)

STG_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
    ]
)

STG_TERMINALS = T.StructType(
    [
        T.StructField("terminal_id", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("terminal_city", T.StringType()),
        T.StructField("terminal_address", T.StringType()),
    ]
)

STG_BLACKLIST = T.StructType(
    [
        T.StructField("passport_num", T.StringType()),
        T.StructField("entry_dt", T.DateType()),
    ]
)

# Raw feed tables: one row per delivered file and one per line or workbook row.
INBOX_FILES = T.StructType(
    [
        T.StructField("file_id", T.StringType(), False),
        T.StructField("inbox", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

TXN_LINES = T.StructType(
    [T.StructField("file_id", T.StringType(), False)]
    + [
        T.StructField(c, T.StringType())
        for c in (
            "transaction_id",
            "transaction_date",
            "amount",
            "card_num",
            "oper_type",
            "oper_result",
            "terminal",
        )
    ]
)

TERMINAL_ROWS = T.StructType(
    [T.StructField("file_id", T.StringType(), False)]
    + [
        T.StructField(c, T.StringType())
        for c in ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
    ]
)

BLACKLIST_ROWS = T.StructType(
    [
        T.StructField("file_id", T.StringType(), False),
        T.StructField("entry_date", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
    ]
)

TRANSACTION_FILE_COLUMNS = tuple(f.name for f in TXN_LINES.fields[1:])
TERMINAL_FILE_COLUMNS = tuple(f.name for f in TERMINAL_ROWS.fields[1:])
BLACKLIST_FILE_COLUMNS = ("date", "passport")


def conform(df, schema: T.StructType, limits: dict[str, int] | None = None):
    """Select ``schema``'s columns by name, cast them, and fail on over-long text.

    Columns are bound by name, so order does not matter and extra columns are
    dropped; a missing column raises an analysis error.  ``limits`` maps text
    columns to their maximum length; a longer value fails the job with
    ``raise_error`` instead of being silently stored.
    """
    from pyspark.sql import functions as F

    limits = limits or {}
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if field.name in limits:
            n = limits[field.name]
            col = F.when(
                F.length(col) > F.lit(n),
                F.raise_error(F.lit(f"{field.name} longer than {n} characters")),
            ).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)
