"""The delivery manifest: which delivered files are daily feed files, and their order.

A delivery is a daily feed file when its name fully matches (case-sensitively)
``transactions_DDMMYYYY.txt``, ``terminals_DDMMYYYY.xlsx`` or
``passport_blacklist_DDMMYYYY.xlsx``.  Look-alikes (``.backup`` suffixes, other case,
``-`` separators, other extensions, lock files, notes) are left out.  The file date
comes from the name; an impossible date leaves it null and such a file is never
processed.

Processing order is file date, then kind (blacklist, terminals, transactions), then
delivery time, then file id, with null dates last.  ``order_key`` packs that order
into one comparable struct for ``min_by``/``max_by`` aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.timeparse import parse_file_date
from cardsentry.schemas import FILE_NAME_PATTERNS, KIND_ORDER

# Sorts after every real file date so that null dates come last.

def _last_date() -> Column:
    return F.lit("9999-12-31").cast("date")


def _kind_column(name: Column) -> Column:
    kind = None
    for k in KIND_ORDER:
        cond = name.rlike(FILE_NAME_PATTERNS[k])
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
    return kind


def _kind_rank(kind: Column) -> Column:
    rank = None
    for i, k in enumerate(KIND_ORDER):
        rank = F.when(kind == k, F.lit(i)) if rank is None else rank.when(kind == k, F.lit(i))
    return rank


def order_key(prefix: str = "") -> Column:
    """Struct that sorts deliveries in processing order (null dates last)."""
    return F.struct(
        F.coalesce(F.col(prefix + "file_date"), _last_date()).alias("d"),
        F.col(prefix + "kind_rank").alias("k"),
        F.col(prefix + "delivered_at").alias("t"),
        F.col(prefix + "file_id").alias("f"),
    )


def delivery_key(prefix: str = "") -> Column:
    """Struct that sorts deliveries by arrival (delivery time, then file id).

    It has the same shape as ``order_key`` so either can drive the same merges.
    """
    return F.struct(
        F.lit(None).cast("date").alias("d"),
        F.lit(0).alias("k"),
        F.col(prefix + "delivered_at").alias("t"),
        F.col(prefix + "file_id").alias("f"),
    )


def classify_deliveries(inbox_files: DataFrame) -> DataFrame:
    """Valid feed deliveries with ``kind``, ``file_date`` and ``kind_rank`` (no ``seq``)."""
    name = F.col("file_name")
    kind = _kind_column(name)
    stamp = F.regexp_extract(name, r"_([0-9]{8})\.(txt|xlsx)$", 1)
    return (
        inbox_files.select("file_id", "inbox", "file_name", "delivered_at")
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .withColumn("file_date", parse_file_date(stamp))
        .withColumn("kind_rank", _kind_rank(F.col("kind")))
    )


def with_sequence(classified: DataFrame) -> DataFrame:
    """Number deliveries from 1 in processing order, without a single global sort.

    Rows are numbered within their file date (one window partition per date), and
    each date is offset by the number of deliveries on earlier dates.  The offset
    table has one row per distinct file date, a calendar-bounded size, so it is
    broadcast.
    """
    within = Window.partitionBy("file_date").orderBy("kind_rank", "delivered_at", "file_id")
    numbered = classified.withColumn("_pos", F.row_number().over(within))
    earlier = Window.orderBy(F.asc_nulls_last("file_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        classified.groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(F.col("file_date").alias("_od"), "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), F.col("file_date").eqNullSafe(F.col("_od")))
        .withColumn("seq", (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_pos", "_od", "_offset")
    )


def file_manifest(inbox_files: DataFrame) -> DataFrame:
    """Valid deliveries with kind, file date and processing sequence.

    Columns: file_id, inbox, file_name, kind, file_date, delivered_at, seq, kind_rank.
    """
    return with_sequence(classify_deliveries(inbox_files)).select(
        "file_id", "inbox", "file_name", "kind", "file_date", "delivered_at", "seq", "kind_rank"
    )


def redelivered_files(manifest: DataFrame) -> DataFrame:
    """Feed files delivered more than once under the same name into the same inbox."""
    return (
        manifest.groupBy("inbox", "file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
