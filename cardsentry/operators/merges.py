"""Keyed, insert-only and current-state merges.

* ``first_versions`` keeps, per key, the values of the earliest row in processing
  order.
* ``new_rows`` is the insert-only merge: batch rows whose key the target lacks.
* ``upsert`` replaces target rows by key and adds new keys (load marks).
* ``scd1`` merges one batch into a current-state dimension in a single full outer
  join, labelling each key inserted, updated, unchanged or kept.
* ``replay_dimension`` applies many ordered batches at once: it compares every
  listing of a key with the listing just before it, so a value that goes A, B, A
  still counts as two changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_versions(
    df: DataFrame, keys: list[str], order: Column, values: list[str], lines: str | None = None, *, often: bool = True
) -> DataFrame:
    """One row per key with the ``values`` of the row that is first by ``order``.

    ``lines`` names a column for how many rows of the key share that first place.  If keys
    repeat ``often``, rows are combined before they are dealt by key; else that only costs time.
    """
    if often and lines is None:
        found = df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_v"))
        return found.select(*keys, *[F.col("_v." + v).alias(v) for v in values])
    # Rows are dealt by the keys alone, as a join by them needs it, and sorted by a hash first,
    # because numbers sort faster than keys that start alike.
    rows = df.select(*keys, *values, order.alias("_o"), F.xxhash64(*keys).alias("_hash")).repartition(*keys)
    in_order = Window.partitionBy("_hash", *keys).orderBy("_o")
    # Looking for a row before finds the first row without the extra sort that Spark adds before
    # it deals out rows that are to be numbered.
    found = [F.lag(F.lit(True)).over(in_order).alias("_follows")]
    if lines:
        # At the first row, this counts the rows that share its place.
        found.append(F.count(F.lit(1)).over(in_order).alias(lines))
    return rows.select("*", *found).where("_follows is null").select(*keys, *values, *([lines] if lines else []))


def new_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is absent from the target (insert-only merge)."""
    return batch.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows not replaced by the batch, plus every batch row (last write wins)."""
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def _differs(left: list[Column], right: list[Column]) -> Column:
    """Null-safe inequality of two tuples: a change to or from null counts."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def scd1(
    target: DataFrame, batch: DataFrame, key: str, attrs: list[str], run_dt: Column
) -> DataFrame:
    """Merge one batch (one row per key) into a current-state dimension.

    New keys get both stamps ``run_dt``; changed keys get the batch values and
    ``update_dt = run_dt`` while ``create_dt`` is kept; unchanged and absent keys are
    untouched.  The ``action`` column says which: inserted, updated, unchanged, kept.
    """
    t = target.select(
        F.col(key).alias("_tk"),
        *[F.col(a).alias("_t_" + a) for a in attrs],
        F.col("create_dt").alias("_t_create"),
        F.col("update_dt").alias("_t_update"),
    )
    b = batch.select(F.col(key).alias("_bk"), *[F.col(a).alias("_b_" + a) for a in attrs])
    j = t.join(b, F.col("_tk") == F.col("_bk"), "full_outer")
    in_t = F.col("_tk").isNotNull()
    in_b = F.col("_bk").isNotNull()
    changed = _differs([F.col("_t_" + a) for a in attrs], [F.col("_b_" + a) for a in attrs])
    action = (
        F.when(~in_t, F.lit("inserted"))
        .when(~in_b, F.lit("kept"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    take_batch = action.isin("inserted", "updated")
    return j.select(
        F.coalesce(F.col("_tk"), F.col("_bk")).alias(key),
        *[
            F.when(take_batch, F.col("_b_" + a)).otherwise(F.col("_t_" + a)).alias(a)
            for a in attrs
        ],
        F.when(~in_t, run_dt).otherwise(F.col("_t_create")).alias("create_dt"),
        F.when(take_batch, run_dt).otherwise(F.col("_t_update")).alias("update_dt"),
        action.alias("action"),
    )


def replay_dimension(
    current: DataFrame | None,
    listings: DataFrame,
    key: str,
    attrs: list[str],
    order: str,
    stamp: str,
    file_col: str = "file_id",
) -> tuple[DataFrame, DataFrame]:
    """Apply ordered listings (one row per file and key) to a current-state dimension.

    ``listings`` has ``key``, ``attrs``, a sortable ``order`` column (processing
    order), the file's ``stamp`` and ``file_col``.  ``current`` is the dimension
    before these files (or None).  Returns ``(dimension, changes)``: the new state,
    one row per key with create_dt/update_dt, and one row per (file, key) that
    inserted or changed the key, with old and new values.
    """
    rows = listings.select(
        F.col(key),
        *[F.col(a) for a in attrs],
        F.struct(F.lit(1).alias("n"), F.col(order).alias("o")).alias("_pos"),
        F.col(stamp).alias("_stamp"),
        F.col(file_col).alias("_file"),
        F.lit(False).alias("_prior"),
        F.lit(None).cast("timestamp_ntz").alias("_create"),
        F.lit(None).cast("timestamp_ntz").alias("_update"),
    )
    if current is not None:
        order_type = listings.schema[order].dataType
        prior = current.select(
            F.col(key),
            *[F.col(a) for a in attrs],
            F.struct(F.lit(0).alias("n"), F.lit(None).cast(order_type).alias("o")).alias("_pos"),
            F.lit(None).cast("timestamp_ntz").alias("_stamp"),
            F.lit(None).cast("string").alias("_file"),
            F.lit(True).alias("_prior"),
            F.col("create_dt").alias("_create"),
            F.col("update_dt").alias("_update"),
        )
        rows = prior.unionByName(rows)
    # One window partition per key; a key has at most one row per file, so the
    # partition size is bounded by the number of files listing it.
    w = Window.partitionBy(key).orderBy("_pos")
    seq = rows.select(
        "*",
        *[F.lag(a).over(w).alias("_p_" + a) for a in attrs],
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
    )
    change = F.when(~F.col("_has_prev"), F.lit("inserted")).when(
        _differs([F.col(a) for a in attrs], [F.col("_p_" + a) for a in attrs]), F.lit("updated")
    )
    seq = seq.withColumn("change", F.when(~F.col("_prior"), change))
    changes = seq.where(F.col("change").isNotNull()).select(
        F.col("_file").alias(file_col),
        F.col(key),
        "change",
        *[
            x
            for a in attrs
            for x in (
                F.when(F.col("change") == "updated", F.col("_p_" + a)).alias("old_" + a),
                F.col(a).alias("new_" + a),
            )
        ],
        F.col("_stamp").alias("at"),
    )
    new_pos = F.when(~F.col("_prior"), F.col("_pos"))
    change_pos = F.when(F.col("change").isNotNull(), F.col("_pos"))
    state = seq.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col("_pos")).alias("_v"),
        F.max(F.col("_prior").cast("int")).alias("_had_prior"),
        F.max(F.col("_create")).alias("_pc"),
        F.max(F.col("_update")).alias("_pu"),
        F.min_by(F.col("_stamp"), new_pos).alias("_first_stamp"),
        F.max_by(F.col("_stamp"), change_pos).alias("_last_change"),
    )
    had_prior = F.col("_had_prior") == 1
    dimension = state.select(
        F.col(key),
        *[F.col("_v." + a).alias(a) for a in attrs],
        F.when(had_prior, F.col("_pc")).otherwise(F.col("_first_stamp")).alias("create_dt"),
        F.coalesce(
            F.col("_last_change"),
            F.when(had_prior, F.col("_pu")).otherwise(F.col("_first_stamp")),
        ).alias("update_dt"),
    )
    return dimension, changes
