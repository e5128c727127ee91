"""Whole-file validation of deliveries, as the load requires.

A delivery is loaded whole or not at all.  Transaction files are rejected for a
blank id (``bad_id``), a time not in ``YYYY-MM-DD HH:MM:SS`` (``bad_time``), a
malformed amount (``bad_amount``), over-long text (``too_long``), an id occurring on
two lines of the file while no earlier accepted file holds it
(``repeated_new_id``), or an impossible file date (``bad_date``); the first
applicable reason in that order is reported.

The ``repeated_new_id`` check makes acceptance depend on the acceptance of earlier
files.  It is solved as a least fixpoint over the (rare) files with repeated ids:
start from the files that are certainly accepted, accept a candidate once every
repeated id is held by an earlier accepted file, and repeat until nothing changes.
Each round is a join over the small sets of repeated ids and their holders, and the
number of rounds is bounded by the length of the longest dependency chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.lineage import materialize
from cardsentry.schemas import BLACKLIST_REASONS, TERMINAL_REASONS, TRANSACTION_REASONS
from cardsentry.sources.manifest import order_key


def _rank_of(reason_col: str, reasons: tuple[str, ...]) -> F.Column:
    out = None
    for i, r in enumerate(reasons):
        cond = F.col(reason_col) == r
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def _reason_of(rank: F.Column | str, reasons: tuple[str, ...]) -> F.Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    out = None
    for i, r in enumerate(reasons):
        cond = rank == i
        out = F.when(cond, F.lit(r)) if out is None else out.when(cond, F.lit(r))
    return out


def _files(manifest: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return manifest.where(F.col("kind").isin(*kinds)).select(
        "file_id", "file_name", "kind", "file_date", "kind_rank", "delivered_at"
    )


def _repeated_id_status(
    lines: DataFrame,
    files: DataFrame,
    file_local: DataFrame,
    pairs: DataFrame,
    order: Column,
) -> DataFrame:
    """Repeated (file, id) pairs with ``resolved``: an earlier accepted file holds the id.

    Most pairs are decided at once: resolved when an earlier holder is certainly
    accepted (no line problem, no repeated new id, a real date), unresolved when no
    earlier holder could be accepted at all.  Only pairs whose earlier holders are
    themselves undecided go through the fixpoint rounds.
    """
    pairs = pairs.select("file_id", "transaction_id")
    keyed_files = files.select("file_id", order.alias("_okey"), "file_date")
    dup_files = pairs.select("file_id").distinct().withColumn("_dup", F.lit(True))
    status = (
        keyed_files.join(file_local, "file_id", "left")
        .join(dup_files, "file_id", "left")
        .select(
            "file_id",
            "_okey",
            (
                F.col("file_date").isNotNull()
                & F.col("local_rank").isNull()
                & F.col("_dup").isNull()
            ).alias("_certain"),
            (
                F.col("file_date").isNotNull()
                & F.col("local_rank").isNull()
                & F.col("_dup").isNotNull()
            ).alias("_candidate"),
        )
    )
    holders = (
        lines.select("file_id", "transaction_id")
        .join(pairs.select("transaction_id").distinct(), "transaction_id", "left_semi")
        .distinct()
        .join(status, "file_id")
        .select(
            "transaction_id",
            F.col("file_id").alias("_hfile"),
            F.col("_okey").alias("_hokey"),
            "_certain",
            "_candidate",
        )
    )
    keyed_pairs = pairs.join(status.select("file_id", "_okey"), "file_id")
    # One row per repeated id: its first certainly-accepted and first candidate
    # holder.  Comparing each pair with these two keeps the work linear even when
    # one id is held by very many files.
    first_holders = holders.groupBy("transaction_id").agg(
        F.min(F.when(F.col("_certain"), F.col("_hokey"))).alias("_first_certain"),
        F.min(F.when(F.col("_candidate"), F.col("_hokey"))).alias("_first_candidate"),
    )
    decided = materialize(
        keyed_pairs.join(first_holders, "transaction_id", "left").select(
            "file_id",
            "transaction_id",
            "_okey",
            F.when(F.coalesce(F.col("_first_certain") < F.col("_okey"), F.lit(False)), F.lit(True))
            .when(~F.coalesce(F.col("_first_candidate") < F.col("_okey"), F.lit(False)), F.lit(False))
            .alias("resolved"),
        )
    )
    if decided.where(F.col("resolved").isNull()).limit(1).count() == 0:
        return decided.select("file_id", "transaction_id", "resolved")

    # Fixpoint over the undecided pairs: accept a candidate file once each of its
    # repeated ids has an earlier accepted holder; repeat until nothing changes.
    certain = status.where("_certain").select("file_id")
    candidates = status.where("_candidate").select("file_id")
    cand_holders = materialize(
        holders.where("_certain OR _candidate").select(
            "transaction_id", F.col("_hfile").alias("file_id"), "_hokey"
        )
    )

    def resolve(accepted: DataFrame) -> DataFrame:
        first = (
            cand_holders.join(accepted, "file_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.min("_hokey").alias("_first"))
        )
        return decided.join(first, "transaction_id", "left").select(
            "file_id",
            "transaction_id",
            F.coalesce(F.col("_first") < F.col("_okey"), F.lit(False)).alias("resolved"),
        )

    accepted_candidates = None
    size = -1
    while True:
        accepted = certain if accepted_candidates is None else certain.unionByName(accepted_candidates)
        grown = materialize(
            resolve(accepted)
            .join(candidates, "file_id", "left_semi")
            .groupBy("file_id")
            .agg(F.bool_and("resolved").alias("_all"))
            .where("_all")
            .select("file_id")
        )
        new_size = grown.count()
        accepted_candidates = grown
        if new_size == size:
            break
        size = new_size
    return materialize(resolve(certain.unionByName(accepted_candidates)))


def validate_transaction_files(
    manifest: DataFrame,
    lines: DataFrame,
    known_ids: DataFrame | None = None,
    order: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Verdicts of transaction deliveries, and the reason of every failing line.

    ``manifest`` gives the deliveries to judge (rows of other kinds are ignored),
    ``lines`` their checked lines (``sources.transaction_lines``), ``known_ids``
    optionally the ``trans_id`` column of an existing fact: those ids count as held
    by an accepted file earlier than all of these.  ``order`` sorts the files
    (default: processing order, ``sources.manifest.order_key``).

    Lines are counted once per (file, id), by a number for each such pair; everything else
    works on counts per file or on the few repeated ids.

    Returns ``(verdicts, line_reasons)``: verdicts has file_id, kind, file_name,
    accepted, reason, bad_lines; line_reasons is ``lines`` plus ``reason`` (the
    line's failure, or null), evaluated only when used.
    """
    order = order if order is not None else order_key()
    files = _files(manifest, ("transactions",))
    ranked = lines.withColumn("_rank", _rank_of("line_reason", TRANSACTION_REASONS))
    file_local = materialize(
        ranked.groupBy("file_id").agg(F.min("_rank").alias("local_rank"), F.count("_rank").alias("_local_bad"))
    )
    # Different pairs may share a number, so those found are counted again by their values.
    numbered = ranked.where("transaction_id is not null").withColumn("_pair", F.xxhash64("file_id", "transaction_id"))
    repeated = materialize(numbered.groupBy("_pair").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_pair"))
    pairs = (
        numbered.join(repeated, "_pair", "left_semi")
        .groupBy("file_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count("_rank").alias("_bad"))
        .where("_n >= 2")
    )
    if known_ids is not None:
        pairs = materialize(pairs)
        # Looked up from the side of the known ids, which so need not be dealt out for a few pairs.
        known = known_ids.select(F.col("trans_id").alias("transaction_id")).join(pairs, "transaction_id", "left_semi")
        pairs = pairs.join(known, "transaction_id", "left_anti")
    pairs = materialize(pairs.select("file_id", "transaction_id", "_n", "_bad"))
    if pairs.limit(1).count() == 0:
        unresolved = pairs
    else:
        status = _repeated_id_status(lines, files, file_local, pairs, order)
        unresolved = materialize(
            status.where(~F.col("resolved"))
            .join(pairs, ["file_id", "transaction_id"])
            .select("file_id", "transaction_id", "_n", "_bad")
        )
    repeated_by_file = unresolved.groupBy("file_id").agg(
        F.sum(F.col("_n") - F.col("_bad")).alias("_repeat_bad")
    )
    repeat_rank = TRANSACTION_REASONS.index("repeated_new_id")
    date_rank = TRANSACTION_REASONS.index("bad_date")
    verdicts = (
        files.join(file_local, "file_id", "left")
        .join(repeated_by_file, "file_id", "left")
        .withColumn(
            "_rank",
            F.coalesce(
                F.col("local_rank"),
                F.when(F.col("_repeat_bad").isNotNull(), F.lit(repeat_rank)),
                F.when(F.col("file_date").isNull(), F.lit(date_rank)),
            ),
        )
        .select(
            "file_id",
            "kind",
            "file_name",
            F.col("_rank").isNull().alias("accepted"),
            _reason_of("_rank", TRANSACTION_REASONS).alias("reason"),
            (
                F.coalesce(F.col("_local_bad"), F.lit(0)) + F.coalesce(F.col("_repeat_bad"), F.lit(0))
            ).cast("long").alias("bad_lines"),
        )
    )
    line_reasons = ranked.join(
        unresolved.select("file_id", "transaction_id", F.lit(True).alias("_repeated")),
        ["file_id", "transaction_id"],
        "left",
    ).withColumn(
        "reason",
        F.coalesce(F.col("line_reason"), F.when(F.col("_repeated"), F.lit("repeated_new_id"))),
    ).drop("_rank", "_repeated")
    return verdicts, line_reasons


def validate_reference_files(
    manifest: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame
) -> DataFrame:
    """Verdicts of terminal and blacklist deliveries.

    ``terminal_rows`` and ``blacklist_rows`` are the checked rows of
    ``sources.terminal_lines`` and ``sources.blacklist_lines``.  A terminal file is
    also rejected (``conflict``) when one terminal id appears on rows with different
    values; identical repeats are fine.

    Columns: file_id, kind, file_name, accepted, reason, bad_lines.
    """
    files = _files(manifest, ("terminals", "passport_blacklist"))
    term_rank = terminal_rows.groupBy("file_id").agg(
        F.min(_rank_of("row_reason", TERMINAL_REASONS)).alias("_r1"),
        F.count(F.col("row_reason")).alias("_b1"),
    )
    conflicts = (
        terminal_rows.where(F.col("terminal_id").isNotNull())
        .groupBy("file_id", "terminal_id")
        .agg(
            F.count_distinct(
                F.struct("terminal_type", "terminal_city", "terminal_address")
            ).alias("_versions"),
            F.count_if(F.col("row_reason").isNull()).alias("_rows"),
        )
        .where(F.col("_versions") > 1)
        .groupBy("file_id")
        .agg(F.sum("_rows").alias("_b2"))
        .withColumn("_r2", F.lit(TERMINAL_REASONS.index("conflict")))
    )
    bl_rank = blacklist_rows.groupBy("file_id").agg(
        F.min(_rank_of("row_reason", BLACKLIST_REASONS)).alias("_r3"),
        F.count(F.col("row_reason")).alias("_b3"),
    )
    joined = (
        files.join(term_rank, "file_id", "left")
        .join(conflicts, "file_id", "left")
        .join(bl_rank, "file_id", "left")
    )
    is_term = F.col("kind") == "terminals"
    term_date = F.lit(TERMINAL_REASONS.index("bad_date"))
    bl_date = F.lit(BLACKLIST_REASONS.index("bad_date"))
    no_date = F.col("file_date").isNull()
    term_reason = _reason_of(
        F.coalesce(F.least("_r1", "_r2"), F.when(no_date, term_date)), TERMINAL_REASONS
    )
    bl_reason = _reason_of(F.coalesce(F.col("_r3"), F.when(no_date, bl_date)), BLACKLIST_REASONS)
    reason = F.when(is_term, term_reason).otherwise(bl_reason)
    bad = F.when(
        is_term, F.coalesce(F.col("_b1"), F.lit(0)) + F.coalesce(F.col("_b2"), F.lit(0))
    ).otherwise(F.coalesce(F.col("_b3"), F.lit(0)))
    return joined.select(
        "file_id",
        "kind",
        "file_name",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        bad.cast("long").alias("bad_lines"),
    )
