"""The daily batch run: pending deliveries into the warehouse, then the report.

``process_deliveries`` is the body shared by the daily run, the day-by-day replay
and the streaming ingestion.  For the deliveries not yet in the ledger it:

1. judges every file whole (``operators.validate``) against the facts already
   loaded, checks the keys of what is to be stored and of the master tables, and
   quarantines rejected files and their failing lines;
2. appends new transaction ids (first version wins) to the day-partitioned fact
   and new (passport, day) pairs to the blacklist fact;
3. applies terminal listings in order to the dimension and writes it as a new
   snapshot, logging every insert and change;
4. upserts the per-feed load marks and replaces the staging tables;
5. evaluates the four rules over the whole history of every card that the run can have
   changed, and appends the hits not reported before (same time, passport and rule);
6. records the consumed deliveries in the ledger, last of all, so a crash before that
   point repeats the run: ids stored by files that the ledger lacks don't count as
   known, and nothing is stored twice.

With nothing pending it writes nothing.  A bad file is quarantined and the run goes
on with the others.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.checks import assert_none, key_violations, repeated_in_first_place
from cardsentry.operators.enrich import OWNER_COLUMNS, complete_owners
from cardsentry.operators.lineage import materialize
from cardsentry.operators.merges import new_rows, upsert
from cardsentry.operators.rules import report_rows, rule_hits, unreported
from cardsentry.plans.analytics import master_key_violations
from cardsentry.plans.loads import Backlog
from cardsentry.plans.warehouse import Warehouse
from cardsentry.schemas import KINDS, REPORT
from cardsentry.sources.manifest import classify_deliveries
from cardsentry.sources.master import owner_view
from cardsentry.sources.tables import FeedTables

DEFAULT_REPORT_DT = "2024-06-01 00:00:00"

log = logging.getLogger(__name__)


@contextmanager
def _timed(name: str, after_step: Callable[[str], None] | None):
    start = time.monotonic()
    yield
    log.info("%s took %.2fs", name, time.monotonic() - start)
    if after_step is not None:
        after_step(name)


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.lit(value).cast("timestamp_ntz")


@dataclass
class RunOutcome:
    """What one run did."""

    run_id: str
    processed: bool
    report: DataFrame
    verdicts: DataFrame | None
    #: Cards in the run's accepted lines, stored by this run or by an earlier attempt.
    cards: DataFrame | None = None
    #: Terminals that the run's files inserted or changed, in this attempt or an earlier one.
    changed_terminals: DataFrame | None = None


def pending_deliveries(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Dated deliveries not yet recorded in the ledger (identity is the file id)."""
    done = wh.read("ledger").select("file_id")
    return files.where(F.col("file_date").isNotNull()).join(done, "file_id", "left_anti")


def _loaded_key_violations(backlog: Backlog, transactions: DataFrame | None, kinds: set[str], with_report: bool) -> DataFrame:
    """Null or repeated keys of the rows to be stored and of the tables that the report joins.

    A transaction id is repeated if the file that brings it has more than one line for it; a
    terminal if a listing has it with different values.  Repeated blacklist entries are one.
    """
    found = []
    if transactions is not None:
        found.append(repeated_in_first_place(transactions, F.col("trans_id"), "n_lines", "fact_transactions"))
        if with_report:
            feeds = backlog.feeds
            found.append(master_key_violations(feeds.bank_clients, feeds.bank_accounts, feeds.bank_cards))
    if "terminals" in kinds:
        found.append(key_violations(backlog.terminal_listings(), F.col("terminal_id"), F.concat(F.lit("dim_terminals, file "), "file_id")))
    if "passport_blacklist" in kinds:
        pair = F.concat("passport_num", F.lit("|"), F.col("entry_dt").cast("string"))
        found.append(key_violations(backlog.blacklist_rows(), pair, F.lit("fact_blacklist")))
    return reduce(DataFrame.unionByName, found)


def write_staging(wh: Warehouse, backlog: Backlog, kinds: set[str]) -> None:
    """Leave each staging table holding its feed's last accepted file of this run."""
    last = backlog.last_accepted_files()
    if "transactions" in kinds:
        ids = last.where(F.col("kind") == "transactions").select("file_id")
        rows = backlog.line_reasons.join(ids, "file_id", "left_semi")
        wh.replace_staging("stg_transactions", rows)
    if "terminals" in kinds:
        ids = last.where(F.col("kind") == "terminals").select("file_id")
        wh.replace_staging("stg_terminals", backlog.terminals.join(ids, "file_id", "left_semi"))
    if "passport_blacklist" in kinds:
        ids = last.where(F.col("kind") == "passport_blacklist").select("file_id")
        wh.replace_staging(
            "stg_passport_blacklist", backlog.blacklist.join(ids, "file_id", "left_semi")
        )


def owner_marks(owners: DataFrame) -> DataFrame:
    """One number for each card that changes with anything the rules read of its owner."""
    return complete_owners(owners).select("card_num", F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in OWNER_COLUMNS)).alias("mark"))


def cards_to_judge(
    wh: Warehouse, owners: DataFrame, files: DataFrame, backlog: Backlog, *, dedupe: bool = False
) -> DataFrame | None:
    """Cards that may have hits the report lacks, or None if all may.

    Hits follow from a card's own transactions, the cities of their terminals, and the card's
    owner and blacklist entries.  So a card matters if ``files`` brought it a transaction, if
    it was used at a terminal that they changed, if they list its owner's passport, or if its
    master data differ from those of the last report.  Hits without a passport are reported on
    every run unless ``dedupe`` is set.  When files were loaded without a report, or none was
    ever made, all cards matter.
    """
    missed = wh.read("ledger").join(wh.read("reported_files"), "file_id", "left_anti")
    if not wh.has_snapshot("reported_owners") or not missed.isEmpty():
        return None
    fact, owned = wh.fact(), complete_owners(owners)
    changed = wh.read("terminal_changes").join(files.select("file_id"), "file_id", "left_semi").select(F.col("terminal_id").alias("terminal"))
    listed = backlog.blacklist_rows().select("passport_num")
    found = [
        backlog.accepted_lines().select("card_num"),
        fact.select("card_num", "terminal").join(changed.distinct(), "terminal", "left_semi").select("card_num"),
        owned.join(listed, "passport_num", "left_semi").select("card_num"),
        owner_marks(owners).join(wh.read_snapshot("reported_owners"), ["card_num", "mark"], "left_anti").select("card_num"),
    ]
    if not dedupe:
        found.append(owned.where(F.col("passport_num").isNull()).select("card_num"))
    return reduce(DataFrame.unionByName, found).distinct()


def are_most_cards(cards: DataFrame, bank_cards: DataFrame) -> bool:
    """Whether ``cards`` hold half of the bank's cards or more.

    Picking their transactions out of the fact then takes longer than judging all of it.
    """
    known = bank_cards.select("card_num")
    return 2 * known.join(cards, "card_num", "left_semi").count() >= known.count()


def build_report(
    spark: SparkSession,
    wh: Warehouse,
    feeds: FeedTables,
    report_dt: str,
    run_id: str,
    *,
    files: DataFrame,
    backlog: Backlog,
    dedupe: bool = False,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Append the rule hits not reported before; returns the appended rows.

    ``files`` and their ``backlog`` are what the warehouse took in since the last report.
    With ``dedupe`` each (transaction, rule) gives one row and the guard against
    earlier rows is null-safe, so a hit with a null passport is reported once.  ``labels``
    stand for the rules' codes; a warehouse should keep to one set of them.
    """
    owners = owner_view(feeds.bank_cards, feeds.bank_accounts, feeds.bank_clients)
    cards = cards_to_judge(wh, owners, files, backlog, dedupe=dedupe)
    fact = wh.fact()
    if cards is not None:
        judged = materialize(cards)
        # Hits of other cards are in the report already, so judging these too adds nothing.
        if not are_most_cards(judged, feeds.bank_cards):
            fact = fact.join(judged, "card_num", "left_semi")
    hits = rule_hits(fact, wh.dimension(), owners, wh.blacklist())
    rows = unreported(
        report_rows(hits, ts_literal(report_dt), dedupe=dedupe, labels=labels), wh.report(), null_safe=dedupe
    )
    wh.append("report", rows.withColumn("run_id", F.lit(run_id)))
    wh.write_snapshot("reported_owners", owner_marks(owners))
    taken_in = files.select("file_id")
    wh.append_once("reported_files", taken_in if cards is not None else taken_in.union(wh.read("ledger").select("file_id")).distinct())
    return wh.report_of_run(run_id)


def process_deliveries(
    spark: SparkSession,
    wh: Warehouse,
    feeds: FeedTables,
    *,
    files: DataFrame | None = None,
    report_dt: str = DEFAULT_REPORT_DT,
    kinds: tuple[str, ...] = KINDS,
    with_report: bool = True,
    dedupe: bool = False,
    by_delivery: bool = False,
    labels: dict[str, str] | None = None,
    before_ledger: Callable[[RunOutcome], None] | None = None,
    after_step: Callable[[str], None] | None = None,
) -> RunOutcome:
    """Load the pending deliveries among ``files`` (default: all) and build the report.

    ``by_delivery`` applies the files in arrival order rather than processing
    order, as a stream of deliveries does.  ``labels`` stand for the rules' codes in the
    report.  ``before_ledger`` is called with the outcome
    while a stop would still repeat the run.  ``after_step`` is called with the name of each
    step that is done; an error raised there stops the run.
    """
    _step = partial(_timed, after_step=after_step)
    run_id = uuid.uuid4().hex
    if files is None:
        files = classify_deliveries(feeds.inbox_files)
    files = files.where(F.col("kind").isin(*kinds))
    with _step("pending"):
        pending = materialize(pending_deliveries(wh, files))
    if pending.limit(1).count() == 0:
        return RunOutcome(run_id, False, spark.createDataFrame([], REPORT), None)

    with _step("validate"):
        backlog = Backlog.assess(
            feeds, pending, known_ids=wh.settled_ids(), by_delivery=by_delivery, kinds=kinds
        )
    verdicts = backlog.verdicts
    # At most six (kind, accepted) pairs: which steps this run has work for.
    present = {(r["kind"], r["accepted"]) for r in verdicts.select("kind", "accepted").distinct().collect()}
    accepted_kinds = {k for k, ok in present if ok}

    transactions = None
    if "transactions" in accepted_kinds:
        with _step("new transactions"):
            rows = backlog.fact_rows(with_file=True, lines_column="n_lines").drop("file_date")
            transactions = materialize(new_rows(wh.fact(), rows, ["trans_id"]))
    if accepted_kinds:
        with _step("keys"):
            assert_none(_loaded_key_violations(backlog, transactions, accepted_kinds, with_report))

    if any(not ok for _, ok in present):
        with _step("quarantine"):
            wh.append_once(
                "quarantine_files",
                verdicts.where(~F.col("accepted")).select(
                    "file_id", "file_name", "kind", "reason", "bad_lines"
                ),
            )
            wh.append_once("quarantine_lines", backlog.quarantined_lines())

    if transactions is not None:
        with _step("fact"):
            wh.append_fact(transactions.drop("n_lines"))

    if "passport_blacklist" in accepted_kinds:
        with _step("blacklist"):
            entries = backlog.blacklist_rows(with_file=True).drop("file_date")
            wh.append("fact_blacklist", materialize(new_rows(wh.blacklist(), entries, ["passport_num", "entry_dt"])))

    if "terminals" in accepted_kinds:
        with _step("dimension"):
            current = wh.dimension() if wh.has_snapshot("dim_terminals") else None
            dimension, changes = backlog.dimension(current)
            changes = materialize(changes)
            # The log comes first: after a stop between the two, the changes are found again.
            dimension = materialize(dimension)
            wh.append_once("terminal_changes", changes.select(
                "file_id",
                "terminal_id",
                "change",
                F.col("old_terminal_city").alias("old_city"),
                F.col("new_terminal_city").alias("new_city"),
                F.col("old_terminal_type").alias("old_type"),
                F.col("new_terminal_type").alias("new_type"),
                F.col("old_terminal_address").alias("old_address"),
                F.col("new_terminal_address").alias("new_address"),
                "at",
            ))
            wh.write_snapshot("dim_terminals", dimension)
    elif not wh.has_snapshot("dim_terminals"):
        wh.write_snapshot("dim_terminals", spark.createDataFrame([], wh.dimension().schema))

    if accepted_kinds:
        with _step("marks and staging"):
            marks = materialize(upsert(wh.marks(), backlog.marks(), ["entity_name"]))
            wh.write_snapshot("load_marks", marks)
            write_staging(wh, backlog, accepted_kinds)

    if with_report:
        with _step("report"):
            report = build_report(
                spark, wh, feeds, report_dt, run_id, files=pending, backlog=backlog, dedupe=dedupe, labels=labels
            )
    else:
        report = spark.createDataFrame([], REPORT)

    changed = wh.read("terminal_changes").join(pending.select("file_id"), "file_id", "left_semi")
    outcome = RunOutcome(
        run_id,
        True,
        report,
        verdicts,
        backlog.accepted_lines().select("card_num").distinct(),
        changed.select("terminal_id").distinct(),
    )
    if before_ledger is not None:
        before_ledger(outcome)

    status = F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("rejected"))
    wh.append(
        "ledger",
        pending.join(verdicts.select("file_id", "accepted"), "file_id").select(
            "file_id", "file_name", status.alias("status"), ts_literal(report_dt).alias("recorded_after")
        ),
    )
    return outcome


def replay_by_day(
    spark: SparkSession, wh: Warehouse, feeds: FeedTables, *, hour: str = "06:00:00"
) -> DataFrame:
    """Run the daily body once per file date, reporting at the next day's ``hour``.

    The list of file dates (one per calendar day) is the only thing brought to the
    driver; each day's work runs as Spark jobs over the warehouse tables.
    """
    files = classify_deliveries(feeds.inbox_files).where(F.col("file_date").isNotNull())
    days = [
        r["file_date"]
        for r in files.select("file_date").distinct().orderBy("file_date").collect()
    ]
    files = materialize(files)
    for day in days:
        report_dt = f"{(day + timedelta(days=1)).isoformat()} {hour}"
        process_deliveries(
            spark, wh, feeds, files=files.where(F.col("file_date") == F.lit(day)), report_dt=report_dt
        )
    return wh.report()


__all__ = [
    "DEFAULT_REPORT_DT",
    "RunOutcome",
    "build_report",
    "pending_deliveries",
    "process_deliveries",
    "replay_by_day",
    "ts_literal",
    "write_staging",
]
