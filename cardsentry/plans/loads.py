"""Set-based loading of a backlog of deliveries.

A backlog is every pending delivery, judged file by file and applied in processing
order.  Instead of looping over files, each target is built in one pass over all
accepted files:

* transaction fact: per id, the values of the first accepted file in processing
  order (later corrections and re-deliveries are ignored);
* blacklist fact: per (passport, entry day), the first accepted file;
* terminal dimension: every listing compared with the listing before it, the last
  listing's values kept (SCD type 1 with create and update stamps);
* load marks: per feed, the date of its last accepted file.

``Backlog`` keeps the judged inputs so the same validation feeds the fact, the
quarantine, the marks and the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.lineage import materialize
from cardsentry.operators.merges import first_versions, replay_dimension
from cardsentry.operators.validate import validate_reference_files, validate_transaction_files
from cardsentry.schemas import KINDS
from cardsentry.sources.feeds import blacklist_lines, store_lines, terminal_lines, transaction_lines
from cardsentry.sources.manifest import classify_deliveries, delivery_key, order_key
from cardsentry.sources.master import owner_view
from cardsentry.sources.tables import FeedTables

TERMINAL_ATTRS = ["terminal_type", "terminal_city", "terminal_address"]


@dataclass
class Backlog:
    """Deliveries of one run with their checked rows and verdicts."""

    feeds: FeedTables
    files: DataFrame
    txn: DataFrame
    line_reasons: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    verdicts: DataFrame
    by_delivery: bool = False

    def key(self):
        """The order files are applied in: processing order, or arrival order."""
        return delivery_key() if self.by_delivery else order_key()

    @classmethod
    def assess(
        cls,
        feeds: FeedTables,
        files: DataFrame | None = None,
        known_ids: DataFrame | None = None,
        by_delivery: bool = False,
        kinds: tuple[str, ...] = KINDS,
    ) -> "Backlog":
        """Judge ``files`` (default: every valid delivery of the feeds).

        ``files`` are classified deliveries (``sources.manifest``);
        ``known_ids`` the ``trans_id`` column of facts loaded before them.  With
        ``by_delivery`` files are applied in arrival order instead of processing
        order (file date first), as a stream sees them.  Files of other feeds than
        ``kinds`` are left out, and their rows are not read.
        """
        if files is None:
            files = classify_deliveries(feeds.inbox_files)
        files = files.where(F.col("kind").isin(*kinds))

        def rows(kind: str, table: DataFrame) -> DataFrame:
            return table.where(F.lit(kind in kinds))

        # The checked lines feed the duplicate check, the verdicts, the quarantine
        # and the fact; they are parsed once and stored for the run.
        txn = store_lines(transaction_lines(files, rows("transactions", feeds.txn_lines)))
        order = delivery_key() if by_delivery else order_key()
        t_verdicts, line_reasons = validate_transaction_files(files, txn, known_ids, order)
        terms = terminal_lines(files, rows("terminals", feeds.terminal_rows))
        bls = blacklist_lines(files, rows("passport_blacklist", feeds.blacklist_rows))
        r_verdicts = validate_reference_files(files, terms, bls)
        verdicts = materialize(
            t_verdicts.unionByName(r_verdicts).join(
                files.select("file_id", "file_date", "kind_rank", "delivered_at"), "file_id"
            )
        )
        return cls(feeds, files, txn, line_reasons, terms, bls, verdicts, by_delivery)

    def accepted(self, kind: str | None = None) -> DataFrame:
        """Verdict rows of accepted files (of one kind)."""
        v = self.verdicts.where(F.col("accepted"))
        return v if kind is None else v.where(F.col("kind") == kind)

    def accepted_lines(self) -> DataFrame:
        """Checked lines of accepted transaction files."""
        ids = self.accepted("transactions").select("file_id")
        return self.txn.join(ids, "file_id", "left_semi")

    def fact_rows(self, with_file: bool = False, lines_column: str | None = None) -> DataFrame:
        """Transaction fact rows of this backlog (first accepted version of each id).

        With ``with_file`` the id and date of the file that brought the id are kept.
        ``lines_column`` names a column for how many lines that file has for the id.
        """
        lines = self.accepted_lines().select(
            F.col("transaction_id").alias("trans_id"),
            F.col("transaction_date").alias("trans_date"),
            "card_num",
            "oper_type",
            F.col("amount").alias("amt"),
            "oper_result",
            "terminal",
            F.col("delivered_at").alias("load_dt"),
            "file_id",
            "file_date",
            self.key().alias("_okey"),
        )
        values = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal", "load_dt"]
        if with_file:
            values += ["file_id", "file_date"]
        return first_versions(lines, ["trans_id"], F.col("_okey"), values, lines_column, often=False)

    def blacklist_rows(self, with_file: bool = False) -> DataFrame:
        """Blacklist fact rows of this backlog (first accepted file of each pair).

        With ``with_file`` the id and date of that file are kept.
        """
        ids = self.accepted("passport_blacklist").select("file_id")
        rows = self.blacklist.join(ids, "file_id", "left_semi").select(
            "passport_num",
            "entry_dt",
            F.col("delivered_at").alias("load_dt"),
            "file_id",
            "file_date",
            self.key().alias("_okey"),
        )
        values = ["load_dt", "file_id", "file_date"] if with_file else ["load_dt"]
        return first_versions(rows, ["passport_num", "entry_dt"], F.col("_okey"), values)

    def terminal_listings(self) -> DataFrame:
        """One row per (accepted terminal file, terminal) with its values and order."""
        ids = self.accepted("terminals").select("file_id")
        return (
            self.terminals.join(ids, "file_id", "left_semi")
            .select(
                "file_id",
                "terminal_id",
                *TERMINAL_ATTRS,
                "delivered_at",
                "file_date",
                self.key().alias("_okey"),
            )
            .distinct()
        )

    def dimension(self, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """(terminal dimension after this backlog, change log)."""
        return replay_dimension(
            current,
            self.terminal_listings(),
            "terminal_id",
            TERMINAL_ATTRS,
            order="_okey",
            stamp="delivered_at",
        )

    def marks(self) -> DataFrame:
        """Per feed, the file date (at midnight) of its last accepted file."""
        return (
            self.accepted()
            .groupBy(F.col("kind").alias("entity_name"))
            .agg(F.max_by(F.col("file_date"), self.key()).alias("_d"))
            .select("entity_name", F.col("_d").cast("timestamp_ntz").alias("last_processed_dt"))
        )

    def last_accepted_files(self) -> DataFrame:
        """Per feed, the id of its last accepted file in processing order."""
        return self.accepted().groupBy("kind").agg(
            F.max_by(F.col("file_id"), self.key()).alias("file_id")
        )

    def quarantined_lines(self) -> DataFrame:
        """Every failing line of a transaction delivery, raw text and reason."""
        return self.line_reasons.where(F.col("reason").isNotNull()).select(
            "file_id",
            *[
                F.col("raw_" + c).alias(c)
                for c in (
                    "transaction_id",
                    "transaction_date",
                    "amount",
                    "card_num",
                    "oper_type",
                    "oper_result",
                    "terminal",
                )
            ],
            "reason",
        )


@dataclass
class WarehouseState:
    """The tables the rules read."""

    fact: DataFrame
    dimension: DataFrame
    blacklist: DataFrame
    owners: DataFrame


def backlog_state(
    feeds: FeedTables, backlog: Backlog | None = None, kinds: tuple[str, ...] = KINDS
) -> WarehouseState:
    """Warehouse state after loading every valid delivery into empty tables.

    Tables of other feeds than ``kinds`` stay empty, and their deliveries are not read.
    """
    backlog = backlog or Backlog.assess(feeds, kinds=kinds)
    dimension, _ = backlog.dimension()
    return WarehouseState(
        fact=materialize(backlog.fact_rows()),
        # The rules join it more than once, and Spark knows the size of stored tables.
        dimension=materialize(dimension) if "terminals" in kinds else dimension,
        blacklist=backlog.blacklist_rows(),
        owners=owner_view(feeds.bank_cards, feeds.bank_accounts, feeds.bank_clients),
    )
