"""Access to the feed tables of one data folder.

A data folder holds one Parquet table per feed: the delivery listing
(``inbox_files``), the lines of transaction files (``txn_lines``), the rows of
terminal and blacklist workbooks (``terminal_rows``, ``blacklist_rows``) and the
bank's master data (``bank_clients``, ``bank_accounts``, ``bank_cards``).  The
readers in ``cardsentry.sources.files`` build the same shapes from raw delivered
files, so everything downstream works on either.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLE_NAMES = (
    "inbox_files",
    "txn_lines",
    "terminal_rows",
    "blacklist_rows",
    "bank_clients",
    "bank_accounts",
    "bank_cards",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def master_tables(spark: SparkSession, folder: str | None = None, schema: str | None = None) -> dict[str, DataFrame]:
    """The bank's master tables by name, from a catalog schema or a folder of Parquet tables."""
    names = [n for n in FEED_TABLE_NAMES if n.startswith("bank_")]
    return {n: spark.table(f"{schema}.{n}") if schema else read_table(spark, folder, n) for n in names}


@dataclass(frozen=True)
class FeedTables:
    """The feed and master-data DataFrames one run works on."""

    inbox_files: DataFrame
    txn_lines: DataFrame
    terminal_rows: DataFrame
    blacklist_rows: DataFrame
    bank_clients: DataFrame
    bank_accounts: DataFrame
    bank_cards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "FeedTables":
        return cls(**{name: read_table(spark, data_dir, name) for name in FEED_TABLE_NAMES})

    @classmethod
    def joined(cls, parts: dict[str, "FeedTables"]) -> "FeedTables":
        """One backlog of several groups of deliveries, with the first group's master data.

        The group's name is added to each ``file_id``, so equal ids stay different files.
        """
        marked = [
            {
                table: getattr(feeds, table).withColumn("file_id", F.concat_ws(" ", "file_id", F.lit(name)))
                for table in FEED_TABLE_NAMES
                if not table.startswith("bank_")
            }
            for name, feeds in parts.items()
        ]
        together = {table: reduce(DataFrame.unionByName, [m[table] for m in marked]) for table in marked[0]}
        return replace(next(iter(parts.values())), **together)

    def with_inbox(self, inbox_files: DataFrame) -> "FeedTables":
        """The same feeds seen through another delivery listing."""
        return replace(self, inbox_files=inbox_files)
