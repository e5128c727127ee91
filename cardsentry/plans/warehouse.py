"""Warehouse storage: Parquet tables under one root folder.

Appended tables (facts, report, ledger, quarantine, change log) grow by adding
files; the transaction fact is partitioned by transaction day and the report by
run.  Current-state tables (terminal dimension, load marks) are written as a new
numbered snapshot folder and read from the newest complete one, so a table is never
overwritten while it is being read and a crash mid-write leaves the previous
snapshot in place.  Staging tables are replaced on every load.

Every read builds a fresh DataFrame, so it sees files written earlier in the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schemas as S
from cardsentry.operators.lineage import checkpoint_root

APPENDED = {
    "fact_transactions": (S.FACT_TRANSACTIONS, ["trans_day"]),
    "fact_blacklist": (S.FACT_BLACKLIST, []),
    "report": (S.REPORT, ["run_id"]),
    "ledger": (S.LEDGER, []),
    # Files whose changes a report has taken in.
    "reported_files": (T.StructType([T.StructField("file_id", T.StringType())]), []),
    # Files whose rows no longer count, and why.
    "withdrawn_files": (T.StructType([T.StructField("file_id", T.StringType()), T.StructField("reason", T.StringType())]), []),
    "quarantine_files": (S.QUARANTINE_FILES, []),
    "quarantine_lines": (S.QUARANTINE_LINES, []),
    "terminal_changes": (
        T.StructType(
            [
                T.StructField("file_id", T.StringType()),
                T.StructField("terminal_id", T.StringType()),
                T.StructField("change", T.StringType()),
                T.StructField("old_city", T.StringType()),
                T.StructField("new_city", T.StringType()),
                T.StructField("old_type", T.StringType()),
                T.StructField("new_type", T.StringType()),
                T.StructField("old_address", T.StringType()),
                T.StructField("new_address", T.StringType()),
                T.StructField("at", T.TimestampNTZType()),
            ]
        ),
        [],
    ),
}
SNAPSHOTS = {
    "dim_terminals": S.DIM_TERMINALS,
    "load_marks": S.LOAD_MARKS,
    # What the last report knew of each card's owner.
    "reported_owners": T.StructType([T.StructField("card_num", T.StringType()), T.StructField("mark", T.LongType())]),
}
STAGING = {
    "stg_transactions": S.STG_TRANSACTIONS,
    "stg_terminals": S.STG_TERMINALS,
    "stg_passport_blacklist": S.STG_BLACKLIST,
}
STAGING_LIMITS = {
    "stg_transactions": S.TRANSACTION_LIMITS,
    "stg_terminals": S.TERMINAL_LIMITS,
    "stg_passport_blacklist": S.BLACKLIST_LIMITS,
}
_PARTITION_TYPES = {"trans_day": T.DateType(), "run_id": T.StringType()}


class Warehouse:
    """The warehouse tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in the session's shared checkpoint folder."""
        root = f"{checkpoint_root(spark)}/cardsentry-warehouse/{label}-{uuid.uuid4().hex}"
        return cls(spark, root)

    # -- file system -------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- appended tables ---------------------------------------------------------
    def _full_schema(self, name: str) -> T.StructType:
        schema, parts = APPENDED[name]
        return T.StructType(
            list(schema.fields) + [T.StructField(p, _PARTITION_TYPES[p]) for p in parts]
        )

    def read(self, name: str) -> DataFrame:
        """An appended table (empty when nothing was written yet)."""
        schema, _ = APPENDED[name]
        path = self.path(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(self._full_schema(name)).parquet(path)
        return df.select(*[f.name for f in schema.fields])

    def read_with_partitions(self, name: str) -> DataFrame:
        path = self.path(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], self._full_schema(name))
        return self.spark.read.schema(self._full_schema(name)).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        _, parts = APPENDED[name]
        writer = df.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    # -- the transaction fact ----------------------------------------------------
    def fact(self) -> DataFrame:
        return self._standing("fact_transactions")

    def _standing(self, name: str) -> DataFrame:
        """The rows of an appended table that no withdrawn file brought."""
        if not self._exists(self.path("withdrawn_files")) or not self._exists(self.path(name)):
            return self.read(name)
        columns = self.read(name).columns
        schema = self._full_schema(name).add("file_id", T.StringType())
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        return rows.join(self.read("withdrawn_files"), "file_id", "left_anti").select(*columns)

    def settled_ids(self) -> DataFrame:
        """``trans_id`` of the fact rows whose file is in the ledger.

        A run that stopped before its ledger entry leaves rows that the next run loads
        again; until then they don't count as known.
        """
        path = self.path("fact_transactions")
        if not self._exists(path):
            return self.spark.createDataFrame([], "trans_id string")
        rows = self.spark.read.schema("trans_id string, file_id string").parquet(path)
        settled = self.read("ledger").select("file_id").join(self.read("withdrawn_files"), "file_id", "left_anti")
        return rows.join(settled, "file_id", "left_semi").select("trans_id")

    def append_once(self, name: str, rows: DataFrame) -> None:
        """Append the rows of files that the table has none of, so a repeated run adds nothing."""
        self.append(name, rows.join(self.read(name).select("file_id"), "file_id", "left_anti").select(*rows.columns))

    def append_fact(self, rows: DataFrame) -> None:
        """Append fact rows with the ``file_id`` that brought them, partitioned by transaction day.

        The rebalance hint lets adaptive execution gather each day's rows into few
        files while splitting a day that is too large for one task.
        """
        dated = rows.withColumn("trans_day", F.to_date("trans_date"))
        self.append("fact_transactions", dated.hint("rebalance", "trans_day"))

    # -- snapshots ---------------------------------------------------------------
    def _snapshot_versions(self, name: str) -> list[int]:
        base = self.path(name)
        if not self._exists(base):
            return []
        fs, p = self._fs_path(base)
        versions = []
        for status in fs.listStatus(p):
            child = status.getPath().getName()
            if child.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(child[2:]))
        return sorted(versions)

    def has_snapshot(self, name: str) -> bool:
        return bool(self._snapshot_versions(name))

    def read_snapshot(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest complete snapshot of a current-state table (empty if none)."""
        schema = schema or SNAPSHOTS[name]
        versions = self._snapshot_versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/v={versions[-1]:08d}")

    def write_snapshot(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot of a current-state table."""
        versions = self._snapshot_versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        schema = SNAPSHOTS.get(name)
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        df.write.mode("error").parquet(f"{self.path(name)}/v={nxt:08d}")

    # -- staging -----------------------------------------------------------------
    def replace_staging(self, name: str, df: DataFrame) -> None:
        """Replace a staging table with ``df`` conformed to its schema and limits."""
        S.conform(df, STAGING[name], STAGING_LIMITS[name]).write.mode("overwrite").parquet(
            self.path(name)
        )

    def read_staging(self, name: str) -> DataFrame:
        schema = STAGING[name]
        path = self.path(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- creation ----------------------------------------------------------------
    def create_tables(self) -> None:
        """Create every table that does not exist yet, empty and typed (idempotent)."""
        for name in APPENDED:
            if not self._exists(self.path(name)):
                empty = self.spark.createDataFrame([], self._full_schema(name))
                _, parts = APPENDED[name]
                writer = empty.write.mode("error")
                if parts:
                    writer = writer.partitionBy(*parts)
                writer.parquet(self.path(name))
        for name, schema in SNAPSHOTS.items():
            if not self.has_snapshot(name):
                self.write_snapshot(name, self.spark.createDataFrame([], schema))
        for name, schema in STAGING.items():
            if not self._exists(self.path(name)):
                self.spark.createDataFrame([], schema).write.mode("error").parquet(self.path(name))

    # -- convenience -------------------------------------------------------------
    def dimension(self) -> DataFrame:
        return self.read_snapshot("dim_terminals")

    def marks(self) -> DataFrame:
        return self.read_snapshot("load_marks")

    def blacklist(self) -> DataFrame:
        return self._standing("fact_blacklist")

    def report(self) -> DataFrame:
        return self.read("report")

    def report_of_run(self, run_id: str) -> DataFrame:
        rows = self.read_with_partitions("report").where(F.col("run_id") == run_id)
        return rows.select(*[f.name for f in S.REPORT.fields])
