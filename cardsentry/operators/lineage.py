"""Cutting lineage for multi-step jobs.

Iterative and multi-step jobs (the acceptance fixpoint of files, the warehouse
loads, day-by-day replays) would otherwise recompute or grow their plans.
``materialize`` writes a DataFrame once as Parquet into the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and returns a DataFrame reading it
back, so later steps start from stored data that survives the loss of any executor
and the data is computed exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current is None and configured:
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    root = configured or current
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for this session"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cardsentry-stage/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
