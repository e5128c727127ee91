"""Labelled documents to learn from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure results on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, groups: list[Column], most_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` of a sample of bounded size.

    From each of ``groups``, conditions on the rows of ``labels``, it takes ``most_rows`` at most,
    in the order of a hash of their id.  Only labels are sorted for that; being few, the chosen
    ones then go to where the texts are.  Each document comes once.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    chosen = reduce(DataFrame.unionByName, [labels.where(g).orderBy(order, "doc_id", "quality").limit(most_rows) for g in groups])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
