"""Bloom filters that Spark builds and asks without Python.

A filter is a one-row table; a query reads it once, and each executor holds it as a value.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.lineage import materialize

#: Bits for each key, and how many of them a key sets.
BITS, HASHES = 10, 5
#: Most 64-bit words of a filter (16 MB).  With more than about 13 million keys a filter of
#: this size lets more foreign keys through, but still every key of its own.
MOST_WORDS = 2_000_000


class BloomFilter(NamedTuple):
    """What picks the bits of a key, the size in 64-bit words, and a one-row table of them."""

    seed: int
    size: int
    words: DataFrame

    def places(self, key: Column) -> list[Column]:
        """The bits that belong to a key."""
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.size * 64)) for i in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        """True for each key of the filter, and for few others; null is not held."""
        words = self.words.scalar()
        bits = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.places(key)]
        return reduce(lambda a, b: a & b, bits, key.isNotNull())


def bloom_filter(keys: DataFrame, n: int, seed: int = 0) -> BloomFilter:
    """A filter of about ``n`` keys, the only column of ``keys``."""
    found = BloomFilter(seed, min(MOST_WORDS, math.ceil(max(1, n) * BITS / 64)), keys)
    bits = (
        keys.toDF("key")
        .select(F.explode(F.array(*found.places(F.col("key")))).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits"))
    )
    every = keys.sparkSession.range(found.size).withColumnRenamed("id", "word").join(bits, "word", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
    return found._replace(words=materialize(row.select(F.col("words.bits").alias("words"))))
