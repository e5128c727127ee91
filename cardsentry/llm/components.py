"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it reaches.

    ``links`` has two columns of nodes; order, repeats and links of a node with itself
    don't matter, and links with a null end are ignored.  Returns ``node`` and
    ``component`` for every node but the smallest of each component.

    Each round points the larger neighbours of a node at its smallest one, then does
    the same for the smaller neighbours, so paths shrink by half or more in each round.
    The links are stored between rounds, and one checksum a round comes to the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    links, seen = materialize(links.distinct()), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.withColumnRenamed("low", "component")
        seen = mark
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = materialize(
            smaller.where("node > low").unionByName(lowest.withColumnRenamed("least", "low")).distinct()
        )
