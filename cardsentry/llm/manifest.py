"""A manifest of a table: one digest that vouches for every row, and a proof for each.

The rows of a source are the leaves of a tree in which up to ``FAN`` neighbours share a
parent; the sources' roots are the leaves of a last tree.  A row's place written in digits of
base ``FAN`` names its parents, so a tree grows by grouping one digit away after the other, and
nests children in their parents.  Trees are cut into blocks of ``FAN ** DIGITS`` leaves: a block
is one row of bounded size, and only blocks' roots go on to the next tier.  On the way back each
block takes in its own proof and unfolds into its leaves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsentry.operators.lineage import materialize

FAN, DIGITS = 16, 3
BLOCK = FAN**DIGITS
#: Columns of a document that its leaf vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else their size in UTF-8 bytes, ``:``, and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, digest, lambda own, by: F.sha2(F.concat(by["left"], own, by["right"]), 256))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, the place in its ``tree`` from 0, and ``n``, the tree's size; a tree may hold most rows.

    Rows are dealt out in order and stored; each part of a tree then counts on from the parts before it.
    """
    dealt = materialize(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("tree", "part").count().select(
        F.col("tree").alias("of"),
        F.col("part").alias("number"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(Window.partitionBy("tree")).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (
        dealt.withColumn("rank", within - 1)
        .join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("number")))
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "of", "number", "before")
    )


def _left_at(level: int) -> Column:
    """How many nodes a tree of ``n`` leaves has at a level."""
    return F.expr(f"(n + {FAN**level - 1}) div {FAN**level}")


def _rolled(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Nest nodes into blocks: ``tree``, ``n``, ``block``, ``digest`` and ``children``."""
    found = nodes.withColumn("block", F.expr(f"rank div {BLOCK}")).repartition("tree", "block")
    inside = ["digest", *carried]
    for level in range(1, DIGITS + 1):
        found = (
            found.withColumn("digit", F.col("rank") % FAN)
            .withColumn("rank", F.expr(f"rank div {FAN}"))
            .groupBy("tree", "n", "block", "rank")
            .agg(F.sort_array(F.collect_list(F.struct("digit", *inside))).alias("children"))
        )
        together = F.sha2(F.array_join("children.digest", ""), 256)
        alone = F.get("children", F.lit(0))["digest"]
        found = found.withColumn("digest", F.when(_left_at(level - 1) > 1, together).otherwise(alone))
        inside = ["digest", "children"]
    return found.drop("rank")


def _unrolled(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """Unfold blocks that have a ``proof`` into their leaves, with the siblings on the way in front."""
    kept = [c for c in blocks.columns if c not in ("digest", "children", "proof")]
    for level in range(DIGITS, 0, -1):
        below = ["children"] if level > 1 else carried
        digests, i = F.col("children.digest"), F.col("i")
        step = F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
            F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("right"),
        )
        proof = F.when(_left_at(level - 1) > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
        blocks = (
            blocks.select(*kept, "children", "proof", F.posexplode("children").alias("i", "child"))
            .select(*kept, proof.alias("proof"), "child.digest", "child.digit", *(F.col("child")[c].alias(c) for c in below))
            .withColumn("place", F.col("digit") if level == DIGITS else F.col("place") * FAN + F.col("digit"))
            .drop("digit")
        )
        kept = [*dict.fromkeys([*kept, "place"])]
    return blocks.withColumn("rank", F.col("block") * BLOCK + F.col("place")).drop("block", "place")


def _proved(nodes: DataFrame, most: int, above: Callable[[DataFrame], DataFrame], carried: list[str]) -> DataFrame:
    """Give nodes of trees with up to ``most`` leaves their ``proof``, ``subroot`` and ``root``.

    ``above`` does so for the trees' roots, which have ``tree`` and ``digest``.
    """
    blocks = materialize(_rolled(nodes, carried))
    tops = blocks.select("tree", F.col("block").alias("rank"), _left_at(DIGITS).alias("n"), "digest")
    tops = _proved(tops, -(-most // BLOCK), above, []) if most > BLOCK else above(tops)
    tops = tops.select(F.col("tree").alias("of"), F.col("rank").alias("number"), "proof", "subroot", "root")
    here = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number"))
    return _unrolled(blocks.join(tops, here).drop("of", "number"), carried)


def _most(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def manifest(docs: DataFrame, *carried: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of ``docs``.

    ``proof`` has an entry for each level from the leaf to the root, with the digests of the
    siblings to the ``left`` and to the ``right`` strung together, so ``fold(leaf, proof)`` is
    ``root``.  Leaves stand in the order of ``doc_id`` (null first), those that repeat one in
    that of their digests; sources in the order of their UTF-8 bytes, null first.  ``carried``
    names more columns to keep.  An empty table has no root and gives no rows.
    """
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(*(F.col(c) for c in FIELDS)).alias("digest"),
        F.struct(F.lit(0).alias("none"), *carried).alias("more"),
    )
    leaves = materialize(_ranked(leaves, "doc_id", "digest"))

    def sources(subroots: DataFrame) -> DataFrame:
        subroots = subroots.select(F.lit(0).alias("tree"), F.struct("tree", "rank").alias("source"), "digest")
        subroots = materialize(_ranked(subroots, "source"))
        proved = _proved(subroots, _most(subroots), roots, ["source"])
        return proved.select("source.tree", "source.rank", "proof", F.col("digest").alias("subroot"), "root")

    def roots(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "rank", F.expr(f"cast(array() as {_PROOF})").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))

    found = _proved(leaves, _most(leaves), sources, ["doc_id", "more"])
    more = [F.col("more")[c].alias(c) for c in carried]
    return found.select("doc_id", F.col("tree").alias("source"), F.col("digest").alias("leaf"), "subroot", "root", "proof", *more)
