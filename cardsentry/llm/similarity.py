"""Groups of documents whose word shingles nearly agree.

Shingles have a global order, that of their 64-bit hashes.  Candidates are found by
min-hash bands; each bucket's smallest document becomes its hub, and everything that
shares a bucket with a hub is compared in the hub's task.  There the global order is cut
into fragments, the overlap of every pair is counted fragment by fragment, and the sum
decides.  Only a spanning forest of the links leaves a task, so a group of thousands of
copies never becomes millions of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.bloom import bloom_filter
from cardsentry.llm.components import connected_components
from cardsentry.llm.hashing import mix, shingle_sets
from cardsentry.operators.lineage import materialize

#: Chance that the bands miss a pair that lies exactly on the threshold.
MISS = 1e-8
#: Most min-hashes of a document.
MOST_HASHES = 380
#: A comparison task gets at most two blocks of this weight: a document weighs its number
#: of shingles plus DOCUMENT_WEIGHT, so that neither shingles nor pairs outgrow memory.
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 1_000_000, 500
#: Distinct shingles in a fragment of the global order.
FRAGMENT = 2048


def band_shape(similarity: float) -> tuple[int, int]:
    """Number and length of the min-hash bands that find pairs of this similarity.

    Below about 5 % so many hashes would be needed that it raises ``ValueError``.
    """
    shape = None
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(MISS) / math.log1p(-min(similarity**rows, 1 - 1e-12))))
        if bands * rows <= MOST_HASHES:
            shape = (bands, rows)
    if shape is None:
        raise ValueError(f"no {MOST_HASHES} min-hashes find all pairs with a similarity of {similarity}")
    return shape


def _profiles(words: int, bands: int, rows: int):
    """For each document the size of its set, a 128-bit key of the set, and the bands' keys."""
    random = np.random.default_rng(11)
    flip, factor = (random.integers(0, 1 << 32, bands * rows, dtype=np.uint32) for _ in range(2))
    factor |= np.uint32(1)
    weights = random.integers(1, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
    number = np.arange(bands, dtype=np.uint64)

    def keys(grams: np.ndarray) -> np.ndarray:
        short, low = (grams >> np.uint64(32)).astype(np.uint32), None
        for i in range(0, len(short), 128):
            part = ((short[i : i + 128, None] ^ flip) * factor).min(axis=0)
            low = part if low is None else np.minimum(low, part)
        return mix((low.reshape(bands, rows).astype(np.uint64) * weights).sum(axis=1) + number)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, found = [], [], [], []
            for grams in shingle_sets(batch["text"], words):
                sizes.append(len(grams))
                one.append(grams.sum(dtype=np.uint64))
                two.append(mix(grams + np.uint64(1)).sum(dtype=np.uint64))
                found.append(keys(grams).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key_one", "key_two", "bands"],
            )

    return profiles


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets shares, summed over fragments of their order."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    number = np.cumsum(first) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], np.cumsum(first[shared]) - 1
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, FRAGMENT):
        i, j = np.searchsorted(number, (low, low + FRAGMENT))
        present = np.zeros((len(sets), min(FRAGMENT, int(number[-1]) + 1 - low)), np.float32)
        present[owner[i:j], number[i:j] - low] = 1
        total += present @ present.T
    return total


def forest(shared: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (member, root) that connect all sets linked by at least ``percent`` similarity."""
    root = np.full(len(sizes), -1)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        while queue:
            i = queue.pop()
            linked = shared[i] * (100.0 + percent) >= percent * (sizes + sizes[i])
            new = np.flatnonzero(linked & (root < 0))
            root[new] = start
            queue.extend(new.tolist())
    return [(i, int(r)) for i, r in enumerate(root) if i != r]


def _compare(words: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        ids, rows = np.unique(group["doc_id"].to_numpy(), return_index=True)
        found: list[tuple[int, int]] = []
        if len(ids) > 1:
            sets = list(shingle_sets(group["text"].combine_chunks().take(pa.array(rows)), words))
            found = forest(overlaps(sets), np.array([len(s) for s in sets], float), percent)
        return pa.table(
            {"one": pa.array([ids[i] for i, _ in found], pa.int64()), "other": pa.array([ids[r] for _, r in found], pa.int64())}
        )

    return compare


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are not read.  Two
    documents are linked when their sets of ``words``-word shingles overlap by at least
    ``percent`` percent of their union.  ``component_id`` is the smallest ``doc_id`` that
    links reach.  A null text, or one without words, has no shingles and stands alone.
    Rows that repeat a ``doc_id`` each get a row; if their texts differ, the comparison
    takes one of them.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands, rows = band_shape(percent / 100)
    profiles = materialize(
        docs.mapInArrow(
            _profiles(words, bands, rows),
            "doc_id long, n_shingles long, key_one long, key_two long, bands array<long>",
        )
    )
    same = ["n_shingles", "key_one", "key_two"]
    classes = materialize(profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("chosen")))

    chosen = profiles.join(classes.select(F.col("chosen").alias("doc_id")), "doc_id", "left_semi")
    buckets = chosen.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
        .where("hub < last")
        .select("bucket", "hub")
    )
    members = materialize(buckets.join(hubs, "bucket").groupBy("hub", "doc_id").agg(F.max("n_shingles").alias("size")))
    blocks = members.groupBy("hub").agg(
        F.ceil(F.sum(F.col("size") + DOCUMENT_WEIGHT) / BLOCK_WEIGHT).cast("int").alias("blocks")
    )
    places = materialize(
        members.join(blocks, "hub")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("hub", "blocks", "block")).alias("places"))
    )
    # Most documents resemble no other; the filter keeps their texts from being moved.
    compared = bloom_filter(places.select("doc_id"), places.count())
    tasks = (
        docs.where(compared.may_hold(F.col("doc_id")))
        .join(places, "doc_id")
        .select("doc_id", "text", F.explode("places").alias("place"))
        .select("doc_id", "text", "place.*", F.explode(F.expr("sequence(0, place.blocks - 1)")).alias("other"))
        .where("blocks = 1 or block != other")
        .select("doc_id", "text", "hub", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    links = tasks.groupBy("hub", "left", "right").applyInArrow(_compare(words, percent), "one long, other long")
    reached = connected_components(links)
    components = classes.join(reached, F.col("chosen") == F.col("node"), "left").select(
        *same, F.coalesce("component", "chosen").alias("component_id")
    )
    return profiles.select("doc_id", *same).join(components, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
