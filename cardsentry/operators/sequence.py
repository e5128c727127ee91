"""Per-card look-back over the whole history, safe for any card.

The rules need, for every transaction, values of the same card's previous rows in card
order (time, then id), and sometimes the row's position.  Cards of ordinary size get a window
per card.  That would put every row of one card in a single task, and one corporate card can
hold a large share of all rows.  ``look_back`` therefore orders the rows of busy cards together:

1. They are dealt to range partitions over (card, time, id), so a card with many rows lies
   in several, even if all of them fall into one minute.
2. Each partition looks back within itself, in one pass over its sorted rows, and ends with
   one row more that keeps its last few rows and how far its last card has got.
3. All this is stored once, so that what follows sees the same partitions.  The rows kept are
   handed to the next partition and complete that one's first rows.

The result equals ``lag(c, k)`` / ``row_number()`` over
``partitionBy(card).orderBy(time asc nulls last, tiebreak)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cardsentry.operators.lineage import materialize


#: A card with more rows than this is not left to one task.
BUSY_ROWS = 50_000


def _same_as_before(keys: pa.ChunkedArray) -> np.ndarray:
    """Whether each key but the first equals the one before; null equals null."""
    if len(keys) < 2:
        return np.zeros(0, bool)
    now, before = keys.slice(1), keys.slice(0, len(keys) - 1)
    equal = pc.fill_null(pc.equal(now, before), False)
    return pc.or_(equal, pc.and_(pc.is_null(now), pc.is_null(before))).to_numpy()


def _run_places(keys: pa.ChunkedArray, first: int) -> np.ndarray:
    """Each row's place in its run of equal keys; the first row has place ``first``."""
    rows = np.arange(len(keys))
    heads = np.zeros(len(keys), np.int64)
    changed = np.flatnonzero(~_same_as_before(keys)) + 1
    heads[changed] = changed
    heads = np.maximum.accumulate(heads)
    return rows - heads + np.where(heads == 0, first, 0)


def _looking_back(key: str, carry: dict[str, int], depth: int, edge: pa.StructType):
    """Add each row's look-backs within its sorted partition, and its place there.

    A last row without values holds the partition's ``_edge``: its last rows, and how many
    rows its last key has.
    """
    names = [f"{c}_{k}" for c in carry for k in range(1, carry[c] + 1)]
    places = ["_part", "_at", "_place", "_edge"]

    def looked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, first, recent = TaskContext.get().partitionId(), 0, 0, None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if recent is None else [*recent.to_batches(), batch])
            old = len(table) - len(batch)
            place = _run_places(table[key], first)
            rows = np.arange(old, len(table))
            columns = [
                table[c].take(pa.array(rows - k, mask=(place[old:] < k) | (rows < k))).combine_chunks()
                for c in carry
                for k in range(1, carry[c] + 1)
            ]
            at = np.minimum(np.arange(seen, seen + len(batch)), depth)
            columns += [pa.array(np.full(len(batch), part, np.int32)), pa.array(at.astype(np.int32)), pa.array(place[old:] + 1)]
            columns.append(pa.nulls(len(batch), edge))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names, *places])
            start = max(0, len(table) - depth)
            recent, first, length, seen = table.slice(start), int(place[start]), int(place[-1]) + 1, seen + len(batch)
        if recent is not None:
            kept = [f.name for f in edge.field("rows").type.value_type]
            last = pa.array([{"rows": recent.select(kept).to_pylist(), "length": length}], edge)
            types = [*recent.schema.types, *(recent.schema.field(c).type for c in carry for _ in range(carry[c]))]
            ends = [*(pa.nulls(1, t) for t in types), pa.array([part], pa.int32()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), last]
            yield pa.RecordBatch.from_arrays(ends, [*recent.schema.names, *names, *places])

    return looked


def look_back(
    df: DataFrame,
    carry: dict[str, int],
    *,
    key: str = "card_num",
    time: str = "trans_date",
    tiebreak: str = "trans_id",
    with_position: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``{c}_{k}``: column ``c`` of the row ``k`` places earlier in key order.

    ``carry`` maps each column to its look-back depth.  With ``with_position`` a
    ``rn`` column (position from 1 in key order) is added too.  Null keys form one
    group; null times sort last.  ``counted`` may give rows with the same keys that are cheaper
    to count than those of ``df``.
    """
    keys = df if counted is None else counted
    busy = materialize(keys.groupBy(F.col(key).alias("_busy")).count().where(F.col("count") > BUSY_ROWS).select("_busy"))
    if busy.isEmpty():
        return _by_window(df, carry, key, time, tiebreak, with_position)
    same = F.col(key).eqNullSafe(F.col("_busy"))
    ordinary = _by_window(df.join(busy, same, "left_anti"), carry, key, time, tiebreak, with_position)
    return ordinary.unionByName(_by_range(df.join(busy, same, "left_semi"), carry, key, time, tiebreak, with_position))


def _by_window(df: DataFrame, carry: dict[str, int], key: str, time: str, tiebreak: str, with_position: bool) -> DataFrame:
    """``look_back`` for keys whose rows fit one task each."""
    # The hash comes first because numbers sort faster than card numbers that start alike.
    in_order = Window.partitionBy(F.xxhash64(key), key).orderBy(F.asc_nulls_last(time), F.asc(tiebreak))
    found = [F.lag(c, k).over(in_order).alias(f"{c}_{k}") for c in carry for k in range(1, carry[c] + 1)]
    if with_position:
        found.append(F.row_number().over(in_order).cast("long").alias("rn"))
    return df.repartitionByRange(key).select("*", *found)


def _by_range(df: DataFrame, carry: dict[str, int], key: str, time: str, tiebreak: str, with_position: bool) -> DataFrame:
    """``look_back`` for keys of any size."""
    depth = max(carry.values(), default=1)
    order = [F.asc(key), F.asc_nulls_last(time), F.asc(tiebreak)]
    names = [(c, k) for c in carry for k in range(1, carry[c] + 1)]
    kept = [key, *(c for c in carry if c != key)]
    edge = T.StructType(
        [
            T.StructField("rows", T.ArrayType(T.StructType([T.StructField(c, df.schema[c].dataType) for c in kept]))),
            T.StructField("length", T.LongType()),
        ]
    )
    schema = T.StructType(
        [
            *(T.StructField(f.name, f.dataType) for f in df.schema),
            *(T.StructField(f"{c}_{k}", df.schema[c].dataType) for c, k in names),
            T.StructField("_part", T.IntegerType()),
            T.StructField("_at", T.IntegerType()),
            T.StructField("_place", T.LongType()),
            T.StructField("_edge", edge),
        ]
    )
    # A number that is asked for stays, so a card is split even where all rows would fit one task.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = materialize(dealt.mapInArrow(_looking_back(key, carry, depth, to_arrow_type(edge)), schema))

    # One row for each partition, so these windows and the broadcast are small at any scale.
    in_order = Window.orderBy("_to")
    edges = stored.where("_edge is not null").select(F.col("_part").alias("_to"), "_edge.*")
    edges = edges.withColumn("_last", F.element_at("rows", -1)[key])
    so_far = F.sum("length").over(Window.partitionBy("_last").orderBy("_to"))
    edges = edges.withColumn("_so_far", so_far).select(
        "_to",
        F.flatten(F.collect_list("rows").over(in_order.rowsBetween(-depth, -1))).alias("_before"),
        F.lag("_so_far").over(in_order).alias("_so_far"),
    )
    joined = stored.where("_edge is null").join(F.broadcast(edges), F.col("_part") == F.col("_to"))
    at = F.col("_at")

    def before(k: int | None) -> Column:
        """The row ``k`` places earlier if it lies in an earlier partition and has the same key."""
        row = F.get("_before", F.size("_before") - (F.lit(k) - at if k else F.lit(1)))
        return F.when(row.isNotNull() & row[key].eqNullSafe(F.col(key)), row)

    outputs = [F.when(at >= k, F.col(f"{c}_{k}")).otherwise(before(k)[c]).alias(f"{c}_{k}") for c, k in names]
    if with_position:
        earlier = F.when(before(None).isNotNull(), F.col("_so_far")).otherwise(F.lit(0))
        outputs.append((F.col("_place") + earlier).alias("rn"))
    return joined.select(*df.columns, *outputs)
