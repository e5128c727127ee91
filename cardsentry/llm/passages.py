"""Repeated byte strings of whole texts, by a Burrows-Wheeler transform built column by column.

Every string of ``LENGTH`` bytes has an anchor: of its runs of ``GRAM`` bytes, the one with
the smallest hash.  Equal strings have equal anchors at equal places, so texts are cut into
pieces, each the strings in a row that share an anchor, and pieces are compared only with
those of the same anchor.  What the tasks compare is small and independent:

* Anchors that occur once in the corpus can't belong to a repeated string and are left out.
* Of equal pieces, the first one stands for all; the others are repeated from end to end.
* The different pieces of an anchor are lined up by it.  From the last column to the first,
  each round puts one more symbol in front of every piece, which moves the pieces to their
  next order (the transform's last-to-first mapping) and updates the prefixes that
  neighbours have in common.  Pieces whose common prefix reaches ``LENGTH`` hold the same string.

Because strings only meet in their own column, a round needs the section of the transform
that the round before left, and reads it in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cardsentry.llm.bloom import bloom_filter
from cardsentry.llm.hashing import mix, text_blocks
from cardsentry.operators.lineage import materialize

#: Bytes of the strings that are looked for, and of their anchors.
LENGTH, GRAM = 100, 32
#: Places that an anchor can have in a string.
SPAN = LENGTH - GRAM + 1
#: Pieces that one transform takes in.
TOGETHER = 1 << 15
#: Stands after the end of a piece; no UTF-8 text has this byte.
END = 255

_ODD = np.uint64(0xD6E8FEB86659FD93)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def _spread(words: np.ndarray, places: slice | np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each place; ``words`` are the eight bytes from each place on."""
    found = np.full(1, GRAM, np.uint64)
    for step in range(0, GRAM, 8):
        at = slice(places.start + step, places.stop + step) if isinstance(places, slice) else places + step
        found = (found ^ words[at]) * _ODD
        found ^= found >> np.uint64(32)
    return found


def _words(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def _piece_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each piece; grams from both ends cover all of its bytes."""
    found = (ends - starts).astype(np.uint64)
    for step in range(0, LENGTH - GRAM + 1, GRAM):
        found = mix(found ^ _spread(words, starts + step)) * _ODD
        found = mix(found ^ _spread(words, ends - GRAM - step))
    return found


def cut_pieces(data: np.ndarray, offsets: np.ndarray):
    """Start, number of strings, anchor's distance and text number of each piece of a block, and the anchors."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.astype(np.uint64)
    grams = _spread(_words(data), slice(0, len(data) - GRAM + 1))
    # Of grams with the same hash, the first in a string is its anchor.
    least, width = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= SPAN:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - SPAN + width], least[SPAN - width :])
    anchors = (least & _LOW).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    edges = np.concatenate([np.flatnonzero(np.diff(anchors)) + 1, offsets[:-1], offsets[:-1] + counts])
    edges = np.unique(edges)
    owner = np.minimum(np.searchsorted(offsets, edges, "right") - 1, len(counts) - 1)
    inside = np.flatnonzero(edges - offsets[owner] < counts[owner])
    starts, owner = edges[inside], owner[inside]
    return starts, edges[inside + 1] - starts, anchors[starts] - starts, owner, grams[anchors[starts]]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch["text"]):
            starts, n, lead, owner, anchors = cut_pieces(data, offsets)
            pieces = _piece_hashes(_words(data), starts, starts + n + LENGTH - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array(pieces.view(np.int64)),
                    batch["doc"].slice(first, last - first).take(pa.array(owner)),
                    pa.array((starts - offsets[owner]) << 16 | n << 8 | lead),
                ],
                ["anchor", "piece", "doc", "place"],
            )


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of strings and the anchor's distance."""
    return place >> 16, (place >> 8) & 255, place & 255


def _texts_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text; those of another row with this id are not among them."""
    for batch in batches:
        for text, doc, wanted in zip(batch["text"], batch["doc"].to_pylist(), batch["wanted"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            rows = wanted.values
            place, piece = (rows.field(c).to_numpy() for c in ("place", "piece"))
            starts, n, _ = _unpack(place)
            ends = starts + n + LENGTH - 1
            fits = np.flatnonzero(ends <= len(data))
            fits = fits[_piece_hashes(_words(data), starts[fits], ends[fits]).view(np.int64) == piece[fits]]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.field("anchor").take(pa.array(fits)),
                    rows.field("piece").take(pa.array(fits)),
                    pa.array(np.full(len(fits), doc, np.int64)),
                    rows.field("place").take(pa.array(fits)),
                    rows.field("alike").take(pa.array(fits)),
                    pa.array([data[s:e].tobytes() for s, e in zip(starts[fits], ends[fits], strict=True)], pa.binary()),
                ],
                ["anchor", "piece", "doc", "place", "alike", "bytes"],
            )


def repeated_columns(columns: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Where strings begin that a piece with a smaller ``turn`` has too: a row for each column.

    ``columns`` holds the lined-up pieces, one column of symbols after the other.  ``order``
    are the pieces sorted by what follows a column, and ``common`` says how many symbols each
    shares with the one before.
    """
    n = columns.shape[1]
    found = np.zeros((SPAN, n), bool)
    order, common = np.arange(n), np.zeros(n, np.uint8)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        mapping = np.argsort(symbols, kind="stable")
        symbols = symbols[mapping]
        joined = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != END)) + 1
        shared = _least_between(common, mapping[joined - 1] + 1, mapping[joined] + 1)
        common = np.zeros(n, np.uint8)
        common[joined] = np.minimum(shared, LENGTH - 1) + 1
        order = order[mapping]
        if column < SPAN:
            same = common == LENGTH
            if same.any():
                heads = np.flatnonzero(~same)
                turns = turn[order]
                first = np.repeat(np.minimum.reduceat(turns, heads), np.diff(np.append(heads, n)))
                found[column, order[turns > first]] = True
    return found


def _least_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each pair, from the minima of runs of 1, 2, 4 ... values."""
    size = ends - starts
    levels = np.frexp(size.astype(np.float64))[1] - 1
    found = np.zeros(len(size), values.dtype)
    for level in range(int(levels.max()) + 1 if len(levels) else 0):
        at = np.flatnonzero(levels == level)
        found[at] = np.minimum(values[starts[at]], values[ends[at] - (1 << level)])
        values = np.minimum(values[: -(1 << level)], values[1 << level :])
    return found


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of true values in the rows of ``marks``."""
    edges = np.diff(marks.astype(np.int8), axis=1, prepend=0, append=0)
    rows, starts = np.nonzero(edges == 1)
    return rows, starts, np.nonzero(edges == -1)[1]


def _compare(table: pa.Table) -> pa.RecordBatch:
    starts, _, lead = _unpack(table["place"].to_numpy())
    text = table["bytes"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(text) + 1, text.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    owner = np.repeat(np.arange(len(text), dtype=np.int32), np.diff(offsets))
    columns = np.full((SPAN + LENGTH - 1, len(text)), END, np.uint8)
    shift = SPAN - 1 - lead - (offsets[:-1] - offsets[0])
    columns[np.arange(len(data), dtype=np.int32) + shift.astype(np.int32)[owner], owner] = data
    at = np.stack([table["doc"].to_numpy(), starts + lead], 1)
    turn = np.unique(at, axis=0, return_inverse=True)[1].reshape(-1)
    rows, first, last = _runs(repeated_columns(columns, turn).T)
    return _covered(table, rows, first - (SPAN - 1 - lead)[rows], last - (SPAN - 1 - lead)[rows])


def _covered(table: pa.Table, rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    found = table.select(["doc", "place", "piece"]).take(pa.array(rows)).combine_chunks()
    arrays = [*(c.combine_chunks() for c in found.columns), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
    return pa.RecordBatch.from_arrays(arrays, ["doc", "place", "piece", "first", "last"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pieces of a partition, which come by anchor, some anchors at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TOGETHER:
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(np.cumsum(anchors[::-1] != anchors[-1]), 1))
            if len(table) > whole:
                yield _compare(table.slice(0, len(table) - whole))
            waiting = table.slice(len(table) - whole).to_batches()
    if sum(map(len, waiting)):
        yield _compare(pa.Table.from_batches(waiting))


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each string of each piece."""
    for batch in batches:
        starts, n, _ = _unpack(batch["place"].to_numpy())
        data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
        heads = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
        rows = np.repeat(np.arange(len(n)), n)
        number = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        at, words = heads[rows] + number, _words(data)
        one, two = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
        for step in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
            gram = _spread(words, at + step)
            one, two = mix(one ^ gram) * _ODD, mix(two + gram) * _ODD
        found = _covered(pa.Table.from_batches([batch]), rows, number, number + 1)
        keys = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(starts[rows] + number)]
        yield pa.RecordBatch.from_arrays([*keys, *found.columns], ["one", "two", "start", *found.schema.names])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, repeats in zip(batch["text"], batch["repeats"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            runs: list[tuple[int, int]] = []
            if repeats.is_valid:
                place, piece, first, last = (repeats.values.field(c).to_numpy() for c in ("place", "piece", "first", "last"))
                starts, n, _ = _unpack(place)
                ends = starts + n + LENGTH - 1
                fits = np.flatnonzero(ends <= len(data))
                fits = fits[_piece_hashes(_words(data), starts[fits], ends[fits]).view(np.int64) == piece[fits]]
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, starts[fits] + first[fits], 1)
                np.add.at(edges, starts[fits] + last[fits] + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                _, begins, stops = _runs(gone[None])
                runs, data = list(zip(begins.tolist(), stops.tolist(), strict=True)), data[~gone]
            kept.append(data.tobytes())
            spans.append([{"start": s, "end": e} for s, e in runs])
        names = batch.schema.names
        new = {"text": pa.array(kept, pa.binary()), "repeats": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
        yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in names], ["kept" if c == "text" else "spans" if c == "repeats" else c for c in names])


_PIECE = "doc long, place long, piece long, first int, last int"
_LAST_ID = (1 << 63) - 1


def _texts(docs: DataFrame) -> DataFrame:
    doc: Column = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc.alias("doc"), F.col("text").cast("string").alias("text"))


def repeated_strings(docs: DataFrame, group: int = 1 << 16) -> DataFrame:
    """The repeated strings of each text: ``doc``, the piece they lie in, and their first and last place in it.

    A piece's ``place`` holds its start in bytes, its number of strings and its anchor's distance.
    Anchors with more than ``group`` different pieces, as at the edges of a passage that very
    many texts share, would make one task long; their strings are counted one by one.
    """
    texts = _texts(docs).select("doc", F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInArrow(_anchored, "anchor long, piece long, doc long, place long")
    repeated = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = materialize(pieces.join(repeated, "anchor"))
    first = pieces.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "place")).alias("at"))
    first = materialize(first)
    again = pieces.join(first, ["anchor", "piece"]).where(F.struct("doc", "place") > F.col("at"))
    whole = again.select("doc", "place", "piece", F.lit(0).alias("first"), F.expr("int(place div 256 % 256)").alias("last"))

    alike = first.groupBy("anchor").agg(F.count("*").alias("alike")).where("alike > 1")
    wanted = first.join(alike, "anchor").select("at.doc", F.struct("anchor", "piece", "at.place", "alike").alias("piece"))
    wanted = materialize(wanted.groupBy("doc").agg(F.collect_list("piece").alias("wanted")))
    some = bloom_filter(wanted.select("doc"), wanted.count())
    cut = materialize(
        texts.where(some.may_hold(F.col("doc")))
        .join(wanted, "doc")
        .select("doc", F.col("text").cast("binary").alias("text"), "wanted")
        .mapInArrow(_texts_of_pieces, "anchor long, piece long, doc long, place long, alike long, bytes binary")
    )
    compared = cut.where(F.col("alike") <= group).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, _PIECE)
    single = cut.where(F.col("alike") > group).mapInArrow(_single_strings, f"one long, two long, start long, {_PIECE}")
    earliest = single.groupBy("one", "two").agg(F.min(F.struct("doc", "start")).alias("at"))
    single = single.join(earliest, ["one", "two"]).where(F.struct("doc", "start") > F.col("at")).select(*whole.columns)
    return whole.unionByName(compared).unionByName(single)


def drop_repeated_strings(docs: DataFrame, group: int = 1 << 16) -> DataFrame:
    """Return ``doc_id``, ``kept`` and ``spans`` for each row of ``docs``.

    ``kept`` are the UTF-8 bytes of ``text`` without those in ``spans`` (``start`` and ``end``,
    exclusive, in bytes): every byte of a string of ``LENGTH`` bytes that also starts in a text
    with a smaller ``doc_id``, or earlier in the same one.  All strings are judged on the texts
    as they came.  A null text is empty.  A null ``doc_id`` comes after all others.  In rows that
    repeat a ``doc_id``, a string counts as earlier if it starts at a smaller byte in any of them.
    """
    repeats = repeated_strings(docs, group).groupBy("doc").agg(F.collect_list(F.struct("place", "piece", "first", "last")).alias("repeats"))
    texts = _texts(docs).withColumn("text", F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([StructField("doc_id", LongType()), StructField("kept", BinaryType()), StructField("spans", ArrayType(span))])
    return texts.join(repeats, "doc", "left").select("doc_id", "text", "repeats").mapInArrow(_cut, schema)
