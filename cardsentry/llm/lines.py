"""Removal of passages that earlier documents already have.

A document is a sequence of lines, each known by a hash of its words.  Runs of lines get
names by prefix doubling: the name of 2n lines is made from the names of its two halves.
Equal names stand for equal prefixes of suffixes, so the suffixes that share a name are one
interval of the suffix array in which the common prefix is at least as long as the run.
The first suffix of an interval stays, and the run is cut from the others; cuts that
overlap add up to the longest repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardsentry.llm.hashing import find_words, hash_words, mix, span_hashes, text_blocks
from cardsentry.operators.lineage import materialize

_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def _lines(data: np.ndarray, offsets: np.ndarray):
    """Name, number of words, first byte and text number of each line with a word.

    A line ends at a line feed, or at a space after the end of a sentence, since a passage
    that is copied into a paragraph rarely keeps its line feeds.
    """
    starts, ends, owner = find_words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    feeds = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data == 10, out=feeds[1:])
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | _SENTENCE_END[data[ends[:-1] - 1]] | (feeds[starts[1:]] > feeds[ends[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))
    return span_hashes(hash_words(data, starts, ends, fold=False), first, last), last - first, starts[first], owner[first]


def name_runs(lines: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A name for each run of lines, by prefix doubling.

    Level k names all runs of 2**k lines.  A run of another length is covered by two runs of
    the largest power of two that fits, one from its start and one to its end.
    """
    names, found = lines, np.zeros(len(starts), np.uint64)
    level = 0
    while len(starts) and (lengths >> level).any():
        now = np.flatnonzero(lengths >> level == 1)
        end = starts[now] + lengths[now] - (1 << level)
        found[now] = mix(names[starts[now]] * np.uint64(3) + names[end] * np.uint64(5) + lengths[now].astype(np.uint64))
        half = 1 << level
        names = mix(names[:-half] * np.uint64(3) + names[half:] * np.uint64(7)) if len(names) > half else names[:0]
        level += 1
    return found


def _runs(words: np.ndarray, owner: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs with enough words that start, and those that end, at each line.

    The lines of a passage that are too near its end to start a run inside it are in the run
    that ends with it, so the runs of both kinds cover every passage with enough words.
    """
    total = np.append(0, np.cumsum(words))
    number = np.arange(len(words))
    stops = np.searchsorted(total, total[:-1] + least_words)
    fits = stops <= np.searchsorted(owner, owner, "right")
    heads = np.searchsorted(total, total[1:] - least_words, "right") - 1
    heads_fit = heads >= np.searchsorted(owner, owner)
    starts = np.append(number[fits], heads[heads_fit])
    lengths = np.append((stops - number)[fits], (number + 1 - heads)[heads_fit])
    pairs = np.unique(starts << 32 | lengths)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _named_runs(least_words: int):
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                lines, words, _, owner = _lines(data, offsets)
                starts, lengths = _runs(words, owner, least_words)
                names = name_runs(lines, starts, lengths)
                rows = owner[starts]
                heads = np.searchsorted(owner, rows)
                _, earliest = np.unique(mix(names + rows.astype(np.uint64) * np.uint64(9)), return_index=True)
                again = np.ones(len(rows), bool)
                again[earliest] = False
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names.view(np.int64)),
                        batch["doc_id"].slice(first, last - first).take(pa.array(rows)),
                        pa.array((starts - heads).astype(np.int32)),
                        pa.array(lengths.astype(np.int32)),
                        pa.array(again),
                    ],
                    ["name", "doc_id", "line", "n_lines", "again"],
                )

    return named


def repeated_runs(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Return the runs to cut: ``doc_id``, ``line`` (from 0, lines with a word) and ``n_lines``.

    A run has at least ``least_words`` words and occurs in a document with a smaller
    ``doc_id``, or earlier in the same one.  Texts that are null or too short have none.
    Rows that repeat a ``doc_id`` count as one document, and a null ``doc_id`` as none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = materialize(
        docs.where("doc_id is not null").mapInArrow(
            _named_runs(least_words), "name long, doc_id long, line int, n_lines int, again boolean"
        )
    )
    intervals = (
        runs.groupBy("name")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("name", "first")
    )
    later = runs.where("not again").join(intervals, "name").where("doc_id > first")
    cut = ["doc_id", "line", "n_lines"]
    return runs.where("again").select(*cut).unionByName(later.select(*cut))


def _cut_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch["text"].to_pylist(), np.zeros(len(batch), np.int64)
        cuts = batch["cut_lines"].to_pylist()
        for first, last, data, offsets in text_blocks(batch["text"]):
            _, _, at, owner = _lines(data, offsets)
            heads = np.searchsorted(owner, np.arange(last - first + 1))
            for row in (r for r in range(last - first) if cuts[first + r]):
                size = heads[row + 1] - heads[row]
                edges = np.zeros(size + 1, np.int64)
                runs = np.array([(c["line"], c["n_lines"]) for c in cuts[first + row]])
                np.add.at(edges, np.minimum(runs[:, 0], size), 1)
                np.add.at(edges, np.minimum(runs.sum(axis=1), size), -1)
                gone = np.cumsum(edges[:-1]) > 0
                bounds = np.append(at[heads[row] : heads[row + 1]], offsets[row + 1])
                kept = [data[offsets[row] : bounds[0]], *(data[i:j] for i, j, g in zip(bounds, bounds[1:], gone, strict=False) if not g)]
                texts[first + row] = b"".join(k.tobytes() for k in kept).decode("utf-8", "replace")
                counts[first + row] = gone.sum()
        new = {"text": pa.array(texts, pa.string()), "cut_lines": pa.array(counts)}
        names = batch.schema.names
        yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in names], names)


def drop_repeated_runs(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Return ``docs`` with later copies of repeated runs cut from ``text``.

    All rows and columns stay; ``cut_lines`` (the number of lines cut) is added, or replaces
    a column of that name.  A document that consists of copies keeps white space at most.
    Everything else in a text stays as it is.
    """
    docs = docs.drop("cut_lines").withColumn("text", F.col("text").cast("string"))
    cuts = repeated_runs(docs, least_words).groupBy("doc_id").agg(F.collect_list(F.struct("line", "n_lines")).alias("cut_lines"))
    cuts = cuts.select(F.col("doc_id").alias("cut_from"), "cut_lines")
    marked = docs.join(cuts, docs["doc_id"].cast("long") == cuts["cut_from"], "left").select(*(docs[c] for c in docs.columns), cuts["cut_lines"])
    return marked.mapInArrow(_cut_text, StructType([*docs.schema.fields, StructField("cut_lines", LongType())]))
