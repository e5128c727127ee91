"""Test items that have leaked into training documents.

The items are the indexed side: an inverted index holds each word's BM25 weight in each
item.  Every passage of every document is a query.  For blocks of items the index also has
each word's highest weight, so a passage whose words can't reach the threshold in a block
is passed over without a look at the block's items.  Words that many items share enter this
bound once and for all, with the most that they can add to an item of the block.  What does
reach the threshold is verified: the document must hold the wording of the item's question
and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cardsentry.llm.hashing import PUNCTUATION, find_words, hash_words, run_hashes, text_blocks

#: Words from the start of one passage to the next; a passage is two steps long.
STEP = 32
#: Items in a block, and items indexed in one pass over the documents.
BLOCK, PASS = 16, 2000
K1, B = 1.2, 0.75
#: Words in the runs that verify a question or an answer.
RUN = 3

SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("doc_id", "item_id")]
    + [StructField(c, DoubleType()) for c in ("score", "question_overlap", "answer_overlap")]
)


class Wording(NamedTuple):
    """The distinct runs of a text's words, and their length in words."""

    length: int
    runs: np.ndarray

    def overlap(self, words: np.ndarray) -> float:
        """The share of the runs that a sequence of words holds; 1 where there are none."""
        held = run_hashes(words, np.zeros(len(words)), self.length)[0]
        return float(np.isin(self.runs, held).mean()) if len(self.runs) else 1.0


@dataclass(frozen=True)
class ItemIndex:
    """BM25 weights of words in items, as shares of what an item scores against itself."""

    vocabulary: np.ndarray
    #: For each word, where its items and weights start.
    starts: np.ndarray
    part: np.ndarray
    weight: np.ndarray
    #: Highest weight of each rare word in each block of parts, and the most that common words
    #: add to a part of the block.
    highest: np.ndarray
    common: np.ndarray
    #: Item of each part, and the wording of each item's question and answer.
    item: np.ndarray
    wording: list[tuple[Wording, Wording]]


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, owner = find_words(data, offsets, PUNCTUATION)
        yield first, last, hash_words(data, starts, ends, fold=True), owner


def _wording(text: str | None) -> Wording:
    words = next(_words(pa.array([text or ""])))[2]
    length = min(RUN, max(1, len(words)))
    return Wording(length, np.unique(run_hashes(words, np.zeros(len(words)), length)[0]))


def build_index(items: list[tuple[str | None, str | None]], least_score: float) -> ItemIndex:
    """Index (question, answer) pairs; a long item is indexed in parts of a passage's length.

    Words count as common, the most frequent first, as long as they make up at most half of
    ``least_score`` in each part.
    """
    part_words, part_item = [], []
    for number, (question, answer) in enumerate(items):
        words = next(_words(pa.array([f"{question or ''} {answer or ''}"])))[2]
        for cut in np.array_split(words, max(1, -(-len(words) // (2 * STEP)))):
            part_words.append(cut)
            part_item.append(number)
    lengths = np.array([len(w) for w in part_words], float)
    vocabulary, word = np.unique(np.concatenate([*part_words, np.zeros(0, np.uint64)]), return_inverse=True)
    part = np.repeat(np.arange(len(part_words)), lengths.astype(int))
    pair, times = np.unique(word * len(part_words) + part, return_counts=True)
    word, part = pair // max(1, len(part_words)), pair % max(1, len(part_words))
    found_in = np.bincount(word, minlength=len(vocabulary))
    rarity = np.log1p((len(part_words) - found_in + 0.5) / (found_in + 0.5))
    norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
    weight = rarity[word] * times * (K1 + 1) / (times + norm[part])
    weight = weight / np.bincount(part, weight, minlength=len(part_words))[part]
    starts = np.append(0, np.cumsum(found_in))
    by_common, rare = np.zeros(len(part_words)), np.ones(len(vocabulary), bool)
    for w in np.argsort(-found_in, kind="stable"):
        own = slice(starts[w], starts[w + 1])
        if (by_common[part[own]] + weight[own]).max() <= least_score / 2:
            by_common[part[own]] += weight[own]
            rare[w] = False
    highest = np.zeros((len(vocabulary) + 1, len(part_words) // BLOCK + 1), np.float32)
    np.maximum.at(highest, (word, part // BLOCK), weight * rare[word])
    common = np.zeros(highest.shape[1], np.float32)
    np.maximum.at(common, np.arange(len(part_words)) // BLOCK, by_common)
    return ItemIndex(
        vocabulary,
        starts,
        part,
        weight,
        highest,
        common + np.float32(1e-4),
        np.array(part_item, np.int64),
        [(_wording(q), _wording(a)) for q, a in items],
    )


def _candidates(index: ItemIndex, words: np.ndarray, owner: np.ndarray, least: float) -> dict[tuple[int, int], float]:
    """Best score of each (text, item) with a passage that reaches ``least``."""
    if not len(words):
        return {}
    known = np.searchsorted(index.vocabulary, words)
    known[known == len(index.vocabulary)] = 0
    known[index.vocabulary[known] != words] = len(index.vocabulary)
    heads = np.searchsorted(owner, owner)
    steps = np.flatnonzero((np.arange(len(words)) - heads) % STEP == 0)
    bounds = np.append(steps, len(words))
    reach = np.add.reduceat(index.highest[known], steps, axis=0)
    follows = np.append(owner[steps[1:]] == owner[steps[:-1]], False)
    reach[:-1] += reach[1:] * follows[:-1, None]
    reach += index.common
    best: dict[tuple[int, int], float] = {}
    for i in np.flatnonzero((reach >= least).any(axis=1)):
        passage = np.unique(known[bounds[i] : bounds[i + 1 + follows[i]]])
        passage = passage[passage < len(index.vocabulary)]
        at = np.concatenate([np.arange(index.starts[w], index.starts[w + 1]) for w in passage])
        at = at[reach[i][index.part[at] // BLOCK] >= least]
        scores = np.bincount(index.part[at], index.weight[at])
        for part in np.flatnonzero(scores >= least):
            key = (int(owner[steps[i]]), int(index.item[part]))
            best[key] = max(best.get(key, 0.0), float(scores[part]))
    return best


def leaked_items(docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.6) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``.

    ``items`` has ``item_id``, ``question`` and ``answer``.  There is one row for each
    document with a passage of about 64 words that scores at least ``least_score`` of what
    the item scores against itself, if it also holds at least ``least_overlap`` of the
    three-word runs of the question and of the answer.  An empty question or answer counts as
    held; items without a word, and null or empty texts, are in no row.  Rows that repeat an
    id each count.  Items are indexed by the thousand, each lot in its own pass over ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), F.col("answer").cast("string"))
    items = items.where(F.concat_ws(" ", "question", "answer").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    found, lot = docs.sparkSession.createDataFrame([], SCHEMA), []
    for row in items.toLocalIterator():
        lot.append(tuple(row))
        if len(lot) == PASS:
            found, lot = found.unionByName(_search(docs, lot, least_score, least_overlap)), []
    return found.unionByName(_search(docs, lot, least_score, least_overlap)) if lot else found


def _search(docs: DataFrame, items: list[tuple], least_score: float, least_overlap: float) -> DataFrame:
    ids = [item_id for item_id, _, _ in items]
    index = build_index([(q, a) for _, q, a in items], least_score)

    def leaks(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, _, words, owner in _words(batch["text"]):
            for (text, item), score in _candidates(index, words, owner, least_score).items():
                own = words[slice(*np.searchsorted(owner, (text, text + 1)))]
                question, answer = (w.overlap(own) for w in index.wording[item])
                if min(question, answer) >= least_overlap:
                    yield {
                        "doc_id": batch["doc_id"][first + text].as_py(),
                        "item_id": ids[item],
                        "score": score,
                        "question_overlap": question,
                        "answer_overlap": answer,
                    }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.int64() if c.endswith("_id") else pa.float64()) for c in SCHEMA.names])
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(leaks(batch)), kinds)

    return docs.mapInArrow(search, SCHEMA)
