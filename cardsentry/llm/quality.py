"""Text quality from how well a text compresses next to good and next to bad writing.

Two zstandard dictionaries are trained on labelled texts.  A text that resembles the good
ones compresses smaller with the good dictionary; the difference of the two sizes, divided
by the text's length, becomes a probability through a logistic curve that is fitted on
labelled texts the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.labels import labelled_sample

#: Bytes compressed at once: short enough for the dictionaries to matter throughout a text.
PIECE = 256
DICTIONARY_BYTES = 400 * 1024
#: A text is judged as if so many bytes of average writing followed it, so that a few words
#: alone condemn nothing.
AVERAGE_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    #: Bytes that the good dictionary saves per byte of average writing.
    average: float
    slope: float
    intercept: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        return _curve(_differences(_savings(texts, self.good, self.bad), self.average), self.slope, self.intercept)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the plain texts where there are too few to train on."""
    samples = [piece for t in texts for piece in _pieces(t)]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 4)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\n" * 8


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def _savings(texts: Iterable[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """For each text the bytes that the good dictionary saves over the bad one, and its length."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    found = [(0, 0)]
    for text in texts:
        pieces = _pieces(text or "")
        saved = sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in pieces)
        found.append((saved, sum(map(len, pieces))))
    return np.array(found[1:], float).reshape(-1, 2)


def _differences(savings: np.ndarray, average: float) -> np.ndarray:
    return (savings[:, 0] + AVERAGE_BYTES * average) / (savings[:, 1] + AVERAGE_BYTES)


def _curve(x: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that fit labels ``y`` best, by Newton's method with a slight penalty."""
    scale = x.std() or 1.0
    points = np.column_stack([(x - x.mean()) / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = _curve(points @ beta, 1.0, 0.0)
        slope = points.T @ (y - p) / len(y) - 1e-3 * beta
        curve = (points * (p * (1 - p))[:, None]).T @ points / len(y) + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return float(beta[0] / scale), float(beta[1] - beta[0] * x.mean() / scale)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 2000) -> QualityModel:
    """Learn from the ``text`` of ``docs`` and the ``quality`` (1 good, 0 bad) in ``labels``.

    Both have ``doc_id``.  The model is fitted on the whole texts of at most ``most_rows``
    documents of each class.  Rows without text or label are left out.  If a class has fewer
    than two texts, every text gets the share of good labels.
    """
    rows = (
        labelled_sample(docs, labels, [F.col("quality") == 1, F.col("quality") == 0], most_rows)
        .where("length(text) > 0")
        .select(F.xxhash64("doc_id").alias("place"), "quality", "text")
        .collect()
    )
    sample = {k: [r["text"] for r in sorted(rows) if r["quality"] == k] for k in (0, 1)}
    if min(len(sample[0]), len(sample[1])) < 2:
        share = (len(sample[1]) + 0.5) / (len(sample[0]) + len(sample[1]) + 1)
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, 0.0, float(np.log(share / (1 - share))))
    good, bad = (_dictionary(sample[k][::2]) for k in (1, 0))
    savings = _savings(sample[1][1::2] + sample[0][1::2], good, bad)
    labels = np.repeat([1.0, 0.0], [len(sample[1][1::2]), len(sample[0][1::2])])
    average = float(savings[:, 0].sum() / savings[:, 1].sum())
    return QualityModel(good, bad, average, *_logistic(_differences(savings, average), labels))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher for better) for each row of ``docs``.

    Only the text decides.  A null or empty text is judged as average writing.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(scores, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string()).to_pylist()
            yield batch.filter(pa.array(model.scores(texts) >= least))

    return docs.mapInArrow(kept, docs.schema)
