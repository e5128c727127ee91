"""Words and runs of words of whole Arrow batches, hashed with numpy.

A batch of texts is one byte buffer with offsets.  Words are found and hashed on the
buffer itself, so the cost per word is a few array operations, not a Python object.
Hashes are 64 bits wide: two different runs share one with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone, whole.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES_FOLDED = _CODES.copy()
_CODES_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_BYTES = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Every ASCII character but letters and digits ends a word.
PUNCTUATION = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` (exclusive), their bytes and each one's offset; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def counts_by_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of a block's marked bytes each text has."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def find_words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = WHITE_SPACE):
    """Start, end and text number of each word of a block."""
    solid = ~ends_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(offsets, starts, "right") - 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A hash of each word; ``fold`` takes A-Z as a-z."""
    return span_hashes((_CODES_FOLDED if fold else _CODES)[data], starts, ends)


def run_hashes(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words within one text, and the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(owner[:n] == owner[length - 1 :])
    runs = words[starts]
    for step in range(1, length):
        runs = runs * np.uint64(_BASE) + words[starts + step]
    return mix(runs), starts


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order, A-Z taken as a-z.

    A text with fewer than ``length`` words has its whole sequence as one shingle; a text
    without words, or null, has none.
    """
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, owner = find_words(data, offsets)
        words = hash_words(data, starts, ends, fold=True)
        counts = np.bincount(owner, minlength=last - first)
        heads = np.cumsum(counts) - counts
        runs, at = run_hashes(words, owner, length)
        bounds = np.searchsorted(at, np.append(heads, len(words)))
        short = {}
        for n in range(1, length):
            rows = np.flatnonzero(counts == n)
            whole = np.full(len(rows), n, np.uint64)
            for step in range(n):
                whole = whole * np.uint64(_BASE) + words[heads[rows] + step]
            short.update(zip(rows.tolist(), mix(whole), strict=True))
        for row in range(last - first):
            if row in short:
                yield np.array([short[row]], np.uint64)
            else:
                yield np.unique(runs[bounds[row] : bounds[row + 1]])
