"""Passwords, keys and tokens left in texts.

Assignments, access keys and long hexadecimal strings are found by their form.  Other
strings are candidates when they are long; a window slides over each,
its character counts are updated by one in and one out, and a window whose Shannon entropy
is high for its class of characters gives the string away.  Words and known harmless forms
are let go.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Bits a character in a window of 20 that random strings of a class nearly always exceed.
LEAST_BITS = {"digits": 2.5, "hex": 2.9, "letters": 3.2, "one case": 3.4, "mixed": 3.6}
#: Harmless strings that look random: identifiers with fixed groups, and stand-ins for secrets.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"
    r"|.*(?:example|sample|placeholder|dummy|xxxx|1234567|abcdefg).*",
    re.IGNORECASE,
)
#: The letters that often follow each letter in words of English, German, French and Spanish.
_FOLLOWERS = {
    "a": "bcdegilmnoprstu", "b": "aeilou", "c": "aehiklortu", "d": "aeilorstu", "e": "abcdefghilmnopqrstuvwx",
    "f": "aefilortu", "g": "aeinrs", "h": "aehilnorst", "i": "abcdefglmnoprstvz", "k": "e", "l": "adeilostuy",
    "m": "abeiop", "n": "abcdefghiklnorstuv", "o": "bcdfilmnoprstuw", "p": "aefiloprt", "q": "u",
    "r": "acdegilmnorstuy", "s": "acehilopstuy", "t": "acehilnoprstuyz", "u": "abeilmnprstx", "v": "aei",
    "w": "ahi", "x": "t", "y": "pt", "z": "eu",
}
_PAIRS = {a + b for a, others in _FOLLOWERS.items() for b in others}
_RUN = re.compile(r"[a-z]+|[0-9]+")

_GAIN = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest entropy, in bits a character, of any ``window`` characters in a row."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _GAIN[n + 1] - _GAIN[n]
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _GAIN[n - 1] - _GAIN[n]
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def _worded(text: str) -> bool:
    """Whether a string consists of words and short numbers, joined or not.

    In words most letters are followed by one that often follows them, and letters and digits
    rarely take turns.
    """
    runs = list(_RUN.finditer(text.lower()))
    turns = sum(a.end() == b.start() for a, b in itertools.pairwise(runs))
    if 8 * turns > len(text) or any(len(r[0]) > 8 and r[0].isdigit() for r in runs):
        return False
    pairs = [a + b for r in runs if r[0].isalpha() for a, b in itertools.pairwise(r[0])]
    return sum(p in _PAIRS for p in pairs) >= 0.7 * len(pairs)


def _class(text: str) -> str:
    """The class in ``LEAST_BITS`` of a string's letters and digits."""
    own = re.sub("[^A-Za-z0-9]", "", text)
    if own.isdigit():
        return "digits"
    if own.isalpha():
        return "letters"
    if not own.strip("0123456789abcdefABCDEF"):
        return "hex"
    return "one case" if own in (own.lower(), own.upper()) else "mixed"


def _random(text: str) -> bool:
    """Whether a string holds a random-looking window and has no harmless form."""
    return highest_entropy(text) >= LEAST_BITS[_class(text)] and not ALLOWED.fullmatch(text) and not _worded(text)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind and end (exclusive) of each secret, in code points, in order."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end in found)
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and _random(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` (exclusive) in code points; spans come by
    start, then kind as in ``KINDS``.  ``random`` spans don't overlap others.  A null or
    empty text has an empty list.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_secrets(t.as_py())]
                for t in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.mapInArrow(spans, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
