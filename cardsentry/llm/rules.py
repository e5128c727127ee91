"""Quality rules that are learned from labelled statistics and read like rules.

Sequential covering finds conjunctions of thresholds that single out bad texts: each rule
is grown on two thirds of the labelled rows, pruned on the rest, and the rows it covers are
set aside before the next is grown.  The ordered list becomes one Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.hashing import WHITE_SPACE, counts_by_text, find_words, hash_words, run_hashes, text_blocks
from cardsentry.llm.labels import labelled_sample

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations"]
#: Words in a window whose repetition counts.
WINDOW = 5

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)


class Condition(NamedTuple):
    """One side of a threshold on a named feature."""

    feature: str
    above: bool
    threshold: float


def _repeated_words(runs: np.ndarray) -> int:
    """Words inside windows that occur at least twice in a text."""
    _, number, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(times) == len(runs):
        return 0
    edges = np.zeros(len(runs) + WINDOW + 1, np.int64)
    again = np.flatnonzero(times[number] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for first, last, data, offsets in text_blocks(batch["text"]):
            starts, ends, owner = find_words(data, offsets)
            words = np.bincount(owner, minlength=last - first)
            runs, at = run_hashes(hash_words(data, starts, ends, fold=False), owner, WINDOW)
            bounds = np.searchsorted(at, np.append(0, np.cumsum(words)))
            chars = counts_by_text(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
            found.append(
                np.column_stack(
                    [
                        words,
                        chars,
                        counts_by_text(_SYMBOL[data], offsets),
                        [_duplicate_lines(t.as_py()) for t in batch["text"].slice(first, last - first)],
                        [_repeated_words(runs[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)],
                        counts_by_text(_CAPITAL[data], offsets),
                        counts_by_text(data == ord("!"), offsets),
                    ]
                )
            )
        columns = np.concatenate(found).T if found else np.zeros((len(COUNTS), 0))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c.astype(np.int64)) for c in columns)], ["doc_id", *COUNTS])


def statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts in ``COUNTS`` for each row; a null text has zeros.

    ``n_repeat_words`` are words in five-word windows that occur twice or more in the text,
    ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features() -> dict[str, Column]:
    """Shares between counts that rules may set thresholds on; 0 where there are no words."""
    share = lambda part, whole: F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "duplicate_lines_per_word": share("n_dup_lines", "n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "exclamations_per_word": share("n_exclamations", "n_words"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def _fits(conditions: list[Condition], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    fits = np.ones(n, bool)
    for c in conditions:
        fits &= rows[c.feature] > c.threshold if c.above else rows[c.feature] <= c.threshold
    return fits


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the threshold with the highest information gain until only bad rows fit."""
    rule: list[Condition] = []
    fits = np.ones(len(bad), bool)
    while (~bad[fits]).any() and bad[fits].any() and len(rule) < 6:
        before, best = np.log2(bad[fits].mean()), (1e-9, None, fits)
        for name, x in rows.items():
            values = np.unique(x[fits])
            middles = (values[1:] + values[:-1]) / 2
            for threshold in np.unique(np.quantile(middles, np.linspace(0, 1, 65), method="nearest")) if len(middles) else ():
                for above in (True, False):
                    now = fits & ((x > threshold) == above)
                    if hits := int(bad[now].sum()):
                        gain = hits * (np.log2(hits / now.sum()) - before)
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(threshold)), now)
        if best[1] is None:
            break
        rule.append(best[1])
        fits = best[2]
    return rule


def learn(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9) -> list[list[Condition]]:
    """Ordered rules for bad rows; ends when a new rule is less precise than asked on unseen rows."""
    rules: list[list[Condition]] = []
    left = np.arange(len(bad))
    while bad[left].sum() >= 3:
        grow, prune = left[left % 3 != 0], left[left % 3 == 0]
        rule = _grow({k: x[grow] for k, x in rows.items()}, bad[grow])
        held = {k: x[prune] for k, x in rows.items()}

        def worth(conditions: list[Condition], held=held, prune=prune) -> tuple[float, int]:
            hit = bad[prune][_fits(conditions, held, len(prune))]
            return (hit.sum() + 0.5) / (len(hit) + 1), -len(conditions)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        covered = _fits(rule, {k: x[left] for k, x in rows.items()}, len(left))
        if not rule or bad[left][covered].mean() < precision:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[list[Condition]]:
    """Learn from the ``text`` of ``docs`` and the ``quality`` (0 bad) in ``labels``, by ``doc_id``.

    At most ``most_rows`` labelled rows are used, and only their statistics reach the driver.
    Without bad rows the list is empty, and nothing is rejected.
    """
    sample = labelled_sample(docs, labels, [F.col("quality").isNotNull()], most_rows)
    texts = sample.select(F.expr("doc_id * 2 + int(quality = 0)").alias("doc_id"), "text")
    named = features()
    table = statistics(texts).select("doc_id", *(c.alias(k) for k, c in named.items())).toPandas()
    table = table.iloc[np.lexsort([table[k] for k in named] + [table["doc_id"] * 2654435761 % 2**32])]
    return learn({k: table[k].to_numpy() for k in named}, (table["doc_id"] % 2 == 1).to_numpy())


def verdict(rules: list[list[Condition]]) -> Column:
    """True where the first rule that fits, if any, does not reject the row's statistics."""
    named, decision = features(), None
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            fits = fits & (named[c.feature] > c.threshold if c.above else named[c.feature] <= c.threshold)
        decision = (F if decision is None else decision).when(fits, F.lit(False))
    return F.lit(True) if decision is None else decision.otherwise(F.lit(True))
