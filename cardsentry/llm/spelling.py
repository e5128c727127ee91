"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

The words go into two tries, one read forwards and one backwards, whose nodes have numbers.
Cutting a word in two gives a pair of numbers, the node of its beginning and that of its end;
leaving out the letter at the cut gives another.  Words that meet in a pair differ there and
nowhere else: two that left out a letter differ by that letter, and one that did is the other
with a letter more.  So neighbours are found exactly, by equal pairs of integers.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cardsentry.operators.lineage import materialize

#: What a word consists of, once A-Z are lower-cased.
LETTERS = r"[a-zÀ-ÿ]+"
#: Depth up to which a node's number is spelt out of its letters.  Words that agree further
#: are numbered in one task.
SHALLOW = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: How a word comes to a pair: cut in two, or with a letter left out whose equal follows, or another one.
CUT, LEFT_OUT_EARLY, LEFT_OUT = 0, 1, 2


def words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of letters in the texts; null texts have none."""
    text = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _paths(column: str):
    """Append each word's way through a trie: the numbers of its nodes, the root's first.

    Words come in order, so a word shares the nodes of the one before as far as they agree.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = TaskContext.get().partitionId() << 40
        last, path = "", np.zeros(1, np.int64)
        for batch in batches:
            paths = []
            for word in batch[column].to_pylist():
                agreed = len(os.path.commonprefix([last, word]))
                new = np.arange(free, free + len(word) - agreed)
                free += len(new)
                path, last = np.concatenate([path[: agreed + 1], new]), word
                number = -1
                for depth in range(min(SHALLOW, len(word) + 1)):
                    path[depth] = number
                    number = number * (1 << 21) - ord(word[depth]) if depth < len(word) else number
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], [*batch.schema.names, f"{column}_path"])

    return numbered


def _through_trie(found: DataFrame, column: str) -> DataFrame:
    sorted_words = found.withColumn("branch", F.left(column, F.lit(SHALLOW))).repartition("branch").sortWithinPartitions(column).drop("branch")
    return sorted_words.mapInArrow(_paths(column), StructType([*sorted_words.schema.fields, StructField(f"{column}_path", ArrayType(LongType()))]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes of each word, cut at every place and with every letter left out."""
    for batch in batches:
        ways = [batch[c].flatten().to_numpy() for c in ("word_path", "drow_path")]
        sizes = pc.list_value_length(batch["word_path"]).to_numpy().astype(np.int64)
        letters = np.frombuffer("\0".join([*batch["word"].to_pylist(), ""]).encode("utf-32-le"), np.uint32)
        # A word of n letters has n + 1 nodes in each trie, and as many letters with the end mark.
        rows = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        mirrored = (2 * ends - sizes)[rows] - 1 - np.arange(len(rows))
        inner = np.flatnonzero(letters != 0)
        early = letters[inner] == letters[inner + 1]
        heads, tails = ways[0], ways[1][mirrored]
        every = np.concatenate([rows, rows[inner]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([heads, heads[inner]])),
                pa.array(np.concatenate([tails, tails[inner + 1]])),
                batch["number"].take(pa.array(every)),
                batch["n"].take(pa.array(every)),
                pa.array(np.concatenate([np.full(len(rows), CUT, np.int8), np.where(early, LEFT_OUT_EARLY, LEFT_OUT).astype(np.int8)])),
            ],
            ["head", "tail", "number", "n", "kind"],
        )


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return ``number``, ``n_near`` and ``best`` for each word that has others one letter away.

    ``vocabulary`` has ``word``, ``n`` and ``number``, a number in the order of the words.
    ``best`` is the nearby word of the largest ``n``, then of the smallest number.  No more
    words than there are letters meet in a pair.
    """
    found = _through_trie(_through_trie(vocabulary.withColumn("drow", F.reverse("word")), "word"), "drow")
    pairs = found.mapInArrow(_pairs, "head long, tail long, number long, n long, kind byte")
    member = F.struct("number", "n", "kind")
    met = pairs.groupBy("head", "tail").agg(F.collect_list(member).alias("met")).where("size(met) > 1")
    near = F.expr(f"""transform(
        filter(met, o -> o.number != own.number and if(o.kind = {CUT} or own.kind = {CUT}, o.kind + own.kind = {LEFT_OUT}, true)),
        o -> named_struct('n', o.n, 'back', -o.number))""")
    return (
        met.select("met", F.explode("met").alias("own"))
        .select("own.number", near.alias("near"))
        .where("size(near) > 0")
        .groupBy("number")
        .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))
        .select("number", "n_near", F.struct((-F.col("best.back")).alias("number"), "best.n").alias("best"))
    )


def _ends(steps: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``number`` to the last; each round doubles the steps taken."""
    steps = materialize(steps)
    while True:
        onward = steps.select(F.col("number").alias("at"), F.col("form").alias("onward"))
        further = materialize(steps.join(onward, F.col("form") == F.col("at"), "left").select("number", "form", "onward"))
        steps = further.select("number", F.coalesce("onward", "form").alias("form"))
        if further.where("onward is not null").isEmpty():
            return steps


def variants(found: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each frequent word.

    ``found`` has a row with ``word`` for each occurrence; shorter and rarer words, and null,
    are left out.  Words are near when one letter put in, left out or replaced makes one the
    other.  ``form`` is the near word of the largest ``n``, at a tie the first in code-point
    order, if it is at least ``times`` as frequent; else null.  ``root`` is where the forms of
    forms end, or the word itself.
    """
    counted = found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    ordered = counted.repartitionByRange("word").sortWithinPartitions("word")
    vocabulary = materialize(ordered.withColumn("number", F.monotonically_increasing_id()))
    near = materialize(neighbours(vocabulary))
    judged = vocabulary.join(near, "number", "left")
    forms = judged.where(F.col("best.n") >= times * F.col("n")).select("number", F.col("best.number").alias("form"))
    names = vocabulary.select(F.col("number").alias("of"), "word", "n")
    form = forms.join(names, F.col("form") == F.col("of")).select("number", F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = _ends(forms).join(names, F.col("form") == F.col("of")).select("number", F.col("word").alias("root"))
    return (
        vocabulary.join(near.drop("best"), "number", "left")
        .join(form, "number", "left")
        .join(root, "number", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
