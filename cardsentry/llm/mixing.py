"""A training mix that draws its sources by weight.

Each source's texts are strung together and packed into blocks of equally many words.  The
slots of a source are thrown into output shards at random, so a shard's source counts are a
multinomial draw, while a source as a whole gets exactly the words that it should.  A
pseudorandom permutation of its block numbers says which block fills which slot, and slots
and blocks are joined by that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsentry.operators.lineage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (3, 1, 2)
#: Parts of a source in which running sums are taken; a source may hold most of the table.
PARTS = 512
#: Slots that one row of a source unfolds into, and slots that a task makes, whatever their number.
SLOTS, TASK_SLOTS = 4096, 1 << 16
ROUNDS = 12


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def text_sizes(docs: DataFrame) -> DataFrame:
    """Count the words of each document once: ``doc_id``, ``source`` and ``size``, stored."""
    return materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words(F.col("text")).alias("size"))
    )


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``source_no`` for each source.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their code points, null
    last, share ``share`` times all words by ``WEIGHTS``.  A target stops at ``most`` times
    its source; what is left over goes to the others by weight.  The table has one row for
    each source, and so have the two windows that see it whole.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
        .withColumn("limit", most * F.col("source_size"))
    )
    # Sources reach their limits in the order of limit / weight.  One stops there if what the
    # earlier ones leave, shared by weight among the rest, would give it more.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
        .withColumn("level", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
        .select("source", "source_size", "target", "source_no")
    )


def permuted(number: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1, picked by ``key``.

    Each round pairs the numbers up and swaps a pair or leaves it, so every round, and all
    of them together, map the numbers one to one.
    """

    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, step), n) - x, n)
        return F.when(F.xxhash64(*key, step, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap)


def mix(sizes: DataFrame, block_words: int = 512, shard_blocks: int = 1024, seed: int = 0) -> DataFrame:
    """Return the pieces of the mix, each a run of words of one document.

    ``sizes`` is what ``text_sizes`` returns.  A piece has ``shard``, ``slot`` (a
    number that orders and tells apart the blocks of a shard), ``start`` (its first word's
    place in the block), ``doc_id``, ``first_word`` (from 0), ``n_words``, and its source's
    ``source_size`` and ``target``.  Blocks have ``block_words`` words but for a source's last.
    A source's words are all taken once before any is taken again.  Null is a source of its own;
    documents without a word are in no piece.  Rows that repeat a ``doc_id`` each count.
    Reruns give the same mix.
    """
    targets = materialize(source_targets(sizes))
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"]))
    sized = sized.select("doc_id", "size", "source_no", place.alias("place"), F.pmod(place, F.lit(PARTS)).alias("part"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    strung = (
        sized.withColumn("stop", F.sum("size").over(within))
        .join(parts, ["source_no", "part"])
        .select("doc_id", "size", "source_no", (F.col("base") + F.col("stop") - F.col("size")).alias("begin"))
    )
    last = F.expr(f"(begin + size - 1) div {block_words}")
    blocks = (
        strung.withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), last)))
        .withColumn("from", F.greatest("begin", F.col("block") * block_words))
        .withColumn("to", F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words))
        .select(
            "source_no",
            "block",
            "doc_id",
            (F.col("from") - F.col("begin")).alias("first_word"),
            (F.col("from") - F.col("block") * block_words).alias("start"),
            (F.col("to") - F.col("from")).alias("n_words"),
        )
    )
    # Slots unfold from a row for each source, so the size of that row says nothing of theirs.
    slots = _slots(targets, block_words, shard_blocks, seed).hint("merge")
    return (
        slots.join(blocks, ["source_no", "block"])
        .where("start < length")
        .select(
            "shard",
            "slot",
            "start",
            "doc_id",
            "first_word",
            F.least("n_words", F.col("length") - F.col("start")).alias("n_words"),
            "source_size",
            "target",
        )
    )


def _slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The slots of every source: which block fills each, how many of its words, and its shard.

    A source's last block may be short, so it comes last in each pass; the words of a
    source's slots then add up to its target.
    """
    total = F.sum("slots").over(Window.partitionBy())
    sources = (
        targets.where("source_size > 0")
        .withColumn("n_blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("passes", F.expr("wanted div source_size"))
        .withColumn("rest", F.expr("wanted % source_size"))
        .withColumn("slots", F.expr(f"passes * n_blocks + (rest + {block_words - 1}) div {block_words}"))
        .withColumn("shards", F.ceil(total / shard_blocks))
        .where("slots > 0")
    )
    # These few rows say nothing of the slots they unfold into, so the number of tasks is set here.
    tasks = 1 + (sources.agg(F.sum("slots")).first()[0] or 0) // TASK_SLOTS
    runs = sources.withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOTS})")))
    runs = runs.repartition(tasks, "source_no", "run")
    number = F.explode(F.expr(f"sequence(run * {SLOTS}, least(slots, (run + 1) * {SLOTS}) - 1)"))
    key = [F.lit(seed), F.col("source_no"), F.col("pass")]
    return (
        runs.withColumn("number", number)
        .withColumn("pass", F.expr("number div n_blocks"))
        .withColumn("turn", F.expr("number % n_blocks"))
        .withColumn("last", F.col("turn") == F.col("n_blocks") - 1)
        .withColumn("block", F.when(F.col("last"), F.col("turn")).otherwise(permuted(F.col("turn"), F.greatest(F.col("n_blocks") - 1, F.lit(1)), *key)))
        .withColumn("length", F.when(F.col("pass") < F.col("passes"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), F.expr(f"rest - turn * {block_words}"))))
        .withColumn("slot", F.xxhash64(F.lit(seed), F.lit("slot"), "source_no", "number"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_no", "number"), "shards"))
        .select("source_no", "block", "length", "shard", "slot", "source_size", "target")
    )


def mixed_texts(docs: DataFrame, **options: int) -> DataFrame:
    """Return the mix with its words: the columns of ``mix`` and ``text``, joined by spaces.

    Rows that repeat a ``doc_id`` are taken as one document, with the text whose hash is the
    smallest; those without a ``doc_id`` too.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string"), F.col("text").cast("string").alias("text"))
    version = F.xxhash64("text").alias("version")
    first = F.min(F.struct(version, "source", n_words(F.col("text")).alias("size"))).alias("first")
    pieces = mix(materialize(docs.groupBy("doc_id").agg(first).select("doc_id", "first.source", "first.size")), **options)
    columns = [F.col(c) for c in ("shard", "slot", "start", "first_word", "n_words", "source_size", "target")]
    wanted = pieces.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_list(F.struct(*columns)).alias("pieces"))
    texts = docs.groupBy("doc_id").agg(F.min(F.struct(version, "text")).alias("first")).select("doc_id", "first.text")
    # The lambda holds the words of a text once for all of its pieces.
    cut = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
        lambda words: F.transform(
            "pieces",
            lambda p: F.struct(p.alias("piece"), F.array_join(F.slice(words, p["first_word"].cast("int") + 1, p["n_words"].cast("int")), " ").alias("text")),
        ),
    )
    return (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
        .select("doc_id", F.explode(F.get(cut, F.lit(0))).alias("found"))
        .select("found.piece.shard", "found.piece.slot", "found.piece.start", "doc_id", "found.piece.first_word", "found.piece.n_words", "found.piece.source_size", "found.piece.target", "found.text")
    )
