"""One job for each operator: ``(spark, data_dir) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import benchmarks, credentials, licences, lines, mixing, passages, personal, quality, rules, similarity, urls
from cardsentry.llm.labels import held_out


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def labels_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels but for those kept to measure results on."""
    return read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by compression; a third of the ids is never learned from."""
    docs = read(spark, data_dir, "documents")
    found = quality.score(docs, quality.fit(docs, labels_to_learn(spark, data_dir)))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words the weighted training mix takes."""
    sizes = mixing.text_sizes(read(spark, data_dir, "documents"))
    taken = mixing.mix(sizes).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = mixing.source_targets(sizes)
    found = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).join(taken, "doc_id", "left")
    return found.select("doc_id", sizes["size"], "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by fixed limits and by rules learned from labels."""
    docs = read(spark, data_dir, "documents")
    learned = rules.fit(docs, labels_to_learn(spark, data_dir))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = rules.statistics(docs).withColumn("base_failed", failed)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, "base_failed", (~F.col("base_failed") & rules.verdict(learned)).alias("kept"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines went."""
    return lines.drop_repeated_runs(read(spark, data_dir, "documents").select("doc_id", "text"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host rules and by a list of hosts named after advertising."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_pages(pages, urls.advertising_hosts(pages))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return similarity.near_duplicates(read(spark, data_dir, "documents"), words=3, percent=90)


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.licences(read(spark, data_dir, "documents"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items with their last sentence as the answer and the rest as the question."""
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    items = read(spark, data_dir, "benchmark").select("item_id", F.col("text").cast("string"))
    question, answer = (F.regexp_extract("text", last, i) for i in (1, 2))
    return items.select("item_id", F.when(answer == "", F.col("text")).otherwise(question).alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a test item, with the items."""
    return benchmarks.leaked_items(read(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = personal.personal_spans(read(spark, data_dir, "documents"))
    return _digest(found, personal.CERTAIN)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the passwords, keys and tokens of every document."""
    found = credentials.secret_spans(read(spark, data_dir, "documents"))
    return _digest(found, credentials.KINDS[:3])


def _digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their places, and the places of all spans."""
    spans = F.col("spans")
    found_kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(found_kinds, k)) for k in kinds]
    counts = [(F.size(spans) - rest).cast("long").alias(f"n_{k}") for k, rest in zip(kinds, counts, strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal.spans_as_text(spans, *kinds), 256).alias("base_sha256"),
        personal.spans_as_text(spans).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 100 bytes that came before."""
    found = passages.drop_repeated_strings(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
