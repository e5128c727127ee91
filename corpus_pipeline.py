"""From a table of documents to a training mix, in stages that are stored one by one.

Each stage takes the documents that the one before kept, so a run that stops can go on from
the last stored stage, and each stage can be looked at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import benchmarks, jobs, lines, mixing, quality, similarity
from cardsentry.operators.lineage import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier takes for bad."""
    model = quality.fit(docs, jobs.labels_to_learn(spark, sf_dir))
    return quality.keep_good(docs, model)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that consist of them go."""
    cut = lines.drop_repeated_runs(docs)
    left = cut.where((F.col("cut_lines") == 0) | F.col("text").rlike(mixing.WORD))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("cut_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that nearly agree, keep the one with the smallest id."""
    groups = similarity.near_duplicates(docs)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmarks.leaked_items(docs, jobs.benchmark_items(spark, sf_dir))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the rest into blocks and mix the sources by weight."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_tests),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is stored as Parquet and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
