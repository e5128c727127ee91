"""Plan checks: the report shuffles the fact once for all rules and reads only what they need."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardsentry.functions.amount import amount_is_valid
from cardsentry.functions.timeparse import parse_timestamp
from cardsentry.operators import sequence
from cardsentry.operators.rules import report_rows, rule_hits
from cardsentry.plans.analytics import card_velocity
from cardsentry.plans.daily import process_deliveries
from cardsentry.plans.warehouse import Warehouse
from cardsentry.schemas import FILE_NAME_PATTERNS
from cardsentry.sources.master import owner_view
from cardsentry.sources.tables import FeedTables


def _plan(df) -> str:
    """The plan that ran, exchanges found in common included."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_report_plan_shape(spark, data_root, monkeypatch):
    feeds = FeedTables.load(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse.scratch(spark, "plan")
    process_deliveries(spark, wh, feeds, with_report=False)
    owners = owner_view(feeds.bank_cards, feeds.bank_accounts, feeds.bank_clients)
    # The look-back stores its rows, so the report takes two plans.
    plans, store = [], sequence.materialize
    monkeypatch.setattr(sequence, "materialize", lambda df: plans.append(_plan(df)) or store(df))
    hits = rule_hits(wh.fact(), wh.dimension(), owners, wh.blacklist())
    plans.append(_plan(report_rows(hits, F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))))
    plan = "\n".join(plans)
    fact_scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "trans_id" in ln and "cardsentry-warehouse" in ln]
    assert len(fact_scans) == 1, plan
    assert plan.count("Exchange rangepartitioning") == 1, plan
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden
    # Only the columns the rules need are read from the fact.
    read_schema = fact_scans[0].split("ReadSchema:")[1]
    assert "oper_type" not in read_schema and "load_dt" not in read_schema, read_schema


def test_the_report_does_not_depend_on_the_number_of_partitions(spark, data_root):
    from collections import Counter

    from cardsentry.plans.loads import backlog_state

    st = backlog_state(FeedTables.load(spark, os.path.join(data_root, "sf0.001")))
    when = F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    usual, reports = spark.conf.get("spark.sql.shuffle.partitions"), []
    for parts in (usual, "3"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        hits = rule_hits(st.fact, st.dimension, st.owners, st.blacklist)
        reports.append(Counter(tuple(r) for r in report_rows(hits, when).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert reports[0] == reports[1] and reports[0]


def test_velocity_leaves_out_rows_without_a_card(spark):
    rows = [("K", "2024-03-01 10:00:00", None)] * 6 + [(None, "2024-03-01 10:00:00", "REJECT")] * 9
    fact = spark.createDataFrame(rows, "card_num string, trans_date string, oper_result string")
    found = card_velocity(fact.withColumn("trans_date", F.col("trans_date").cast("timestamp_ntz"))).collect()
    assert [(r["card_num"], r["transactions"], r["rejections"]) for r in found] == [("K", 6, 0)]


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    texts = spark.createDataFrame([("12,50", "2024-03-01 10:00:00", "transactions_01032024.txt")], "a string, t string, n string")
    for end, valid in (("", True), ("\n", False)):
        row = texts.select(*(F.concat(c, F.lit(end)).alias(c) for c in texts.columns))
        found = row.select(amount_is_valid(F.col("a")), parse_timestamp(F.col("t")).isNotNull(), F.col("n").rlike(FILE_NAME_PATTERNS["transactions"]))
        assert tuple(found.first()) == (valid,) * 3
