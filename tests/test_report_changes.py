"""Reports that judge only what a run changed equal reports over the whole history."""

import dataclasses
import os
from collections import Counter

from pyspark.sql import functions as F

from cardsentry.operators.rules import report_rows, rule_hits, unreported
from cardsentry.plans import daily
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources.manifest import classify_deliveries
from cardsentry.sources.master import owner_view
from cardsentry.sources.tables import FeedTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_each_run_reports_what_a_full_evaluation_would(spark, data_root, monkeypatch):
    """Runs in order of arrival bring late lines, terminal moves and back-dated entries; then a passport runs out."""
    feeds = FeedTables.load(spark, os.path.join(data_root, "sf0.001"))
    files = classify_deliveries(feeds.inbox_files).where("file_date is not null")
    clients = feeds.bank_clients
    expired = F.when(F.abs(F.hash("client_id")) % 5 > 0, F.col("passport_valid_to")).otherwise(F.lit("2024-03-02").cast("date"))
    later = dataclasses.replace(feeds, bank_clients=clients.withColumn("passport_valid_to", expired))
    parts, judge = [], daily.cards_to_judge

    def watched(*args, **options):
        parts.append(judge(*args, **options))
        return parts[-1]

    monkeypatch.setattr(daily, "cards_to_judge", watched)
    wh = Warehouse.scratch(spark, "changes")
    ends = ["2024-04-10", "2024-05-05", "2024-05-20", "2024-07-01"]
    for number, end in enumerate(ends):
        master, before, when = later if number == 3 else feeds, wh.report(), f"2024-06-0{number + 1} 00:00:00"
        outcome = daily.process_deliveries(spark, wh, master, files=files.where(F.col("delivered_at") < end), report_dt=when)
        hits = rule_hits(wh.fact(), wh.dimension(), owner_view(master.bank_cards, master.bank_accounts, master.bank_clients), wh.blacklist())
        new = Counter(tuple(r) for r in outcome.report.collect())
        earlier = wh.read_with_partitions("report").where(F.col("run_id") != outcome.run_id).select(*before.columns)
        assert new == rows(unreported(report_rows(hits, daily.ts_literal(when)), earlier).select(*before.columns)) and new
    assert parts[0] is None and all(p is not None for p in parts[1:])


def test_files_loaded_without_a_report_are_judged_by_the_next(spark, data_root):
    feeds = FeedTables.load(spark, os.path.join(data_root, "sf0.001"))
    files = classify_deliveries(feeds.inbox_files).where("file_date is not null")
    wh = Warehouse.scratch(spark, "unreported")
    for end, with_report in (("2024-04-10", True), ("2024-05-05", False), ("2024-07-01", True)):
        daily.process_deliveries(spark, wh, feeds, files=files.where(F.col("delivered_at") < end), with_report=with_report)
    whole = Warehouse.scratch(spark, "whole")
    daily.process_deliveries(spark, whole, feeds)
    passport = F.col("passport").isNotNull()
    assert rows(wh.report().where(passport).distinct()) == rows(whole.report().where(passport).distinct())


def test_only_few_cards_are_picked_out(spark):
    def cards(*names):
        return spark.createDataFrame([(n,) for n in names], "card_num string")

    bank = cards("a", "b", "c", "d")
    assert daily.are_most_cards(cards("a", "b", "unknown"), bank)
    assert not daily.are_most_cards(cards("a", "unknown", "other", "third"), bank)


def test_a_run_that_brings_most_cards_judges_the_fact_as_it_is(spark, data_root, monkeypatch):
    feeds = FeedTables.load(spark, os.path.join(data_root, "sf0.001"))
    files = classify_deliveries(feeds.inbox_files).where("file_date is not null")
    plans, judge = [], daily.rule_hits
    monkeypatch.setattr(daily, "rule_hits", lambda fact, *rest: plans.append(fact._jdf.queryExecution().toString()) or judge(fact, *rest))
    wh = Warehouse.scratch(spark, "most")
    for end in ("2024-04-10", "2024-07-01"):
        daily.process_deliveries(spark, wh, feeds, files=files.where(F.col("delivered_at") < end))
    assert len(plans) == 2 and not any("LeftSemi" in plan for plan in plans)
