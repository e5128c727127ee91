"""Whole-file validation, the repeated-id fixpoint, and dimension merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.operators.merges import new_rows, replay_dimension, scd1
from cardsentry.operators.validate import validate_transaction_files
from cardsentry.sources.feeds import transaction_lines
from cardsentry.sources.manifest import classify_deliveries


def _inbox(spark, n):
    rows = [
        (f"f{i}", "rc", f"transactions_{i:02d}032021.txt", 1, dt.datetime(2021, 3, i, 23)) for i in range(1, n + 1)
    ]
    return spark.createDataFrame(rows, "file_id string, inbox string, file_name string, size_bytes bigint, delivered_at timestamp_ntz")


def _lines(spark, spec):
    rows = []
    for file_id, ids in spec.items():
        for tid in ids:
            amount = "1.234,56" if tid == "BAD" else "10,00"
            rows.append((file_id, "E" if tid == "BAD" else tid, "2021-03-01 10:00:00", amount, "K1", "PAYMENT", "SUCCESS", "T1"))
    return spark.createDataFrame(
        rows,
        "file_id string, transaction_id string, transaction_date string, amount string, card_num string, "
        "oper_type string, oper_result string, terminal string",
    )


def test_repeated_new_ids_need_an_earlier_accepted_holder(spark):
    spec = {
        "f1": ["A"],
        "f2": ["A", "A", "B"],
        "f3": ["B", "B"],
        "f4": ["C", "C"],
        "f5": ["C", "D", "D"],
        "f6": ["D", "D"],
        "f7": ["E", "BAD"],
        "f8": ["E", "E"],
    }
    files = classify_deliveries(_inbox(spark, len(spec)))
    verdicts, reasons = validate_transaction_files(files, transaction_lines(files, _lines(spark, spec)))
    got = {r["file_id"]: (r["accepted"], r["reason"], r["bad_lines"]) for r in verdicts.collect()}
    assert got == {
        "f1": (True, None, 0),
        "f2": (True, None, 0),
        "f3": (True, None, 0),
        "f4": (False, "repeated_new_id", 2),
        "f5": (False, "repeated_new_id", 2),
        "f6": (False, "repeated_new_id", 2),
        "f7": (False, "bad_amount", 2),
        "f8": (False, "repeated_new_id", 2),
    }
    bad = sorted((r["file_id"], r["reason"]) for r in reasons.where(F.col("reason").isNotNull()).collect())
    assert ("f7", "bad_amount") in bad and ("f7", "repeated_new_id") in bad


def test_known_ids_resolve_repeats(spark):
    spec = {"f1": ["X", "X"]}
    files = classify_deliveries(_inbox(spark, 1))
    known = spark.createDataFrame([("X",)], "trans_id string")
    verdicts, _ = validate_transaction_files(files, transaction_lines(files, _lines(spark, spec)), known)
    assert verdicts.first()["accepted"]


def test_insert_only_merge_is_idempotent(spark):
    target = spark.createDataFrame([("1", 1), ("2", 2)], "k string, v int")
    batch = spark.createDataFrame([("2", 20), ("3", 3)], "k string, v int")
    inserted = new_rows(target, batch, ["k"])
    assert [tuple(r) for r in inserted.collect()] == [("3", 3)]
    assert new_rows(target.unionByName(inserted), batch, ["k"]).count() == 0


def test_scd1_actions(spark):
    ts = dt.datetime(2021, 1, 1)
    target = spark.createDataFrame(
        [("T1", "ATM", "A", "x", ts, ts), ("T2", "POS", "B", "y", ts, ts), ("T3", "POS", "C", None, ts, ts)],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "create_dt timestamp_ntz, update_dt timestamp_ntz",
    )
    batch = spark.createDataFrame(
        [("T1", "ATM", "A", "x"), ("T3", "POS", "C", "z"), ("T4", "ATM", "D", "w")],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string",
    )
    run = dt.datetime(2021, 3, 1)
    out = {
        r["terminal_id"]: r
        for r in scd1(target, batch, "terminal_id", ["terminal_type", "terminal_city", "terminal_address"], F.lit(run)).collect()
    }
    assert out["T1"]["action"] == "unchanged" and out["T1"]["update_dt"] == ts
    assert out["T2"]["action"] == "kept"
    assert out["T3"]["action"] == "updated" and out["T3"]["create_dt"] == ts and out["T3"]["update_dt"] == run
    assert out["T4"]["action"] == "inserted" and out["T4"]["create_dt"] == run == out["T4"]["update_dt"]


def test_replay_counts_a_change_back(spark):
    days = [dt.datetime(2021, 3, d) for d in (1, 2, 3, 4)]
    rows = [
        ("m1", "T1", "A", days[0], 1),
        ("m2", "T1", "B", days[1], 2),
        ("m3", "T1", "A", days[2], 3),
        ("m4", "T1", "A", days[3], 4),
    ]
    listings = spark.createDataFrame(
        rows, "file_id string, terminal_id string, terminal_city string, delivered_at timestamp_ntz, o int"
    )
    dim, changes = replay_dimension(None, listings, "terminal_id", ["terminal_city"], order="o", stamp="delivered_at")
    r = dim.first()
    assert r["terminal_city"] == "A" and r["create_dt"] == days[0] and r["update_dt"] == days[2]
    assert sorted((c["file_id"], c["change"]) for c in changes.collect()) == [
        ("m1", "inserted"), ("m2", "updated"), ("m3", "updated")
    ]
