"""Per-card look-back equals a brute-force sort per card."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators import sequence
from cardsentry.operators.sequence import look_back

SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("amt", T.IntegerType()),
    ]
)


def _rows(seed: int = 7):
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        # One busy card, a few ordinary ones, a null card and some null times.
        card = rng.choice(["HOT"] * 6 + ["K1", "K2", "K3", None])
        minute = rng.randint(0, 300)
        ts = None if rng.random() < 0.03 else start + dt.timedelta(minutes=minute, seconds=rng.choice([0, 0, 30]))
        rows.append((f"{i:05d}", card, ts, rng.randint(1, 50)))
    return rows


def _expected(rows, depth):
    by_card = {}
    for r in rows:
        by_card.setdefault(r[1], []).append(r)
    out = {}
    for card, items in by_card.items():
        items.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))
        for pos, r in enumerate(items):
            prev = [items[pos - k] if pos - k >= 0 else None for k in range(1, depth + 1)]
            out[r[0]] = (
                pos + 1,
                tuple(p[3] if p else None for p in prev),
                tuple(p[2] if p else None for p in prev),
            )
    return out


def _check(df, rows, depth):
    want = _expected(rows, depth)
    got = {
        r["trans_id"]: (
            r["rn"],
            tuple(r[f"amt_{k}"] for k in range(1, depth + 1)),
            tuple(r[f"trans_date_{k}"] for k in range(1, depth + 1)),
        )
        for r in df.collect()
    }
    assert got == want


def test_look_back_equals_brute_force(spark):
    for seed in (7, 11):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        _check(look_back(df, {"amt": 3, "trans_date": 3}, with_position=True), rows, 3)


def test_partitions_with_few_rows_hand_them_on(spark):
    rows = _rows(3)[:11]
    df = spark.createDataFrame(rows, SCHEMA)
    _check(look_back(df, {"amt": 3, "trans_date": 3}, with_position=True), rows, 3)
    assert look_back(df.limit(0), {"amt": 3}, with_position=True).count() == 0


def test_one_card_in_one_minute_is_split(spark):
    minute = F.lit("2024-03-01 10:00:00").cast("timestamp_ntz")
    df = spark.range(200_000).select(
        F.format_string("%06d", "id").alias("trans_id"), F.lit("K").alias("card_num"), minute.alias("trans_date"), F.col("id").alias("amt")
    )
    found = look_back(df, {"amt": 2}, with_position=True)
    wrong = (F.col("rn") != F.col("amt") + 1) | ~F.col("amt_1").eqNullSafe(F.when(F.col("amt") > 0, F.col("amt") - 1))
    wrong = wrong | ~F.col("amt_2").eqNullSafe(F.when(F.col("amt") > 1, F.col("amt") - 2))
    assert found.where(wrong).isEmpty()
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 100_000


def test_busy_cards_are_ordered_in_ranges(spark, monkeypatch):
    for limit in (0, 100):
        monkeypatch.setattr(sequence, "BUSY_ROWS", limit)
        for rows in (_rows(7), _rows(3)[:11]):
            _check(look_back(spark.createDataFrame(rows, SCHEMA), {"amt": 3, "trans_date": 3}, with_position=True), rows, 3)


def test_ordinary_cards_are_not_stored_again(spark, capsys):
    look_back(spark.createDataFrame(_rows(), SCHEMA), {"amt": 1}).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "FileScan" not in plan
