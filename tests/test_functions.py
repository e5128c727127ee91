"""Column expressions: amounts, times, blanks, names and delivery names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardsentry.functions import (
    amount_is_valid,
    blank_to_null,
    full_name,
    parse_amount,
    parse_timestamp,
)
from cardsentry.sources.manifest import file_manifest


def test_amounts(spark):
    cases = [
        ("1 234,56", Decimal("1234.56"), True),
        ("12.5", Decimal("12.50"), True),
        ("1,005", Decimal("1.01"), True),
        ("-1,005", Decimal("-1.01"), True),
        ("1e3", Decimal("1000.00"), True),
        ("12 345,67", Decimal("12345.67"), True),
        ("1.234,56", None, False),
        ("abc", None, False),
        ("12345678901234567", None, False),
        ("1\u00a0234,56", None, False),  # inner no-break space
        ("", None, True),
        ("   ", None, True),
        (None, None, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    rows = df.select(
        "raw", parse_amount(F.col("raw")).alias("v"), amount_is_valid(F.col("raw")).alias("ok")
    ).collect()
    got = {r["raw"]: (r["v"], r["ok"]) for r in rows}
    for raw, value, ok in cases:
        assert got[raw] == (value, ok), raw


def test_timestamps_are_strict(spark):
    cases = [
        ("2021-03-01 00:10:00", "2021-03-01 00:10:00"),
        ("2021-02-30 00:00:00", None),
        ("01.03.2021 10:00", None),
        ("2021-03-01T00:10:00", None),
        ("2021-03-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = {
        r["raw"]: (None if r["t"] is None else r["t"].strftime("%Y-%m-%d %H:%M:%S"))
        for r in df.select("raw", parse_timestamp(F.col("raw")).alias("t")).collect()
    }
    for raw, want in cases:
        assert got[raw] == want, raw


def test_blank_and_names(spark):
    df = spark.createDataFrame(
        [("007", "A", "B", "C"), ("  ", "A", "B", None), ("x ", "Ivanov", "Ivan", "Ivanovich")],
        "v string, l string, f string, p string",
    )
    rows = df.select(
        blank_to_null(F.col("v")).alias("v"),
        full_name(F.col("l"), F.col("f"), F.col("p")).alias("fio"),
    ).collect()
    assert [r["v"] for r in rows] == ["007", None, "x "]
    assert [r["fio"] for r in rows] == ["A B C", None, "Ivanov Ivan Ivanovich"]


def test_manifest_names_and_order(spark):
    names = [
        ("f1", "transactions_01032021.txt", "2021-03-02 10:00:00"),
        ("f2", "terminals_01032021.xlsx", "2021-03-02 11:00:00"),
        ("f3", "passport_blacklist_01032021.xlsx", "2021-03-02 12:00:00"),
        ("f4", "transactions_01032021.txt.backup", "2021-03-02 10:00:00"),
        ("f5", "Transactions_01032021.txt", "2021-03-02 10:00:00"),
        ("f6", "notes.txt", "2021-03-02 10:00:00"),
        ("f7", "transactions_31022021.txt", "2021-03-02 10:00:00"),
        ("f8", "transactions_31012021.txt", "2021-03-02 09:00:00"),
        ("f9", "transactions-01032021.txt", "2021-03-02 09:00:00"),
        ("f10", "terminals_01032021.xls", "2021-03-02 09:00:00"),
    ]
    inbox = spark.createDataFrame(
        [(i, "rc", n, 1, t) for i, n, t in names],
        "file_id string, inbox string, file_name string, size_bytes bigint, delivered_at string",
    ).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    rows = file_manifest(inbox).orderBy("seq").collect()
    assert [r["file_id"] for r in rows] == ["f8", "f3", "f2", "f1", "f7"]
    assert [r["seq"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[-1]["file_date"] is None


def test_conform_binds_by_name_and_rejects_long_text(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql import types as T

    from cardsentry.schemas import conform

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType())])
    df = spark.createDataFrame([("7", "xy", "extra")], "n string, a string, z string")
    assert [tuple(r) for r in conform(df, schema, {"a": 5}).collect()] == [("xy", 7)]
    with pytest.raises(PySparkException):
        conform(df, schema, {"a": 1}).collect()


def test_blank_text(spark):
    blank = ["", " ", "\t \n", "\r\n", "\x0b\f", "\x85", " \u2028"]
    full = ["x", " x", "\u00a0", "\x85 ", "\x00", "\x7f", "\u0416"]
    df = spark.createDataFrame([(t,) for t in [*blank, *full, None]], "v string")
    kept = {r["v"] for r in df.where(blank_to_null(F.col("v")).isNotNull()).collect()}
    assert kept == set(full)


def test_stored_lines_keep_their_raw_text(spark):
    from cardsentry.sources.feeds import check_lines, store_lines

    # Made-up lines: a good one, blank fields, and times that are odd or no times.
    lines = [
        ("1", "2024-03-01 10:00:00", "1 234,50", "K", "PAY", "SUCCESS", "T"),
        ("  ", " ", "\t", "", " ", None, " "),
        ("2", "0000-01-01 00:00:00", "x", "K ", "PAY", "REJECT", "T"),
        ("3", "0999-01-01 00:00:00", "1e3", " K", "PAY", "REJECT", "T"),
        ("4", "2024-02-30 00:00:00", "\u0661", "K", "PAY", "REJECT", "T"),
    ]
    names = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]
    checked = check_lines(spark.createDataFrame(lines, ", ".join(f"{n} string" for n in names)), ())
    stored = store_lines(checked)
    assert stored.columns == checked.columns
    raw = [f"raw_{n}" for n in names]
    assert {tuple(r) for r in stored.select(raw).collect()} == set(lines)
    reasons = {r["raw_transaction_id"]: r["line_reason"] for r in stored.select("raw_transaction_id", "line_reason").collect()}
    assert (reasons["1"], reasons["  "], reasons["2"], reasons["4"]) == (None, "bad_id", "bad_amount", "bad_time")


def test_first_versions_of_rare_keys(spark):
    from cardsentry.operators.merges import first_versions

    rows = [("a", 2, "late"), ("a", 1, "first"), ("b", 5, "only"), ("c", 3, "twice"), ("c", 3, "twice")]
    df = spark.createDataFrame(rows, "k string, place int, v string")
    want = {("a", "first", 1), ("b", "only", 1), ("c", "twice", 2)}
    found = first_versions(df, ["k"], F.col("place"), ["v"], "n", often=False)
    assert {tuple(r) for r in found.collect()} == want
    for often in (True, False):
        found = first_versions(df, ["k"], F.col("place"), ["v"], often=often)
        assert sorted(tuple(r) for r in found.collect()) == sorted(w[:2] for w in want)


def test_first_versions_are_dealt_by_key_once(spark, capsys):
    from cardsentry.operators.merges import first_versions

    rows = spark.range(9).select((F.col("id") % 4).alias("k"), "id")
    first_versions(rows, ["k"], F.col("id"), ["id"], "n", often=False).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_elapsed_seconds_are_exact(spark):
    from datetime import datetime
    from decimal import Decimal

    from cardsentry.functions.timeparse import epoch_seconds

    times = ["0001-01-01 00:00:00", "1969-12-31 23:59:59.25", "1970-01-01 00:00:00", "2024-02-29 12:30:01.000001", "9999-12-31 23:59:59.999999"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    found = {r["t"]: r["s"] for r in df.select("t", epoch_seconds(F.col("t").cast("timestamp_ntz")).alias("s")).collect()}
    for t in times:
        since = datetime.fromisoformat(t) - datetime(1970, 1, 1)
        assert found[t] == Decimal(since.days * 86400 + since.seconds) + Decimal(since.microseconds) / 10**6
