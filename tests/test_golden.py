"""Two business days through the warehouse, run by run.

All names, passports, phones and amounts below are made up for the test.  The
scenario covers the boundaries of every rule: a passport good on its expiry day
and blocked on its entry day, the last valid contract day, a city hop of exactly
one hour and one a second too late, an unknown terminal and a null city breaking
pairs, a terminal move that flags an old transaction, an amount-guessing burst
across midnight and files, repeated blacklist entries, a null passport reported
again on every run, an id re-sent with another amount, and a re-delivery.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsentry.plans.daily import process_deliveries
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources.tables import FeedTables

DAY1, DAY2 = "01032021", "02032021"

TXN_DAY1 = [
    ("101", "2021-03-01 23:59:59", "100,00", "K2", "SUCCESS", "T1"),
    ("102", "2021-03-01 00:00:00", "100,00", "K3", "SUCCESS", "T1"),
    ("103", "2021-03-01 12:00:00", "100,00", "K4", "SUCCESS", "T1"),
    ("104", "2021-03-01 12:00:00", "100,00", "K5", "REJECT", "T1"),
    ("105", "2021-03-01 10:00:00", "100,00", "K1", "SUCCESS", "T1"),
    ("106", "2021-03-01 11:00:00", "100,00", "K1", "SUCCESS", "T2"),
    ("107", "2021-03-01 12:00:01", "100,00", "K1", "SUCCESS", "T1"),
    ("108", "2021-03-01 12:10:00", "100,00", "K1", "SUCCESS", "T9"),
    ("109", "2021-03-01 12:20:00", "100,00", "K1", "SUCCESS", "T2"),
    ("110", "2021-03-01 12:25:00", "100,00", "K1B", "SUCCESS", "T1"),
    ("111", "2021-03-01 12:30:00", "100,00", "K1B", "SUCCESS", "T3"),
    ("112", "2021-03-01 23:50:00", "4 000,00", "K1", "REJECT", "T1"),
    ("113", "2021-03-01 23:55:00", "3 000,00", "K1", "REJECT", "T1"),
    ("114", "2021-03-01 23:59:00", "2 000,00", "K1", "REJECT", "T1"),
]
TXN_DAY2 = [
    ("201", "2021-03-02 00:10:00", "1 000,50", "K1", "SUCCESS", "T1"),
    ("202", "2021-03-02 00:00:00", "100,00", "K2", "SUCCESS", "T1"),
    ("203", "2021-03-02 09:00:00", "100,00", "K3", "SUCCESS", "T1"),
    ("204", "2021-03-02 09:00:00", "100,00", "K4", "SUCCESS", "T1"),
    ("205", "2021-03-02 09:00:00", "100,00", "K9", "SUCCESS", "T1"),
    ("206", "2021-03-02 15:00:00", "300,00", "K1B", "REJECT", "T1"),
    ("207", "2021-03-02 15:01:00", "200,00", "K1B", "REJECT", "T1"),
    ("208", "2021-03-02 15:02:00", "200,00", "K1B", "REJECT", "T1"),
    ("209", "2021-03-02 15:03:00", "100,00", "K1B", "SUCCESS", "T1"),
    ("105", "2021-03-01 10:00:00", "999,00", "K1", "SUCCESS", "T1"),
]
TERMINALS = {
    DAY1: [("T1", "ATM", "Alpha", "1 Main St"), ("T2", "POS", "Beta", "2 Main St"), ("T3", "POS", "Alpha", "3 Main St")],
    DAY2: [("T1", "ATM", "Alpha", "1 Main St"), ("T3", "POS", "Gamma", "3 Main St"), ("T4", "ATM", "Beta", "4 Main St")],
}
BLACKLIST = {
    DAY1: [("2021-03-01 00:00:00", "P3")],
    DAY2: [("2021-03-01 00:00:00", "P3"), ("2021-03-02 00:00:00", "P3")],
}


def _deliveries(day: str, suffix: str, hour: int):
    stamp = f"2021-03-{int(day[:2]) + 1:02d} {hour:02d}:00:00"
    return [
        (f"b{day}{suffix}", "rc0", f"passport_blacklist_{day}.xlsx", 10, stamp),
        (f"m{day}{suffix}", "rc0", f"terminals_{day}.xlsx", 10, stamp),
        (f"t{day}{suffix}", "rc0", f"transactions_{day}.txt", 10, stamp),
    ]


def _feeds(spark, deliveries):
    inbox = spark.createDataFrame(
        deliveries, "file_id string, inbox string, file_name string, size_bytes bigint, delivered_at string"
    ).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    txn, term, bl = [], [], []
    for file_id, _, name, _, _ in deliveries:
        day = name.split("_")[-1][:8]
        if name.startswith("transactions"):
            for t in TXN_DAY1 if day == DAY1 else TXN_DAY2:
                txn.append((file_id, t[0], t[1], t[2], t[3], "PAYMENT", t[4], t[5]))
        elif name.startswith("terminals"):
            term += [(file_id, *r) for r in TERMINALS[day]]
        else:
            bl += [(file_id, d, p) for d, p in BLACKLIST[day]]
    txn_df = spark.createDataFrame(
        txn,
        "file_id string, transaction_id string, transaction_date string, amount string, "
        "card_num string, oper_type string, oper_result string, terminal string",
    )
    term_df = spark.createDataFrame(
        term, "file_id string, terminal_id string, terminal_type string, terminal_city string, terminal_address string"
    )
    bl_df = spark.createDataFrame(bl, "file_id string, entry_date string, passport string").withColumn(
        "entry_date", F.col("entry_date").cast("timestamp_ntz")
    )
    clients = spark.createDataFrame(
        [
            ("C1", "Иванов", "Иван", "Иванович", "P1", "2030-01-01", "+70000000001"),
            ("C2", "Petrova", "Anna", "Sergeevna", "P2", "2021-03-01", "+70000000002"),
            ("C3", "Sidorov", "Oleg", None, "P3", None, "+70000000003"),
            ("C4", "Orlova", "Vera", "Pavlovna", "P4", "2030-01-01", "+70000000004"),
            ("C5", "Belov", "Lev", "Ilyich", None, "2030-01-01", "+70000000005"),
        ],
        "client_id string, last_name string, first_name string, patronymic string, "
        "passport_num string, passport_valid_to string, phone string",
    ).withColumn("passport_valid_to", F.col("passport_valid_to").cast("date"))
    accounts = spark.createDataFrame(
        [("A1", "2030-01-01", "C1"), ("A2", None, "C2"), ("A3", "2030-01-01", "C3"),
         ("A4", "2021-03-01", "C4"), ("A5", "2021-02-28", "C5")],
        "account_num string, valid_to string, client string",
    ).withColumn("valid_to", F.col("valid_to").cast("date"))
    cards = spark.createDataFrame(
        [("K1", "A1"), ("K1B", "A1"), ("K2", "A2"), ("K3", "A3"), ("K4", "A4"), ("K5", "A5")],
        "card_num string, account_num string",
    )
    return FeedTables(inbox, txn_df, term_df, bl_df, clients, accounts, cards)


def _report_keys(df):
    return Counter(
        (r["event_dt"].strftime("%m-%d %H:%M:%S"), r["passport"], r["event_type"]) for r in df.collect()
    )


@pytest.fixture(scope="module")
def runs(spark):
    wh = Warehouse.scratch(spark, "golden")
    day1 = _deliveries(DAY1, "", 6)
    day2 = _deliveries(DAY2, "", 6)
    again = _deliveries(DAY2, "r", 9)
    out = []
    for i, listing in enumerate([day1, day1 + day2, day1 + day2 + again, day1 + day2 + again]):
        feeds = _feeds(spark, listing)
        result = process_deliveries(spark, wh, feeds, report_dt=f"2021-03-0{i + 2} 07:00:00")
        out.append(
            {
                "processed": result.processed,
                "added": _report_keys(result.report),
                "fact": wh.fact().count(),
                "report": wh.report().count(),
                "dim": {r["terminal_id"]: r.asDict() for r in wh.dimension().collect()},
                "fio": {r["event_type"]: r["fio"] for r in result.report.collect()},
                "amt105": wh.fact().where("trans_id = '105'").first()["amt"],
            }
        )
    return out


def test_run1(runs):
    r = runs[0]
    assert r["fact"] == 14
    assert r["added"] == Counter(
        {("03-01 00:00:00", "P3", "passport"): 1, ("03-01 12:00:00", None, "contract"): 1,
         ("03-01 11:00:00", "P1", "city"): 1}
    )
    assert r["fio"]["passport"] is None


def test_run2(runs):
    r = runs[1]
    assert r["fact"] == 23
    assert r["added"] == Counter(
        {
            ("03-01 12:00:00", None, "contract"): 1,
            ("03-01 12:30:00", "P1", "city"): 1,
            ("03-02 00:10:00", "P1", "amount"): 1,
            ("03-02 00:00:00", "P2", "passport"): 1,
            ("03-02 09:00:00", "P3", "passport"): 2,
            ("03-02 09:00:00", "P4", "contract"): 1,
        }
    )
    assert r["report"] == 10
    assert str(r["amt105"]) == "100.00"
    t3, t4, t2 = r["dim"]["T3"], r["dim"]["T4"], r["dim"]["T2"]
    assert t3["terminal_city"] == "Gamma" and t3["update_dt"] > t3["create_dt"]
    assert t4["create_dt"] == t4["update_dt"]
    assert t2["terminal_city"] == "Beta"


def test_run3_redelivery(runs):
    r = runs[2]
    assert r["processed"]
    assert r["fact"] == 23
    assert r["added"] == Counter({("03-01 12:00:00", None, "contract"): 1})
    assert r["report"] == 11


def test_run4_nothing_pending(runs):
    r = runs[3]
    assert not r["processed"]
    assert r["fact"] == 23 and r["report"] == 11 and not r["added"]


def test_create_tables_is_idempotent(spark):
    wh = Warehouse.scratch(spark, "create")
    wh.create_tables()
    wh.create_tables()
    assert wh.fact().count() == 0 and wh.report().count() == 0
    assert wh.dimension().count() == 0 and wh.marks().count() == 0
    assert wh.read_staging("stg_transactions").columns[0] == "transaction_id"


def test_dedupe_reports_each_hit_once(spark):
    wh = Warehouse.scratch(spark, "golden-dedupe")
    day1 = _deliveries(DAY1, "", 6)
    day2 = _deliveries(DAY2, "", 6)
    again = _deliveries(DAY2, "r", 9)
    totals = []
    for i, listing in enumerate([day1, day1 + day2, day1 + day2 + again]):
        process_deliveries(spark, wh, _feeds(spark, listing), report_dt=f"2021-03-0{i + 2} 07:00:00", dedupe=True)
        totals.append(wh.report().count())
    # The null-passport contract hit is not repeated and 203 gives one passport row.
    assert totals == [3, 8, 8]
