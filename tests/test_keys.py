"""A load with a null or repeated key stops before it writes anything.

The deliveries and master data are made up for the test.
"""

import dataclasses

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.checks import KeyViolation
from cardsentry.operators.merges import first_versions
from cardsentry.plans.daily import process_deliveries
from cardsentry.plans.loads import Backlog
from cardsentry.plans.warehouse import Warehouse
from test_golden import DAY1, _deliveries, _feeds


def stopped(spark, feeds, **options):
    """The message of the violation, after a look at what the run has written."""
    wh = Warehouse.scratch(spark, "keys")
    with pytest.raises(KeyViolation) as raised:
        process_deliveries(spark, wh, feeds, **options)
    assert not wh._exists(wh.root)
    return str(raised.value)


@pytest.fixture(scope="module")
def feeds(spark):
    return _feeds(spark, _deliveries(DAY1, "", 20))


@pytest.mark.parametrize(("table", "key"), [("bank_cards", "card_num"), ("bank_accounts", "account_num"), ("bank_clients", "client_id")])
def test_master_keys(spark, feeds, table, key):
    rows = getattr(feeds, table)
    twice = dataclasses.replace(feeds, **{table: rows.unionByName(rows.orderBy(key).limit(1))})
    assert f"{table}: key " in stopped(spark, twice) and "occurs 2 times" in stopped(spark, twice)
    unnamed = rows.withColumn(key, F.when(F.col(key) != rows.agg(F.min(key)).first()[0], F.col(key)))
    assert f"{table}: key None" in stopped(spark, dataclasses.replace(feeds, **{table: unnamed}))


def test_rows_to_be_stored(spark, feeds, monkeypatch):
    """The check doesn't rely on the judgement of files, which is left out here."""
    assess = Backlog.assess.__func__

    def lenient(cls, *args, **options):
        backlog = assess(cls, *args, **options)
        return dataclasses.replace(backlog, verdicts=backlog.verdicts.withColumn("accepted", F.lit(True)))

    monkeypatch.setattr(Backlog, "assess", classmethod(lenient))
    lines = feeds.txn_lines
    twice = dataclasses.replace(feeds, txn_lines=lines.unionByName(lines.where("transaction_id = '101'")))
    assert stopped(spark, twice, with_report=False) == "fact_transactions: key 101 occurs 2 times"
    terminals = feeds.terminal_rows
    moved = terminals.where("terminal_id = 'T1'").withColumn("terminal_city", F.lit("Omega"))
    assert "key T1 occurs 2 times" in stopped(spark, dataclasses.replace(feeds, terminal_rows=terminals.unionByName(moved)))


def test_lines_are_counted_where_a_key_comes_first(spark):
    rows = spark.createDataFrame([("a", 2, 1), ("a", 2, 1), ("a", 1, 5), ("b", 1, 7), ("b", 1, 7)], "k string, o int, v int")
    found = first_versions(rows, ["k"], F.col("o"), ["v"], "n").collect()
    assert sorted(map(tuple, found)) == [("a", 5, 1), ("b", 7, 2)]
