"""Analyses over the warehouse and the feeds.

Every function here is a DataFrame transformation; none collects data to the
driver.  Aggregations are hash aggregates with map-side combining, so hot keys
(a busy card, a client with many hits) are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.amount import parse_amount
from cardsentry.functions.text import blank_to_null
from cardsentry.operators.checks import key_violations, orphans
from cardsentry.operators.enrich import card_owner, complete_owners
from cardsentry.operators.rules import (
    amount_guess,
    card_context,
    city_hop,
)
from cardsentry.schemas import EVENT_AMOUNT, EVENT_CITY
from cardsentry.sources.manifest import order_key


def parse_amount_table(txn_lines: DataFrame) -> DataFrame:
    """One row per distinct raw amount text with its value and validity."""
    raw = txn_lines.select(F.col("amount").alias("raw")).distinct()
    value = parse_amount(F.col("raw"))
    blank = blank_to_null(F.col("raw")).isNull()
    return raw.select("raw", value.alias("value"), (blank | value.isNotNull()).alias("valid"))


def master_key_violations(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame
) -> DataFrame:
    """Null or repeated keys of the three master tables."""
    return (
        key_violations(clients, blank_to_null(F.col("client_id")), F.lit("bank_clients"))
        .unionByName(
            key_violations(accounts, blank_to_null(F.col("account_num")), F.lit("bank_accounts"))
        )
        .unionByName(key_violations(cards, blank_to_null(F.col("card_num")), F.lit("bank_cards")))
    )


def feed_key_violations(
    files: DataFrame, txn_lines: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame
) -> DataFrame:
    """Null or repeated keys within each valid delivery of the three feeds."""
    ids = files.select("file_id", "kind")

    def scoped(rows: DataFrame, kind: str, key: Column) -> DataFrame:
        own = rows.join(ids.where(F.col("kind") == kind), "file_id", "left_semi")
        return key_violations(own, key, F.col("file_id"))

    pair = F.concat(
        blank_to_null(F.col("passport")), F.lit("|"), F.date_format(F.col("entry_date"), "yyyy-MM-dd")
    )
    return (
        scoped(txn_lines, "transactions", blank_to_null(F.col("transaction_id")))
        .unionByName(scoped(terminal_rows, "terminals", blank_to_null(F.col("terminal_id"))))
        .unionByName(scoped(blacklist_rows, "passport_blacklist", pair))
    )


def foreign_key_orphans(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame
) -> DataFrame:
    """Accounts naming a missing client and cards naming a missing account."""
    acc = orphans(accounts, clients, "client", "client_id").select(
        F.lit("bank_accounts").alias("child_table"),
        F.col("account_num").alias("child_key"),
        F.col("client").alias("missing_ref"),
    )
    crd = orphans(cards, accounts, "account_num", "account_num").select(
        F.lit("bank_cards").alias("child_table"),
        F.col("card_num").alias("child_key"),
        F.col("account_num").alias("missing_ref"),
    )
    return acc.unionByName(crd)


def orphan_transactions(fact: DataFrame, dimension: DataFrame, owners: DataFrame) -> DataFrame:
    """Fact rows the rules cannot fully judge, with the reasons as flags."""
    cards = owners.select(F.col("card_num").alias("_card"), F.lit(True).alias("_known"))
    complete = complete_owners(owners).select(F.col("card_num").alias("_ocard"), F.lit(True).alias("_owned"))
    terms = dimension.select(F.col("terminal_id").alias("_tid"), F.lit(True).alias("_tknown"))
    flagged = (
        fact.select("trans_id", "card_num", "terminal")
        .join(cards, F.col("card_num") == F.col("_card"), "left")
        .join(complete, F.col("card_num") == F.col("_ocard"), "left")
        .join(terms, F.col("terminal") == F.col("_tid"), "left")
        .select(
            "trans_id",
            F.col("_known").isNull().alias("unknown_card"),
            (F.col("_known").isNotNull() & F.col("_owned").isNull()).alias("broken_owner"),
            F.col("_tknown").isNull().alias("unknown_terminal"),
        )
    )
    return flagged.where(F.col("unknown_card") | F.col("broken_owner") | F.col("unknown_terminal"))


def city_hop_pairs(fact: DataFrame, dimension: DataFrame, minutes: int = 60) -> DataFrame:
    """Every consecutive same-card pair in different cities within the limit."""
    ctx = card_context(fact, dimension, city=True, amount=False, with_ids=True)
    return ctx.where(city_hop(minutes)).select(
        "trans_id",
        F.col("trans_id_1").alias("prev_trans_id"),
        "card_num",
        F.col("terminal_city_1").alias("prev_city"),
        "terminal_city",
        F.col("city_gap").cast("double").alias("gap_seconds"),
    )


def amount_guess_bursts(fact: DataFrame, minutes: int = 20) -> DataFrame:
    """Every amount-guessing burst: the success with the first of its rejections."""
    ctx = card_context(fact, None, city=False, amount=True, with_ids=True)
    return ctx.where(amount_guess(minutes)).select(
        "trans_id",
        F.col("trans_id_3").alias("first_trans_id"),
        "card_num",
        F.col("amt_3").alias("first_amt"),
        F.col("amt").alias("success_amt"),
        F.col("amount_span").cast("double").alias("span_seconds"),
    )


def threshold_sweep(
    fact: DataFrame,
    dimension: DataFrame,
    owners: DataFrame,
    city_minutes: tuple[int, ...] = (15, 30, 60, 120),
    amount_minutes: tuple[int, ...] = (10, 20, 30, 60),
) -> DataFrame:
    """Hits of the city and amount rules under alternative time limits.

    One per-card pass computes every limit's flag; one aggregation counts them.
    """
    ctx = card_context(fact, dimension, city=True, amount=True)
    flags = [city_hop(m).alias(f"c{m}") for m in city_minutes] + [
        amount_guess(m).alias(f"a{m}") for m in amount_minutes
    ]
    owned = card_owner(ctx.select("trans_id", "card_num", *flags), owners)
    sums = owned.agg(
        *[F.sum(F.col(f"c{m}").cast("long")).alias(f"c{m}") for m in city_minutes],
        *[F.sum(F.col(f"a{m}").cast("long")).alias(f"a{m}") for m in amount_minutes],
    )
    pairs = [(EVENT_CITY, m, f"c{m}") for m in city_minutes] + [
        (EVENT_AMOUNT, m, f"a{m}") for m in amount_minutes
    ]
    stack = ", ".join(f"'{r}', {m}, {c}" for r, m, c in pairs)
    return sums.selectExpr(f"stack({len(pairs)}, {stack}) AS (rule, limit_minutes, hits)").select(
        "rule", F.col("limit_minutes").cast("int"), F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")
    )


def fraud_daily_counts(report: DataFrame) -> DataFrame:
    """Report rows per event day and rule, with the distinct passports among them."""
    return report.groupBy(F.to_date("event_dt").alias("event_day"), "event_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("passport").alias("clients")
    )


def client_fraud_summary(hits: DataFrame) -> DataFrame:
    """Per client, distinct flagged transactions per rule, in total, and the latest."""
    flagged = hits.where(
        (F.col("n_passport") > 0) | F.col("contract_hit") | F.col("city_hit") | F.col("amount_hit")
    )
    return flagged.groupBy("client_id").agg(
        F.sum((F.col("n_passport") > 0).cast("long")).alias("passport_hits"),
        F.sum(F.col("contract_hit").cast("long")).alias("contract_hits"),
        F.sum(F.col("city_hit").cast("long")).alias("city_hits"),
        F.sum(F.col("amount_hit").cast("long")).alias("amount_hits"),
        F.count(F.lit(1)).alias("flagged"),
        F.max("trans_date").alias("last_event"),
    )


def transaction_corrections(accepted_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Transaction ids delivered again with different parsed content."""
    values = F.struct(
        "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"
    )
    lines = accepted_lines.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "file_id", values.alias("_v"), order_key().alias("_okey")
    )
    per_id = lines.groupBy("transaction_id").agg(
        F.count_distinct("_v").alias("versions"),
        F.min_by("file_id", "_okey").alias("first_file_id"),
        F.max_by("file_id", "_okey").alias("last_file_id"),
        # A last file that repeats the id with several amounts counts with the highest.
        F.max_by(F.col("_v.amount"), F.struct("_okey", "_v.amount")).alias("last_amt"),
    )
    kept = fact.select(F.col("trans_id").alias("transaction_id"), F.col("amt").alias("kept_amt"))
    return (
        per_id.where(F.col("versions") > 1)
        .join(kept, "transaction_id", "left")
        .select("transaction_id", "versions", "first_file_id", "last_file_id", "kept_amt", "last_amt")
    )


def late_transactions(fact_with_files: DataFrame) -> DataFrame:
    """Fact rows that arrived in a file dated after their own day."""
    day = F.to_date("trans_date")
    return fact_with_files.where(day < F.col("file_date")).select(
        "trans_id",
        "trans_date",
        "file_date",
        F.datediff(F.col("file_date"), day).cast("int").alias("days_late"),
    )


def card_velocity(fact: DataFrame, threshold: int = 5) -> DataFrame:
    """Cards with more than ``threshold`` transactions in one clock hour.

    An early signal next to the four rules: bursts of use on one card.  The count is
    a hash aggregate per (card, hour), so even the busiest card is combined map-side
    before the shuffle.  ``hour_start`` is the wall-clock hour (no time zone).
    """
    ts = F.col("trans_date")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return (
        fact.where(ts.isNotNull() & F.col("card_num").isNotNull())
        .groupBy("card_num", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("oper_result") == "REJECT").alias("rejections"),
        )
        .where(F.col("transactions") > F.lit(threshold))
    )


def quarantine_summary(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected deliveries per inbox, feed, reason and week of the file date.

    ``week`` is the Monday of the file date's week (null for impossible dates);
    ``files`` counts rejected deliveries and ``bad_lines`` their failing lines.
    """
    rejected = verdicts.where(~F.col("accepted")).select("file_id", "kind", "reason", "bad_lines")
    dated = files.select("file_id", "inbox", "file_date")
    return (
        rejected.join(dated, "file_id")
        .groupBy("inbox", "kind", "reason", F.date_trunc("week", F.col("file_date")).cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("bad_lines").cast("long").alias("bad_lines"))
    )


__all__ = [
    "amount_guess_bursts",
    "card_velocity",
    "city_hop_pairs",
    "client_fraud_summary",
    "feed_key_violations",
    "foreign_key_orphans",
    "fraud_daily_counts",
    "late_transactions",
    "master_key_violations",
    "orphan_transactions",
    "parse_amount_table",
    "quarantine_summary",
    "threshold_sweep",
    "transaction_corrections",
]


def stored_records(fact: DataFrame, blacklist: DataFrame, dimension: DataFrame) -> DataFrame:
    """The records of the three stores in one shape, for comparing whole warehouses."""

    def records(store: str, rows: DataFrame, key: str, at: str, stamped: str, amt: Column, *texts: str) -> DataFrame:
        return rows.select(
            F.lit(store).alias("store"),
            F.col(key).alias("id"),
            F.col(at).cast("timestamp_ntz").alias("at"),
            F.col(stamped).alias("stamped"),
            amt.cast("decimal(18,2)").alias("amt"),
            F.array(*texts).cast("array<string>").alias("texts"),
        )

    none = F.lit(None)
    return (
        records("transactions", fact, "trans_id", "trans_date", "load_dt", F.col("amt"), "card_num", "oper_type", "oper_result", "terminal")
        .unionByName(records("blacklist", blacklist, "passport_num", "entry_dt", "load_dt", none))
        .unionByName(
            records("terminals", dimension, "terminal_id", "create_dt", "update_dt", none, "terminal_type", "terminal_city", "terminal_address")
        )
    )
