"""Enrichment joins of the transaction fact.

* ``card_owner``: transaction -> card -> account -> client, inner (a missing link
  drops the transaction).  The master chain is resolved once into the owner view,
  so the fact takes part in a single join.
* ``terminal_lookup``: the terminal's current city (left join; unknown terminals
  give null).
* ``blacklist_match``: every blacklist entry of the owner's passport dated on or
  before the transaction day (a range condition on an equi-join, not an as-of).
* ``previous_transaction``, ``transaction_sequence``, ``transaction_lookback``:
  per-card history in card order (time, then id), over the whole history.

No side is broadcast by hand: adaptive execution broadcasts master data and the
dimension when their measured size is small and splits skewed partitions (a busy
card or an online-gateway terminal) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.sequence import look_back

OWNER_COLUMNS = (
    "account_num",
    "valid_to",
    "client_id",
    "passport_num",
    "passport_valid_to",
    "fio",
    "phone",
)


def complete_owners(owners: DataFrame) -> DataFrame:
    """Owner-view rows whose card -> account -> client chain is complete."""
    return owners.where(F.col("client_id").isNotNull() & F.col("account_num").isNotNull())


def card_owner(fact: DataFrame, owners: DataFrame) -> DataFrame:
    """Fact rows with their owner's columns; rows without a complete owner are dropped."""
    return fact.join(complete_owners(owners).select("card_num", *OWNER_COLUMNS), "card_num")


def terminal_lookup(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows with ``terminal_city`` of their terminal (null when unknown)."""
    dim = dimension.select(F.col("terminal_id").alias("_tid"), "terminal_city")
    return fact.join(dim, F.col("terminal") == F.col("_tid"), "left").drop("_tid")


def blacklist_match(owned: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Pairs (transaction, blacklist entry) with equal passport and entry_dt <= day.

    A transaction with no such entry (a null passport included) gives one row with
    a null entry_dt.  Columns: trans_id, passport_num, entry_dt.
    """
    bl = blacklist.select(F.col("passport_num").alias("_bp"), "entry_dt")
    cond = (F.col("passport_num") == F.col("_bp")) & (
        F.col("entry_dt") <= F.to_date(F.col("trans_date"))
    )
    return owned.join(bl, cond, "left").select("trans_id", "passport_num", "entry_dt")


def previous_transaction(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Time and current city of each transaction's predecessor on the same card."""
    with_city = terminal_lookup(fact.select("trans_id", "card_num", "trans_date", "terminal"), dimension)
    seq = look_back(with_city, {"trans_date": 1, "terminal_city": 1}, counted=fact)
    return seq.select(
        "trans_id",
        "card_num",
        "trans_date",
        "terminal_city",
        F.col("trans_date_1").alias("prev_dt"),
        F.col("terminal_city_1").alias("prev_city"),
    )


def transaction_sequence(fact: DataFrame) -> DataFrame:
    """Position (from 1) of each transaction in its card's time order."""
    seq = look_back(fact.select("trans_id", "card_num", "trans_date"), {}, with_position=True)
    return seq.select("trans_id", "card_num", "rn")


def transaction_lookback(fact: DataFrame) -> DataFrame:
    """Time, amount and result of the card's one, two and three previous transactions."""
    cols = ["trans_date", "amt", "oper_result"]
    seq = look_back(
        fact.select("trans_id", "card_num", *cols), {c: 3 for c in cols}
    )
    out = ["trans_id", "card_num"]
    for k in (1, 2, 3):
        out += [
            F.col(f"trans_date_{k}").alias(f"dt_{k}"),
            F.col(f"amt_{k}").alias(f"amt_{k}"),
            F.col(f"oper_result_{k}").alias(f"result_{k}"),
        ]
    return seq.select(*out)
