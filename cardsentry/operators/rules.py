"""The four fraud rules and the cumulative report.

All rules read the whole fact, the current terminal dimension, the blacklist fact
and the master data, so a later terminal move, a back-dated blacklist entry or a
late row can flag old transactions.  The report plan scans the fact once: it adds
the terminal city, computes every look-back in one per-card pass, evaluates the
sequence rules, joins the owner, attaches the owner's blacklist dates (collapsed to
one array per passport, whose size is bounded by the number of calendar days) and
turns each transaction into an array of rule codes that is exploded into report
rows.  No rule's result is recomputed from a second scan.

Rules (``day`` is the calendar day of the transaction time):

* passport: ``passport_valid_to < day`` or a blacklist entry with
  ``entry_dt <= day``; one row per matching entry, or one if only expired.
* contract: ``valid_to < day``.
* city: the card's previous row has a different non-null city and is at most
  ``city_minutes`` earlier (inclusive).
* amount: the card's three previous rows are rejections and this row a success,
  amounts strictly falling over all four, at most ``amount_minutes`` from first to
  last (inclusive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timeparse import epoch_seconds
from cardsentry.operators.enrich import card_owner, terminal_lookup
from cardsentry.operators.sequence import look_back
from cardsentry.schemas import (
    AMOUNT_LIMIT_MINUTES,
    CITY_LIMIT_MINUTES,
    EVENT_AMOUNT,
    EVENT_CITY,
    EVENT_CODES,
    EVENT_CONTRACT,
    EVENT_PASSPORT,
    RESULT_REJECT,
    RESULT_SUCCESS,
)

FACT_RULE_COLUMNS = ("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal")


def card_context(
    fact: DataFrame,
    dimension: DataFrame,
    *,
    city: bool = True,
    amount: bool = True,
    with_ids: bool = False,
    also: dict[str, int] | None = None,
) -> DataFrame:
    """Fact rows with terminal city, the card's previous rows and elapsed seconds.

    Adds ``terminal_city`` and, as needed, ``trans_date_k``, ``terminal_city_1``,
    ``amt_k``, ``oper_result_k`` (k = 1..3), ``trans_id_k`` (``with_ids``), and the
    exact elapsed seconds ``city_gap`` (from the previous row) and ``amount_span``
    (from the third previous row).  ``also`` names more fact columns to look back on, with depths.
    """
    rows = fact.select(*FACT_RULE_COLUMNS, *(c for c in also or {} if c not in FACT_RULE_COLUMNS))
    carry: dict[str, int] = {}
    if city:
        rows = terminal_lookup(rows, dimension)
        carry.update({"trans_date": 1, "terminal_city": 1})
    if amount:
        carry.update({"trans_date": 3, "amt": 3, "oper_result": 3})
    if with_ids:
        carry["trans_id"] = 3 if amount else 1
    carry.update(also or {})
    ctx = look_back(rows, carry, counted=fact)
    now = epoch_seconds(F.col("trans_date"))
    if city:
        ctx = ctx.withColumn("city_gap", now - epoch_seconds(F.col("trans_date_1")))
    if amount:
        ctx = ctx.withColumn("amount_span", now - epoch_seconds(F.col("trans_date_3")))
    return ctx


def city_hop(minutes: int = CITY_LIMIT_MINUTES, city: str = "terminal_city") -> Column:
    """City rule on a ``card_context`` row; ``city`` names the column that holds the city."""
    cond = (
        F.col(city).isNotNull()
        & F.col(f"{city}_1").isNotNull()
        & (F.col(city) != F.col(f"{city}_1"))
        & (F.col("city_gap") <= F.lit(minutes * 60))
    )
    return F.coalesce(cond, F.lit(False))


def amount_guess(minutes: int = AMOUNT_LIMIT_MINUTES) -> Column:
    """Amount-guessing rule on a ``card_context`` row."""
    cond = (
        (F.col("oper_result") == RESULT_SUCCESS)
        & (F.col("oper_result_1") == RESULT_REJECT)
        & (F.col("oper_result_2") == RESULT_REJECT)
        & (F.col("oper_result_3") == RESULT_REJECT)
        & (F.col("amt") < F.col("amt_1"))
        & (F.col("amt_1") < F.col("amt_2"))
        & (F.col("amt_2") < F.col("amt_3"))
        & (F.col("amount_span") <= F.lit(minutes * 60))
    )
    return F.coalesce(cond, F.lit(False))


def blacklist_dates(blacklist: DataFrame) -> DataFrame:
    """One row per passport with the array of its entry dates.

    The blacklist fact is keyed by (passport, entry day), so each array holds at
    most one date per calendar day.
    """
    return blacklist.groupBy("passport_num").agg(F.collect_list("entry_dt").alias("_bl_dates"))


def rule_hits(
    fact: DataFrame,
    dimension: DataFrame,
    owners: DataFrame,
    blacklist: DataFrame,
    *,
    rules: tuple[str, ...] = EVENT_CODES,
    city_minutes: int = CITY_LIMIT_MINUTES,
    amount_minutes: int = AMOUNT_LIMIT_MINUTES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per owned transaction with the rule outcomes.

    Columns: trans_id, trans_date, card_num, client_id, passport_num, fio, phone,
    n_passport (report rows of the passport rule: matching entries, or 1 if only
    expired), contract_hit, city_hit, amount_hit.  Rules not asked for are false.
    ``keep`` names columns among ``FACT_RULE_COLUMNS`` to carry along.
    """
    want_city = EVENT_CITY in rules
    want_amount = EVENT_AMOUNT in rules
    if want_city or want_amount:
        ctx = card_context(fact, dimension, city=want_city, amount=want_amount)
        rows = ctx.select(
            "trans_id",
            "trans_date",
            "card_num",
            (city_hop(city_minutes) if want_city else F.lit(False)).alias("city_hit"),
            (amount_guess(amount_minutes) if want_amount else F.lit(False)).alias("amount_hit"),
            *keep,
        )
    else:
        rows = fact.select(
            "trans_id",
            "trans_date",
            "card_num",
            F.lit(False).alias("city_hit"),
            F.lit(False).alias("amount_hit"),
            *keep,
        )
    owned = card_owner(rows, owners)
    day = F.to_date(F.col("trans_date"))
    if EVENT_PASSPORT in rules:
        owned = owned.join(blacklist_dates(blacklist), "passport_num", "left")
        matching = F.when(
            F.col("_bl_dates").isNull(), F.lit(0)
        ).otherwise(F.size(F.filter(F.col("_bl_dates"), lambda d: d <= day)))
        expired = F.coalesce(F.col("passport_valid_to") < day, F.lit(False))
        n_passport = F.greatest(matching, F.when(expired, F.lit(1)).otherwise(F.lit(0)))
    else:
        n_passport = F.lit(0)
    contract = (
        F.coalesce(F.col("valid_to") < day, F.lit(False))
        if EVENT_CONTRACT in rules
        else F.lit(False)
    )
    return owned.select(
        "trans_id",
        "trans_date",
        "card_num",
        "client_id",
        "passport_num",
        "fio",
        "phone",
        n_passport.cast("int").alias("n_passport"),
        contract.alias("contract_hit"),
        "city_hit",
        "amount_hit",
        *keep,
    )


def report_rows(
    hits: DataFrame,
    report_dt: Column,
    *,
    dedupe: bool = False,
    keep: tuple[str, ...] = (),
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Report rows of rule hits: one per (transaction, rule), passport repeated per entry.

    With ``dedupe`` the passport rule gives one row per transaction as well.
    ``keep`` names extra hit columns to carry along (such as ``card_num``).  ``labels``
    gives texts that stand for the rules' codes, such as ``schemas.EVENT_LABELS``.
    """
    labels = labels or {}
    n_pass = F.least(F.col("n_passport"), F.lit(1)) if dedupe else F.col("n_passport")
    empty = F.array().cast("array<string>")

    def one(flag: str, code: str) -> Column:
        return F.when(F.col(flag), F.array(F.lit(labels.get(code, code)))).otherwise(empty)

    codes = F.concat(
        F.array_repeat(F.lit(labels.get(EVENT_PASSPORT, EVENT_PASSPORT)), n_pass),
        one("contract_hit", EVENT_CONTRACT),
        one("city_hit", EVENT_CITY),
        one("amount_hit", EVENT_AMOUNT),
    )
    any_hit = (n_pass > 0) | F.col("contract_hit") | F.col("city_hit") | F.col("amount_hit")
    return hits.where(any_hit).select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.explode(codes).alias("event_type"),
        report_dt.cast("timestamp_ntz").alias("report_dt"),
        *keep,
    )


def unreported(candidates: DataFrame, report: DataFrame, *, null_safe: bool = False) -> DataFrame:
    """Candidate rows whose (event_dt, passport, event_type) is not in the report.

    By default plain equality, so a null passport never matches and such rows
    repeat on every build; rows of one build never suppress each other.  With
    ``null_safe`` a null passport matches a null passport, so nothing repeats.
    """
    keys = ["event_dt", "passport", "event_type"]
    if not null_safe:
        return candidates.join(report.select(*keys), keys, "left_anti")
    seen = report.select(*[F.col(k).alias("_seen_" + k) for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_seen_" + k))
        cond = c if cond is None else cond & c
    return candidates.join(seen, cond, "left_anti")
