"""The bank's master data: cards, accounts and clients, resolved into one owner view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.text import full_name


def owner_view(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card with its account and the account's client.

    Cards with broken links are kept with nulls: the account fields are null when
    the card's account does not exist, the client fields when the account's client
    does not exist.  ``fio`` is the full name, null if any part is null.

    Columns: card_num, account_num, valid_to, client_id, fio, passport_num,
    passport_valid_to, phone.
    """
    acc = accounts.select(
        F.col("account_num").alias("_acc"), "valid_to", F.col("client").alias("_client")
    )
    cli = clients.select(
        F.col("client_id"),
        full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
        "passport_num",
        "passport_valid_to",
        "phone",
    )
    joined = (
        cards.select("card_num", "account_num")
        .join(acc, F.col("account_num") == F.col("_acc"), "left")
        .join(cli, F.col("_client") == F.col("client_id"), "left")
    )
    return joined.select(
        "card_num",
        F.col("_acc").alias("account_num"),
        "valid_to",
        "client_id",
        "fio",
        "passport_num",
        "passport_valid_to",
        "phone",
    )
