"""Key and reference checks.

``key_violations`` reports key values that are null or repeated (counts come from a
hash aggregate with map-side combining); ``assert_none`` raises before a write when there
are any; ``orphans`` lists child rows whose non-null reference
has no parent (a left anti join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A key that must be unique and non-null is not."""


def key_violations(df: DataFrame, key: Column, scope: Column | None = None) -> DataFrame:
    """(scope, key_value, occurrences) for every null or repeated key value.

    ``key`` is a text expression for the key (composite keys joined into one text,
    null when any part is null); ``scope`` groups the check (a table name or a
    file id); without it the whole DataFrame is one scope.
    """
    scoped = df.select(
        (scope if scope is not None else F.lit(None).cast("string")).alias("scope"),
        key.alias("key_value"),
    )
    return (
        scoped.groupBy("scope", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    )


def repeated_in_first_place(rows: DataFrame, key: Column, lines: str, scope: str) -> DataFrame:
    """Violations of rows that were grouped by ``key``, from the ``lines`` counted before that."""
    return rows.where(key.isNull() | (F.col(lines) > 1)).select(
        F.lit(scope).alias("scope"), key.alias("key_value"), F.col(lines).alias("occurrences")
    )


def assert_none(violations: DataFrame) -> None:
    """Raise ``KeyViolation`` with the first few violations if there are any."""
    found = violations.limit(5).collect()
    if found:
        named = "; ".join(f"{r['scope']}: key {r['key_value']} occurs {r['occurrences']} times" for r in found)
        raise KeyViolation(named)


def orphans(
    child: DataFrame, parent: DataFrame, ref: str, parent_key: str
) -> DataFrame:
    """Child rows whose non-null ``ref`` equals no ``parent_key`` of the parent."""
    keys = parent.select(F.col(parent_key).alias("_pk"))
    return child.where(F.col(ref).isNotNull()).join(
        keys, F.col(ref) == F.col("_pk"), "left_anti"
    )
