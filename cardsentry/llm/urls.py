"""Filtering of pages by their address.

Host rules decide first; the longest that fits wins.  Other pages are blocked if their host
is on a list.  The list is held as a cascade of Bloom filters over all hosts of the corpus:
the first encodes the listed hosts, the next those unlisted hosts that the first takes for
listed, and so on until a level makes no mistake.  For hosts of the corpus the answer is
exact, and no page is joined with the list.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.bloom import BloomFilter, bloom_filter
from cardsentry.operators.lineage import materialize

#: Keys of one cascade; its first level then takes 10 MB.  A longer list gets several
#: cascades, each for its share of the hosts and in its own pass over the pages.
CASCADE_KEYS = 8_000_000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Words that advertisers of medicine, loans, bets and the like put into host names.
ADVERTISING = ("bet", "bets", "casino", "cheap", "free", "loan", "loans", "pills", "poker", "replica", "viagra", "win")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, lower), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def cascade(listed: DataFrame, others: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from those of ``others`` without mistake.

    Both have one column ``key`` without nulls or repeats, and no key in common.
    """
    levels, inside, outside = [], listed, others
    while n := inside.count():
        levels.append(bloom_filter(inside, n, seed=len(levels)))
        inside, outside = materialize(outside.where(levels[-1].may_hold(F.col("key")))), inside
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Whether ``key`` is listed: the first level that doesn't hold it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(~level.may_hold(key), F.lit(level.seed % 2 == 1)).otherwise(answer)
    return answer


def judge_pages(pages: DataFrame, blocked_hosts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each row.

    ``pages`` has ``page_id`` and ``url``, ``blocked_hosts`` one column of host names in lower
    case; nulls and repeats in it don't matter.  Where no rule fits, ``rule`` is null and the
    verdict is block for a listed host, else allow.  A page without a host is allowed.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    blocked = blocked_hosts.toDF("key").where("key is not null").distinct()
    hosts = pages.select(F.col("host").alias("key")).distinct()
    marked = materialize(hosts.join(blocked.withColumn("listed", F.lit(True)), "key", "left").na.fill(False, ["listed"]))
    shares = max(1, math.ceil(marked.where("listed").count() / CASCADE_KEYS))
    judged = []
    for i in range(shares):
        own = F.pmod(F.hash("key"), F.lit(shares)) == i
        levels = cascade(marked.where(own & F.col("listed")).select("key"), marked.where(own & ~F.col("listed")).select("key"))
        mine = pages.where(F.pmod(F.hash("host"), F.lit(shares)) == i)
        judged.append(mine.withColumn("listed", is_listed(levels, F.col("host"))))
    found = reduce(DataFrame.unionByName, judged).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_list).alias("verdict"), "listed")


def advertising_hosts(pages: DataFrame, words: tuple[str, ...] = ADVERTISING) -> DataFrame:
    """The hosts of ``pages`` that have one of ``words`` between dots or hyphens of their name."""
    host, _ = host_and_path(F.col("url"))
    return pages.select(host.alias("host")).where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))).distinct()
