"""The manifest against a tree that is built level by level, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """The root, and each leaf's siblings from the bottom to it."""
    siblings, place, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for own, at in zip(siblings, place, strict=True):
            first = at - at % 16
            own.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        place = [at // 16 for at in place]
    return nodes[0], siblings


@pytest.mark.parametrize("digits", [3, 1])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 16**digits)
    sizes = {None: 3, "": 1, "a": 16, "B": 17, "é": 300, **{f"s{i:02}": 2 for i in range(20)}}
    rows = [(i, s, "en" if i % 3 else None, i, None if i % 7 == 0 else f"Text {i} é") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "en", None, ""), (2, "a", "en", 2, "another text with this id"), (2, "é", None, 2, "Text 2 é")]
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([r[2] for r in sorted(by_source[s], key=lambda r: r[:3])]) for s in order}
    root, tops = climb([trees[s][0] for s in order])
    wanted = []
    for number, source in enumerate(order):
        for own, siblings in zip(sorted(by_source[source], key=lambda r: r[:3]), trees[source][1], strict=True):
            wanted.append((own[3][0], source, own[2], trees[source][0], root, siblings + tops[number]))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = manifest.manifest(docs).collect()
    got = [(r["doc_id"], r["source"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(40).selectExpr("id doc_id", "'s' source", "'en' lang", "id n_chars", "'Text ' || id text", "id rank")
    changed = manifest.leaf_digest(*(F.lit("other") if c == "text" else F.col(c) for c in manifest.FIELDS))
    found = manifest.manifest(docs.withColumn("found", F.when(F.col("doc_id") == 7, changed).otherwise(manifest.leaf_digest(*map(F.col, manifest.FIELDS)))), "found")
    wrong = found.where(manifest.fold(F.col("found"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [7]
    assert manifest.manifest(docs.limit(0)).count() == 0
