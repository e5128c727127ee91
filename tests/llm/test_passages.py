"""Repeated strings against a dictionary of all strings, on texts made up for the test."""

import random

import pytest

from cardsentry.llm import passages


def expected(rows):
    """Each row's kept bytes; the first start of every string is looked up."""
    place = {}
    for doc, text in rows:
        data, doc = (text or "").encode(), (doc is None, doc or 0)
        for at in range(len(data) - passages.LENGTH + 1):
            string = data[at : at + passages.LENGTH]
            place[string] = min(place.get(string, (doc, at)), (doc, at))
    kept = []
    for doc, text in rows:
        data, key = (text or "").encode(), (doc is None, doc or 0)
        gone = bytearray(len(data))
        for at in range(len(data) - passages.LENGTH + 1):
            if place[data[at : at + passages.LENGTH]] < (key, at):
                gone[at : at + passages.LENGTH] = b"\1" * passages.LENGTH
        kept.append((doc, bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data)))
    return kept


def corpus():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéf\U0001f600", k=rng.randint(2, 8))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    rows = [(i, text(rng.randint(1, 200))) for i in range(30)]
    long, short = text(40), text(14)
    rows += [(i, text(rng.randint(0, 40)) + rng.choice([long, short]) + text(rng.randint(0, 40))) for i in range(30, 70)]
    for i in range(70, 90):
        base = rows[rng.randrange(30)][1]
        at = rng.randrange(len(base) + 1)
        rows.append((i, base[:at] + "X" + base[at:]))
    odd = ["x" * 2000, "x" * 500, None, "", "ab" * 400, "b" + "ab" * 300, "y" * 100, "y" * 99, long + long]
    rows += [(100 + i, t) for i, t in enumerate(odd)]
    return rows + [(None, rows[3][1]), (None, rows[4][1] + "zz"), (5, rows[50][1]), (5, rows[5][1]), (5, "yy" + rows[5][1])]


@pytest.mark.parametrize("group", [1 << 16, 3])
def test_repeated_strings_equal_a_lookup_of_all_strings(spark, group):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int")
    found = passages.drop_repeated_strings(docs, group=group).collect()
    got = [(r["doc_id"], bytes(r["kept"]), len(r["kept"]) + sum(s["end"] - s["start"] for s in r["spans"])) for r in found]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_anchors_compared_in_several_goes_give_the_same(spark, monkeypatch):
    rows = corpus()
    data = [(t or "").encode() for _, t in rows]
    table = []
    for doc, text in enumerate(data):
        for start in range(0, len(text) - 99, 37):
            string = text[start : start + 100]
            table.append((sum(string) % 5, 7, doc, (start << 16) | (1 << 8), 2, string))
    columns = list(zip(*sorted(table), strict=True))
    batch = passages.pa.RecordBatch.from_arrays([passages.pa.array(c) for c in columns], ["anchor", "piece", "doc", "place", "alike", "bytes"])
    once = [r for b in passages._compared(iter([batch])) for r in b.to_pylist()]
    monkeypatch.setattr(passages, "TOGETHER", 20)
    parts = [batch.slice(i, 13) for i in range(0, len(batch), 13)]
    assert sorted(map(str, once)) == sorted(str(r) for b in passages._compared(iter(parts)) for r in b.to_pylist())


def test_an_empty_table_has_no_rows(spark):
    assert passages.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
