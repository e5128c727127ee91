"""Neighbouring words against a comparison of all pairs, on words made up for the test."""

import random

from cardsentry.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    form, rows = {}, []
    for word, n in counts.items():
        close = [w for w in counts if near(w, word)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        form[word] = (best if best and counts[best] >= 2 * n else None, len(close))
    for word, n in counts.items():
        root = word
        while form[root][0]:
            root = form[root][0]
        rows.append((word, form[word][0], root, n, form[word][1], counts.get(form[word][0])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    counts = {"aaaaa": 40, "aaaa": 9, "aaaaaa": 3, "aaaab": 20, "bbbbb": 3, "x" * 30_000: 3, "x" * 29_999 + "y": 6}
    while len(counts) < 500:
        counts["".join(rng.choices("abéc", k=rng.randint(4, 7)))] = rng.choice([1, 2, 3, 3, 4, 6, 12, 24, 50])
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    found = spelling.variants(spark.createDataFrame(rows, "word string"))
    wanted = expected({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_are_lower_cased_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ don't x1y", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(1, w) for w in ("Été", "ÉtÉ", "don", "t", "x", "y")]


def test_no_words_give_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
