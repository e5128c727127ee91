"""Corpus preparation on small tables made up for the tests, odd rows included."""

import itertools
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import benchmarks, credentials, licences, lines, mixing, personal, quality, rules, similarity, urls
from cardsentry.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "x" * 200_000, "Ünï çödé \U0001f600 words here again and again"]


def sentence(rng, n=9):
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def text(rng, n=8):
    return "\n".join(sentence(rng) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with an extra column whose name operators might use themselves."""
    rows = [(first + i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = {
    "near": similarity.near_duplicates,
    "lines": lines.drop_repeated_runs,
    "licences": licences.licences,
    "personal": personal.personal_spans,
    "credentials": credentials.secret_spans,
    "statistics": rules.statistics,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_an_empty_table_has_none(spark, name):
    docs = table(spark, ODD + ODD[3:])
    assert sorted(r["doc_id"] for r in OPERATORS[name](docs).collect()) == list(range(len(ODD) + 3))
    assert OPERATORS[name](docs.limit(0)).count() == 0
    assert OPERATORS[name](docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))).count() == docs.count()


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, (90, 50), (70, 90), (70, 70), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 50, 70: 50}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, words, percent):
    rng = random.Random(4)
    texts = [text(rng) for _ in range(12)]
    for base in texts[:6]:
        for edits in (0, 1, 2, 4, 9):
            parts = base.split(" ")
            for at in rng.sample(range(len(parts)), edits):
                parts[at] = "edited"
            texts.append(" ".join(parts).upper() if edits == 1 else " ".join(parts))
    texts += ODD + ["a b", "A b", "a b c"]
    sets = []
    for t in texts:
        own = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        whole = [tuple(own)] if own else []
        sets.append(set(zip(*(own[i:] for i in range(words)), strict=False)) if len(own) >= words else set(whole))
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        for i, j in itertools.combinations(range(len(texts)), 2):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    found = by_id(similarity.near_duplicates(table(spark, texts), words, percent))
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_a_group_in_several_blocks_is_found_whole(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_WEIGHT", 3000)
    rng = random.Random(5)
    base = text(rng).split(" ")
    copies = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(30)]
    found = similarity.near_duplicates(table(spark, copies)).select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0]


def test_later_copies_of_long_passages_go_and_the_rest_stays(spark):
    rng = random.Random(6)
    passage, short = text(rng, 5), sentence(rng, 4)
    one, two, three = (text(rng) for _ in range(3))
    texts = [f"{one}\n{passage}\n{two}", f"{three} {passage}\n{short}", passage, f"{short}\n{one}", short, f"{two}\n{two}"]
    found = by_id(lines.drop_repeated_runs(table(spark, texts)))
    assert found[0]["text"] == texts[0]
    assert found[1]["text"] == f"{three} {short}"
    assert found[2]["text"].strip() == "" and found[2]["cut_lines"] == 5
    assert found[3]["text"] == f"{short}\n" and found[4]["text"] == short
    assert found[5]["text"].strip() == ""


def test_a_passage_amid_other_text_goes_to_its_last_line(spark):
    rng = random.Random(13)
    passage = " ".join(sentence(rng, n) for n in (10, 30, 10, 12))
    texts = [f"{text(rng)} {passage} {text(rng)}", f"{text(rng)}\n{passage}\n{text(rng)}"]
    found = by_id(lines.drop_repeated_runs(table(spark, texts)))
    assert found[0]["text"] == texts[0]
    assert found[1]["text"] == texts[1].replace(f"{passage}\n", "") and found[1]["cut_lines"] == 4


def test_quality_of_unseen_texts(spark):
    rng = random.Random(7)
    good = [text(rng) for _ in range(300)]
    bad = [text(rng).replace(" ", "*** ") for _ in range(300)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, quality int")
    model = quality.fit(labelled, labelled.where("doc_id % 3 > 0"))
    found = by_id(quality.score(labelled, model))
    right = [(found[i]["score"] >= 0.5) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert np.mean(right) > 0.97 and 0 <= found[900]["score"] <= 1
    assert quality.keep_good(labelled, model).columns == labelled.columns
    lone = quality.fit(labelled, labelled.where("quality = 1"))
    assert min(r["score"] for r in quality.score(labelled, lone).collect()) > 0.9


def test_statistics_and_learned_rules(spark):
    repeated = "a b c d e f. a b c d e\n\nx\nx\nx y#$"
    row = by_id(rules.statistics(table(spark, [repeated, None])))
    assert row[0].asDict() == {
        "doc_id": 0, "n_words": 15, "word_chars": 18, "n_symbols": 2, "n_dup_lines": 1,
        "n_repeat_words": 10, "n_capitals": 0, "n_exclamations": 0,
    }
    rng = random.Random(8)
    texts = [text(rng) for _ in range(90)]
    texts = [t.upper() if i % 5 == 0 else t.replace(" ", "# ") if i % 5 == 1 else t for i, t in enumerate(texts)]
    labels = F.when(F.col("doc_id") % 5 < 2, 0).otherwise(1)
    docs = table(spark, texts).withColumn("quality", labels)
    learned = rules.fit(docs, docs)
    kept = rules.statistics(docs).select("doc_id", rules.verdict(learned).alias("kept")).collect()
    assert all(r["kept"] == (r["doc_id"] % 5 >= 2) for r in kept)
    assert rules.fit(docs, docs.limit(0)) == []


def test_leaked_items_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    items = [(i, text(rng, 3), sentence(rng)) for i in range(40)] + [(40, None, None), (41, "...", "")]
    docs = [f"{text(rng, i % 9)} {items[i][1]} {items[i][2]} {text(rng, 3)}" if i % 2 else text(rng) for i in range(40)]
    docs += [items[4][1].upper() + "\n" + items[4][2], items[6][1], *ODD]
    given = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = benchmarks.leaked_items(table(spark, docs), given)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(1, 40, 2)} | {(40, 4)}
    assert benchmarks.leaked_items(table(spark, docs), given.limit(0)).count() == 0


def test_mix_takes_what_each_source_should_give(spark):
    rng = random.Random(10)
    texts = [text(rng, rng.choice((1, 3, 30))) for _ in range(60)] + ODD
    docs = table(spark, texts)
    pieces = mixing.mixed_texts(docs, block_words=16, shard_blocks=8)
    rows = pieces.collect()
    own = {i: WORD.findall(t or "") for i, t in enumerate(texts)}
    taken, by_source = {}, {}
    for r in rows:
        assert r["text"].split(" ") == own[r["doc_id"]][r["first_word"] : r["first_word"] + r["n_words"]]
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["n_words"]
        key = (r["source_size"], r["target"])
        by_source[key] = by_source.get(key, 0) + r["n_words"]
    assert all(n <= 2 * len(own[i]) for i, n in taken.items())
    assert all(abs(n - target) <= 0.5 for (_, target), n in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(map(len, own.values())))
    again = mixing.mixed_texts(docs.repartition(5), block_words=16, shard_blocks=8)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 480)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20, "c": 20, "b": 1250, None: 960}) and sum(found.values()) == 2250


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r["x"] for r in found) == list(range(n))


def test_pages_by_rule_and_by_list(spark):
    pages = {
        "http://Example.COM/en/x?y": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://a.www.example.com/de": ("com/", "allow"),
        "https://myexample.com": (None, "allow"),
        "ftp://a.net/es/1#z": ("net/es/", "block"),
        "http://bad.org?u=http://good.com/": (None, "block"),
        "http://good.org/en/": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.org",), ("bad.org",), (None,), ("elsewhere.org",)], "host string")
    found = urls.judge_pages(table, listed).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == list(pages.values())
    assert urls.judge_pages(table.limit(0), listed.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    hosts = spark.range(20_000).select(F.concat(F.lit("h"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    levels = urls.cascade(hosts.where("listed").select("key"), hosts.where("not listed").select("key"))
    assert len(levels) > 1
    assert hosts.where(urls.is_listed(levels, F.col("key")) != F.col("listed")).count() == 0


def test_licences_follow_ordered_rules(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\nRedistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.\nRedistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution."
    )
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under the Apache License, Version 2.0.", bsd, "MIT", None]
    found = by_id(licences.licences(table(spark, texts)))
    assert [found[i]["licences"] for i in range(5)] == [["MIT"], ["Apache-2.0"], ["BSD-2-Clause"], [], []]


def test_licence_notices_are_found_in_wrapped_comments(spark):
    gnu = (
        "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} Public License "
        "as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
    )
    notices = {
        "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
        "GPL-3.0-or-later": gnu.format("program", ":", "General", ",", "3"),
        "GPL-2.0-or-later": gnu.format("program", ";", "General", ";", "2"),
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser General", ";", "2.1"),
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.\n\n(2) Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
        "the distribution.\n\n* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0",
    }
    texts = [
        "Some file\n" + "\n".join(mark + line for part in notice.split("\n") for line in textwrap.wrap(part, width) or [""])
        for notice in notices.values()
        for mark, width in (("", 1000), ("", 70), (" *     ", 60), ("# ", 40), ("dnl ", 76))
    ]
    found = by_id(licences.licences(table(spark, [*texts, "Not licensed under the MIT License."])))
    assert [found[i]["licences"] for i in range(len(texts) + 1)] == [[name] for name in notices for _ in range(5)] + [[]]


def test_common_licence_statements(spark):
    notices = {
        "Distributed under the MIT License. See LICENSE for more information.": "MIT",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "MPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007": "GPL-3.0",
        "The software is released under the BSD 3-Clause License.": "BSD-3-Clause",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Released under the GPL v3.": "GPL-3.0",
    }
    others = ["They commit to no license. MIT is a school.", "This project is not licensed under the MIT license.", "identifier: mit"]
    found = by_id(licences.licences(table(spark, [*notices, *others])))
    assert [found[i]["licences"] for i in range(len(found))] == [[n] for n in notices.values()] + [[]] * 3


def test_a_similarity_too_low_to_search_for_is_refused():
    with pytest.raises(ValueError):
        similarity.band_shape(0.02)


def test_personal_data_spans(spark):
    # Numbers and addresses are made up for the test.
    cases = {
        "é mail a.b@c.org_x@y.org, z": "email:7:16,email:16:24",
        "at 10.0.0.255 not 10.0.0.256 or 1.2.3": "ip:3:13",
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": "card:4:23",
        "call +49 (30) 1234-5678 +1 23": "phone:5:23",
        "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32": "iban:5:32",
        "IBAN ES91 2100 0418 4502 0005 1332 BIC": "iban:5:34",
        "my ssn is 123-45-6789, part 123-45-6780": "ssn:10:21,ssn:28:39",
        "SSN " + ", ".join(["123-45-6789"] * 9): ",".join(f"ssn:{i}:{i + 11}" for i in range(4, 120, 13)),
        ", ".join(["123-45-6789"] * 9) + " are social security numbers": ",".join(f"ssn:{i}:{i + 11}" for i in range(0, 116, 13)),
        "part 123-45-6789": "",
        "1 " * 30_000 + "a@b" * 3000: "",
    }
    found = personal.personal_spans(table(spark, list(cases)))
    found = by_id(found.select("doc_id", personal.spans_as_text(F.col("spans")).alias("text")))
    assert [found[i]["text"] for i in range(len(cases))] == list(cases.values())


def test_personal_data_of_long_texts_and_lists(spark):
    # Addresses are made up for the test.
    texts = ["a@b" + ".c" * 50_000, " ".join(f"u{i}@b.co" for i in range(50_000)), "x " * 50_000 + "10.0.0.1"]
    found = by_id(personal.personal_spans(table(spark, texts)))
    assert [(s["start"], s["end"]) for s in found[0]["spans"]] == [(0, 100_003)]
    places = [(m.start(), m.end()) for m in re.finditer(r"\S+", texts[1])]
    assert [(s["start"], s["end"]) for s in found[1]["spans"]] == places
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]["spans"]] == [("ip", 100_000, 100_008)]


def certain_spans(text):
    """The spans that need no proof, by plain search."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(part) < 256 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn,
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((match.start(), rank, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_personal_data_equals_a_plain_search(spark):
    # Strings of the characters that such data consists of, drawn for the test.
    rng = random.Random(8)
    parts = ["4111 1111 1111 1111", "10.1.2.3", "+49 30 1234567", "a.b@c.de", "@", ".", "-", " ", "+", "7", "12", "x", "é", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    found = by_id(personal.personal_spans(table(spark, texts)))
    for i, text_ in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i]["spans"] if s["kind"] in personal.CERTAIN] == certain_spans(text_), text_


def test_mixed_texts_count_a_repeated_document_once(spark):
    rows = [(1, "a b c d e f", "s"), (1, "a b c d e f", "s"), (1, "g h", "t"), (2, "k l m n", "s"), (None, "o p", "s"), (None, "o p", "s")]
    mixed = mixing.mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=2).collect()
    targets = {(r["source_size"], r["target"]) for r in mixed}
    assert sum(r["n_words"] for r in mixed) == sum(round(t) for _, t in targets)
    assert all(len(r["text"].split()) == r["n_words"] for r in mixed)
    assert {r["doc_id"] for r in mixed} == {1, 2, None}


def test_secrets():
    # Keys and passwords are made up for the test.
    def found(t):
        return [(credentials.KINDS[k], t[start:end]) for start, k, end in credentials.find_secrets(t)]

    assert found('é Password: "hunter2hunter" token=short') == [("assign", 'Password: "hunter2hunter')]
    assert found("AKIA0123456789AB AKIA123") == [("access", "AKIA0123456789AB")]
    assert found("x" + "0a1b" * 8 + "g") == [("hex", "0a1b" * 8)]
    assert found("see Zx9Qk3Lm8Vt2Rw7Yp4Hs6Nd1 there") == [("random", "Zx9Qk3Lm8Vt2Rw7Yp4Hs6Nd1")]
    assert found("123e4567-e89b-12d3-a456-426614174000 /usr/share/doc-base/documents internationalization") == []


def test_random_strings_of_every_kind_are_secrets_and_words_are_not():
    # The strings are drawn at random for the test.
    rng = random.Random(14)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for kind in (lower + digits, lower.upper() + "234567", lower, lower.upper(), lower + lower.upper(), digits, lower + lower.upper() + digits):
        drawn = ["".join(rng.choices(kind, k=31)) for _ in range(200)]
        assert sum(credentials.find_secrets(f"see {t} there") == [(4, 3, 35)] for t in drawn) >= 196
    harmless = "getElementsByTagName2 covid-19-vaccine-rollout-2021 2024-01-10/2024-02-11 /usr/local/lib/python3/site-packages donaudampfschifffahrt"
    assert credentials.find_secrets(harmless) == []
    assert credentials.find_secrets("=" * 40 + "\n" + "z" * 40 + " " + "-" * 21) == []


def test_sliding_entropy_equals_a_fresh_count():
    rng = random.Random(12)
    for _ in range(50):
        t = "".join(rng.choices("abcdefgh0123", k=rng.randint(20, 60)))
        windows = [[t[i : i + 20].count(c) / 20 for c in set(t[i : i + 20])] for i in range(len(t) - 19)]
        assert credentials.highest_entropy(t) == pytest.approx(max(-sum(p * np.log2(p) for p in w) for w in windows))
