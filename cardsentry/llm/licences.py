"""Licences that documents state.

Sentences are brought to a plain form and looked up among the sentences that known licences
consist of or are announced with.  A document thus becomes a sequence of sentence names, in
which ordered rules find licences: a rule names the sentences that must follow each other,
and a longer licence is tried before one that is part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a notice starts that names its licence.
STATED = (
    "this/the? project/software/program/library/package/code/work/file/module/repository? is? "
    "released/licensed/distributed/available/published/provided under the? terms? of? the?"
)
#: Sentences in plain form (lower case, words and numbers only) and their names.  A star
#: stands for up to twelve words, such as a holder's name; a word with a question mark may be
#: missing, and slashes part words of which any will do.
SENTENCES = {
    f"{STATED} mit license": "mit",
    "the? mit license mit?": "mit",
    "spdx license identifier mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    f"{STATED} apache license version? 2 0 the? license?": "apache-2",
    f"{STATED} apache 2 0 license": "apache-2",
    "apache license version 2 0 january 2004": "apache-2",
    "spdx license identifier apache 2 0": "apache-2",
    "you may obtain a copy of the license at": "copy-at",
    f"{STATED} gnu? general/gpl public? license? version/v? 2 0?": "gpl-2",
    f"{STATED} gnu? general/gpl public? license? version/v? 3 0?": "gpl-3",
    f"{STATED} gnu? general/gpl public? license? v2": "gpl-2",
    f"{STATED} gnu? general/gpl public? license? v3": "gpl-3",
    f"{STATED} gnu? gplv3 license?": "gpl-3",
    "gnu general public license version 2 june 1991": "gpl-2",
    "gnu general public license version 3 29 june 2007": "gpl-3",
    "spdx license identifier gpl 2 0 only?": "gpl-2",
    "spdx license identifier gpl 3 0 only?": "gpl-3",
    "spdx license identifier gpl 2 0 or later": "gpl-2-later",
    "spdx license identifier gpl 3 0 or later": "gpl-3-later",
    f"{STATED} mozilla public license version/v? 2 0": "mpl-2",
    "this source code form is subject to the terms of the mozilla public license v/version 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "spdx license identifier mpl 2 0": "mpl-2",
    f"{STATED} bsd 3 clause license": "bsd-3",
    "bsd 3 clause license": "bsd-3",
    "spdx license identifier bsd 3 clause": "bsd-3",
    f"{STATED} bsd 2 clause license": "bsd-2",
    "bsd 2 clause license": "bsd-2",
    "spdx license identifier bsd 2 clause": "bsd-2",
    "this program is free software": "free-software",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation": "gpl-2",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation": "lgpl-terms",
    "either version 2 of the license or at your option any later version": "from-2",
    "either version 2 1 of the license or at your option any later version": "from-2.1",
    "either version 3 of the license or at your option any later version": "from-3",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-terms",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "licensed under cc by nc 4 0": "cc-by-nc-4",
    "licensed under cc by sa 4 0": "cc-by-sa-4",
    "licensed under cc by 4 0": "cc-by-4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4",
    "all rights reserved": "reserved",
}
#: Licences in the order in which they are tried, with the sentences that state them.
RULES = (
    ("BSD-3-Clause", ("bsd-terms", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-terms", "bsd-source", "bsd-binary")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "from-3")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "from-2.1")),
    ("LGPL-2.0-or-later", ("lgpl-terms", "from-2")),
    ("LGPL", ("lgpl-terms",)),
    ("GPL-3.0-or-later", ("gpl-terms", "from-3")),
    ("GPL-2.0-or-later", ("gpl-terms", "from-2")),
    ("GPL", ("gpl-terms",)),
    ("GPL-2.0", ("gpl-2",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("MPL-2.0", ("mpl-2",)),
    ("BSD-3-Clause", ("bsd-3",)),
    ("BSD-2-Clause", ("bsd-2",)),
    ("Apache-2.0", ("apache-2", "copy-at")),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("All rights reserved", ("reserved",)),
)


#: What ends a sentence, besides a line.
_END = r"[;!?|]|(?<!identifier):|(?<! v)\.(?![a-z0-9])"
#: White space, comment marks and punctuation within a line.
_BETWEEN = r"(?:(?<![^\n])(?:dnl|rem))?[^a-z0-9|\n]+"
#: Notices have a comma or a semicolon here.
_EITHER = r"[ \n]{1,3}(?=either[ \n]{1,3}version )"


def _pattern(sentence: str) -> str:
    """A sentence in plain form as a pattern that lets single line feeds stand between words."""
    space, found, begun = "(?: ?\\n ?| )", "", False
    for word in sentence.split():
        one = "[a-z0-9]+(?:[ |\\n]{1,4}[a-z0-9]+){0,11}?[|]?" if word == "*" else f"(?:{word.rstrip('?').replace('/', '|')})"
        one = f"{space}{one}" if begun else one
        if word.endswith("?"):
            one = f"(?:{one})?" if begun else f"(?:{one}{space})?"
        found, begun = found + one, begun or not word.endswith("?")
    return found


def sentence_names(text: Column, sentences: dict[str, str]) -> Column:
    """The names of the known sentences of a text, in order.

    A sentence starts and ends with a line, or at a semicolon, colon or full stop.  It may
    run over several lines, with comment marks before each, but not over an empty one.
    """
    patterns = {_pattern(s): sentences[s] for s in sorted(sentences, key=len, reverse=True)}
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _END, "|"), _BETWEEN, " ")
    plain = F.regexp_replace(plain, _EITHER, "|")
    start, end = r"(?:^|[|\n]) ?(?:(?:[0-9]{1,2}|[a-z]) )?", r"(?= ?(?:[|\n]|$))"
    found = F.regexp_extract_all(plain, F.lit(f"{start}({'|'.join(patterns)}){end}"), F.lit(1))
    return F.transform(found, lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for p, name in patterns.items())))


def licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """Return ``doc_id``, ``licences`` and ``sentences`` for each row of ``docs``.

    ``licences`` lists the licences stated, in the order of ``rules``, and ``sentences`` the
    names of the known sentences in the order of the text.  A rule applies where its
    sentences follow each other, and uses them up for later rules.  Null and empty texts,
    and those without a known sentence, have empty lists.
    """
    anchors = "|".join(sorted({max((w for w in s.split() if w.isalpha()), key=len) for s in sentences}))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = F.when(F.lower(text).rlike(anchors), sentence_names(text, sentences)).otherwise(F.array().cast("array<string>"))
    found = docs.select("doc_id", names.alias("sentences")).withColumn("left", F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")))
    steps = []
    for number, (licence, parts) in enumerate(rules):
        wanted = " " + "  ".join(parts) + " "
        found = found.withColumn(f"rule_{number}", F.when(F.contains("left", F.lit(wanted)), F.lit(licence)))
        found = found.withColumn("left", F.replace("left", F.lit(wanted), F.lit(" | ")))
        steps.append(f"rule_{number}")
    return found.select("doc_id", F.array_distinct(F.array_compact(F.array(*steps))).alias("licences"), "sentences")
