"""Personal data in texts.

Regular expressions propose spans, checksums confirm them where the kind has one, and words
close by that speak of such data raise the score.  Everything is a Spark expression on the
text, so no row leaves the executor's engine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span that are searched for words that speak of it.
CONTEXT = 40
#: What stands between the members of a list, which share the words around it.
_LINK = r"^[^\p{L}\p{N}]*(?:(?:and|or)[^\p{L}\p{N}]+)?$"
#: Score from which a span of a kind that needs proof is kept.
LEAST_SCORE = 0.8

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


class Kind(NamedTuple):
    """A kind of personal data: how to propose, confirm and score its spans."""

    name: str
    #: Texts in which this is not found are not searched.
    hint: str
    pattern: str
    check: str
    #: Score of a confirmed span, and what words nearby add.
    score: float
    context: str


def _digits(least: int, most: int) -> str:
    return f"length(regexp_replace(x.found, '[^0-9]', '')) between {least} and {most}"


#: From the last digit on, every second one doubled, with the digits of the double added up.
_LUHN = """aggregate(
    split(reverse(regexp_replace(x.found, '[^0-9]', '')), ''), named_struct('sum', 0, 'twice', 1),
    (a, d) -> named_struct('sum', a.sum + if(d = '', 0, int(d) * a.twice - if(int(d) * a.twice > 9, 9, 0)), 'twice', 3 - a.twice),
    a -> a.sum % 10 = 0)"""
#: The first four characters go last, letters count from A = 10; the number leaves 1 when divided by 97.
_MOD_97 = """aggregate(
    split(concat(substring(replace(x.found, ' ', ''), 5), left(replace(x.found, ' ', ''), 4)), ''), 0,
    (a, c) -> if(c = '', a, if(c between '0' and '9', a * 10 + int(c), a * 100 + ascii(c) - 55) % 97),
    a -> a = 1)"""

#: Countries by the length of their IBANs.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG UA", 29: "BR EG PS QA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


# An address, or a part of an IP number, can only begin where its characters do or where the
# last match ended; saying so keeps long runs of letters and digits from being tried again
# and again.  A card number is a whole chain of digits with single spaces or hyphens.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
        rf"x.found rlike r'^{_OCTET}(?:\.{_OCTET}){{3}}$'",
        0.8,
        "ip|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
        _LUHN,
        0.9,
        "card|visa|credit|pay",
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _digits(10, 15), 0.8, "phone|call|tel|mobile"),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        rf"\b(?:{'|'.join(_iban(*c) for c in _IBAN_LENGTHS.items())})\b",
        _MOD_97,
        0.9,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "true",
        0.6,
        "ssn|social|security",
    ),
)
#: Kinds that are kept whenever they are confirmed; the others need LEAST_SCORE.
CERTAIN = ("email", "ip", "card", "phone")

#: Matches whose results are gathered in one array before it joins the others.  Arrays are copied
#: when they grow, so one array for all matches of a text would take time by their square.
CHUNK = 128

_MATCH = "struct<start: int, found: string, after: string, link: boolean, told: boolean>"
_SPAN = "struct<kind: string, start: int, end: int, score: double>"


def _passed(items: str, state: str, step: str, result: str, kind: str) -> str:
    """Pass through an array and gather results, as an SQL expression.

    ``s.a`` is the state and ``x`` the item; ``step`` gives the next state, and ``result`` an
    array of ``kind`` to add to the others.
    """
    chunks = f"""transform(array({items}), z -> transform(
        sequence(0, (size(z) - 1) div {CHUNK}), c -> slice(z, c * {CHUNK} + 1, {CHUNK})))[0]"""
    return f"""aggregate({chunks}, named_struct('a', {state}, 'out', cast(array() as array<array<{kind}>>)),
        (b, chunk) -> aggregate(chunk, named_struct('a', b.a, 'out', cast(array() as array<{kind}>)),
            (s, x) -> named_struct('a', {step}, 'out', concat(s.out, {result})),
            r -> named_struct('a', r.a, 'out', concat(b.out, array(r.out)))),
        b -> flatten(b.out))"""


def _spans(text: str, kind: Kind) -> str:
    """The kept spans of one kind, as an SQL expression.

    A text splits into the pieces between matches; the lengths of pieces and matches add up
    to each match's place in code points.  One pass forwards looks for words before each
    match, and one backwards for words after it and keeps the spans.
    """
    told_before = f"lower(right(concat(s.a.near, x.before), {CONTEXT})) rlike '{kind.context}' or (s.a.told and x.link)"
    told_after = f"(lower(s.a.near) rlike '{kind.context}' or (s.a.told and s.a.link))"
    score = f"double({kind.score} + if(x.told or {told_after}, 0.2, 0))"
    kept = kind.check if kind.name in CERTAIN else f"({kind.check}) and {score} >= {LEAST_SCORE}"
    pieces = f"""zip_with(split({text}, r'{kind.pattern}', -1), regexp_extract_all({text}, r'{kind.pattern}', 0),
        (piece, found) -> named_struct(
            'gap', length(piece), 'before', right(piece, {CONTEXT}), 'after', left(piece, {CONTEXT}),
            'link', length(piece) <= {CONTEXT} and piece rlike r'{_LINK}', 'found', coalesce(found, '')))"""
    placed = _passed(
        pieces,
        "named_struct('at', 0, 'near', '', 'told', false)",
        f"""named_struct('at', s.a.at + x.gap + length(x.found),
            'near', right(concat(s.a.near, x.before, x.found), {CONTEXT}), 'told', {told_before})""",
        f"""array(named_struct('start', s.a.at + x.gap, 'found', x.found, 'after', x.after, 'link', x.link, 'told', {told_before}))""",
        _MATCH,
    )
    spans = _passed(
        f"reverse({placed})",
        "named_struct('near', '', 'told', false, 'link', false)",
        f"named_struct('near', left(concat(x.after, x.found, s.a.near), {CONTEXT}), 'told', {told_after}, 'link', x.link)",
        f"""if(x.found != '' and {kept},
            array(named_struct('kind', '{kind.name}', 'start', x.start, 'end', x.start + length(x.found), 'score', least({score}, double(1)))),
            cast(array() as array<{_SPAN}>))""",
        _SPAN,
    )
    return f"if({text} rlike r'{kind.hint}', reverse({spans}), cast(array() as array<{_SPAN}>))"


def personal_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``.

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``score``.  Spans
    come by start, then kind as in ``KINDS``; those of different kinds may overlap.  A null
    or empty text has an empty list.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = F.array(*(F.lit(k.name) for k in KINDS))
    found = F.flatten(F.array(*(F.expr(_spans("text", k)) for k in KINDS)))
    placed = F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    )
    return texts.select("doc_id", F.transform(F.array_sort(placed), lambda s: s["span"]).alias("spans"))


def spans_as_text(spans: Column, *kinds: str) -> Column:
    """``kind:start:end`` of the spans of the given kinds, or of all, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
