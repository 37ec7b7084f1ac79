"""Personal data in texts: patterns propose spans, validators confirm them, context scores them.

Kinds, in output order: ``email``, ``ip`` (four parts up to 255), ``card`` (13 to 19 digits
with a Luhn checksum), ``phone`` (international, 9 to 15 digits) and ``iban`` (length of
its country, mod-97 checksum). Within a kind, matches are leftmost and do not overlap; a match
that its validator turns down is dropped whole, but an account number may begin inside it. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import per_text, read_table
from tickscope.llm.words import Texts

KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_rest(least: int, most: int) -> re.Pattern:
    return re.compile(rf"(?: ?[A-Z0-9]){{{least - 4},{most - 4}}}(?![A-Za-z0-9])")


_IBAN_REST = {country: _iban_rest(n, n) for n, countries in _IBAN_COUNTRIES.items() for country in countries.split()}
_OTHER_IBAN_REST = _iban_rest(15, 34)

#: Words that, close to a span, make its kind more likely.
CONTEXT = {
    "email": {"email", "e-mail", "mail", "contact", "write"},
    "ip": {"ip", "host", "server", "address", "login"},
    "card": {"card", "visa", "credit", "payment", "karte", "tarjeta", "carte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon"},
    "iban": {"iban", "bank", "account", "transfer", "konto", "cuenta", "compte"},
}
CONTEXT_CHARS = 40
#: Score of a confirmed span by itself; a context word adds 0.2.
CONFIRMED = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A domain is searched first and its local part read backwards, so that a long run of
    letters without an @ costs one pass."""
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The country tells where a number ends, so capitals or digits after it do not matter."""
    free = 0
    for match in _IBAN_START.finditer(text):
        start = match.start()
        rest = _IBAN_REST.get(text[start : start + 2], _OTHER_IBAN_REST).match(text, match.end())
        if start >= free and rest and mod97(text[start : rest.end()].replace(" ", "")):
            free = rest.end()
            yield start, free


def _confirmed(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 13 <= len(digits) <= 19 and luhn(digits)


FINDERS = {
    "email": _emails,
    "ip": _confirmed(_IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split("."))),
    "card": _confirmed(_CARD, _is_card),
    "phone": _confirmed(_PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    "iban": _ibans,
}


def find_spans(text: str) -> list[dict]:
    """Every confirmed span of a text, ordered by kind and start."""
    spans = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            likely = not CONTEXT[kind].isdisjoint(re.findall(r"[a-z-]+", near.lower()))
            spans.append({"kind": kind, "start": start, "end": end, "score": CONFIRMED[kind] + 0.2 * likely})
    return spans


def _spans_of(texts: Texts) -> list[list[dict]]:
    """Only texts with a digit or an @ are looked into: every pattern needs one."""
    marks = np.flatnonzero(((texts.data - np.uint8(48)) < 10) | (texts.data == 64))
    counts = np.diff(np.searchsorted(marks, texts.bounds))
    return [
        find_spans(texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode()) if n else []
        for i, n in enumerate(counts)
    ]


def find_private(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``private``: the spans of every whole text.

    Null and empty texts have no spans. Rows are searched one by one, so repeated rows get
    equal results; other columns may hold nulls or any names.
    """
    return per_text(docs, f"private {SPANS}", lambda texts, _: [pa.array(_spans_of(texts), _SPANS_ARROW)], carry)


def mask_private(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` with each span that scores at least ``min_score`` replaced by ``<KIND>``.

    Where spans overlap, the run that they cover gets the name of the first. ``n_chars``,
    where present, is counted again; null texts stay null.
    """

    def mask(text: str, spans: list[dict]) -> str:
        out, at = [], 0
        for span in sorted((s for s in spans if s["score"] >= min_score), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                out += [text[at : span["start"]], f"<{span['kind'].upper()}>"]
            at = max(at, span["end"])
        return "".join([*out, text[at:]])

    def judge(texts: Texts, part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column("text")
        found = _spans_of(texts)
        if not any(found):
            return [column]
        rows = column.to_pylist()
        return [pa.array([mask(t, s) if s else t for t, s in zip(rows, found, strict=True)], pa.string())]

    masked = per_text(docs, "text string", judge).select(*docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def private_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of spans of each kind and the spans as ``kind:start:end`` text."""
    found = find_private(read_table(spark, folder, "documents"), carry=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("private", lambda s: s["kind"].isin(*BASE_KINDS))

    def number(kind):
        return F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("private")).alias("spans"),
    )
