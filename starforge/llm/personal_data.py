"""Finds e-mail addresses, IP addresses, card and phone numbers, also where they are disguised."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import table

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is read from its first digit only, so long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones, and the Latin letters.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЅЈαοικνρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTXISJaoiknptuABEZHIKMNOPTYX", strict=True))
#: Full-width forms repeat ASCII from "!" to "~"; other dashes, spaces and dots stand for the plain ones.
FOLDED = str.maketrans(LOOKALIKES | {chr(0xFEE0 + c): chr(c) for c in range(33, 127)} | dict.fromkeys("‐‑‒–—−", "-") | dict.fromkeys("   　", " ") | {"․": ".", "。": "."})
ANY_FOLDED = re.compile("[" + re.escape("".join(map(chr, FOLDED))) + "]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}}"
DISGUISES = re.compile(
    rf"(?P<digits>\b{_WORD}(?:\W{{1,3}}{_WORD}){{2,}}\b)"
    rf"|(?P<plus>\bplus\W{{1,3}}(?=[0-9]|{_WORD}\b))"
    rf"|(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:{_DOT})))"
    r"|(?P<spoken>\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}\.[a-z]{2}))"
    rf"|(?P<dot>{_DOT})"
    r"|(?P<nothing>[​-‍⁠﻿­]+)",
    re.IGNORECASE,
)
#: What must stand before an "at" whose domain is written plainly, so that "look at example.com" stays a phrase.
MAILBOX = re.compile(r"(?<![A-Za-z0-9._%+-])(?=[A-Za-z%+-]*[0-9._])[A-Za-z0-9._%+-]{2,64}\Z")
EACH_WORD = re.compile(_WORD, re.IGNORECASE)
#: Cheap signs, in lower-case text, that a disguise may follow.
HINTS = [re.compile(x) for x in (r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]", rf"{_WORD}\W{{1,3}}{_WORD}\W{{1,3}}{_WORD}", r"plus\W{1,3}[0-9]", "[\u200b-\u200d\u2060\ufeff\u00ad]", r"\sat\s{1,3}[a-z0-9-]{1,63}\.[a-z]{2}")]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", at + 1)


def detect(text: str) -> list[tuple[str, int, int]]:
    """Plainly written identifiers as (kind, start, end), by kind, then place."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def undisguise(text: str) -> tuple[str, list[int], list[tuple[int, int]]] | None:
    """The text in plain writing, with where each of its pieces starts and the source range of each.

    A piece of the same length as its range maps character by character; any other maps
    as a whole. None if nothing is disguised.
    """
    plain = text if text.isascii() or not ANY_FOLDED.search(text) else text.translate(FOLDED)
    low = plain.lower()
    if plain is text and "dot" not in low and not any(hint.search(low) for hint in HINTS):
        return None
    pieces: list[tuple[str, int, int]] = []
    at = 0
    for m in DISGUISES.finditer(plain):
        if m.lastgroup == "spoken" and not MAILBOX.search(plain[max(0, m.start() - 65) : m.start()]):
            continue
        pieces.append((plain[at : m.start()], at, m.start()))
        at = m.end()
        if m.lastgroup == "digits":
            pieces += [(DIGIT_WORDS[w[0].lower()], *w.span()) for w in EACH_WORD.finditer(plain, *m.span())]
        else:
            pieces.append(({"plus": "+", "at": "@", "spoken": "@", "dot": ".", "nothing": ""}[m.lastgroup], *m.span()))
    if not pieces and plain is text:
        return None
    pieces = [p for p in [*pieces, (plain[at:], at, len(plain))] if p[0]]
    starts, total = [], 0
    for piece, _, _ in pieces:
        starts.append(total)
        total += len(piece)
    return "".join(p for p, _, _ in pieces), starts, [(a, b) for _, a, b in pieces]


def find_identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers as (kind, start, end, disguised) in the source text, by kind, then place.

    Plain ones come first; what plain writing of the text adds is kept where it doesn't
    overlap a plain one of its kind.
    """
    found = [(*x, False) for x in detect(text)]
    if other := undisguise(text):
        plain, starts, ranges = other

        def source(i: int, end: bool) -> int:
            k = bisect_right(starts, i) - 1
            a, b = ranges[k]
            size = (starts[k + 1] if k + 1 < len(starts) else len(plain)) - starts[k]
            return a + i - starts[k] + end if size == b - a else b if end else a

        own = {kind: ([a for k, a, _, _ in found if k == kind], [b for k, _, b, _ in found if k == kind]) for kind in KINDS}
        for kind, start, stop in detect(plain):
            a, b = source(start, False), source(stop - 1, True)
            starts_of_kind, ends_of_kind = own[kind]
            before = bisect_left(starts_of_kind, b)  # plain spans don't overlap, so only the last one before the end can
            if not before or ends_of_kind[before - 1] <= a:
                found.append((kind, a, b, True))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The identifiers in each document: the id column and ``found``, one row per input row.

    ``found`` lists (kind, start, end, disguised) by kind, then place, in code points with
    the end exclusive. Null and empty texts have none; other columns are not read. Each
    text is searched whole, in one pass without a shuffle. An empty table gives no rows. A
    spelled "at" before a plain domain counts only behind a word with a dot, digit or underscore.
    """
    spans = T._parse_datatype_string("found array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *spans.fields])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "disguised"), x, strict=True)) for x in find_identifiers(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(search, schema)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain identifiers of each document by kind, and the places of all, for redaction and audit."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    plain = F.filter("found", lambda x: ~x.disguised)
    of_kind = lambda kind: F.filter(plain, lambda x: x["kind"] == kind)
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain).cast("binary"), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
