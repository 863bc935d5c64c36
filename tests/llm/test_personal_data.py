"""Identifiers against the plain patterns, and disguised ones against their source text."""

from __future__ import annotations

import hashlib
import random
import re
import time

from starforge.llm.personal_data import detect, find_identifiers, find_personal_data, passes_luhn, personal_data_report


def plain_patterns(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_equals_the_plain_patterns_on_random_texts() -> None:
    rng = random.Random(4)
    parts = ["a", "@", ".", "-", "+", " ", "1", "25", "255", "300", "(", ")", "4111111111111111", "é", "\n", "%", "x.y", "a@b.c", "1.2.3.4"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        assert detect(text) == plain_patterns(text), text


def test_disguised_identifiers_map_back_to_their_source() -> None:
    # Made-up addresses and numbers.
    cases = {
        "write to jo.doe (at) example [dot] org today": ("email", "jo.doe (at) example [dot] org"),
        "jo at example dot com, please": ("email", "jo at example dot com"),
        "mail jоhn@exаmple.cоm now": ("email", "jоhn@exаmple.cоm"),
        "call plus one five five five oh one two three four five six ok": ("phone", "plus one five five five oh one two three four five six"),
        "host １９２.168.0.1 up": ("ip", "１９２.168.0.1"),
        "card 4111​1111 1111 1111.": ("card", "4111​1111 1111 1111"),
    }
    for text, (kind, source) in cases.items():
        assert (kind, source, True) in [(k, text[a:b], d) for k, a, b, d in find_identifiers(text)], text


def test_ordinary_prose_has_none() -> None:
    for text in ["We met at noon; the dot at the end is one of two or three.", "one two three go", "", "look at this dot", "été à Paris – 12 · 5"]:
        assert find_identifiers(text) == []


def test_long_texts_take_linear_time_and_nulls_have_none(spark) -> None:
    texts = [(1, None, "x"), (2, "", "x"), (3, "1" * 300_000, "x"), (4, "a" * 300_000 + "@", "x"), (5, " " * 300_000, "x"), (6, "1 " * 150_000, "x"), (7, "a@b.cd", "x"), (7, "a@b.cd", "x")]
    df = spark.createDataFrame(texts, "doc_id long, text string, found string")
    got = {r.doc_id: [tuple(x) for x in r.found] for r in find_personal_data(df).collect()}
    assert got == {i: [] for i in range(1, 7)} | {7: [("email", 0, 6, False)]}
    assert find_personal_data(df.limit(0)).count() == 0


def test_report_counts_and_digests_plain_identifiers(spark, scratch) -> None:
    text = "é a@b.cd 1.2.3.4 jo (at) ab.de"  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in personal_data_report(spark, scratch).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got == {1: (1, 1, 0, 0, sha("email:2:8,ip:9:16"), "email:2:8,email:17:30,ip:9:16"), 2: (0, 0, 0, 0, sha(""), "")}


def test_spoken_addresses_need_a_mailbox_before_them() -> None:
    # Addresses made up for the test.
    spans = lambda text: [text[a:b] for kind, a, b, _ in find_identifiers(text) if kind == "email"]
    assert spans("Write to jane.doe at example.com today") == ["jane.doe at example.com"]
    assert spans("Mail user_7  at mail.example.org.") == ["user_7  at mail.example.org"]
    assert spans("Look at example.com, or meet at home. See you") == []


def test_many_addresses_take_little_time() -> None:
    text = " ".join(f"u{i}@example.com" for i in range(100_000)) + " last [at] example [dot] com"
    start = time.perf_counter()
    found = find_identifiers(text)
    assert len(found) == 100_001 and found[-1][3]
    assert time.perf_counter() - start < 10
