"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random

from starforge.llm.decontamination import WORD, ItemAutomaton, find_benchmark_text, remove_benchmark_text, words

SCHEMA = "doc_id long, text string, items string, item_id int"


def lower_words(text: str | None) -> list[str]:
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def plain_search(text: str | None, items: dict, window: int) -> tuple[int, set[int], list[str]]:
    row, hit, found = lower_words(text), set(), set()
    for item, item_text in items.items():
        parts = lower_words(item_text)
        size = min(window, len(parts))
        for k in range(len(parts) - size + 1) if size else ():
            for i in range(len(row) - size + 1):
                if row[i : i + size] == parts[k : k + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(row), hit, sorted(found)


def made_up(seed: int, n_docs: int = 150, n_items: int = 25) -> tuple[list, dict]:
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["a", "B", "ça", "d1", "É", "e-f"]) for _ in range(n))
    items = {i: text(rng.randint(0, 12)) for i in range(n_items)} | {100: None, 101: "", 102: "a b", 103: "A B"}
    docs = [(i, text(rng.randint(0, 60))) for i in range(n_docs)] + [(900, None), (901, ""), (902, "--"), (903, text(20_000)), (5, "a b")]
    return docs, items


def check(spark, seed: int, window: int, **options) -> None:
    docs, items = made_up(seed)
    left = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(3)
    right = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, doc_id int")
    got = find_benchmark_text(left, right, window=window, **options).collect()
    assert len(got) == len(docs)
    for r in got:
        if r.doc_id != 903:
            hit = {i for s in r.spans for i in range(s.start, s.end)}
            assert (r.n_words, hit, r["items"]) == plain_search(r.text, items, window), r.text


def test_finds_every_window(spark) -> None:
    check(spark, 1, 4)
    check(spark, 2, 7)


def test_items_in_several_blocks_give_the_same(spark) -> None:
    check(spark, 3, 5, block_words=15)


def test_removal_cuts_passages_and_drops_mere_copies(spark) -> None:
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    docs = [(1, "Clean text, kept as it is."), (2, "See: one two three four FIVE six, seven eight nine ten eleven! " + "more words " * 20), (3, "one two three four five six seven eight nine ten"), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in remove_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert got == {1: docs[0][1], 2: "See: ! " + "more words " * 20, 4: None, 5: ""}


def test_items_without_an_id_are_found_and_not_listed(spark) -> None:
    items = spark.createDataFrame([(None, "one two three four"), (7, "five six seven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one two three four and five six seven", "x", 1)], SCHEMA)
    for block_words in (1, 1000):
        (row,) = find_benchmark_text(docs, items, block_words=block_words).collect()
        assert ([tuple(s) for s in row.spans], row["items"]) == ([(1, 5), (6, 9)], ["7"])


def test_empty_tables(spark) -> None:
    docs, items = spark.createDataFrame([(1, "a", "x", 1)], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_benchmark_text(docs.limit(0), items).count() == 0
    assert [r.spans for r in find_benchmark_text(docs, items.limit(0)).collect()] == [[]]


def test_memory_grows_with_the_items_that_share_a_sentence() -> None:
    shared = " ".join(f"w{i}" for i in range(18))
    held = {}
    for n in (100, 200):
        automaton = ItemAutomaton([(str(i), f"own{i} words{i} here{i} {shared}".encode()) for i in range(n)])
        held[n] = sum(len(items) for windows in automaton.windows.values() for items in windows.values())
        assert automaton.scan(words(f"x {shared} y".encode())) == ([(1, 19)], {str(i) for i in range(n)})
    assert held[200] == 2 * held[100] <= 200 * 12
