"""Similarity components against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from starforge.llm import similarity_join
from starforge.llm.similarity_join import index_keys, shingle_hashes, similarity_components
from starforge.sources.lake import shared_work_dir

SCHEMA = "doc_id long, text string, n_shingles string, node long, family int"


def shingles(text: str | None) -> set:
    row = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(row[i : i + 4]) for i in range(max(1, len(row) - 3))} if row else set()


def all_pairs(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def made_up(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("éxyzuvw") + rng.choice("klmn")
    shared = [word() for _ in range(30)]
    docs: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one two three")]
    for base in range(25):
        text = [word() for _ in range(int(5 * 1.25**base) if base < 20 else 150)] + (shared if base % 3 == 0 else [])
        for copy in range(10):
            own = list(text)
            for _ in range(rng.randint(0, max(1, len(own) // 60))):
                own[rng.randrange(len(own))] = word()
            docs.append((base * 20 + copy, " ".join(own)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("task_shingles", [similarity_join.TASK_SHINGLES, 700])
def test_equals_all_pairs(spark, monkeypatch, task_shingles: int) -> None:
    monkeypatch.setattr(similarity_join, "TASK_SHINGLES", task_shingles)
    docs = made_up(task_shingles)
    df = spark.createDataFrame([(*d, "x", 1, 1) for d in docs], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_components(df).collect()}
    assert got == all_pairs(docs)


def test_linked_sets_share_a_key() -> None:
    rng = random.Random(9)
    for _ in range(4000):
        n = int(2 ** rng.uniform(1, 12))
        hashes = [rng.getrandbits(64) for _ in range(2 * n)]
        a, b = set(hashes[:n]), set(hashes[rng.randint(0, n // 7 + 1) : n + rng.randint(0, n // 7 + 1)])
        if a != b and 100 * len(a & b) >= 85 * len(a | b):
            keys = [set(index_keys(similarity_join.np.array(sorted(s), "u8"), 85).tolist()) for s in (a, b)]
            assert keys[0] & keys[1], (len(a), len(b), len(a & b))


def test_one_shared_key_with_each_leader(spark) -> None:
    """Two near copies, where every key that they share is led by another text with nothing else in common."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    keys = lambda text: set(index_keys(shingle_hashes(text.encode()), 85).tolist())
    base = [word() for _ in range(165)]
    copies = [" ".join(base), " ".join([*base[:80], word(), *base[81:]])]
    slices: list[dict[int, list[str]]] = [{}, {}]
    for held, text in zip(slices, copies, strict=True):
        row = text.split()
        for run in (" ".join(row[i : i + 4]) for i in range(len(row) - 3)):
            held.setdefault((int(shingle_hashes(run.encode())[0]) >> 32) * 46 >> 32, []).append(run)
    indexed, leaders = [keys(c) for c in copies], []
    for at, part in slices[0].items():
        while part == slices[1].get(at):
            text = " ".join([*(f"{run} {word()}" for run in part), *(word() for _ in range(155 - 5 * len(part)))])
            if len(keys(text) & (indexed[0] | indexed[1])) == 1:
                leaders.append(text)
                break
    assert len(leaders) == len(indexed[0] & indexed[1])
    docs = [*enumerate(leaders), (1000, copies[0]), (1001, copies[1])]
    got = {r.doc_id: r.component_id for r in similarity_components(spark.createDataFrame([(*d, "x", 1, 1) for d in docs], SCHEMA)).collect()}
    assert got == {i: min(i, 1000) for i, _ in docs}


def test_repeated_rows_null_ids_and_empty_tables(spark) -> None:
    df = spark.createDataFrame([(3, "a b c d e", "x", 1, 1), (3, "a b c d e", "x", 1, 1), (5, "A b c d e", "x", 1, 1), (None, "a b c d e", "x", 1, 1)], SCHEMA)
    assert sorted(r.component_id or 0 for r in similarity_components(df).collect()) == [0, 3, 3, 3]
    assert similarity_components(df.limit(0)).count() == 0
    assert len(shingle_hashes(("word " * 200_000).encode())) == 1


def test_keys_are_not_stored(spark) -> None:
    """The stored index holds a few numbers for each text, whatever the text's length."""
    words = " ".join(f"w{i}" for i in range(500))
    work = Path(shared_work_dir(spark).removeprefix("file:"))
    before = set(work.glob("**/shingle-index-*"))
    similarity_components(spark.createDataFrame([(i, words, "x", 1, 1) for i in range(40)], SCHEMA)).count()
    (stored,) = set(work.glob("**/shingle-index-*")) - before
    assert spark.read.parquet(str(stored)).columns == ["id", "n", "a", "b"]
