"""Line deduplication against a plain version of its rule."""

from __future__ import annotations

import random

from starforge.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, covered string, lines int"


def plain_rule(rows: list[tuple[int, str | None]], window: int = 3) -> dict[tuple[int, str | None], tuple[str | None, int]]:
    seen, covered = {}, {}
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [(i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        gone = covered.setdefault((doc, text), set())
        for k in range(len(lines) - window + 1):
            part = lines[k : k + window]
            if seen.setdefault(tuple(x for _, x in part), (doc, part[0][0])) != (doc, part[0][0]):
                gone.update(i for i, _ in part)
    return {(d, t): (t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone), len(gone)) for (d, t), gone in covered.items()}


def test_matches_the_plain_rule(spark) -> None:
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choice(["a", "b", " c ", "", "long line é", "d"]) for _ in range(rng.randint(0, 12)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a\nb\na\nb\na\nb"), rows[3], (203, "\n".join(f"line {i % 4000}" for i in range(9000)))]
    got = remove_repeated_lines(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(4)).collect()
    expected = plain_rule(rows)
    assert len(got) == len(rows)
    by_id = {d: v for (d, _), v in expected.items()}
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == by_id


def test_empty_table_and_null_id(spark) -> None:
    df = spark.createDataFrame([(None, "a\nb\nc", None, None), (1, "a\nb\nc\nd", None, None)], SCHEMA)
    assert remove_repeated_lines(df.limit(0)).count() == 0
    assert {r.doc_id: r.text for r in remove_repeated_lines(df).collect()} == {None: "a\nb\nc", 1: "d"}


def test_white_space_around_lines_does_not_matter(spark) -> None:
    same = ["one fine line", "two fine lines", "three fine lines"]
    rows = [(1, "\n".join(same)), (2, "\r\n".join([*same, "own"])), (3, "\t" + "\u2003\n".join(same)), (4, "a\r\n\r\n\r\n\r\nb"), (5, "c\r\n\r\n\r\n\r\nd")]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own", 3), 3: ("", 3), 4: (rows[3][1], 0), 5: (rows[4][1], 0)}
