"""License notices against a comparison of every window with every template."""

from __future__ import annotations

import random

from starforge.llm.license_scan import CONTAINED, NOTICES, SHINGLE, _words, scan_licenses

SCHEMA = "doc_id long, text string, license string, length int"


def every_window(text: str | None) -> dict[str, float]:
    cut = lambda w: {tuple(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))}
    words, best = _words(text or ""), {}
    for name, template in NOTICES:
        wanted, size = cut(_words(template)), len(_words(template))
        for i in range(len(words)):
            share = len(wanted & cut(words[i : i + size])) / len(wanted)
            if share >= CONTAINED:
                best[name] = max(best.get(name, 0), share)
    return best


def test_equals_every_window(spark) -> None:
    rng = random.Random(6)
    filler = lambda: " ".join(rng.choice(["the", "license", "licensed", "free", "und", "été", "software"]) for _ in range(rng.randint(0, 30)))
    docs = [(i, f"{filler()}\n{rng.choice(NOTICES)[1].upper() if i % 3 else ''} {filler()}") for i in range(120)]
    edited = NOTICES[1][1].split()
    edited[12] = "changed"
    docs += [(500, " ".join(edited)), (501, None), (502, ""), (503, "word " * 100_000 + NOTICES[0][1]), (504, NOTICES[0][1]), (504, NOTICES[0][1])]
    got: dict[int, dict[str, float]] = {}
    for r in scan_licenses(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)).collect():
        got.setdefault(r.doc_id, {})[r.license] = r.contained
    expected = {i: every_window(t) for i, t in docs if i != 503} | {503: {"MIT": 1.0}}
    for i, best in expected.items():
        assert set(got.get(i, {})) == set(best), i


def test_empty_table_and_no_templates(spark) -> None:
    df = spark.createDataFrame([(1, NOTICES[0][1], "x", 1)], SCHEMA)
    assert scan_licenses(df.limit(0)).count() == 0
    assert scan_licenses(df, []).count() == 0


def test_usual_notices(spark) -> None:
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    notices = [
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file."),
        ("GPL-3.0", gnu.format("", "3")),
        ("GPL-2.0", gnu.format("", "2")),
        ("LGPL-2.1", gnu.format("Lesser ", "2.1")),
        ("LGPL-3.0", gnu.format("Lesser ", "3")),
        ("AGPL-3.0", gnu.format("Affero ", "3")),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright (C) 2007 Free Software Foundation"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"),
        ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, (_, text) in enumerate(notices)], SCHEMA)
    assert sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == [(i, name) for i, (name, _) in enumerate(notices)]
