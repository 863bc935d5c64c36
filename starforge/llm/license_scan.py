"""Finds license notices in documents by comparing windows of words with known templates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.inputs import table

#: Common notices, by SPDX identifier: passages of standard headers and full texts, and short wordings.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
]

#: Names that follow "under the", by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "terms of the MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Modified BSD License", "Simplified BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons Zero"],
}
NOTICES += [(license, f"under the {name}") for license, names in NAMES.items() for name in names]
NOTICES += [(name, f"licensed under {name}") for name in ("MIT", "Apache-2.0", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0")]
NOTICES += [(license, f"SPDX-License-Identifier: {name}") for license, name in [*((x, x) for x in NAMES if x != "BSD"), ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause")]]

#: The GNU licenses: the standard header, the usual names and the title of the full text.
for _id, _kind, _version, _date in [
    ("GPL", "", "2", "June 1991"),
    ("GPL", "", "3", "29 June 2007"),
    ("LGPL", "Lesser ", "2.1", "February 1999"),
    ("LGPL", "Lesser ", "3", "29 June 2007"),
    ("AGPL", "Affero ", "3", "19 November 2007"),
]:
    _name, _spdx = f"GNU {_kind}General Public License", f"{_id}-{_version}" + ".0" * ("." not in _version)
    NOTICES += [
        (_spdx, f"terms of the {_name} as published by the Free Software Foundation, either version {_version} of the License"),
        (_spdx, f"{_name} version {_version}, {_date}"),
        (_spdx, f"under the {_name} version {_version}"),
        (_spdx, f"under the terms of the {_name} version {_version}"),
        *((_spdx, f"{_name} {v}") for v in (f"v{_version}", _spdx.split("-")[1])),
        *((_spdx, f"under the {x}") for x in (f"{_id}v{_version}", f"{_id} v{_version}", f"{_id}-{_version}", f"{_id} version {_version}")),
        *((_spdx, f"licensed under {x}") for x in (f"{_id}v{_version}", f"{_id}-{_version}")),
        (_spdx, f"SPDX-License-Identifier: {_spdx}"),
    ]

#: Titles of other full texts.
NOTICES += [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]

#: Creative Commons licenses by short name, full name and address.
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("3.0", "4.0"):
        NOTICES += [(f"CC-{_short}-{_version}", x) for x in (f"under CC {_short} {_version}", f"Creative Commons {_long} {_version}", f"creativecommons.org/licenses/{_short}/{_version}")]

#: Words that many texts without a notice have, so they are the last to look for.
COMMON = {"and", "by", "for", "general", "of", "public", "released", "terms", "the", "under", "universal", "version"}
SHINGLE = 5
CONTAINED = 0.8
#: A window shares at least 0.6 of all its and the template's shingles with a match, so one
#: of 24 bands of 2 minima collides with a chance of 1 - (1 - 0.36)**24 = 0.99998.
BANDS, ROWS = 24, 2


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def anchor_words(templates: list[tuple[str, str]]) -> list[str]:
    """Words of which every match has one: without them, too few shingles of a template remain."""
    anchors: set[str] = set()
    for _, text in templates:
        words = _words(text)
        shingles = [set(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]
        for word in sorted(set(words), key=lambda w: (w not in anchors, w in COMMON, -len(w), w)):
            if sum(not s & anchors for s in shingles) < CONTAINED * len(shingles):
                break
            anchors.add(word)
    return sorted(anchors)


def _shingles(words: Column) -> Column:
    ends = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.array_distinct(F.transform(ends, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " "))))


def _bands(shingles: Column) -> Column:
    """One key for each band of minima of the hashed shingles."""
    least = lambda i: F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, i)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, *(least(b * ROWS + r) for r in range(ROWS))))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents hold at least 0.8 of the five-word shingles of a license template.

    Returns one row per document and license: the id column, ``license``, ``contained``
    (the best share) and ``first_word`` (the place of the first best match, from 0). Words
    are runs of a-z and 0-9 in lower-case text. Null and empty texts match nothing; rows
    that share an id are reported as one. ``templates`` are (license, text) pairs, ``NOTICES``
    if not given; add own ones with ``[*NOTICES, ("name", "text")]``. The templates are constants of the program, so
    their few rows are broadcast; texts without any anchor word of a template can't match
    and leave in the scan, and only windows around such words are hashed.
    """
    templates = [t for t in NOTICES if _words(t[1])] if templates is None else [t for t in templates if _words(t[1])]
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, name, _words(text), len(_words(text))) for i, (name, text) in enumerate(templates)], "template int, license string, words array<string>, length int")
    known = known.select("template", "license", "length", _shingles(F.col("words")).alias("wanted"))
    keyed = known.select("*", F.explode(_bands(F.col("wanted"))).alias("band"))

    anchors = anchor_words(templates)
    low = F.lower(F.col(text_col).cast("string"))
    found = docs.select(F.col(id_col).alias("id"), low.alias("low")).where(F.col("low").rlike(rf"(?<![a-z0-9])(?:{'|'.join(anchors) or '(?!)'})(?![a-z0-9])"))
    words = F.filter(F.split("low", "[^a-z0-9]+"), lambda w: w != "")
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
    found = found.select("id", words.alias("words")).select("id", "words", places.alias("places"))

    def windows(length: int) -> Column:
        """Windows on a grid that hold every run of so many words with an anchor word."""
        step = max(1, length // 8)
        first = lambda at: F.greatest(F.floor((at - length + 1) / step), F.lit(0))
        starts = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(first(at), F.floor(at / step)))))
        return F.transform(starts, lambda k: F.struct(F.lit(length).alias("length"), (k * step).cast("long").alias("at"), F.slice("words", (k * step + 1).cast("int"), length + step - 1).alias("part")))

    lengths = sorted({len(_words(text)) for _, text in templates}) or [1]
    parts = found.select("id", F.explode(F.concat(*map(windows, lengths))).alias("w")).select("id", "w.length", "w.at", _shingles(F.col("w.part")).alias("has"))
    near = parts.select("*", F.explode(_bands(F.col("has"))).alias("band")).join(F.broadcast(keyed), ["length", "band"])
    share = F.size(F.array_intersect("wanted", "has")) / F.size("wanted")
    exact = near.select("id", "license", "at", share.alias("contained")).where(F.col("contained") >= CONTAINED)
    best = exact.groupBy("id", "license").agg(F.max(F.struct("contained", (-F.col("at")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", F.col("best.contained").alias("contained"), (-F.col("best.back")).alias("first_word"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in all documents, to leave out or attribute restricted texts."""
    return scan_licenses(table(spark, sf_dir, "documents"))
