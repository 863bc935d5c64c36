"""Quality scores: held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from starforge.llm.inputs import table
from starforge.llm.quality_model import document_quality, follow_leader, score_quality, train_quality_model, word_ngrams


def test_held_out_documents_are_rated_as_labelled(spark) -> None:
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = document_quality(spark, folder)
    got = rated.join(table(spark, folder, "labels"), "doc_id").where("held_out").groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right"), F.count(F.lit(1)).alias("n"))
    right = {r.quality: (r.right, r.n) for r in got.collect()}
    assert right[0][1] > 50 and right[0][0] > 0.9 and right[1][0] > 0.98
    assert rated.count() == table(spark, folder, "documents").count()


def test_odd_rows_have_a_defined_result(spark) -> None:
    rows = [(1, "a plain good text", "x"), (2, "BUY!!! BUY!!! BUY!!!", "x"), (3, None, "x"), (4, "", "x"), (5, "word " * 200_000, "x"), (1, "a plain good text", "x"), (None, "good", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (2, 1, 0), (3, 1, 0), (9, 1, 0), (4, None, 0), (None, 1, 0)], "doc_id long, quality int, rated int")
    got = score_quality(docs, train_quality_model(docs, labels)).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] > scores[2] and scores[3] == scores[4]
    assert {r.score for r in score_quality(docs, train_quality_model(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels)).count() == 0


def test_words_and_pairs_of_words_are_counted() -> None:
    assert len(word_ngrams(b"one two, one")[0]) == 3 + 3 + 1  # one two , / one two / two , / , one / constant
    assert len(word_ngrams(b"no no no no")[0]) == 1 + 1 + 1
    assert word_ngrams(b"")[1].tolist() == word_ngrams(None)[1].tolist() == [1.0]


def test_learns_a_linear_rule() -> None:
    random = np.random.default_rng(1)
    rows = [(np.sort(random.choice(50, 8, replace=False)), np.full(8, 8**-0.5)) for _ in range(2000)]
    labels = np.array([float(used[0] < 4) for used, _ in rows])
    weights = follow_leader(rows, labels, 50)
    right = [(weights[used] @ values > 0) == label for (used, values), label in zip(rows, labels, strict=True)]
    assert np.mean(right) > 0.95
