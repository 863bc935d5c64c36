"""Language identification: held-out accuracy, calibration and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from starforge.llm.inputs import table
from starforge.llm.language_id import calibrated_temperature, document_languages, identify_language, ngram_counts, softmax, train_language_model


def test_held_out_documents_are_told_apart(spark) -> None:
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = document_languages(spark, folder).join(table(spark, folder, "documents"), "doc_id").where("held_out and lang_pred != 'und'")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 100 and right > 0.95


def test_odd_rows_have_a_defined_result(spark) -> None:
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "en", "x"), (4, "", None, "x"), (5, "12 + 3 = !", "de", "x"), (6, "the " * 100_000, None, "x"), (7, "\U0001f600 the cat", "en", "x"), (None, "und die Katze", None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(df, train_language_model(df)).collect()}
    assert {got[i] for i in (3, 4, 5)} == {("und", 0.0)}
    assert all(got[i][0] in ("en", "de") and 0 <= got[i][1] <= 1 for i in (1, 2, 6, 7, None))
    unlabelled = identify_language(df, train_language_model(df.limit(0)))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_ngram_counts_match_the_text_length() -> None:
    assert ngram_counts("")[1].sum() == 0
    assert ngram_counts("ab--  c")[1].sum() == 4 + 3 + 2  # "ab c"


def test_temperature_undoes_overconfidence() -> None:
    random = np.random.default_rng(1)
    logits = random.normal(size=(4000, 3))
    labels = np.array([random.choice(3, p=p) for p in softmax(logits)])
    assert 4 < calibrated_temperature(5 * logits, labels) < 6


def test_number_signs_are_no_letters(spark) -> None:
    df = spark.createDataFrame([(1, "the cat", "en"), (2, "½ ² ①", None), (3, "½ x", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_language(df, train_language_model(df)).collect()}
    assert got == {1: "en", 2: "und", 3: "en"}
