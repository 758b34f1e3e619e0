"""Held-out accuracy of language prediction, its codes, and texts without a language."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kessler.llm import language
from kessler.llm.language import codewords, fit_language, gram_counts, predict_language
from kessler.llm.tables import corpus_table


@pytest.fixture(scope="module")
def docs(spark, sf_mid):
    return corpus_table(spark, sf_mid, "documents")


def test_held_out_accuracy(docs):
    rows = predict_language(docs, fit_language(docs)).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    test = [r for r in rows if r.held_out and r.lang]
    assert len(test) > 100 and len({r.lang for r in test}) == 4
    assert sum(r.lang == r.lang_pred for r in test) / len(test) > 0.98


def test_held_out_languages_are_never_read(docs):
    spoiled = docs.withColumn("lang", F.when(language.held_out(F.col("doc_id")), F.lit("xx")).otherwise(F.col("lang")))
    a, b = fit_language(docs), fit_language(spoiled)
    assert a.languages == b.languages and np.allclose(a.weights, b.weights) and np.allclose(a.trust, b.trust)


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40])
def test_codewords_are_far_apart(languages):
    code = codewords(languages)
    assert set(np.unique(code)) == {-1.0, 1.0}
    assert all(abs(column.sum()) < languages for column in code.T)
    apart = (code.shape[1] - code @ code.T) / 2
    least = apart[~np.eye(languages, dtype=bool)].min()
    assert least >= (1 if languages == 2 else 2 if languages == 3 else code.shape[1] / 4)


def test_wrong_bits_are_outvoted():
    code = codewords(5)
    model = language.LanguageModel(list("abcde"), code, np.zeros((1, 1)), np.ones(code.shape))
    for i in range(5):
        margins = 3 * code[i]
        margins[[1, 4, 9]] *= -1
        assert model.decode(margins)[0] == "abcde"[i]


def test_blocks_of_long_texts(monkeypatch):
    text = "Où est-ce que 12 ça Äpfel, " * 50
    whole = gram_counts(text)
    monkeypatch.setattr(language, "_BLOCK", 37)
    assert (gram_counts(text) == whole).all()
    size = len((" " + " ".join(text.lower().replace("-", " ").replace(",", " ").replace("12", " ").split()) + " ").encode())
    assert whole.sum() == 3 * size - 3


def test_odd_rows(spark, docs):
    rows = [(1, None, 1.0), (None, "", 1.0), (1, "12 ,.!", 1.0), (2, "the thing of that", 1.0), (2, "the thing of that", 1.0), (3, "the " * 700_000, 1.0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = predict_language(odd, fit_language(docs)).collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["en"] * 3
    assert all(0 <= r.score <= 1 for r in got) and [r.ambiguous for r in got[:3]] == [True] * 3
    assert fit_language(docs.limit(0)) is None
    assert {r.lang_pred for r in predict_language(odd, None).collect()} == {"und"}
    one = fit_language(docs.where("lang = 'en'"))
    assert [tuple(r)[2:4] for r in predict_language(odd, one).collect()][3] == ("en", 1.0)
    assert predict_language(odd.limit(0), one).count() == 0
