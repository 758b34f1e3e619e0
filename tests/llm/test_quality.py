"""Held-out accuracy of the quality model, and scores of odd texts."""

import zlib

import pytest
from pyspark.sql import functions as F

from kessler.llm.quality import fit_quality, score_documents
from kessler.llm.tables import corpus_table


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return corpus_table(spark, sf_mid, "documents"), corpus_table(spark, sf_mid, "labels")


def test_held_out_accuracy(tables):
    docs, labels = tables
    scored = score_documents(docs, fit_quality(docs, labels))
    rows = scored.join(labels, "doc_id").collect()
    assert scored.count() == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    test = [r for r in rows if r.held_out]
    assert len(test) > 50 and {r.quality for r in test} == {0, 1}
    assert sum(r.predicted == r.quality for r in test) / len(test) > 0.95


def test_only_good_documents_labelled(tables):
    docs, labels = tables
    rows = score_documents(docs, fit_quality(docs, labels.where("quality = 1"))).join(labels, "doc_id").where("held_out").collect()
    for quality in (0, 1):
        right = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(right) > 0.9 * len(right)


def test_held_out_labels_are_never_read(tables):
    docs, labels = tables
    spoiled = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (fit_quality(docs, x) for x in (labels, spoiled))
    assert all((x == y).all() for x, y in zip(a.weights, b.weights))


def test_odd_rows(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(1, None, 9.0), (None, "", 9.0), (1, "a" * 3_000_000, 9.0)], "doc_id long, text string, score double")
    rows = score_documents(odd, fit_quality(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert fit_quality(docs, labels.limit(0)) is None
    assert [r.score for r in score_documents(odd, None).collect()] == [0.5] * 3
    assert score_documents(docs.limit(0), None).count() == 0
