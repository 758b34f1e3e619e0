"""The pipeline runs on small and odd tables, and each stage keeps the documents' columns."""

import os

import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kessler.llm.tables import corpus_table
from kessler.session import stored


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stages(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = corpus_table(spark, tables, "documents")
    columns, seen = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, tables), "stage")
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert after.columns == columns
            assert 0 < after.count() <= 2 * seen
        else:
            packed = after.select(F.explode("doc_ids").alias("doc_id"))
            assert packed.distinct().count() == docs.select("doc_id").distinct().count()
        docs = after


def test_empty_documents(spark, sf_small):
    docs = corpus_table(spark, sf_small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_small), "stage")
        assert docs.count() == 0


def test_one_of_each_group_with_repeated_and_null_ids(spark):
    # Made-up texts: an id used for two documents, and copies without an id.
    rows = [(1, "red green blue"), (1, "one two three four"), (2, "red green blue"), (None, "left right"), (None, "left right")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "one two three four"), (1, "red green blue"), (None, "left right")]


def test_sequences_hold_all_tokens_in_training_order(spark):
    # Made-up texts; the number in each tells its place in the order.
    texts = [f"{i} " + "some words " * (i % 40) * (1 + 60 * (i % 500 == 7)) for i in range(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    rows = corpus_pipeline.pack_sequences(spark, stored(docs, "ordered"), "").orderBy("sequence_id").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [e.ids + [2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    assert len({r.sequence_id for r in rows}) == len(rows) and max(len(r.ids) for r in rows) == 1024
    assert sum(len(r.ids) for r in rows) == sum(map(len, expected))
    for r in rows:
        if all(len(expected[d]) <= 1024 for d in r.doc_ids):
            assert r.ids == [token for d in r.doc_ids for token in expected[d]]
    long = [i for i, ids in enumerate(expected) if len(ids) > 1024]
    assert len(long) > 10
    for i in long:
        tail = [r.ids for r in rows if r.doc_ids == [i] and len(r.ids) == 1024]
        assert [t for ids in tail for t in ids] == expected[i][-1024 * len(tail) :] and len(tail) == len(expected[i]) // 1024
    # No document is trained on more than a block away from its place.
    newest = 0
    for r in rows:
        assert min(r.doc_ids) > newest - 2 * 4096
        newest = max(newest, *r.doc_ids)
