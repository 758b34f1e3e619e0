"""Corpus jobs over a table folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.llm import (
    chat,
    collocations,
    language,
    licences,
    line_dedup,
    mixing,
    packing,
    prefix_forest,
    quality,
    sharding,
    simhash,
    small_world,
)
from kessler.llm.tables import corpus_table

#: One vector in this many asks for its neighbours.
QUERY_EVERY = 50


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return small_world.near_duplicate_vectors(corpus_table(spark, tables_dir, "embeddings"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return chat.format_conversations(corpus_table(spark, tables_dir, "conversations"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(corpus_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    return quality.score_documents(docs, quality.fit_quality(docs, corpus_table(spark, tables_dir, "labels")))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_notices(corpus_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each document is used in the training mix."""
    docs = corpus_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.source_plan(docs)).drop("row_hash")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that occur in earlier ones."""
    return line_dedup.drop_repeated_lines(corpus_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the packed training sequences."""
    return packing.packed_documents(corpus_table(spark, tables_dir, "documents"))


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(corpus_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    return language.predict_language(docs, language.fit_language(docs))
