"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns the training sequences: their token ids and the
documents in them, numbered in the order of the curriculum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.llm import line_dedup, mixing, packing, quality, simhash
from kessler.llm.tables import corpus_table
from kessler.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop line runs that occur in earlier documents; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    changed = F.when(F.col("dropped_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Ids may repeat or be null, so rows are told apart by a number of their own. It is
    stored, because it would change if the rows were worked out again.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = (
        numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    )
    return numbered.join(firsts.select("first._row"), "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use each document as often as the mix wants it, in the order of the curriculum."""
    return mixing.curriculum(docs, mixing.mix(docs, mixing.source_plan(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences that keep the order of the curriculum."""
    return packing.sequences_in_order(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``, each stored before the next reads it."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
