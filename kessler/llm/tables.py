"""Reading corpus tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

#: White space that separates words: space, tab, line ends, vertical tab, form feed.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def vector_rows(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, embedding, usable)`` with components as doubles.

    ``usable`` is false for rows with a null id and for vectors without a
    direction: null, empty, zero, or with a null or non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return df.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding")
    ).withColumn("usable", F.coalesce(usable, F.lit(False)))


def usable_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared by angle."""
    return vector_rows(df, vec_id, embedding).where("usable").drop("usable")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, nulls being equal. ``right`` adds its other columns, which ``left`` doesn't have."""
    renamed = right.select(*[F.col(c).alias(f"right_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in keys]
    return left.join(renamed, condition, how).drop(*[f"right_{c}" for c in keys])
