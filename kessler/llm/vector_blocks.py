"""Bringing blocks of query vectors to shards of indexed vectors.

Indexed vectors are dealt to shards and queries to blocks by a hash of their id,
and each shard meets each block in a task of its own. A task holds one shard and
one block, whatever the size of the table, and no id or cluster decides the split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parts_for(rows: int, least: int, rows_per_part: int) -> int:
    """Number of parts that keeps each near ``rows_per_part`` rows, ``least`` at least."""
    return max(least, -(-rows // rows_per_part))


def dealt(vec_id: str, parts: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.col(vec_id), F.lit(salt)), F.lit(parts)).cast("int")


def meet(shards: DataFrame, blocks: DataFrame, n_shards: int, n_blocks: int, search, schema: str) -> DataFrame:
    """Run ``search(shard_rows, block_rows)`` for every shard and block of equal dimension.

    ``shards`` has columns ``shard`` and ``embedding``; ``blocks`` has ``block`` and
    ``embedding``. Vectors of different lengths have no angle and never meet.
    """
    dims = F.size("embedding").alias("dims")
    left = shards.select("*", dims, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    right = blocks.select("*", dims, F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    keys = ["dims", "shard", "block"]

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search(a, b) if len(a) and len(b) else pd.DataFrame()

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, schema)


def matrix(embeddings: pd.Series) -> np.ndarray:
    return np.stack(embeddings.to_numpy()).astype(np.float64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, through their largest component so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision; equal pairs of rows always score the same."""
    return (a * b).sum(axis=-1)
