"""Nearest neighbours by cosine with a forest of sorted hash strings.

Each tree gives a vector a string of 64 bits, the sides of 64 random planes it
lies on, and keeps the strings in a sorted array. Strings that share a prefix lie
side by side, so the longest-prefix match of a query is found by bisection. The
search starts at full length and ascends in all trees at once, one bit at a time,
until the ranges under the common prefix length hold enough vectors; these are
scored exactly. Near queries stop at long prefixes, lonely ones climb further.

How many vectors are enough is set by an audit: some queries of each task are also
answered by brute force, and the number doubles until the audit finds nearly all of
their neighbours.

The table is dealt to shards with a forest each. Every query asks every shard, and
its best answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessler.llm.tables import usable_vectors
from kessler.llm.vector_blocks import cosines, dealt, matrix, meet, parts_for, unit_rows

TREES = 16
BITS = 64
FIRST_CANDIDATES = 64
AUDIT_QUERIES = 48
AUDIT_RECALL = 0.98
SHARDS = 16
SHARD_ROWS = 200_000
BLOCK_ROWS = 20_000


class PrefixForest:
    """Sorted arrays of hash strings over unit vectors."""

    def __init__(self, unit: np.ndarray, trees: int = TREES):
        self.planes = np.random.default_rng(17).standard_normal((unit.shape[1], trees * BITS)).astype(np.float32)
        strings = self._strings(unit)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def _strings(self, unit: np.ndarray) -> np.ndarray:
        parts = [
            np.packbits(unit[i : i + 8192].astype(np.float32) @ self.planes > 0, axis=1)
            for i in range(0, len(unit), 8192)
        ]
        return np.concatenate(parts).view(">u8").astype(np.uint64)

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """``[query, tree, shared bits, (from, to)]``: where each prefix lies in each sorted array."""
        strings = self._strings(queries)
        out = np.empty((len(queries), strings.shape[1], BITS + 1, 2), np.int64)
        for bits in range(BITS + 1):
            rest = np.uint64((1 << (BITS - bits)) - 1)
            for tree in range(strings.shape[1]):
                low = strings[:, tree] & ~rest
                out[:, tree, bits, 0] = np.searchsorted(self.sorted[:, tree], low, "left")
                out[:, tree, bits, 1] = np.searchsorted(self.sorted[:, tree], low | rest, "right")
        return out

    def candidates(self, ranges: np.ndarray, enough: int) -> np.ndarray:
        """Vectors under the longest common prefix length at which the trees hold ``enough``."""
        held = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=0)
        bits = int(np.flatnonzero(held >= min(enough, held[0]))[-1])
        return np.unique(np.concatenate([self.order[a:b, t] for t, (a, b) in enumerate(ranges[:, bits])]))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shards: int | None = None,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each query, itself left out.

    ``rank`` starts at 1; equal scores are ordered by smaller ``vec_id``. ``score``
    is the cosine in double precision. Vectors that are null, empty, zero or hold
    null or non-finite components take no part on either side, nor do null ids or
    vectors of another length than the query's. A query with fewer than ``k``
    candidates returns them all. Rows with the same id and vector count once. An id with
    several vectors is scored by the nearest pair of them. Extra columns are ignored.
    """
    indexed = usable_vectors(vectors, vec_id, embedding)
    asked = usable_vectors(queries, vec_id, embedding).dropDuplicates(["vec_id", "embedding"])
    n_shards = shards or parts_for(indexed.count(), SHARDS, SHARD_ROWS)
    n_blocks = parts_for(asked.count(), 1, BLOCK_ROWS)

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(shard, block, k)

    found = meet(
        indexed.withColumn("shard", dealt("vec_id", n_shards, 1)),
        asked.withColumn("block", dealt("vec_id", n_blocks, 2)),
        n_shards,
        n_blocks,
        search,
        "query_id long, vec_id long, score double",
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def _search_shard(shard: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one shard for each query of one block."""
    shard = shard.sort_values("vec_id", ignore_index=True)
    ids, every = shard["vec_id"].to_numpy(), matrix(shard["embedding"])
    _, same = np.unique(every, axis=0, return_inverse=True)
    once = ~pd.DataFrame({"vec_id": ids, "same": same.ravel()}).duplicated().to_numpy()
    ids, every, same = ids[once], every[once], same.ravel()[once]
    # Of equal vectors only the k + 1 smallest ids can be among the answers.
    by_vector = np.argsort(same, kind="stable")
    sizes = np.bincount(same)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    members = by_vector[place <= k]
    ids, unit = ids[members], unit_rows(every[members])
    ids_repeat = len(np.unique(ids)) < len(ids)
    asked, asked_ids = unit_rows(matrix(block["embedding"])), block["vec_id"].to_numpy()

    def best(i: int, rows: np.ndarray) -> np.ndarray:
        rows = rows[ids[rows] != asked_ids[i]]
        score = cosines(unit[rows], asked[i])
        top = np.lexsort((ids[rows], -score))
        if ids_repeat:
            top = top[np.sort(np.unique(ids[rows][top], return_index=True)[1])]
        top = top[:k]
        return np.rec.fromarrays([ids[rows][top], score[top]], names="vec_id,score")

    forest = PrefixForest(unit)
    audit = np.argsort((asked_ids * 2654435761) % (1 << 32))[:AUDIT_QUERIES]
    truth = {i: best(i, np.arange(len(ids)))["vec_id"] for i in audit}
    ranges, enough = forest.ranges(asked[audit]), FIRST_CANDIDATES
    while enough < TREES * len(ids):
        hits = [np.isin(truth[i], best(i, forest.candidates(r, enough))["vec_id"]) for i, r in zip(audit, ranges)]
        if np.concatenate(hits).mean() >= AUDIT_RECALL if any(map(len, hits)) else True:
            break
        enough *= 2
    out = []
    for start in range(0, len(asked), 512):
        for i, r in enumerate(forest.ranges(asked[start : start + 512]), start):
            top = best(i, forest.candidates(r, enough))
            out.append(pd.DataFrame({"query_id": asked_ids[i], "vec_id": top["vec_id"], "score": top["score"]}))
    return pd.concat(out, ignore_index=True)
