"""Even shards by extendible hashing.

A directory maps hash prefixes to shards. It starts as one shard for everything,
and only a shard over the byte limit splits, on one more bit of the hash. Shards
therefore end at different depths, none is larger than the limit, and documents
added later move only within shards that overflow.

The directory is worked out from byte totals per prefix, so no document moves until
its shard is known: documents are measured once, summed by a fine prefix, and those
sums are rolled up to every shorter prefix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.session import stored

LIMIT_BYTES = 16 << 20
HASH_BITS = 64
#: Bits looked at below the depth that even shards would need.
SPARE_BITS = 4


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bytes, shard, depth, shard_bytes)`` for every row of ``docs``.

    ``shard`` is the hash prefix as a string of ``depth`` bits, empty when one shard
    holds everything. ``shard_bytes`` is at most ``limit_bytes``, except where one
    document alone is larger, or rows repeated in full are together: these share all
    bits of their hash. Null texts have 0 bytes; null ids are hashed with their text.
    Extra columns are ignored.
    """
    measured = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("bytes"),
            F.xxhash64(doc_id, text).alias("hash"),
        ),
        "measured",
    )
    placed = _in_shards(measured, shard_directory(measured, limit_bytes))
    return placed.select("doc_id", "bytes", "shard", "depth", "shard_bytes")


def _in_shards(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with a ``hash``, each with its shard's columns.

    The directory is matched by the depths that occur in it, one equality per depth.
    """
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]
    at = F.explode(F.array(*[F.lit(d) for d in depths] or [F.lit(0)])).alias("depth")
    return rows.select("*", at).withColumn("shard", prefix(F.col("hash"), F.col("depth"))).join(directory, ["depth", "shard"])


def shard_directory(measured: DataFrame, limit_bytes: int) -> DataFrame:
    """``(depth, shard, shard_bytes)`` of every shard of rows ``(hash, bytes)``."""
    total = measured.agg(F.sum("bytes")).first()[0] or 0
    known, open_rows, top = None, measured, 0
    depth = max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + SPARE_BITS
    while True:
        depth = min(depth, HASH_BITS)
        fine = open_rows.groupBy(prefix(F.col("hash"), F.lit(depth)).alias("fine")).agg(F.sum("bytes").alias("bytes"))
        rolled = (
            fine.select("fine", "bytes", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth"))
            .groupBy("depth", F.expr("substring(fine, 1, depth)").alias("shard"))
            .agg(F.sum("bytes").alias("shard_bytes"))
        )
        rolled = stored(rolled, "prefix-sizes")
        fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("depth") == HASH_BITS)
        parent = rolled.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("above"))
        split_off = rolled.withColumn("above", F.expr("substring(shard, 1, depth - 1)")).join(parent, ["depth", "above"])
        leaves = split_off.where(fits).select("depth", "shard", "shard_bytes")
        if top == 0:
            leaves = leaves.unionByName(rolled.where(fits & (F.col("depth") == 0)))
        known = leaves if known is None else known.unionByName(leaves)
        over = rolled.where(~fits & (F.col("depth") == depth)).select(F.col("shard").alias("crowded"))
        if over.isEmpty():
            return stored(known, "directory")
        open_rows = stored(
            open_rows.withColumn("crowded", prefix(F.col("hash"), F.lit(depth))).join(over, "crowded").drop("crowded"),
            "crowded",
        )
        top, depth = depth, depth + 8


def prefix(hash_value: Column, depth: Column) -> Column:
    """The first ``depth`` bits of a 64-bit hash, as text."""
    return F.substring(F.lpad(F.bin(hash_value), HASH_BITS, "0"), F.lit(1), depth)


def write_shards(docs: DataFrame, path: str, limit_bytes: int = LIMIT_BYTES, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every row of ``docs`` once, partitioned by shard, each shard in one task and folder.

    Repeated and null ids are fine, since rows find their shard by their hash. The folders
    are named ``shard=...``; if ``docs`` has such a column already, underscores are added.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.xxhash64(doc_id, text).alias("hash"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("bytes"),
    )
    placed = _in_shards(rows, shard_directory(stored(rows.select("hash", "bytes"), "measured"), limit_bytes))
    placed.select("row.*", F.col("shard").alias(name)).repartition(name).write.partitionBy(name).parquet(path)
