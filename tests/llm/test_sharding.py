"""Shards fill up to their limit and split only where they overflow."""

import random

from pyspark.sql import functions as F

from kessler.llm.sharding import assign_shards, write_shards


def test_shards_fit_and_cover_every_document(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, "x" * int(rng.paretovariate(1.1) * 20), "s") for i in range(600)] + [(9000, "y" * 50_000, "s"), (9001, None, "s"), (None, "", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    limit = 6000
    got = assign_shards(df, limit).collect()
    assert len(got) == len(rows)
    sizes, members = {}, {}
    for r in got:
        assert len(r.shard) == r.depth
        sizes[r.shard] = sizes.get(r.shard, 0) + r.bytes
        members.setdefault(r.shard, []).append(r.bytes)
    assert all(r.shard_bytes == sizes[r.shard] for r in got)
    assert all(size <= limit or len([b for b in members[s] if b]) == 1 for s, size in sizes.items())
    # No shard could have stayed whole one bit earlier, and none contains another.
    for shard in sizes:
        if shard:
            assert sum(size for s, size in sizes.items() if s.startswith(shard[:-1])) > limit
            assert not any(s != shard and s.startswith(shard) for s in sizes)
    write_shards(df.drop("shard"), f"{scratch_dir}/shards", limit)
    assert spark.read.parquet(f"{scratch_dir}/shards").agg(F.count("*"), F.sum(F.length("text"))).first()[:] == (
        len(rows), sum(len(t or "") for _, t, _ in rows))


def test_one_shard_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [(r.shard, r.depth, r.shard_bytes) for r in assign_shards(df).collect()] == [("", 0, 1)]
    assert assign_shards(df.limit(0)).count() == 0


def test_writer_keeps_every_row_once(spark, scratch_dir):
    # Repeated ids with equal and different texts, null ids, and a column of the same name as the folders.
    rows = [(i % 7 if i % 5 else None, "x" * (i % 11), "own", i) for i in range(300)] + [(1, None, None, 300)] * 4
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, depth int")
    write_shards(df, f"{scratch_dir}/shards", 200)
    got = spark.read.parquet(f"{scratch_dir}/shards")
    assert got.columns == [*df.columns, "shard_"] and got.select("shard_").distinct().count() > 3
    assert sorted(map(str, got.select(df.columns).collect())) == sorted(map(str, df.collect()))
