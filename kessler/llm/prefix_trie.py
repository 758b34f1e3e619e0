"""A trie of conversations that begin alike, with totals of every subtree.

A node is a sequence of first turns that some conversation begins with. The trie shows
where conversations part, how many share each beginning, and how much text a trainer or a
server saves by handling shared beginnings once.

Subtree totals come from parallel tree contraction, so that neither a long conversation
nor a wide trie takes a round of joins for each level:

* *Compress*: a node with one child is taken out. It remembers the first node below it
  that isn't such a link, and what lies between. Every round doubles the stretch that a
  link sees, so a chain of any length takes few rounds.
* *Rake*: then every inner node has two children or more. All leaves are added to their
  parents and taken out, which leaves less than half of the nodes.

Both alternate until nothing is left. Going back through the rounds, every link gets the
total of the node below it plus what it remembered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.session import stored

_NOTHING = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, place, role, text)``: every turn with its place in its conversation, from 1.

    Turns are in order of ``turn``, null first, and of role and text where that ties. Null
    roles and texts are empty. The table is sorted as a whole and numbered by block, so a
    conversation of any length is spread over many tasks.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    ).where("conv_id is not null")
    order = [F.asc_nulls_first("turn"), F.asc("role")]
    spread = rows.repartitionByRange("conv_id", *order, F.substring("text", 1, 64)).withColumn("block", F.spark_partition_id())
    spread = stored(spread, "turns")
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = spread.groupBy("conv_id", "block").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    local = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order, F.asc("text")))
    return (
        spread.withColumn("local", local)
        .join(blocks.where("before > 0").drop("n"), ["conv_id", "block"], "left")
        .select("conv_id", (F.col("local") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text")
    )


def _beginnings(numbered: DataFrame) -> DataFrame:
    """``(conv_id, depth, chars, key, parent_key)``: a row for each conversation and beginning of it.

    A key combines the hashes of all turns up to there, each with its place. As the
    combination is an exclusive or, blocks of a long conversation are hashed side by side.
    """
    turn = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    rows = stored(
        numbered.select("conv_id", "place", F.length("text").cast("long").alias("chars"), *turn).withColumn("block", F.floor(F.col("place") / 4096)), "turn-hashes"
    )
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(f"h{s}").alias(f"b{s}") for s in (1, 2)])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"b{s}").over(earlier), F.lit(0)).alias(f"b{s}") for s in (1, 2)])
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[F.bit_xor(f"h{s}").over(so_far).alias(f"x{s}") for s in (1, 2)]).join(blocks, ["conv_id", "block"])
    now = [F.col(f"x{s}").bitwiseXOR(F.col(f"b{s}")) for s in (1, 2)]
    return local.select(
        "conv_id", F.col("place").cast("long").alias("depth"), "chars", _key(*now), _key(*[k.bitwiseXOR(F.col(f"h{s}")) for k, s in zip(now, (1, 2))]).alias("parent_key")
    )


def _key(a: Column, b: Column) -> Column:
    return F.concat_ws(":", a, b).alias("key")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of ``ends(key, conv_id)``: a hash of the ids of each key in order.

    Such a hash is sequential. It reads sorted rows as they come, so a key's ids are never held together.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys, ids = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            done = []
            for a, b in zip(starts[:-1], starts[1:]):
                part = ",".join(map(str, ids[a:b].tolist())).encode()
                if keys[a] == open_key:
                    state.update(b"," + part)
                    continue
                if state:
                    done.append((open_key, state.hexdigest()))
                open_key, state = keys[a], hashlib.sha256(part)
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "ends_sha256": [h for _, h in done]}, _ENDS)
        if state:
            yield pa.RecordBatch.from_pydict({"key": [open_key], "ends_sha256": [state.hexdigest()]}, _ENDS)

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(hashed, "key string, ends_sha256 string")


_ENDS = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: sums of ``values`` over the subtree of every node, itself included.

    ``tree`` holds ``node``, ``parent`` (null at a root) and the values of each node. It may
    hold several trees; a parent without a row of its own isn't allowed.
    """
    # What was taken out between a node and its parent travels with the node as its extra.
    extras = [f"extra_{v}" for v in values]
    live = stored(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(x) for x in extras]), "tree")
    raked, links = [], []
    while live.count():
        live, found = _compress(live, values, extras)
        links.append(found)
        live, found = _rake(live, values, extras)
        raked.append(found)
    totals = None
    for leaves, chains in zip(reversed(raked), reversed(links)):
        totals = leaves if totals is None else totals.union(leaves)
        below = totals.select(F.col("node").alias("below"), *[F.col(v).alias(f"below_{v}") for v in values])
        expanded = chains.join(below, "below").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        totals = stored(totals.union(expanded), "subtree-totals")
    return tree.select("node", *values).limit(0) if totals is None else totals


def _compress(live: DataFrame, values: list[str], extras: list[str]) -> tuple[DataFrame, DataFrame]:
    """Take out all nodes with one child. Returns what is left, and ``(node, below, *values)`` of those taken out."""
    only = (
        live.where("parent is not null")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("children"), F.max("node").alias("below"), *[F.max(x).alias(f"child_{x}") for x in extras])
        .where("children = 1")
    )
    joined = live.join(only, "node").select(
        "node", "parent", *extras, "below", *[(F.col(v) + F.col(f"child_{x}")).alias(v) for v, x in zip(values, extras)], F.lit(True).alias("moved")
    )
    chains = stored(joined, "links")
    if not chains.count():
        return live, chains.select("node", "below", *values)
    while chains.where("moved").count():
        further = chains.select(F.col("node").alias("below"), F.col("below").alias("far"), *[F.col(v).alias(f"far_{v}") for v in values])
        chains = stored(
            chains.join(further, "below", "left").select(
                "node", "parent", *extras, F.coalesce("far", "below").alias("below"),
                *[(F.col(v) + F.coalesce(f"far_{v}", F.lit(0))).alias(v) for v in values], F.col("far").isNotNull().alias("moved"),
            ),
            "links",
        )
    # The topmost link of a chain hands its parent to the node below the chain.
    taken = chains.select("node")
    tops = chains.join(taken.select(F.col("node").alias("parent")), "parent", "left_anti").select(
        F.col("below").alias("node"), F.col("parent").alias("top_parent"), F.lit(True).alias("hung"), *[(F.col(v) + F.col(x)).alias(f"top_{x}") for v, x in zip(values, extras)]
    )
    left = live.join(taken, "node", "left_anti").join(tops, "node", "left")
    return (
        left.select(
            "node", F.when(F.col("hung"), F.col("top_parent")).otherwise(F.col("parent")).alias("parent"), *values,
            *[F.coalesce(f"top_{x}", x).alias(x) for x in extras],
        ),
        chains.select("node", "below", *values),
    )


def _rake(live: DataFrame, values: list[str], extras: list[str]) -> tuple[DataFrame, DataFrame]:
    """Add all leaves to their parents. Returns what is left, and ``(node, *values)`` of the leaves."""
    live = stored(live, "compressed")
    parents = live.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = stored(live.join(parents, "node", "left_anti"), "leaves")
    added = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(x)).alias(f"add_{v}") for v, x in zip(values, extras)])
    left = (
        live.join(parents, "node", "left_semi")
        .join(added, "node", "left")
        .select("node", "parent", *[(F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values], *extras)
    )
    return stored(left, "tree"), leaves.select("node", *values)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each beginning that a conversation has, the empty one included.

    ``conv_id`` and ``depth`` name a node: the least conversation that begins so, and how
    many turns it has. ``parent_conv_id`` names the node one turn shorter. ``n_convs``
    counts the conversations that begin so, ``n_children`` the ways in which they go on,
    ``n_leaves`` the childless nodes below or here. ``saved_tokens`` sums, over the
    subtree, the characters of each node's last turn that needn't be read again.
    ``ends_sha256`` is a hash of the ids of the conversations that end here.

    ``conversations`` may name more ids, for conversations without a turn. Turns are in
    order of ``turn``, null first, then of role and text; repeated rows are turns of their
    own. Rows without a ``conv_id`` belong to no conversation and are left out. Extra
    columns are ignored; without any conversation the result is empty.
    """
    places = stored(_beginnings(numbered_turns(turns, conv_id, turn, role, text)), "beginnings")
    ids = places.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(conv_id).cast("long")).where(F.col(conv_id).isNotNull()))
    root = _key(F.lit(0), F.lit(0))
    starts = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), root, F.lit(None).cast("string").alias("parent_key"))
    every = stored(places.union(starts), "members")
    nodes = stored(
        every.groupBy("key").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.max("parent_key").alias("parent_key")
        ),
        "trie",
    )
    children = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "trie")
    tree = nodes.select(
        F.col("key").alias("node"), F.col("parent_key").alias("parent"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).withColumnRenamed("node", "key")
    last = every.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("end")).select("end.key", "conv_id")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "key")
        .join(_hashed_ends(last), "key", "left")
        .join(parents, "parent_key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )
