"""Connected components of an undirected edge list by alternating star contraction.

Each pass rewrites the links so that every node points closer to the least id of
its component: first a node's larger neighbours are hung on its least neighbour,
then a node's smaller neighbours are. The links end as one star per component.
The number of passes grows with the logarithm of a component's length, so a long
chain settles in a few passes.

Every pass stores its links in the shared checkpoint folder: lineage stays short,
a lost executor costs no earlier pass, and the join back from a node to its least
neighbour reads two stored tables, so adaptive execution can split a hub's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessler.session import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` to ``(node, root)``: the least id that each linked node reaches.

    Nodes without a link to another node have no row; links with a null end are
    ignored, and repeated links count once.
    """
    links = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .distinct(),
        "links",
    )
    mark = _fingerprint(links)
    while mark[0]:
        links = _small_star(_large_star(links))
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` to ``(node, component, component_size)``; component = least id."""
    roots = component_roots(edges)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.count("*").alias("component_size"))
    return members.join(sizes, "root").select(
        "node", F.col("root").alias("component"), "component_size"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of the node and its neighbours."""
    both = links.union(links.select("root", "node"))
    low = stored(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low")), "least")
    moved = both.join(low, "node").where(F.col("root") > F.col("node"))
    return stored(moved.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    low = stored(links.groupBy("node").agg(F.min("root").alias("low")), "least")
    moved = links.join(low, "node").where(F.col("root") != F.col("low"))
    return stored(
        moved.select(F.col("root").alias("node"), F.col("low").alias("root")).union(low).distinct(), "links"
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
