"""Near-duplicate vectors through hierarchical small-world graphs, one per shard.

Equal vectors are first folded into one row with a count. Each shard then builds a
layered graph over its vectors: the upper layers are sparse and lead a search to
the right region, the lowest holds every vector. Every vector asks every shard, and
what a beam search returns is verified by cosine in double precision.

Each task audits itself: some of its queries are also compared with the whole
shard, and the beam widens until it finds their nearest vectors, linked or not, and
every link the comparison does. Once a beam costs more than comparing with the whole
shard, all queries are compared with it. A query
whose beam is half full of links stands in a crowd and may have more of them, so it is
compared with the whole shard, in blocks.

Links inside a crowd of near copies grow with the square of its size, so tasks do
not emit them. They count each vector's links and emit a star per connected part,
at most one row per vector. Components are then joined across all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessler.llm.tables import vector_rows
from kessler.llm.vector_blocks import cosines, dealt, matrix, meet, parts_for, unit_rows
from kessler.operators.graph import component_roots
from kessler.session import stored

MIN_COSINE = 0.9
NEIGHBOURS = 16
SPARE = 4
BUILD_BEAM = 32
FIRST_BEAM = 24
AUDIT_QUERIES = 256
AUDIT_NEAREST = 2  # the query itself can be one of them
SHARDS = 8
SHARD_ROWS = 100_000
_CHUNK = 1024
#: Pairs of vectors compared at once in double precision.
_PAIRS = 1 << 14


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shards: int | None = None,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per row of ``vectors``.

    Two vectors are linked when their cosine is at least ``min_cosine``. ``n_links``
    counts the other vectors linked directly, equal ones included; ``component_id``
    is the least ``vec_id`` that links reach; ``kept`` marks that one. Vectors that
    are null, empty, zero or hold null or non-finite components link with nothing,
    and neither do vectors of different lengths. Rows with a null id come back
    without links. Repeated ids with equal vectors count as linked vectors. Extra
    columns are ignored.
    """
    rows = vector_rows(vectors, vec_id, embedding)
    usable = stored(rows.where("usable").select("vec_id", "embedding"), "vectors")
    distinct = stored(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    n = distinct.count()
    n_shards = shards or parts_for(n, SHARDS, SHARD_ROWS)
    n_blocks = parts_for(n, SHARDS, SHARD_ROWS)
    index = stored(
        distinct.withColumn("shard", dealt("vec_id", n_shards, 1))
        .groupBy(F.size("embedding"), "shard")
        .applyInPandas(
            _index_shard,
            "shard int, place int, vec_id long, copies long, embedding array<double>, layers array<array<int>>",
        ),
        "graph-index",
    )

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(shard, block, min_cosine)

    found = stored(
        meet(
            index,
            distinct.withColumn("block", dealt("vec_id", n_blocks, 2)).drop("copies"),
            n_shards,
            n_blocks,
            search,
            "vec_id long, n_links long, linked_to long",
        ),
        "vector-links",
    )
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = component_roots(found.select(F.col("vec_id").alias("src"), F.col("linked_to").alias("dst")))
    named = stored(
        distinct.join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        ),
        "vector-groups",
    )
    linked = usable.join(named, "embedding").select("vec_id", "n_links", "component_id")
    unlinked = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(unlinked).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Graph rows of one shard: each vector's place and its neighbours' places by layer."""
    # Layers hold the first vectors of the shard, so their order must not follow the data's.
    shard = shard.sort_values("vec_id").sample(frac=1, random_state=5).reset_index(drop=True)
    layers = build_layers(unit_rows(matrix(shard["embedding"])).astype(np.float32))
    shard["place"] = np.arange(len(shard))
    shard["layers"] = [[links[i] for links in layers if i < len(links)] for i in range(len(shard))]
    return shard[["shard", "place", "vec_id", "copies", "embedding", "layers"]]


def build_layers(unit: np.ndarray, width: int = NEIGHBOURS, beam: int = BUILD_BEAM) -> list[np.ndarray]:
    """Neighbour places by layer, lowest first; layer ``l`` holds the first ``n / width**l`` vectors.

    Vectors are inserted in growing batches: each batch searches the graph built so
    far, is compared within itself, and is linked both ways.
    """
    sizes = [len(unit)]
    while sizes[-1] > 4 * width:
        sizes.append(sizes[-1] // width)
    upper: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, width), -1, np.int32)
        done = 0
        if upper:
            done = len(upper[0])
            links[:done] = upper[0][:, :width]
        while done < size:
            new = np.arange(done, min(size, done + max(4 * width, min(done, _CHUNK))))
            within = unit[new] @ unit[new].T
            np.fill_diagonal(within, -np.inf)
            near = np.argsort(-within, axis=1)[:, :beam]
            places, scores = new[near], np.take_along_axis(within, near, axis=1)
            if done:
                seen, seen_scores = search_layers(unit, [links, *upper], unit[new], beam)
                places, scores = np.hstack([places, seen]), np.hstack([scores, seen_scores])
            links[new] = _spread(unit, places, scores, width)
            _link_back(unit, links, new)
            done = new[-1] + 1
        upper.insert(0, _adopt(links))
    return upper


def _spread(unit: np.ndarray, places: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
    """Pick ``width`` neighbours of each row: first those not nearer to one already picked, then the nearest."""
    order = np.argsort(-scores, axis=1, kind="stable")
    places, scores = np.take_along_axis(places, order, 1), np.take_along_axis(scores, order, 1)
    vectors = unit[places]
    between = vectors @ vectors.transpose(0, 2, 1)
    valid = np.isfinite(scores)
    picked = np.zeros(places.shape, bool)
    for c in range(places.shape[1]):
        covered = (picked & (between[:, c] > scores[:, c, None])).any(axis=1)
        picked[:, c] = valid[:, c] & ~covered
    rank = np.argsort(np.where(picked, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
    chosen = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(places, rank, 1), -1)
    out = np.full((len(places), width), -1, np.int32)
    out[:, : chosen.shape[1]] = chosen
    return out


def _link_back(unit: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer each new vector to the neighbours it picked; they choose again among old and new."""
    width = links.shape[1]
    source, target = np.repeat(new, width), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    order = np.lexsort((-(unit[source] * unit[target]).sum(axis=1), target))
    source, target = source[order], target[order]
    changed, first, count = np.unique(target, return_index=True, return_counts=True)
    rank, row = np.arange(len(target)) - np.repeat(first, count), np.repeat(np.arange(len(changed)), count)
    offered = np.full((len(changed), width), -1, np.int64)
    offered[row[rank < width], rank[rank < width]] = source[rank < width]
    for i in range(0, len(changed), _CHUNK):
        who = changed[i : i + _CHUNK]
        places = np.hstack([links[who], offered[i : i + _CHUNK]])
        repeated = np.array([np.isin(o, l) for o, l in zip(offered[i : i + _CHUNK], links[who])])
        scores = np.einsum("tcd,td->tc", unit[places], unit[who])
        scores[places < 0] = -np.inf
        scores[:, width:][repeated] = -np.inf
        links[who] = _spread(unit, places, scores, width)


def _adopt(links: np.ndarray) -> np.ndarray:
    """Give vectors that no other one points to a place in the spare columns of their neighbours.

    Inside a crowd a vector can lose all links to it, and no search would reach it.
    """
    links = np.hstack([links, np.full((len(links), SPARE), -1, np.int32)])
    orphans = np.setdiff1d(np.arange(len(links)), links[links >= 0])
    for orphan in orphans:
        for neighbour in links[orphan, :-SPARE]:
            free = np.flatnonzero(links[neighbour] < 0)
            if neighbour >= 0 and len(free):
                links[neighbour, free[0]] = orphan
                break
    return links


def search_layers(unit: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, scores)`` of the ``beam`` nearest vectors found for each query, unordered, padded with -inf."""
    places = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        places, scores = _beam_search(unit, links, queries, places, 4)
        places = np.take_along_axis(places, scores.argmax(axis=1)[:, None], 1)
    return _beam_search(unit, layers[0], queries, places, beam)


def _beam_search(unit, links, queries, entries, beam) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of all queries in step: expand each one's best open vector until none is left."""
    places = np.full((len(queries), beam), -1, np.int64)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    is_open = np.zeros((len(queries), beam), bool)
    places[:, :1] = entries
    scores[:, 0] = np.einsum("qd,qd->q", unit[entries[:, 0]], queries)
    is_open[:, 0] = True
    active = np.arange(len(queries))
    while len(active):
        waiting = np.where(is_open[active], scores[active], -np.inf)
        best = waiting.argmax(axis=1)
        live = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[live], best[live]
        if not len(active):
            break
        is_open[active, best] = False
        near = links[places[active, best]].astype(np.int64)
        near_scores = np.einsum("qmd,qd->qm", unit[near], queries[active])
        known = (near[:, :, None] == places[active][:, None, :]).any(axis=2)
        near_scores[(near < 0) | known] = -np.inf
        all_places, all_scores = np.hstack([places[active], near]), np.hstack([scores[active], near_scores])
        all_open = np.hstack([is_open[active], near_scores > -np.inf])
        top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        places[active] = np.take_along_axis(all_places, top, 1)
        scores[active] = np.take_along_axis(all_scores, top, 1)
        is_open[active] = np.take_along_axis(all_open, top, 1)
    return places, scores


def _search_shard(shard: pd.DataFrame, block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between one block of queries and one shard: a count and a star's centre for each vector."""
    shard = shard.sort_values("place", ignore_index=True)
    ids, copies = shard["vec_id"].to_numpy(), shard["copies"].to_numpy()
    exact = unit_rows(matrix(shard["embedding"]))
    unit = exact.astype(np.float32)
    depth = shard["layers"].map(len).to_numpy()
    layers = [np.array([x[i] for x in shard["layers"][depth > i]], np.int32) for i in range(depth.max())]
    asked_ids, asked = block["vec_id"].to_numpy(), unit_rows(matrix(block["embedding"]))
    loose = min_cosine - 1e-4  # single precision decides what to verify in double precision

    def verified(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        close = asked_ids[rows] != ids[places]
        for start in range(0, len(rows), _PAIRS):  # a crowd has many pairs; only these few have their vectors copied
            part = slice(start, start + _PAIRS)
            close[part] &= cosines(asked[rows[part]], exact[places[part]]) >= min_cosine
        return rows[close], places[close]

    def scan(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, places = np.nonzero(asked[rows].astype(np.float32) @ unit.T >= loose)
        return verified(rows[near], places)

    def beam_links(rows: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Links of ``rows``; those whose beam is half full of links are compared with the whole shard."""
        places, scores = search_layers(unit, layers, asked[rows].astype(np.float32), beam)
        full = 2 * (scores >= loose).sum(axis=1) >= beam
        near, column = np.nonzero((scores >= loose) & ~full[:, None])
        found, rest = verified(rows[near], places[near, column]), scan(rows[full])
        return np.concatenate([found[0], rest[0]]), np.concatenate([found[1], rest[1]])

    audit = np.argsort((asked_ids * 2654435761) % (1 << 32))[:AUDIT_QUERIES]
    queries, nearest = asked[audit].astype(np.float32), min(AUDIT_NEAREST, len(ids))
    true_scores = np.sort(queries @ unit.T, axis=1)[:, -nearest:]

    def finds_all(beam: int) -> bool:
        scores = np.sort(search_layers(unit, layers, queries, beam)[1], axis=1)[:, -nearest:]
        return (scores >= true_scores - 1e-5).all() and len(beam_links(audit, beam)[0]) >= links

    links, beam = len(scan(audit)[0]), FIRST_BEAM
    # Each step of a beam compares with all of the beam, so its cost grows with the square.
    while beam * beam < len(ids) and not finds_all(beam):
        beam *= 2
    beam *= 2  # a margin for the queries that the audit doesn't see
    find = scan if beam * beam >= len(ids) else lambda rows: beam_links(rows, beam)

    counts, stars = np.zeros(len(asked_ids), np.int64), []
    for start in range(0, len(asked_ids), _CHUNK):
        rows, places = find(np.arange(start, min(len(asked_ids), start + _CHUNK)))
        np.add.at(counts, rows, copies[places])
        stars.append(_stars(asked_ids[rows], ids[places]))
    nodes, centres = _stars(*np.hstack(stars))
    return pd.concat(
        [
            pd.DataFrame({"vec_id": asked_ids[counts > 0], "n_links": counts[counts > 0], "linked_to": None}),
            pd.DataFrame({"vec_id": nodes, "n_links": 0, "linked_to": centres}),
        ]
    ).astype({"linked_to": "Int64"})


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the least id of its connected part."""
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(flat.ravel(), 2)
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return ids, ids[label]
        label = after
