"""Near-duplicate documents by SimHash fingerprints and a pivot distance table.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the XXH64 hashes of the document's word shingles. Two documents are linked when
their fingerprints differ in at most ``max_distance`` bits, and a group is all
that links reach.

The search works on distinct fingerprints, so exact copies never meet each other:

1. Each fingerprint gets a row of the pivot table: its Hamming distances to fixed
   reference fingerprints. By the triangle inequality two fingerprints within
   ``max_distance`` bits differ by no more than that in any coordinate.
2. Candidate pairs come from an equi-join. The 64 bits are cut into bands, of which
   at most ``max_distance`` can differ, so close fingerprints agree in all the others
   and no pair within the distance is missed. More bands give longer keys, which
   fewer distant fingerprints share, but more of them; the number follows the size
   of the table (see :func:`band_count`).
3. Pairs whose pivot coordinates differ by more than ``max_distance`` anywhere are
   discarded, and the rest are verified by counting differing bits.

A crowd of near copies would emit a pair for every two members. Instead each
member is first linked to the least fingerprint in its bands if that one is near
enough, and otherwise leads itself. Pairs under the same leader are already connected, so the join only looks
for links between different leaders. The groups are the same as with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.llm.tables import LOWER, UPPER
from kessler.operators.graph import component_roots
from kessler.session import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PIVOTS = 16
SEED = 42

_FOLD_CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer; 0 for a null or blank text."""
    # bytes.split() cuts at exactly the white space that separates words here.
    words = (text or "").encode("utf-8", "replace").translate(_FOLD_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    bounds = np.concatenate(([-1], spaces, [len(joined)]))
    size = min(shingle_words, len(words))
    starts, ends = (bounds[:-size] + 1).tolist(), bounds[size:].tolist()
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = [
            xxhash.xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])
        ]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: one row per document, the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = PIVOTS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the least
    ``doc_id`` that links reach, the document's own included.

    Null and blank texts have fingerprint 0 and are linked like any other. A null
    ``doc_id`` keeps its row and is linked, but never names a group unless its
    whole group is null. Repeated rows come back as often as they went in. Extra
    columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(
        prints.groupBy("bits")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("pivot_distances", pivot_distances(F.col("bits"), pivots)),
        "pivot-table",
    )
    roots = component_roots(fingerprint_links(distinct, max_distance, pivots))
    groups = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(least, "root").select("bits", "component_id"), "groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def pivot_distances(bits: Column, pivots: int) -> Column:
    """Hamming distances from ``bits`` to the first ``pivots`` reference fingerprints."""
    return F.array(*[F.bit_count(bits.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("tinyint") for i in range(pivots)])


def band_count(fingerprints: int, max_distance: int) -> int:
    """Number of bands that gives the fewest rows and candidate pairs for so many distinct fingerprints."""

    def work(bands: int) -> float:
        keys, key_bits = comb(bands, max_distance), 64 * (bands - max_distance) // bands
        return keys * fingerprints * (1 + fingerprints / 2 ** (key_bits + 1))

    return min(range(max_distance + 2, max_distance + 6), key=work)


def fingerprint_links(distinct: DataFrame, max_distance: int, pivots: int, bands: int | None = None) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` holds ``bits`` and ``pivot_distances``, one row per fingerprint. The
    groups are the same for any number of ``bands`` above ``max_distance``.
    """
    keys = _band_keys(F.col("bits"), bands or band_count(distinct.count(), max_distance), max_distance)
    banded = distinct.select("bits", F.explode(keys).alias("band"))
    leaders = stored(banded.groupBy("band").agg(F.min("bits").alias("leader")), "leaders")
    near_leader = F.when(_differing_bits("bits", "leader") <= max_distance, F.col("leader"))
    # A fingerprint that is near none of its bands' leaders leads itself.
    own_leader = F.coalesce(F.min(near_leader), F.col("bits")).alias("leader")
    led = stored(banded.join(leaders, "band").groupBy("bits").agg(own_leader), "led")
    members = stored(
        distinct.join(led, "bits")
        .select("bits", "leader", "pivot_distances")
        .withColumn("band", F.explode(keys)),
        "members",
    )
    # Bands whose members all have one leader hold nothing left to connect.
    mixed = members.groupBy("band").agg(F.min("leader").alias("low"), F.max("leader").alias("high"))
    open_bands = stored(mixed.where("low <> high").select("band"), "open-bands")
    searched = stored(members.join(open_bands, "band"), "searched")
    a, b = searched.alias("a"), searched.alias("b")
    apart = F.greatest(
        *[F.abs(F.col("a.pivot_distances")[i] - F.col("b.pivot_distances")[i]) for i in range(pivots)]
    )
    across = a.join(
        b,
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.leader") < F.col("b.leader"))
        & (apart <= max_distance)
        & (_differing_bits("a.bits", "b.bits") <= max_distance),
    ).select(F.col("a.leader").alias("src"), F.col("b.leader").alias("dst"))
    return led.select(F.col("bits").alias("src"), F.col("leader").alias("dst")).union(across.distinct())


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _band_keys(bits: Column, bands: int, max_distance: int) -> Column:
    """Every choice of all but ``max_distance`` bands as one number each: the choice's place and its bits."""
    edges = [64 * i // bands for i in range(bands + 1)]
    widths = [high - low for low, high in zip(edges, edges[1:])]
    parts = [
        F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        for low, width in zip(edges, widths)
    ]
    keys = []
    for place, chosen in enumerate(combinations(range(bands), bands - max_distance)):
        key = F.lit(place).cast("long")
        for i in chosen:
            key = F.shiftleft(key, widths[i]).bitwiseOR(parts[i])
        keys.append(key)
    return F.array(*keys)
