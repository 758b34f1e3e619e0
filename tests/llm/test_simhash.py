"""SimHash groups against all pairs of fingerprints worked out one bit at a time."""

import random
import re

import xxhash

from pyspark.sql import functions as F

from kessler.llm.simhash import band_count, fingerprint_links, near_duplicates, pivot_distances
from kessler.operators.graph import component_roots


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group))


def made_up_rows():
    """Invented words: near copies with a few changed words, exact copies and odd texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(260)]
        for changes in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy))
    texts += [None, "", " \n\t", "one", "ONE", "two words", "a b \x1f c", "x " * 30_000]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, band int")
    found = near_duplicates(df)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted(map(tuple, found.collect()))
    assert got == slow_groups(rows)
    assert len({g for _, _, g in got}) < len(got)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got) == [(-1, 5), (5, 5), (5, 5), (9, 9)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_links_without_a_near_leader(spark):
    # Made-up fingerprints 3 bits apart; for each pair of bands a smaller, distant one shares it.
    edges = [64 * i // 6 for i in range(7)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    close = [2**63 - 1, (2**63 - 1) ^ (1 | 1 << edges[1] | 1 << edges[2])]
    distant = [x ^ (2**64 - 1 - bands[i] - bands[j]) for x in close for i in range(6) for j in range(i)]
    signed = [x - 2**64 if x >> 63 else x for x in close + distant]
    df = spark.createDataFrame([(x,) for x in signed], "bits long")
    links = fingerprint_links(df.withColumn("pivot_distances", pivot_distances(F.col("bits"), 16)), 4, 16)
    roots = {x: x for x in signed} | {r.node: r.root for r in component_roots(links).collect()}
    assert roots[close[0]] == roots[close[1]]
    assert sum(root == roots[close[0]] for root in roots.values()) == 2


def test_same_groups_for_any_number_of_bands(spark):
    rng = random.Random(5)
    bits = set()
    for _ in range(150):  # made-up fingerprints in chains of up to 5 changed bits
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            bits.add(x)
            for _ in range(rng.randrange(1, 6)):
                x ^= 1 << rng.randrange(64)
    bits = sorted(x - 2**64 if x >> 63 else x for x in bits)
    group = {x: x for x in bits}
    for i, x in enumerate(bits):
        for y in bits[:i]:
            if ((x ^ y) % 2**64).bit_count() <= 4 and group[x] != group[y]:
                old, new = group[x], group[y]
                group = {k: new if g == old else g for k, g in group.items()}
    expected = {frozenset(x for x in bits if group[x] == g) for g in group.values()}
    df = spark.createDataFrame([(x,) for x in bits], "bits long").withColumn("pivot_distances", pivot_distances(F.col("bits"), 16))
    for bands in (6, 7, 9):
        roots = {x: x for x in bits} | {r.node: r.root for r in component_roots(fingerprint_links(df, 4, 16, bands)).collect()}
        assert {frozenset(x for x in bits if roots[x] == g) for g in roots.values()} == expected


def test_keys_grow_with_the_table():
    assert [band_count(n, 4) for n in (0, 10**5, 10**7, 10**9)] == [6, 6, 7, 8]
