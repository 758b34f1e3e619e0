"""Phrase mining against a plain count of every phrase in made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kessler.llm import collocations
from kessler.llm.collocations import passages, phrase_counts


def pieces(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n\x0b\f\r]", low)]


def slow_counts(rows):
    """Every phrase of one to four words, counted place by place."""
    found = Counter()
    for lang, text in rows:
        for words in pieces(text):
            for k in range(1, 5):
                found.update((lang or "und", " ".join(words[i : i + k])) for i in range(len(words) - k + 1))
    return found


def slow_collocations(rows, least, top):
    f, out = slow_counts(rows), []
    candidates = {key: n for key, n in f.items() if n >= least and " " in key[1]}
    for (lang, phrase), a in candidates.items():
        if any(x == lang and len(p) > len(phrase) and f" {phrase} " in f" {p} " and 100 * n >= 80 * a for (x, p), n in candidates.items()):
            continue
        w = phrase.split(" ")
        cuts = [(f[lang, " ".join(w[:k])], f[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.append((lang, phrase, a, left, right, sum(n for (x, p), n in f.items() if x == lang and " " not in p), score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    return [(r[0], rank, *r[1:]) for r in out if (rank := ranks.update([r[0]]) or ranks[r[0]]) <= top]


def made_up(seed, n=150):
    rng = random.Random(seed)
    fixed = ["Terms of the licence apply here to all of you", "a b a b a b a b a", "é è, x\ty  z"]
    rows = []
    for _ in range(n):
        words = [rng.choice(["a", "B", "c", "the", "of", "Ünder", "x y", fixed[0], fixed[1], fixed[2]]) + rng.choice(["", "", "", ".", "\n", "!", ";x"]) for _ in range(rng.randrange(0, 30))]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), rng.choice([" ", "  ", "\t"]).join(words)))
    return rows + [("en", None), (None, ""), ("en", " .,; \n"), ("fr", "one two three")]


@pytest.mark.parametrize("bits", [1 << 28, 1 << 15])
def test_against_plain_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "MOST_PAIR_BITS", bits)
    rows = made_up(5)
    docs = spark.createDataFrame([(i, a, b, 7) for i, (a, b) in enumerate(rows)], "doc_id long, lang string, text string, n int")
    want = slow_counts(rows)
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, 8).collect()}
    assert got == {k: n for k, n in want.items() if n >= 8 or " " not in k[1]}
    mined = sorted(tuple(r) for r in collocations.collocations(docs, min_count=8, top=25).collect())
    assert mined == slow_collocations(rows, 8, 25) and len(mined) > 25


def test_passages_join_edges_of_equal_weight(spark):
    # A made-up notice, alone and inside other text, and a passage that branches.
    rows = [("en", "all of this text is given as it is")] * 5 + [("en", "p q r s t")] * 3 + [("en", "p q r s u")] * 2
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = {(r.passage, r.n) for r in passages(phrase_counts(docs, 1)).collect()}
    assert got == {("all of this text is given as it is", 5), ("p q r s", 5), ("q r s t", 3), ("q r s u", 2)}


def test_blocks_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 40)
    rows = made_up(9, 60)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, 3).collect()}
    assert got == {k: n for k, n in slow_counts(rows).items() if n >= 3 or " " not in k[1]}
    # Counts far beyond what a 64-bit product holds.
    many = 6_000_000_000_000_000_001
    counts = spark.createDataFrame([("en", "a", many), ("en", "b", many - 1), ("en", "a b", many - 1)], "lang string, phrase string, n long")
    (cut,) = collocations._cuts(counts.where("phrase = 'a b'"), counts).collect()
    assert cut.score == 2_000_000 * (many - 1) // (2 * many - 1) == 999_999


def test_empty_and_long_texts(spark):
    docs = spark.createDataFrame([("en", "w " * 400_000), ("en", "x" * 1_000_000)], "lang string, text string")
    assert collocations.collocations(docs.limit(0)).count() == 0
    (row,) = collocations.collocations(docs).collect()
    assert (row.phrase, row.a, row.l, row.r, row.n) == ("w w w w", 399_997, 400_000, 399_998, 400_001)
    assert collocations.collocations(docs.withColumn("text", F.lit(None))).count() == 0
