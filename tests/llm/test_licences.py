"""Licence phrases against a word-by-word scan, and notices with changed words."""

import random
import re

from kessler.llm.licences import PHRASES, licence_notices

SCHEMA = "doc_id long, text string, label string"


def slow_places(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        found += [(i, label) for i in range(len(words) - size + 1) if " ".join(words[i : i + size]) == phrase]
    return len(words), sorted(found)


def test_phrases_match_a_scan(spark):
    # Invented texts: phrases whole, split by signs, cut short, repeated and at the end.
    rng = random.Random(2)
    pieces = ["CC", "by", "cc-BY", "General", "public", "license", "general, Public License!", "all", "rights", "reserved",
              "All rights\nreserved", "café", "Über", "x1", " ", "by"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(120)]
    texts += [None, "", "...", "cc", "cc by", "all rights reserved " * 9000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")], SCHEMA)
    rows = licence_notices(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        n_words, places = slow_places(texts[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (n_words, len(places)), texts[r.doc_id]
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notice_with_changed_words(spark):
    notice = ("Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software")
    texts = ["before it " * 5 + notice + " and after", "permission is granted to nobody", "a copy of this software"]
    rows = licence_notices(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: r for r in rows}
    assert [found[i].labels for i in range(3)] == ["mit", "", ""]
    assert found[0].n_base == 0 and len(found[0].spans) == 1 and found[0].spans[0]["first"] == 10
    assert licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0
