"""Packed sequences give back every document's tokens, and few sequences are used."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from kessler.llm.packing import RANKS_FILE, best_two_fit, pack, sequences, token_ids, tokenised_pieces
from kessler.session import stored

DIR = os.environ["TOKENIZER_DIR"]


def test_round_trip_with_the_reference_tokenizer(spark):
    rng = random.Random(1)
    words = ["Hello", "été", "x1", "don't", "###", "  ", "\n\n", "漢字", "🙂", "<|endoftext|>", "straße", " ", "a_b"]
    texts = [rng.choice([" ", ""]).join(rng.choice(words) for _ in range(rng.randrange(1500))) for _ in range(80)]
    texts += [None, "", " ", "a" * 50_000, " " * 5000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    packed = stored(pack(stored(tokenised_pieces(df, os.path.join(DIR, RANKS_FILE), with_ids=True), "pieces")), "packed")
    tokenizer = Tokenizer.from_file(os.path.join(DIR, "byte_bpe_50k.json"))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]

    rows = sequences(packed).collect()
    flat = {r.sequence_id: r.ids for r in rows}
    assert all(len(ids) <= 1024 for ids in flat.values())
    got = [[] for _ in texts]
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and (r.piece == 0 or r.length == 1024)
        assert flat[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        got[r.doc_id] += r.ids
    assert got == expected
    assert sum(len(ids) for ids in flat.values()) == sum(map(len, expected))
    assert pack(stored(tokenised_pieces(df.limit(0), os.path.join(DIR, RANKS_FILE)), "pieces")).count() == 0


def test_long_white_space():
    with open(os.path.join(DIR, RANKS_FILE), "rb") as file:
        ranks = file.read()
    tokenizer = Tokenizer.from_file(os.path.join(DIR, "byte_bpe_50k.json"))
    rng = random.Random(2)
    parts = ["a", "'s", "7", " ", "  ", "\n", "\t \n", "\u3000", "\x1c", "\x85", "<|endoftext|>", "漢", "-"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert token_ids(text, ranks, long_space=2).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"):
        assert token_ids(text, ranks).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_few_sequences():
    rng = np.random.default_rng(6)
    for lengths in (rng.integers(1, 1025, 4000), np.full(100, 600), np.full(99, 300), np.array([1024, 1, 512, 512]), rng.integers(250, 420, 999)):
        lengths = np.sort(lengths)
        sequence, offset = best_two_fit(lengths, 1024)
        for s in range(sequence.max() + 1):
            held = sequence == s
            order = np.argsort(offset[held])
            assert (offset[held][order] == np.concatenate(([0], np.cumsum(lengths[held][order])[:-1]))).all()
            assert lengths[held].sum() <= 1024
    lengths = np.sort(rng.integers(1, 1025, 4000))
    assert best_two_fit(lengths, 1024)[0].max() + 1 <= 1.01 * lengths.sum() / 1024 + 1
