"""The language of every text, by error-correcting output codes.

Each language gets a codeword of bits. For every bit a classifier over hashed character
n-grams tells the languages with a 1 from those with a 0. A text's bits needn't all be
right: it gets the language whose codeword loses least against all of them.

Everything is learnt from counts over all labelled texts. One aggregate counts n-grams
by language, and each classifier weighs an n-gram by how much likelier it is under one
side's languages. A second one measures how surely each classifier tells each language;
decoding weighs the bits by that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2

#: N-grams of one to three bytes of lower-cased text fall into this many buckets.
BUCKETS = 1 << 14
LONGEST_GRAM = 3
#: Scores below this mark a text as ambiguous.
SURE = 0.7
#: Bytes of text counted at once; n-grams across the border are kept.
_BLOCK = 1 << 20

_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters that aren't letters all count as a space.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often the n-grams of each bucket occur; None for a text without a letter."""
    if not text or not _LETTER.search(text):
        return None
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(raw), _BLOCK):
        part = raw[start : start + _BLOCK + LONGEST_GRAM - 1].astype(np.uint32)
        key = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            if len(part) < n:
                break
            key = key[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
            own = key[: max(0, min(_BLOCK, len(raw) - start - n + 1))]
            mixed = own * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of -1 and 1 for each language, far apart from one another.

    Up to five languages get every way to part them. More get 8 bits for each doubling:
    the best of many random codes by its least distance, with both sides in every bit.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        parts = np.arange(1, 1 << (languages - 1))
        return np.vstack([-np.ones(len(parts)), *[np.where(parts >> i & 1, 1, -1) for i in range(languages - 1)]])
    rng = np.random.default_rng(seed)
    bits, best, far = 8 * int(np.ceil(np.log2(languages))), None, -1
    for _ in range(500):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        code[0], code[1] = np.where(np.abs(code.sum(axis=0)) == languages, -code[0], code[0]), code[1]
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if apart.min() > far:
            best, far = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, a classifier for each bit, and the weight of each bit for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, counts: np.ndarray) -> np.ndarray:
        """How surely each bit is 1 (above 0) or 0 (below)."""
        return counts @ self.weights / np.sqrt(counts.sum())

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """The language of the nearest codeword, and how far it leads the others, from 0 to 1."""
        loss = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        near = np.exp(loss.min() - loss)
        return self.languages[int(loss.argmin())], float(near.max() / near.sum())


def _classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A weight for each n-gram and bit: log odds of the sides' mean n-gram shares."""
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    sides = [((code == side).T @ shares) / np.maximum(1, (code == side).sum(axis=0))[:, None] for side in (1, -1)]
    return np.where(sides[1] > 0, np.log(np.maximum(sides[0], 1e-300) / np.maximum(sides[1], 1e-300)), 0).T


def fit_language(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from all texts with a language, but for the held-out ones. None if there are none.

    The driver receives one row of counts for each language and block of buckets.
    """
    rows = docs.where(F.col(lang).isNotNull() & ~held_out(F.col(doc_id))).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, words in zip(batch.column(0), batch.column(1)):
                if (counts := gram_counts(words.as_py())) is not None:
                    # Every text weighs as much as its length's root, so that no long one decides alone.
                    found[name.as_py()] = found.get(name.as_py(), 0) + counts / np.sqrt(counts.sum())
        for name, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "bucket": at, "n": counts[at]})

    sums = rows.mapInArrow(counted, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas().pivot_table(index="lang", columns="bucket", values="n", fill_value=0).sort_index()
    if table.empty:
        return None
    counts = np.zeros((len(table), BUCKETS))
    counts[:, table.columns.to_numpy(int)] = table.to_numpy()
    code = codewords(len(table))
    model = LanguageModel(list(table.index), code, _classifiers(counts, code), np.ones(code.shape))
    model.trust = _trust(rows, model)
    return model


def _trust(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each language and bit, how much oftener than not the classifier is right; a row sums to 1 a bit."""
    place = {name: i for i, name in enumerate(model.languages)}

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(model.code.shape), np.zeros(len(place))
        for batch in batches:
            for name, words in zip(batch.column(0), batch.column(1)):
                if (counts := gram_counts(words.as_py())) is not None:
                    i = place[name.as_py()]
                    right[i] += model.margins(counts) * model.code[i] > 0
                    seen[i] += 1
        bits = model.code.shape[1]
        yield pa.RecordBatch.from_pydict(
            {"place": np.repeat(np.arange(len(place)), bits), "bit": np.tile(np.arange(bits), len(place)), "right": right.ravel(), "seen": np.repeat(seen, bits)}
        )

    sums = rows.mapInArrow(judged, "place long, bit long, right double, seen double").groupBy("place", "bit")
    trust = np.ones(model.code.shape)
    for r in sums.agg(F.sum("right").alias("right"), F.sum("seen").alias("seen")).collect():
        trust[r.place, r.bit] = max(0.05, 2 * r.right / max(1, r.seen) - 1)
    return trust / trust.mean(axis=1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)`` for every row.

    ``score`` tells how far the nearest codeword leads the others; below ``SURE`` the text
    is ambiguous. A null text and one without a letter are ``und`` with score 0, and so is
    every text without a model. Repeated rows and null ids come back as they are.
    """

    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = []
        for words in texts:
            counts = gram_counts(words) if model else None
            found.append((UNKNOWN, 0.0) if counts is None else model.decode(model.margins(counts)))
        return pd.DataFrame(found, columns=["lang", "score"]).astype({"lang": object, "score": float})

    guess = F.pandas_udf(predicted, "lang string, score double")(F.col(text).cast("string"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"), guess.alias("guess"))
    return rows.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"), (F.col("guess.score") < SURE).alias("ambiguous")
    )
