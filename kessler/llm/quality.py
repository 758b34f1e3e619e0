"""Text quality learnt from trusted good documents and unlabelled web text.

A document is described by numbers that any text has: shares of character kinds,
repetition, word and line lengths. A small network is trained by positive-unlabelled
learning. Documents labelled good are the positives; all other text is a mixture of
good and bad, of which a share ``prior`` is good. The risk on bad documents is then the
risk on unlabelled text less the share that good documents cause. It can't be
negative, and training corrects the network where its estimate falls below zero.

The prior is estimated from positives and unlabelled text alone, so no document has to be
labelled bad: a first network tells the two apart, and among the texts it finds most
like the positives, unlabelled ones are as frequent as the good share lets them be.

Training uses at most ``SAMPLE_ROWS`` good and as many unlabelled documents, picked by
a hash of their id. Scoring reads every text in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 12_000
PRIOR_ROWS = 4_000
THRESHOLD = 0.3
FOLDS = 5
HIDDEN = 24
STEPS = 600
_PUNCTUATION = [c for c in range(33, 127) if not chr(c).isalnum()]


def describe(text: str | None) -> np.ndarray:
    """Numbers that describe a text of any length; all finite, also for an empty one."""
    raw = (text or "").encode("utf-8", "replace")
    kinds = np.zeros(256)
    for i in range(0, len(raw), 1 << 20):
        kinds += np.bincount(np.frombuffer(raw[i : i + (1 << 20)], np.uint8), minlength=256)
    total = max(1, len(raw))
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    words = raw.split()
    n = max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    distinct = len(set(words))
    return np.concatenate(
        [
            np.sqrt(kinds[_PUNCTUATION] / n),
            [
                np.sqrt(upper / total),
                lower / total,
                np.sqrt(digits / total),
                kinds[128:].sum() / total,
                kinds[:32].sum() / n,
                np.log1p(len(words)),
                np.log1p(len(raw) / n),
                repeats / n,
                np.log1p(distinct) / np.log1p(n),
                len(set(zip(words, words[1:]))) / n,
            ],
        ]
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


class QualityModel:
    """A network with one hidden layer over standardised descriptions.

    Without a ``prior`` it tells positives from unlabelled text instead of good from bad.
    """

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int = 3):
        every = np.vstack([good, unlabelled])
        self.mean, self.spread = every.mean(axis=0), every.std(axis=0) + 1e-3
        rng = np.random.default_rng(seed)
        dims = every.shape[1]
        self.weights = [
            rng.standard_normal((dims, HIDDEN)) / np.sqrt(dims),
            np.zeros(HIDDEN),
            rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN),
            np.zeros(1),
        ]
        self._fit(self._scaled(good), self._scaled(unlabelled), prior)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def _fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> None:
        """Full-batch Adam on the non-negative risk with logistic loss."""
        contrast, prior = prior is None, prior or 0.0
        rows = np.vstack([good, unlabelled])
        is_good = np.arange(len(rows)) < len(good)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            hidden = np.tanh(rows @ self.weights[0] + self.weights[1])
            margin = hidden @ self.weights[2] + self.weights[3]
            chance = 1 / (1 + np.exp(-margin))
            as_bad = np.logaddexp(0, margin)
            bad_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
            # Slope of the loss by margin: "bad" costs chance, "good" costs chance - 1.
            bad_slope = np.where(is_good, -prior * chance / len(good), chance / len(unlabelled))
            if contrast:
                slope = np.where(is_good, (chance - 1) / len(good), chance / len(unlabelled))
            elif bad_risk >= 0:
                slope = bad_slope + np.where(is_good, prior * (chance - 1) / len(good), 0)
            else:
                slope = -bad_slope
            back = np.outer(slope, self.weights[2]) * (1 - hidden * hidden)
            slopes = [rows.T @ back, back.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
            for i, g in enumerate(slopes):
                g = g + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good."""
        hidden = np.tanh(self._scaled(rows) @ self.weights[0] + self.weights[1])
        return 1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3])))


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from descriptions of both.

    Networks score the texts that they weren't trained on, ``PRIOR_ROWS`` of each kind at most. Above
    any score, the share of unlabelled texts over that of positives bounds the good share
    from above. The tightest bound counts, chosen with regard to how many texts it rests
    on, and less twice its standard error, because too high a share lets bad texts pass.
    """
    if len(good) < FOLDS or len(unlabelled) < FOLDS:
        return 0.5
    kinds = [rows[:: -(-len(rows) // PRIOR_ROWS)] for rows in (good, unlabelled)]
    folds = [np.arange(len(rows)) % FOLDS for rows in kinds]
    scores = [np.empty(len(rows)) for rows in kinds]
    for fold in range(FOLDS):
        model = QualityModel(*[rows[at != fold] for rows, at in zip(kinds, folds)], None)
        for rows, at, score in zip(kinds, folds, scores):
            score[at == fold] = model.score(rows[at == fold])
    positives, others = map(np.sort, scores)
    above = 1 - np.arange(len(positives)) / len(positives)
    others_above = 1 - np.searchsorted(others, positives) / len(others)
    doubt = np.sqrt(np.log(40) / 2 / len(positives)) + np.sqrt(np.log(40) / 2 / len(others))
    best = np.argmin((others_above + doubt) / above)
    bound = min(0.99, others_above[best] / above[best])
    error = np.sqrt(bound * (1 - bound) * (1 / len(positives) + 1 / len(others)))
    return float(max(0.01, bound - 2 * error))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
) -> QualityModel | None:
    """Train on ``docs`` and the good ones (1) among ``labels`` ``(doc_id, quality)``.

    Held-out documents, null ids and null labels take no part; a document labelled
    more than once counts by its mean label. Returns None if there is no good document
    to learn from.
    """
    ids = F.col(doc_id).cast("long").alias("doc_id")
    trusted = (
        labels.where(~held_out(F.col(doc_id)) & F.col(quality).isNotNull())
        .groupBy(ids)
        .agg((F.avg(quality) >= 0.5).alias("good"))
        .where("doc_id is not null")
    )
    good = trusted.where("good").count()
    if not good:
        return None
    usable = docs.where(F.col(doc_id).isNotNull() & ~held_out(F.col(doc_id)))
    shares = [F.lit(min(1.0, sample_rows / max(1, n))) for n in (good, usable.select(doc_id).count())]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    described = F.udf(lambda t: describe(t).tolist(), T.ArrayType(T.DoubleType()), useArrow=True)

    def sample(rows: DataFrame) -> np.ndarray:
        found = rows.select(described("text").alias("x")).toPandas()["x"]
        return np.stack(found.to_numpy()) if len(found) else np.empty((0, len(describe(""))))

    texts = usable.select(ids, F.col(text).cast("string").alias("text"))
    positives = sample(texts.join(trusted.where(F.col("good") & (place < shares[0])).select("doc_id"), "doc_id", "left_semi"))
    unlabelled = sample(texts.where(place < shares[1]))
    if not len(positives):
        return None
    return QualityModel(positives, unlabelled, good_share(positives, unlabelled))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Chance that a text is good, from 0 to 1; 0.5 for every text without a model."""
    if model is None:
        return F.lit(0.5)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([describe(t) for t in texts])) if len(texts) else [], dtype="float64")

    return F.pandas_udf(score, T.DoubleType())(text.cast("string"))


def score_documents(
    docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; null texts score as empty ones."""
    return docs.select(
        F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"), quality_score(F.col(text), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
