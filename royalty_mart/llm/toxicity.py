"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a few factors, whose products
weigh pairs of terms: words that are harmless alone can be toxic together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.decontamination import words
from royalty_mart.llm.text import table

#: Hash values of terms.
TERM_BITS = 20

#: Labelled documents the model is fitted on at most; which ones depends on a
#: hash of their id alone.
TRAINING_ROWS = 20_000

#: Terms the model weighs, those whose presence tells most about the label.
MODEL_TERMS = 2_000


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct hashed words of a whole text."""
    distinct: set[bytes] = set()
    for block in words(text):
        distinct.update(block)
    return np.unique(np.fromiter(map(crc32, distinct), np.int64, len(distinct)) & ((1 << TERM_BITS) - 1))


def telling_terms(rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Terms with a chi-square above 10 between presence and label, at most ``most``."""
    seen = np.bincount(terms, minlength=1 << TERM_BITS).astype(float)
    hit = np.bincount(terms, weights=toxic[rows], minlength=1 << TERM_BITS)
    share, n = toxic.mean(), len(toxic)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = np.nan_to_num((hit - seen * share) ** 2 / (seen * share * (1 - share) * (1 - seen / n)))
    best = np.argsort(-chi, kind="stable")[:most]
    return np.sort(best[(chi[best] > 10) & (seen[best] >= 3)])


@dataclass
class FactorizationMachine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, docs: list[np.ndarray], toxic: np.ndarray, factors: int = 4, steps: int = 300,
            decay: float = 1e-4) -> FactorizationMachine:
        """Fit by gradient descent with momentum-scaled steps on all ``docs`` at once."""
        rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        terms = np.concatenate([np.zeros(0, np.int64), *docs])
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        known = telling_terms(rows, terms, toxic, MODEL_TERMS) if len(set(toxic)) > 1 else terms[:0]
        at = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
        keep = known[at] == terms if len(known) else np.zeros(len(terms), bool)
        rows, at, n = rows[keep], at[keep], len(docs)
        theta = np.concatenate([np.zeros((len(known), 1)), np.random.default_rng(0).normal(0, 0.05, (len(known), factors))], axis=1)
        bias = float(np.log(share / (1 - share)))
        theta, state = np.vstack([theta, np.eye(1, factors + 1) * bias]), None
        for step in range(1, steps + 1) if len(known) else ():
            w, v = theta[:-1, 0], theta[:-1, 1:]
            sums = np.stack([np.bincount(rows, v[at, f], n) for f in range(factors)], axis=1)
            squares = np.bincount(rows, (v[at] ** 2).sum(axis=1), n)
            score = theta[-1, 0] + np.bincount(rows, w[at], n) + ((sums ** 2).sum(axis=1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
            grad = np.zeros_like(theta)
            grad[:-1, 0] = np.bincount(at, error[rows], len(known))
            for f in range(factors):
                grad[:-1, 1 + f] = np.bincount(at, error[rows] * (sums[rows, f] - v[at, f]), len(known))
            grad[-1, 0] = error.sum()
            grad = grad / n + decay * theta * (np.arange(len(theta)) < len(known))[:, None]
            mean, square = state or (np.zeros_like(theta), np.zeros_like(theta))
            state = mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
            theta = theta - 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(known, float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:])

    def score(self, terms: np.ndarray) -> float:
        """Probability that a document with these terms is toxic."""
        at = np.searchsorted(self.terms, terms)
        at = at[at < len(self.terms)] if not len(self.terms) else np.minimum(at, len(self.terms) - 1)
        at = at[self.terms[at] == terms] if len(self.terms) else at
        v = self.factors[at]
        score = self.bias + self.weights[at].sum() + ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorizationMachine:
    """A model of ``labels.toxic`` from at most ``most`` labelled ``docs``.

    Rows without a label, and labels without a document, teach nothing.
    Without any, or with one label only, all texts get the same score.
    """
    chosen = (labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .join(docs.select("doc_id"), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.pandas_udf("array<long>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(hashed_terms, na_action=None)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", terms("text").alias("terms")).collect()
    return FactorizationMachine.fit([np.array(r["terms"], np.int64) for r in rows], np.array([float(r["toxic"]) for r in rows]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(hashed_terms(t)) for t in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth, by a checksum of the id, is held out of the fit."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs.where(~held_out), table(spark, root, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
