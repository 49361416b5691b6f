"""A quality classifier that learns from heuristics instead of labels.

Several rough labellers vote on each document and may abstain. Expectation
maximisation over the patterns of their votes estimates how far each can be
trusted, and so how likely a document is good. A linear scorer over hashed word
shapes learns these likelihoods and also judges documents on which the
labellers are silent or split.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.text import table, word_blocks

#: Documents the scorer is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

FEATURE_BITS = 16

#: Letters become a or A and digits 0; characters beyond ASCII count as small letters.
SHAPE_BYTES = bytes(ord("a") if b >= 0x80 or chr(b).islower() else ord("A") if chr(b).isupper()
                    else ord("0") if chr(b).isdigit() else b for b in range(256))

#: Characters that ordinary prose has beside letters and digits.
PROSE_MARKS = b".,;:!?'\"()-"

#: (signal, good from, good to, bad below, bad above): a labeller votes good when its
#: signal lies in the first range, bad when it lies outside the second, else abstains.
LABELLERS = [
    ("symbols", 0.0, 0.05, 0.0, 0.2),
    ("capitals", 0.0, 0.1, 0.0, 0.3),
    ("bare_marks", 0.0, 0.05, 0.0, 0.15),
    ("top_word", 0.0, 0.2, 0.0, 0.35),
    ("distinct_words", 0.2, 1.0, 0.08, 1.0),
    ("sentence_ends", 0.01, 0.35, 0.002, 0.6),
    ("word_length", 2.5, 10.0, 1.5, 16.0),
    ("short_words", 0.15, 0.8, 0.03, 0.95),
]


def _describe(shape: bytes) -> tuple[float, ...]:
    """What a word shape says, and its hash with longer runs of a character cut to two."""
    letters = sum(shape.count(c) for c in b"aA0")
    return (bool(shape.translate(None, b"aA0" + PROSE_MARKS)), shape.count(b"A") > 1 and b"a" not in shape,
            letters == 0, shape[-1:] in b".!?", len(shape), len(shape) < 4,
            crc32(re.sub(rb"(.)\1{2,}", rb"\1\1", shape, flags=re.S)) & ((1 << FEATURE_BITS) - 1))


#: Few shapes make up most words; long ones are rare, and a cache of them would grow large.
_describe_short = lru_cache(maxsize=10_000)(_describe)


def _shape(shape: bytes) -> tuple[float, ...]:
    return (_describe_short if len(shape) <= 32 else _describe)(shape)


class TextShape:
    """The word shapes of a whole text, how many words it has, how many differ, and its top word's count."""

    def __init__(self, text: str | None):
        shapes, seen = Counter(), Counter()
        for block in word_blocks((text or "").encode()):
            seen.update(block)
            shapes.update(b" ".join(block).translate(SHAPE_BYTES).split())
        self.words, self.distinct, self.top = seen.total(), len(seen), max(seen.values(), default=0)
        self.shapes = np.array([_shape(s) for s in shapes], float).reshape(-1, 7)
        self.share = np.fromiter(shapes.values(), float, len(shapes)) / max(1, self.words)

    def signals(self) -> dict[str, float]:
        """What the labellers look at. In a text of few words, counts of words say nothing."""
        symbols, capitals, bare, ends, length, short = (self.share @ self.shapes[:, :6]).tolist()
        few, fair = self.words < 10, self.words < 50
        return {"symbols": symbols, "capitals": capitals, "bare_marks": bare,
                "top_word": 0.0 if few else self.top / self.words,
                "distinct_words": 1.0 if few else self.distinct / self.words,
                "sentence_ends": 0.1 if fair else ends, "word_length": 5.0 if few else length,
                "short_words": 0.4 if fair else short}

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashed shapes with the root of their share of words, and two on repetition or brevity."""
        extra = [b"few words"] if self.words < 10 else [
            b"top word %d" % (10 * self.top // self.words), b"distinct words %d" % (10 * self.distinct // self.words)]
        return (np.append(self.shapes[:, 6], [crc32(e) & ((1 << FEATURE_BITS) - 1) for e in extra]).astype(np.int64),
                np.append(np.sqrt(self.share), np.ones(len(extra))))


def votes(found: dict[str, float]) -> str:
    """One character for each labeller: 1 good, 0 bad, - abstains."""
    return "".join("1" if low <= found[name] <= high else "0" if not least <= found[name] <= most else "-"
                   for name, low, high, least, most in LABELLERS)


def good_likelihoods(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely a document with each vote pattern is good, by expectation maximisation.

    Starts from majorities. Each labeller has a rate of good votes on good and
    one on bad documents, drawn slightly towards the belief that it is better
    than chance.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    vote = np.array([[{"1": 1.0, "0": 0.0}.get(c, np.nan) for c in p] for p in names])
    cast, yes = ~np.isnan(vote), np.nan_to_num(vote)
    good = np.where((cast & (yes == 0)).sum(axis=1) > 0, 0.2, 0.9)
    for _ in range(rounds):
        share = (weight @ good + 1) / (weight.sum() + 2)
        rate = [((weight * g) @ yes + a) / ((weight * g) @ cast + 10) for g, a in ((good, 9), (1 - good, 5))]
        odds = np.log(share / (1 - share)) + (
            yes * np.log(rate[0] / rate[1]) + (cast - yes) * np.log((1 - rate[0]) / (1 - rate[1]))).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(names, good.tolist()))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression weights for hashed features, the bias last."""
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    at = np.concatenate([np.zeros(0, np.int64), *(r[0] for r in rows)])
    value = np.concatenate([np.zeros(0), *(r[1] for r in rows)])
    used, at = np.unique(at, return_inverse=True)
    theta, mean, square = (np.zeros(len(used) + 1) for _ in range(3))
    for step in range(1, steps + 1) if len(rows) else ():
        score = np.bincount(row, value * theta[at], len(rows)) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        grad = np.append(np.bincount(at, error[row] * value, len(used)), error.sum()) / len(rows) + 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        theta -= 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[used], weights[-1] = theta[:-1], theta[-1]
    return weights


def quality_scores(docs: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 (junk) to 1 (good prose).

    Votes are counted over all documents; the scorer is fitted on at most
    ``most`` of them. A null text is empty, and an empty text is judged by the
    votes that emptiness gets.
    """
    spark = docs.sparkSession

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(TextShape(t).signals()) for t in texts], dtype=object)

    @F.pandas_udf("votes string, at array<long>, value array<double>")
    def example(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(votes(s.signals()), *s.features()) for s in map(TextShape, texts)], columns=["votes", "at", "value"])

    patterns = docs.groupBy(vote("text").alias("votes")).count().collect()  # at most 3 to the power of labellers
    likely = good_likelihoods({r["votes"]: r["count"] for r in patterns})
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(example("text").alias("e")).select("e.*").collect()
    weights = spark.sparkContext.broadcast(fit_scorer(
        [(np.array(r["at"], np.int64), np.array(r["value"])) for r in rows], np.array([likely[r["votes"]] for r in rows])))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = weights.value
        found = (TextShape(t).features() for t in texts)
        return pd.Series([1 / (1 + np.exp(-(w[at] @ value + w[-1]))) for at, value in found], dtype=float)

    return docs.withColumn("quality_score", score("text"))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose quality score is at least ``least``, all columns as they were."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return quality_scores(whole).where(F.col("quality_score") >= least).select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to train on."""
    return quality_scores(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
