"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank. A document's own
ranking is compared with each profile: every n-gram adds the number of places
it is off, or the most possible if the profile lacks it. The nearest profile
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from royalty_mart.llm.text import table

#: N-grams in a profile.
PROFILE_SIZE = 300

UNKNOWN = "und"

#: Characters of texts whose n-grams are counted at a time.
COUNTED_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the lower-cased words of ``text``, and their counts.

    Words are runs of letters with a blank at either end. An n-gram is a number
    of 21 bits for each character.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    chars = np.where(_letters()[chars], chars, 0)
    chars = chars[np.append(True, (chars[1:] != 0) | (chars[:-1] != 0))]
    two = chars[:-1] << 21 | chars[1:]
    return np.unique(np.concatenate([chars[chars > 0], two, two[:-1] << 21 | chars[2:]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, some in texts.groupby(texts.str.len().cumsum() // COUNTED_CHARS):
                grams, counts = ngrams("\n".join(some))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams over all ``docs`` (text, lang) that name one."""
    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInPandas(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    found: dict[str, list[int]] = {}
    for r in rows:
        found.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams) for lang, grams in found.items()}


class Identifier:
    """Finds the nearest of some profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.known = np.unique(np.concatenate([np.zeros(1, np.int64), *profiles.values()]))
        self.places = np.full((len(self.langs), len(self.known)), -1)
        for row, lang in zip(self.places, self.langs):
            row[np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        grams, counts = ngrams(text or "")
        if not self.langs or not len(grams) or grams[-1] == 0:
            return UNKNOWN, 0.0
        top = ranked(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        places = np.where(self.known[at] == top, self.places[:, at], -1)
        off = np.where(places >= 0, np.abs(places - np.arange(len(top))), self.size).sum(axis=1)
        best = int(off.argmin())
        return self.langs[best], 1.0 - off[best] / (self.size * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is 1 for a ranking equal to the profile and 0 for one that shares
    nothing with it. A text that is null or has no letter is ``und``, score 0;
    so is every text when there is no profile. Equal distances go to the
    language first in the alphabet.
    """
    identifier = docs.sparkSession.sparkContext.broadcast(Identifier(profiles))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identifier.value.identify(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles of those not held out.

    A fifth of the documents, by a checksum of their id, is held out of the
    profiles to measure accuracy.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
