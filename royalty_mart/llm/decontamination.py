"""Benchmark passages in training documents, found with suffix arrays.

Each task builds a suffix array over the words of its documents and looks up
every suffix of the benchmark items in it by binary search. Suffixes that
cannot start a match, because a word that no item has follows too soon, are
left out of the array, which so stays far smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.text import table, word_blocks

#: Bytes of benchmark text that travel to the executors in one index. A larger
#: benchmark is searched in several indexes.
INDEX_BYTES = 16 << 20

FOUND = "n_words long, matches array<struct<item_id long, item_word long, doc_word long, n_words long>>"

#: Letters, digits and all characters beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: str | None) -> Iterable[list[bytes]]:
    return word_blocks((text or "").encode().translate(WORD_BYTES))


def _suffix_keys(ids: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` word ids from each place on as byte strings that sort like them."""
    if not len(at):
        return np.zeros(0, f"S{4 * n}")
    return np.ascontiguousarray(ids[at[:, None] + np.arange(n)].astype(">u4")).view(f"S{4 * n}").ravel()


class PassageIndex:
    """Every suffix of the items that is long enough to count as a passage.

    A passage has ``window`` words; an item with fewer is one passage.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.suffixes: dict[int, tuple] = {}
        by_length: dict[int, list] = {}
        for item_id, text in items:
            ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for block in words(text) for w in block], np.uint32)
            if len(ids):
                by_length.setdefault(min(window, len(ids)), []).append((item_id, ids))
        for n, found in by_length.items():
            starts = [np.arange(len(ids) - n + 1) for _, ids in found]
            keys = np.concatenate([_suffix_keys(ids, at, n) for (_, ids), at in zip(found, starts)])
            opens = np.zeros(len(self.ids) + 1, bool)
            opens[np.concatenate([ids[at] for (_, ids), at in zip(found, starts)])] = True
            item = np.repeat(np.arange(len(found)), [len(at) for at in starts])
            self.suffixes[n] = (keys, item, np.concatenate(starts), opens, [item_id for item_id, _ in found])

    def search(self, texts: Iterable[str | None]) -> list[tuple[int, list[tuple]]]:
        """Word count and longest verbatim matches of each text."""
        shard, ends, total = [], [], 0
        for text in texts:
            for block in words(text):
                shard.append(np.fromiter((self.ids.get(w, 0) for w in block), np.uint32, len(block)))
                total += len(block)
            shard.append(np.zeros(1, np.uint32))  # no match runs on into the next text
            total += 1
            ends.append(total)
        ids, ends = np.concatenate([*shard, np.zeros(0, np.uint32)]), np.array(ends, np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        gaps = np.flatnonzero(ids == 0)
        found: list[list[tuple]] = [[] for _ in ends]
        known = np.flatnonzero(ids)
        room = gaps[np.searchsorted(gaps, known)] - known if len(known) else known
        for n, (keys, item, item_word, opens, item_ids) in self.suffixes.items():
            at = known[(room >= n) & opens[ids[known]]]
            suffixes = _suffix_keys(ids, at, n)
            order = np.argsort(suffixes, kind="stable")
            suffixes, at = suffixes[order], at[order]
            low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
            hits = high - low
            which = np.repeat(np.arange(len(keys)), hits)
            place = at[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
            # Hits one word apart in both texts are one longer match.
            shift = place - item_word[which]
            order = np.lexsort((place, shift, item[which]))
            which, place, shift = which[order], place[order], shift[order]
            new = np.ones(len(place), bool)
            new[1:] = (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(item[which]) != 0)
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(place))) + n - 1
            doc = np.searchsorted(ends, place[first], "right")
            for d, w, p, size in zip(doc.tolist(), which[first].tolist(), (place[first] - begins[doc]).tolist(), length.tolist()):
                found[d].append((item_ids[item[w]], int(item_word[w]), p, size))
        return list(zip((ends - begins - 1).tolist(), found))


def passages(text: Column, benchmark: DataFrame, window: int = 10) -> Column:
    """(n_words, matches): a text's word count and longest verbatim matches with benchmark items.

    A match says from which word of which item, and from which word of the
    text, how many words are the same. Words are lower-cased (A-Z) runs of
    letters, digits and characters beyond ASCII; a null text has none.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))

    def search(at: int) -> Column:
        items = benchmark.where(part == at).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(PassageIndex(map(tuple, items), window))

        @F.pandas_udf(FOUND)
        def matches(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(index.value.search(texts), columns=["n_words", "matches"])
        return matches(text)

    found = [search(i) for i in range(parts)]
    return F.struct(found[0]["n_words"].alias("n_words"), F.concat(*(f["matches"] for f in found)).alias("matches"))


def words_hit(matches: Column) -> Column:
    """How many words of a document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("hit")),
        lambda seen: seen["hit"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs``; see ``passages``."""
    return docs.select("doc_id", passages(F.col("text"), benchmark, window).alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    return docs.where(F.size(passages(docs["text"], benchmark, window)["matches"]) == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the words and items it shares with the benchmark in runs of 10 words."""
    found = benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")
