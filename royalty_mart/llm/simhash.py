"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word shingles of a text. Texts whose fingerprints differ in few bits are
near-duplicates. To find them without comparing everything, a fingerprint is
cut into more blocks than bits may differ: close fingerprints then agree on
some of the blocks in full, so only fingerprints that share those blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.components import connected_components
from royalty_mart.llm.text import folded, table, word_blocks
from royalty_mart.sources.store import materialize

HASH_SEED = 42

#: Fingerprints one task compares with each other at a time. More that share
#: the same blocks are compared in tiles of this size, each tile a group.
TILE = 50_000

#: Groups up to this size are compared side by side in one numpy pass.
SMALL = 16


def _bit_counts(shingles: Iterable[bytes], n: int) -> np.ndarray:
    """How many of the ``n`` shingles' hashes have each bit set, highest bit first."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    return bits.sum(axis=0, dtype=np.int64)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of ``text``; a text without words has fingerprint zero."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in word_blocks(folded(text)):
        words = held + words
        n = len(words) - shingle_words + 1
        if n > 0:
            ones += _bit_counts(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), n)
            total += n
            held = words[n:]
        else:
            held = words
    if not total and held:
        ones, total = _bit_counts([b" ".join(held)], 1), 1
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))
    return simhash(text)


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """A bit mask for each choice of blocks that may be left untouched by ``max_bits`` bits."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _grown_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected: each place is reached once.

    Places not yet reached are compared with one reached place at a time, so a
    dense group costs about one pass, and never yields all of its pairs.
    """
    rest = np.arange(len(prints))
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            close = _near(prints[rest], prints[at], max_bits)
            if close.any():
                found, rest = rest[close], rest[~close]
                waiting.extend(found)
                yield at, found


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Linked documents among ``rows`` that agree on ``part``, ``tile`` and ``key``."""
    rows = rows.sort_values(["part", "tile", "key"])
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    docs = rows["first_id"].to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = (rows[["part", "tile", "key"]].to_numpy()[1:] != rows[["part", "tile", "key"]].to_numpy()[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(rows)))
    group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    a, b = [docs[:0]], [docs[:0]]
    for lag in range(1, SMALL):
        at = np.flatnonzero((group[lag:] == group[:-lag]) & (size[lag:] <= SMALL))
        at = at[_near(prints[at], prints[at + lag], max_bits)]
        a.append(docs[at])
        b.append(docs[at + lag])
    for start, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        for at, found in _grown_links(prints[start:start + n], max_bits):
            a.append(np.full(len(found), docs[start + at]))
            b.append(docs[start + found])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_links(prints: DataFrame, max_bits: int, blocks: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all ``first_id`` whose fingerprints differ in few bits.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    keyed = prints.select("fingerprint", "first_id", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))) for m in block_masks(blocks, max_bits)
    ))).alias("part", "key"))
    crowded = (keyed.groupBy("part", "key").count().where(F.col("count") > tile)
               .select("part", "key", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    tiled = (keyed.join(crowded, ["part", "key"], "left")
             .withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
             .withColumn("tile", F.greatest("own", "other").cast("long") * 1_000_000 + F.least("own", "other"))
             .select("part", "tile", "key", "fingerprint", "first_id"))
    buckets = max(prints.count() * len(block_masks(blocks, max_bits)) // tile,
                  int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (tiled.groupBy(F.pmod(F.xxhash64("part", "tile", "key"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(lambda rows: _links(rows, max_bits), "a long, b long"))


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                       blocks: int = 6) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of near-duplicates
    reaches, the row's own included. A null text counts as empty; all texts
    without words share fingerprint zero. Rows without doc_id are returned, but
    link nothing; repeated rows are returned as often as they occur.

    More ``blocks`` make the shared keys longer, and so the groups that meet
    smaller, at the price of more keys for each fingerprint: 6 suit tens of
    millions of documents, 7 billions.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    first = materialize(prints.where(F.col("doc_id").isNotNull())
                        .groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(near_links(first, max_bits, blocks))
    groups = first.join(found, first["first_id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Rows are told apart by a hash of doc_id and text, so different texts may share an id
    or have none. Rows that repeat both count as one document and stay or go together.
    """
    row = F.xxhash64("doc_id", "text")
    copies = (simhash_components(docs.select(row.alias("doc_id"), "text"), **how)
              .where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy")))
    return docs.join(copies, row == copies["copy"], "left_anti")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 bits apart."""
    found = simhash_components(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
