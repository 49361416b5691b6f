"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers' tokens cover the same bytes, so each gives a list of byte
offsets where a token ends. The shorter list is looked up in the longer one by
galloping search. Offsets that are in both cut the tokens into groups; the ranks
of the others tell which tokens overlap. How often two tokens overlap in the
whole corpus shows which pairs belong together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from royalty_mart.llm.text import table
from royalty_mart.sources.store import materialize

#: A unit begins with a blank or line break that follows another character. Neither
#: tokenizer has a token that reaches across such a place.
UNIT_START = re.compile(r"(?<=\S)(?=[ \n])")
UNIT = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")

#: A worker remembers the tokens of units of so many characters together. More only cost time.
REMEMBERED_CHARS = 5_000_000

#: Characters that are cut into units at a time.
BLOCK_CHARS = 1 << 20

#: Links after which a task closes a block of documents.
BLOCK_LINKS = 1_000_000

#: How the byte-level tokenizer splits a text before it merges bytes: contractions, then
#: letters, digits or other marks with a blank in front, then white space.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_BLANK = "▁"


class Alignment(NamedTuple):
    """Token ids of both tokenizers, the places where groups end in each, and the linked id pairs."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    links: np.ndarray


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the index of the first in ``among`` that is not smaller.

    Both are ascending and ``among`` ends with the largest value. A search starts at
    the same share of the longer list, doubles its step until it has passed the
    value, and halves what lies between. All searches advance together.
    """
    start = np.arange(len(wanted)) * len(among) // max(1, len(wanted))
    down = among[start] >= wanted
    low, high = np.where(down, -1, start), np.where(down, start, len(among) - 1)  # it lies in (low, high]
    left, step = np.arange(len(wanted)), 1
    while len(left):
        reach = start[left] + np.where(down[left], -step, step)
        inside = (reach > low[left]) & (reach < high[left])
        left, reach, step = left[inside], reach[inside], 2 * step
        reached = among[reach] >= wanted[left]
        high[left[reached]], low[left[~reached]] = reach[reached], reach[~reached]
        left = left[reached == down[left]]
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        reached = among[middle] >= wanted[left]
        high[left[reached]], low[left[~reached]] = middle[reached], middle[~reached]
        left = left[high[left] - low[left] > 1]
    return high


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(a_cuts, b_cuts, a_of, b_of): where groups end, and the tokens of every overlapping pair."""
    if len(a_ends) > len(b_ends):
        b_cuts, a_cuts, b_of, a_of = overlaps(b_ends, a_ends)
        return a_cuts, b_cuts, a_of, b_of
    last = gallop(a_ends, b_ends)  # the last token of b that overlaps each token of a
    common = b_ends[last] == a_ends
    first = np.concatenate([[0], (last + common)[:-1]])
    width = last - first + 1
    a_of = np.repeat(np.arange(len(a_ends)), width)
    b_of = np.arange(len(a_of)) - np.repeat(np.cumsum(width) - width - first, width)
    return np.flatnonzero(common) + 1, last[common] + 1, a_of, b_of


def _alphabet() -> dict[str, int]:
    """The bytes that a byte-level vocabulary's characters stand for: printable ones themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _cut(ids: list[int], sizes: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of tokens that take ``sizes`` bytes each, as 32-bit integers, cut at the byte offsets ``ends``."""
    stops = [0, *(4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)).tolist()]
    data = np.array(ids, "<i4").tobytes()
    return [data[i:j] for i, j in zip(stops, stops[1:])]


class TokenAligner:
    """Aligns a byte-level tokenizer (a) with a sentence-piece tokenizer (b).

    The first merges bytes in the order of its vocabulary, which is much faster done from
    the vocabulary alone. Special tokens' strings in a text are plain text to both.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        with open(byte_tokenizer, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = _alphabet()
        known = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD, mergeable_ranks=known, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(PIECE_BLANK in p.lstrip(PIECE_BLANK) or "\n" in p for p in pieces):
            raise ValueError(f"{piece_tokenizer} has tokens that reach across words")
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(PIECE_BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in v]) for v in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.known_chars = 0
        ids = range(max(len(self.a_bytes), len(pieces)))
        self.written = [f"{i}{end}" for end in ",|;" for i in ids]

    def _learn(self, units: list[str]) -> None:
        """Remember the ids of both tokenizers for each unit, or None where their bytes are not those of the unit.

        Units are encoded as one text. Only the last may end with white space, which might
        belong to a token of the next.
        """
        if not units:
            return
        joined = "".join(units)
        a = self.a.encode_ordinary(joined)
        # The piece tokenizer puts a blank in front, which a line break keeps apart.
        b = self.b.encode("\n" + joined)[2:]
        data = joined.encode()
        if (b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))):
            ends = np.cumsum([len(u.encode()) for u in units])
            for unit, *ids in zip(units, *(_cut(ids, sizes, ends) for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)))):
                self.known[unit] = tuple(ids)
        elif len(units) == 1:
            self.known[joined] = None
        else:
            half = len(units) // 2
            self._learn(units[:half])
            self._learn(units[half:])
            return
        self.known_chars += len(joined)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids for a blank and ``text``; None if either gives other bytes than those."""
        text, start, found = " " + text, 0, []
        while start < len(text):
            cut = UNIT_START.search(text, start + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            if self.known_chars > REMEMBERED_CHARS:
                self.known.clear()
                self.known_chars = 0
            units = UNIT.findall(text[start:end])
            self._learn([u for u in {*units[:-1]} - {units[-1]} if u not in self.known] + [
                u for u in units[-1:] if u not in self.known])
            ids = [self.known[u] for u in units]
            if None in ids:
                return None
            found.append([b"".join(x) for x in zip(*ids)])
            start = end
        a, b = (np.frombuffer(b"".join(x), "<i4") for x in zip(*found))
        return a, b

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of ``text``; None if it is null or empty or a tokenizer does not keep its bytes."""
        tokens = self.tokens(text) if text else None
        if tokens is None:
            return None
        a, b = tokens
        a_cuts, b_cuts, a_of, b_of = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        return Alignment(a, b, a_cuts, b_cuts, (a[a_of].astype(np.int64) << 32) | b[b_of])

    def groups_text(self, found: Alignment) -> str:
        """All groups as ``a1,a2|b1;a3|b2,b3``."""
        size = len(self.written) // 3
        a, b = found.a.astype(np.int64), found.b.astype(np.int64)
        a[found.a_cuts - 1] += size
        b[found.b_cuts - 1] += 2 * size
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(found.b_cuts - np.diff(found.b_cuts, prepend=0), np.diff(found.a_cuts, prepend=0))] = a
        order[np.arange(len(b)) + np.repeat(found.a_cuts, np.diff(found.b_cuts, prepend=0))] = b
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_tokenizer: str) -> TokenAligner:
    return TokenAligner(byte_tokenizer, piece_tokenizer)


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """(doc_id, a_ids, b_ids, a_cuts, b_cuts): the aligned tokens of every text.

    Group g holds ``a_ids`` from ``a_cuts[g - 1]`` to ``a_cuts[g]`` and ``b_ids`` likewise.
    All four are null for texts without tokens, as in ``aligned_documents``.
    """
    @F.pandas_udf("a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        aligner = _aligner(byte_tokenizer, piece_tokenizer)
        found = [aligner.align(t) for t in texts]
        return pd.DataFrame([[None] * 4 if x is None else [v.astype(np.int32) for v in x[:4]] for x in found],
                            columns=["a_ids", "b_ids", "a_cuts", "b_cuts"])
    return docs.select("doc_id", aligned("text").alias("found")).select("doc_id", "found.*")


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _blocks(byte_tokenizer: str, piece_tokenizer: str):
    """Aligns documents; gives one row for each block of them.

    A block lists the id pairs linked in it (``pairs``, and how often, ``seen``) once,
    and for each document's links their places in that list (``links``, compressed).
    """
    def close(number: int, rows: list[tuple], links: list[np.ndarray]) -> pd.DataFrame:
        pairs, places, seen = np.unique(np.concatenate([np.zeros(0, np.int64), *links]), return_inverse=True, return_counts=True)
        columns = dict(zip(["doc_id", *COUNTS, "groups_sha256"], map(list, zip(*rows))))
        return pd.DataFrame({"block": [(TaskContext.get().partitionId() << 32) + number]} | {k: [v] for k, v in columns.items()} | {
            "pairs": [pairs], "seen": [seen], "links": [zstandard.compress(places.astype("<i4").tobytes(), 1)]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_tokenizer, piece_tokenizer)
        number, size, rows, links = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = aligner.align(text)
                if found is None:
                    rows.append((doc_id, 0, 0, 0, 0, ""))
                else:
                    digest = hashlib.sha256(aligner.groups_text(found).encode()).hexdigest()
                    rows.append((doc_id, len(found.a), len(found.b), len(found.a_cuts), len(found.links), digest))
                    links.append(found.links)
                    size += len(found.links)
                if size >= BLOCK_LINKS or len(rows) >= BLOCK_LINKS // 10:
                    yield close(number, rows, links)
                    number, size, rows, links = number + 1, 0, [], []
        if rows:
            yield close(number, rows, links)
    return blocks


def _count_links(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The documents of one block, with the corpus-wide counts of their links."""
    block = blocks.iloc[0]
    counts = counts.sort_values("pair")
    places = np.frombuffer(zstandard.decompress(block["links"]), "<i4")
    ends = np.concatenate([[0], np.cumsum(block["n_links"])]).astype(np.int64)

    def by_document(values: pd.Series) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values.to_numpy(np.int64)[places])])[ends])

    found = pd.DataFrame({k: block[k] for k in ["doc_id", *COUNTS, "groups_sha256"]})
    return found.assign(n_best=by_document(counts["best"]), count_sum=by_document(counts["count"]))


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Token groups and links of every row of ``docs`` (doc_id, text), weighed by the whole corpus.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the pairs
    of tokens that overlap. A link counts as often as its id pair is linked in the
    corpus: ``count_sum`` adds that up, and ``n_best`` counts the links that no other
    partner of the same piece id exceeds. ``groups_sha256`` is the digest of the groups,
    written as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a tokenizer
    does not keep byte for byte, have no tokens: zeros and an empty digest. Repeated
    rows count as often as they occur, and rows without doc_id like any other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} array<long>" for c in COUNTS)
    blocks = materialize(docs.select("doc_id", "text").mapInPandas(
        _blocks(byte_tokenizer, piece_tokenizer),
        f"block long, doc_id array<{id_type}>, {longs}, groups_sha256 array<string>, pairs array<long>, seen array<long>, links binary"))
    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "seen")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.seen").alias("seen"))
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts = pairs.groupBy("pair").agg(F.sum("seen").alias("count")).withColumn("piece", piece)
    most = counts.groupBy("piece").agg(F.max("count").alias("most"))
    counts = counts.join(most, "piece").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    linked = pairs.join(counts, "pair").withColumnRenamed("block", "in_block")
    return blocks.drop("pairs", "seen").groupBy("block").cogroup(linked.groupBy("in_block")).applyInPandas(
        _count_links, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string")


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents' byte-level tokens aligned with their sentence pieces."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_documents(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
