"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are dealt into groups, each packed best-fit decreasing by one task.
Lower bounds from dual-feasible functions tell how many sequences a group needs
at least. Groups that use more exchange the documents of their part-filled
sequences and pack those again, until that saves no more sequences.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from royalty_mart.llm.text import table
from royalty_mart.sources.store import materialize

#: Words whose tokens a worker remembers. More only cost time.
REMEMBERED_WORDS = 600_000

PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"


class WordTokens:
    """Token ids of texts for a tokenizer that splits at white space.

    A word's ids don't depend on its neighbours, so each word is tokenised
    once and its ids, as little-endian 32-bit integers, are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        if word[-1:] in b".," and word[:-1].isalpha():
            return self._one(word[:-1]) + self._one(word[-1:])
        if word.isalpha():  # ASCII letters are one unit of the tokenizer's model
            return np.array([t.id for t in self.tokenizer.model.tokenize(word.lower().decode())], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _one(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            found = self.known[word] = self._ids(word)
        return found

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # control strings are matched before letters are lower-cased
            data = data.lower()
        return b"".join(map(self._one, data.split()))


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each row's tokens and its end id.

    Only documents longer than ``capacity`` are cut. A null text is empty and
    has the end id alone.
    """
    end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        tokens = _word_tokens(tokenizer)
        found = []
        for text in texts:
            ids = tokens.encode(text) + end
            found.append([(i, at // 4, len(part := ids[at:at + size]) // 4, zlib.crc32(part))
                          for i, at in enumerate(range(0, len(ids), size))])
        return pd.Series(found)

    return docs.select("doc_id", F.inline(cut("text")))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the space left in each sequence."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set when some sequence has s left
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fitting = spaces >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            at, space = len(free), capacity
            free.append(capacity)
        place[i], offset[i] = at, capacity - space
        free[at] = space - n
        if space > n:
            by_space[space - n].append(at)
            spaces |= 1 << (space - n)
    return place, offset, np.array(free, np.int64)


def sequences_needed(lengths: np.ndarray, capacity: int) -> float:
    """The best lower bound on the sequences needed, from two families of dual-feasible functions.

    One drops lengths under a limit and counts those over capacity minus the
    limit as whole; the other rounds lengths to multiples of 1/k. Either way no
    full sequence can sum to more than one.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(float)
    size = np.arange(capacity + 1)
    tokens, rows = np.cumsum(size * count), np.cumsum(count)
    limit = np.arange(1, capacity // 2 + 1)
    whole = rows[-1] - rows[capacity - limit]
    between = tokens[capacity - limit] - tokens[limit - 1]
    best = float((whole + between / capacity).max())
    for k in range(1, 21):
        exact = (k + 1) * size % capacity == 0
        worth = np.where(exact, size / capacity, ((k + 1) * size // capacity) / k)
        best = max(best, float(worth @ count))
    return best


def _pack(capacity: int, turn: int):
    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        place, offset, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) - sequences_needed(lengths, capacity) > 1e-9
        first = (turn << 56) + (int(group[0]) << 28)
        return rows.drop(columns="group").assign(
            sequence_id=first + place, offset=offset, open=gap & (free[place] > 0))
    return pack


def pack_sequences(pieces: DataFrame, capacity: int, group_rows: int = 20_000) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.

    Offsets in a sequence run without gaps from 0. One task packs about
    ``group_rows`` pieces at a time.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed, open_rows, turn = [], pieces, 0
    left, used = pieces.count(), None
    while True:
        groups = max(1, -(-left // group_rows))
        dealt = open_rows.select(*pieces.columns, F.pmod(
            F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).alias("group"))
        packed = materialize(dealt.groupBy("group").applyInPandas(
            _pack(capacity, turn), f"{schema}, sequence_id long, offset long, open boolean"))
        first = (F.col("offset") == 0).cast("long")  # one row of each sequence
        now, left, open_now, tokens = packed.agg(
            F.sum(first), F.count_if("open"), F.sum(F.when(F.col("open"), first)),
            F.sum(F.when(F.col("open"), F.col("length")))).first()
        if used is not None and now >= used:  # exchanging saved nothing: the last placing stands
            placed.append(open_rows)
            break
        placed.append(packed.where(~F.col("open")))
        if not left:
            break
        open_rows, used, turn = packed.where("open"), open_now, turn + 1
        if groups == 1 or used <= -(-tokens // capacity):
            placed.append(open_rows)
            break
    return reduce(DataFrame.unionByName, placed).drop("open")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   group_rows: int = 20_000) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their place in the packed sequences.

    An empty table gives no pieces. Repeated rows are packed as often as they
    occur, and rows without doc_id like any other.
    """
    return pack_sequences(materialize(token_pieces(docs, tokenizer, capacity, end_id)), capacity, group_rows)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens of the 49k word tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, root, "documents"), tokenizer)
