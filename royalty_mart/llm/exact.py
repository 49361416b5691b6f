"""Exact duplicates, found by exchanging compressed fingerprints.

Partitions send their texts' short fingerprints, sorted and Golomb-coded, to
the owners of the fingerprint ranges. An owner answers each partition with a
bitmap of the fingerprints that other partitions hold too. Only the texts so
marked are then grouped by their bytes.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.text import folded, table
from royalty_mart.sources.store import materialize

#: With 48 bits, one in some thousand texts of a corpus of 50 billion is
#: compared by its bytes without having a copy.
FINGERPRINT_BITS = 48


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct integers as Golomb codes of their gaps, the divisor a power of two."""
    if not len(values):
        return b""
    gaps = np.diff(values).astype(np.int64)
    k = max(0, int(np.log2(max(1.0, 0.69 * gaps.mean())))) if len(gaps) else 0
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(k)) & 1
    quotients = np.packbits(unary).tobytes()
    return (struct.pack("<qiiq", len(values), k, len(quotients), int(values[0]))
            + quotients + np.packbits(low.astype(np.uint8)).tobytes())


def golomb_decode(code: bytes) -> np.ndarray:
    if not code:
        return np.zeros(0, np.int64)
    n, k, size, first = struct.unpack_from("<qiiq", code)
    head = struct.calcsize("<qiiq")
    bits = np.unpackbits(np.frombuffer(code, np.uint8, size, head))
    high = np.diff(np.flatnonzero(bits)[:n - 1], prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(code, np.uint8, offset=head + size))[:(n - 1) * k]
    gaps = (high << k) + low.reshape(n - 1, k).astype(np.int64) @ (1 << np.arange(k))
    return first + np.concatenate([[0], np.cumsum(gaps)])


def _sign(texts: pd.Series) -> pd.DataFrame:
    found = [(xxhash.xxh64_intdigest(t) >> (64 - FINGERPRINT_BITS), hashlib.sha256(t).hexdigest())
             for t in map(folded, texts)]
    return pd.DataFrame(found, columns=["fingerprint", "text_sha256"])


def _send(owners: int):
    """Messages of a partition, one for each owner it has fingerprints for.

    ``codes`` goes to the owner; ``rows`` and ``slots`` say which rows stand
    behind which fingerprint and stay with the partition.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"row": [], "fingerprint": []}, dtype=np.int64), *batches])
        rows = rows.sort_values("fingerprint")
        values, slots = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
        owner = ((values >> (FINGERPRINT_BITS - 31)) * owners) >> 31
        bounds = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(bounds, np.append(bounds[1:], len(values))):
            i, j = np.searchsorted(slots, [a, b])
            yield pd.DataFrame({
                "sender": [TaskContext.get().partitionId()], "owner": [int(owner[a])],
                "codes": [golomb_encode(values[a:b])],
                "rows": [rows["row"].to_numpy()[i:j]], "slots": [(slots[i:j] - a).astype(np.int32)]})
    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each sender, a bitmap of its fingerprints that another sender has too."""
    sent = [golomb_decode(c) for c in messages["codes"]]
    values, place, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(count[place] > 1, np.cumsum([len(s) for s in sent])[:-1])
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"],
                         "shared": [np.packbits(s).tobytes() for s in shared]})


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, slots, shared in zip(batch["rows"], batch["slots"], batch["shared"]):
            marked = np.unpackbits(np.frombuffer(shared, np.uint8)).astype(bool)
            yield pd.DataFrame({"row": rows[marked[slots] | (np.bincount(slots) > 1)[slots]]})


def suspected_copies(prints: DataFrame) -> DataFrame:
    """The ``row`` numbers of ``prints`` (row, fingerprint) whose fingerprint occurs again."""
    owners = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    messages = materialize(prints.mapInPandas(
        _send(owners), "sender long, owner long, codes binary, rows array<long>, slots array<int>"))
    answers = messages.select("sender", "owner", "codes").groupBy("owner").applyInPandas(
        _answer, "sender long, owner long, shared binary")
    return messages.drop("codes").join(answers, ["sender", "owner"]).mapInPandas(_suspects, "row long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays. Rows that
    share that doc_id all stay. A null doc_id is smaller than any other.
    ``text_sha256`` is that of the lower-cased text in UTF-8.
    """
    sign = F.pandas_udf(_sign, "fingerprint long, text_sha256 string")
    signed = materialize(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"))
    suspects = suspected_copies(signed.select(F.xxhash64("doc_id").alias("row"), "fingerprint")).distinct()
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = (docs.withColumn("row", F.xxhash64("doc_id")).join(suspects, "row", "left_semi")
              .groupBy(text.alias("text"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (signed.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, with the row that stays."""
    return exact_duplicates(table(spark, root, "documents"))
