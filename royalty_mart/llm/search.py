"""Ranked lexical search: the highest-scoring documents for each of many queries, exactly.

A document is a sparse vector of whole-number term scores and a query a set of
terms; their inner product is the document's score. Each task puts its documents
into ball trees. A ball's centre and radius bound the score of everything in it, so
a query opens balls from the highest bound down and stops at the first that cannot
hold a better document than those found. Documents in opened leaves are scored in
whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from royalty_mart.llm.text import table, word_blocks
from royalty_mart.sources.store import materialize

#: Terms are runs of ASCII letters and digits and of any other characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))

#: Queries that are searched for in one pass over the documents: so many, or with so many terms.
QUERY_BLOCK, TERM_BLOCK = 1_000, 50_000

#: Documents that a tree's leaf holds at most, and documents by which a larger ball is split.
LEAF, SEEDS = 128, 8

#: Bounds are raised by this share, which is far more than rounding can take from them.
SLACK = 1e-9

#: Stands for a missing doc_id, which comes last among equal scores.
NO_ID = 2**63 - 1


def term_counts(text: str | None) -> Counter:
    counts = Counter()
    for words in word_blocks((text or "").encode().translate(TERM_BYTES)):
        counts.update(words)
    return counts


class Queries(NamedTuple):
    """Sets of term numbers, one after the other; query q starts at ``starts[q]``."""

    terms: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Vectors(NamedTuple):
    """Sparse vectors, none of them empty; vector i starts at ``starts[i]``."""

    terms: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts, append=len(self.terms))[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Vectors(self.terms[at], self.values[at], starts)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts)


class BallTree:
    """Balls of vectors within balls, with each query's upper bound on the scores in each."""

    def __init__(self, vectors: Vectors, queries: Queries, n_terms: int):
        self.queries, self.n_terms = queries, n_terms
        self.bounds: list[np.ndarray] = []
        self.parts: list[tuple[int, ...] | tuple[np.ndarray, Vectors]] = []
        self.root = self._grow(vectors, np.arange(len(vectors.starts)))

    def _grow(self, vectors: Vectors, rows: np.ndarray) -> int:
        centre = np.bincount(vectors.terms, vectors.values, self.n_terms) / len(rows)
        norms = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)
        apart = norms - 2 * vectors.dot(centre) + centre @ centre
        radius = math.sqrt(max(0.0, apart.max()) + SLACK * (norms.max() + centre @ centre))
        bound = np.add.reduceat(centre[self.queries.terms], self.queries.starts) + np.sqrt(self.queries.sizes) * radius
        if len(rows) <= LEAF:
            part = rows, vectors
        else:
            seed = self._nearest_seed(vectors, norms)
            groups = [np.flatnonzero(seed == i) for i in np.unique(seed)]
            if max(map(len, groups)) > 0.9 * len(rows):  # hardly apart: any halves do
                groups = np.array_split(np.arange(len(rows)), 2)
            part = tuple(self._grow(vectors.take(group), rows[group]) for group in groups)
        self.bounds.append(bound * (1 + SLACK) + 1)
        self.parts.append(part)
        return len(self.parts) - 1

    def _nearest_seed(self, vectors: Vectors, norms: np.ndarray) -> np.ndarray:
        """For each vector, which of ``SEEDS`` among them points most its way, so that like ones stay together."""
        alike = []
        for row in np.linspace(0, len(norms) - 1, SEEDS).astype(int):
            seed = vectors.take(np.array([row]))
            alike.append(vectors.dot(np.bincount(seed.terms, seed.values / math.sqrt(norms[row] or 1), self.n_terms)))
        return np.argmax(alike, axis=0)

    def leaves(self, query: int, least: list[int]) -> Iterator[tuple[np.ndarray, Vectors]]:
        """The leaves that may hold scores of at least ``least[0]``, which the caller may raise, best bound first."""
        balls = [(-self.bounds[self.root][query], self.root)]
        while balls and -balls[0][0] >= least[0]:
            part = self.parts[heapq.heappop(balls)[1]]
            if isinstance(part[0], int):
                for child in part:
                    heapq.heappush(balls, (-self.bounds[child][query], child))
            else:
                yield part


class Best(NamedTuple):
    """The best scores so far and their documents, highest first, equal scores by doc_id."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, top: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:top]
        return Best(scores[order], ids[order])


def search(tree: BallTree, ids: np.ndarray, query: int, found: Best, top: int) -> Best:
    """``found`` with the tree's documents that belong among the ``top`` best of the query."""
    asked = np.zeros(tree.n_terms, np.int64)
    start = tree.queries.starts[query]
    asked[tree.queries.terms[start:start + tree.queries.sizes[query]]] = 1
    least = [int(found.scores[-1]) if len(found.scores) == top else 1]
    for rows, vectors in tree.leaves(query, least):
        scores = vectors.dot(asked)
        good = scores >= least[0]
        if good.any():
            found = found.with_more(scores[good], ids[rows[good]], top)
            if len(found.scores) == top:
                least[0] = int(found.scores[-1])
    return found


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[Row, list[bytes]]]]:
    """The rows of ``queries`` with their terms, in blocks small enough to send to every task."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        terms = sorted(term_counts(row.text))
        if not terms:
            continue
        if block and (len(block) >= QUERY_BLOCK or size + len(terms) > TERM_BLOCK):
            yield block
            block, size = [], 0
        block.append((row, terms))
        size += len(terms)
    if block:
        yield block


def counted_documents(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs): each document's number of terms, and how often it has those of ``place``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                asked = counts.keys() & place.keys()
                sizes.append(counts.total())
                terms.append([place[t] for t in asked])
                tfs.append([counts[t] for t in asked])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "tfs"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<long>")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` for each row of ``queries`` (item_id, text).

    A term of the query that a document holds ``tf`` times adds ``w * (10^9 tf / (1000 tf + 20 m))``,
    where ``w`` falls with the number of documents that have the term and ``m`` grows from 50 with the
    document's length; divisions round down. Documents without a term of the query are
    left out. Equal scores rank by doc_id, a missing one last; repeated rows each take a rank.
    A null text has no terms. Queries without terms, and an empty table, give no rows.
    """
    spark, found = docs.sparkSession, []
    item_type = queries.schema["item_id"].dataType.simpleString()
    for block in query_blocks(queries.select("item_id", "text")):
        hits = _search_block(docs, [terms for _, terms in block], top)
        items = spark.createDataFrame([(i, row.item_id) for i, (row, _) in enumerate(block)], f"query int, item_id {item_type}")
        found.append(hits.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame(
        [], f"item_id {item_type}, rank int, doc_id long, score long")


def _search_block(docs: DataFrame, asked: list[list[bytes]], top: int) -> DataFrame:
    place = {t: i for i, t in enumerate(sorted({t for terms in asked for t in terms}))}
    counted = materialize(counted_documents(docs, place))
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(place))])
    sizes = np.array([len(terms) for terms in asked])
    queries = Queries(np.array([place[t] for terms in asked for t in terms]), np.cumsum(sizes) - sizes, sizes)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            if not len(batch):
                continue
            counts = np.diff(batch["terms"].offsets.to_numpy())
            terms, tf = (batch[c].flatten().to_numpy() for c in ("terms", "tfs"))
            m = 50 + 50 * batch["n"].to_numpy() * n_docs // n_words
            values = weight[terms] * (10**9 * tf // (1000 * tf + 20 * np.repeat(m, counts)))
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            tree = BallTree(Vectors(terms, values, np.cumsum(counts) - counts), queries, len(place))
            found = [search(tree, ids, q, f, top) for q, f in enumerate(found)]
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(asked)), [len(f.scores) for f in found]), pa.int32()),
            "doc_id": np.concatenate([f.ids for f in found]), "score": np.concatenate([f.scores for f in found])})

    hits = counted.where(F.size("terms") > 0).mapInArrow(best, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by the terms they share."""
    return best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
