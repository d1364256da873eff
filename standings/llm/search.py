"""Exact ranked search of a few hundred texts at a time in all documents, with ball trees.

A document is a sparse vector with one number for each term of the queries that it holds, and
its score is the inner product with the query's term weights. Each task puts its documents in
trees of balls: a centre, and the distance of the farthest document from it. No document in a
ball can score more than the centre does plus the query's length times that distance, so the
best balls are opened first, and the search ends when no other can hold a better document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.llm.storage import limit_batches, stored
from standings.llm.terms import word_lists

LEAF = 256  # documents in a ball that is not divided further
TREE = 20_000  # documents in a tree
AT_ONCE = 500  # queries whose terms are sought in one pass over the documents


def _held(codes):
    """Each document's number of terms, and which of the queries' terms it has how often."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codes.value
        for batch in batches:
            total, found, times = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                number, counts = 0, np.zeros(0, dtype=np.int64)
                for words in word_lists(text.as_py()) if text.is_valid else ():
                    number += len(words)
                    own = np.bincount(np.array([code[w] for w in words if w in code], dtype=np.int64))
                    counts, own = (own, counts) if len(own) > len(counts) else (counts, own)
                    counts[: len(own)] += own
                total.append(number)
                found.append(np.flatnonzero(counts).astype(np.int32))
                times.append(counts[found[-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "times"]
            )

    return of


class Vectors:
    """Sparse rows of whole numbers: the terms' columns and values, row by row."""

    def __init__(self, column: np.ndarray, value: np.ndarray, first: np.ndarray, width: int):
        self.column, self.value, self.first, self.width = column, value, first, width

    def __len__(self) -> int:
        return len(self.first) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.first)[rows]
        at = np.repeat(self.first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return Vectors(self.column[at], self.value[at], np.append(0, np.cumsum(size)), self.width)

    def products(self, other: np.ndarray) -> np.ndarray:
        """Every row's inner product with a dense vector, in that vector's kind of number."""
        parts = np.append(other[self.column] * self.value, np.zeros(1, dtype=other.dtype))
        return np.where(np.diff(self.first) > 0, np.add.reduceat(parts, self.first[:-1]), 0)


class BallTree:
    """Balls over some documents; those of one ball lie next to each other in ``rows``."""

    def __init__(self, vectors: Vectors, leaf: int = LEAF):
        self.balls: list[tuple[int, int, list[int]]] = []  # begin and end in ``rows``, and the two balls inside
        self.centres, self.reach = [], []
        self.rows = np.arange(len(vectors))
        norms = Vectors(vectors.column, vectors.value.astype(float) ** 2, vectors.first, vectors.width).products(np.ones(vectors.width))
        waiting = [(0, len(vectors), -1, vectors)]
        while waiting:
            start, end, parent, own = waiting.pop()
            if parent >= 0:
                self.balls[parent][2].append(len(self.balls))
            norm = norms[self.rows[start:end]]
            centre = np.bincount(own.column, own.value, own.width) / (end - start)
            apart = norm - 2 * own.products(centre) + centre @ centre
            self.balls.append((start, end, []))
            self.centres.append(centre)
            # Rounding may make a distance too small by a share of the numbers it comes from.
            self.reach.append(math.sqrt(max(0.0, apart.max()) + 1e-9 * (norm.max() + centre @ centre)))
            if end - start <= leaf or apart.max() <= 1e-9 * norm.max():
                continue
            ends = [apart]
            for _ in range(2):  # two documents far from each other
                far = own.take(np.array([ends[-1].argmax()]))
                point = np.bincount(far.column, far.value, own.width)
                ends.append(norm - 2 * own.products(point) + point @ point)
            nearer = np.argsort(ends[1] - ends[2], kind="stable")
            left = int(np.clip(np.count_nonzero(ends[1] < ends[2]), (end - start) // 8, end - start - (end - start) // 8))
            self.rows[start:end] = self.rows[start:end][nearer]
            for a, b in ((0, left), (left, end - start)):
                waiting.append((start + a, start + b, len(self.balls) - 1, own.take(nearer[a:b])))
        self.vectors = vectors.take(self.rows)

    def search(self, weights: np.ndarray, bounds: np.ndarray, ids: np.ndarray, most: int, floor: int) -> list[tuple[int, int]]:
        """The ``most`` highest (score, -id) that reach ``floor``; no score in a ball is above its bound."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, ball = heapq.heappop(queue)
            if -bound < floor:
                break
            start, end, halves = self.balls[ball]
            if halves:
                for half in halves:
                    heapq.heappush(queue, (-bounds[half], half))
                continue
            a, b = self.vectors.first[start], self.vectors.first[end]
            leaf = Vectors(self.vectors.column[a:b], self.vectors.value[a:b], self.vectors.first[start: end + 1] - a, self.vectors.width)
            scores = leaf.products(weights)
            some = np.flatnonzero(scores >= floor)
            best = heapq.nlargest(most, best + list(zip(scores[some].tolist(), (-ids[self.rows[start:end][some]]).tolist())))
            if len(best) == most:
                floor = best[-1][0]
        return best


def _searched(queries, most: int):
    """Every tree's best documents for each query."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, documents, total = queries.value
        floors = [1] * len(items)  # what a document must score to be among a query's best of this task
        lengths = np.sqrt((weights.astype(float) ** 2).sum(axis=1))
        for table in _trees(batches):
            n = table.column("n").to_numpy()
            terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
            first = np.append(0, np.cumsum([len(t) for t in terms]))
            size = 50 + 50 * n * documents // total  # how long a text is; 100 is the mean
            each = times.flatten().to_numpy()
            value = 1_000_000_000 * each // (1000 * each + 20 * np.repeat(size, np.diff(first)))
            tree = BallTree(Vectors(terms.flatten().to_numpy(), value, first, weights.shape[1]))
            centres, reach = np.array(tree.centres), np.array(tree.reach)
            bounds = (centres @ weights.T.astype(float) + reach[:, None] * lengths) * (1 + 1e-9) + 1
            ids = table.column("doc_id").to_numpy()
            found = []
            for k, item in enumerate(items):
                best = tree.search(weights[k], bounds[:, k], ids, most, floors[k])
                floors[k] = best[-1][0] if len(best) == most else floors[k]
                found += [(item, -i, score) for score, i in best]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names=["item_id", "doc_id", "score"])

    return of


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, TREE):
            held.append(batch.slice(start, TREE))
            rows += held[-1].num_rows
            if rows >= TREE:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's ``most`` highest-scoring documents, rank 1 the highest.

    A term the query has scores more the rarer it is in the corpus and the more often a document
    has it, less in documents longer than the mean. All numbers are whole, so the order is exact;
    equal scores go by the smaller doc_id. Documents that share no term with a query are not
    returned, so it may have fewer than ``most``. Rows that repeat a doc_id are ranked each on its
    own; without one they count in the corpus but are not returned. Queries that repeat an
    item_id are one query with the terms of all. NULL texts have no terms.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grouped = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text").alias("texts")).toLocalIterator()
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while some := list(islice(grouped, AT_ONCE)):
        found = found.unionByName(_best(texts, {r.item_id: {w for t in r.texts for words in word_lists(t.encode()) for w in words} for r in some}, most))
    return found


def _best(texts: DataFrame, queries: dict[int | None, set[bytes]], most: int) -> DataFrame:
    spark = texts.sparkSession
    code = {word: k for k, word in enumerate(sorted(set().union(*queries.values())))}
    held = stored(texts.mapInArrow(_held(spark.sparkContext.broadcast(code)), "doc_id long, n long, terms array<int>, times array<long>"), "terms")
    documents, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(code), dtype=np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms at most
        weight[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    weights = np.zeros((len(queries), len(code)), dtype=np.int64)
    for k, words in enumerate(queries.values()):
        own = [code[w] for w in words]
        weights[k, own] = weight[own]
    sent = spark.sparkContext.broadcast((list(queries), weights, documents, total))
    near = held.where("doc_id is not null and size(terms) > 0").mapInArrow(_searched(sent, most), "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` that best match each text of ``benchmark``."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
