"""Near-duplicate vectors: random-hyperplane tables find candidates, exact cosines confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.components import components, star_links
from standings.llm.storage import stored
from standings.llm.textscan import runs

BUCKET = 64  # vectors that share a bucket by chance; more hyperplanes keep it so at any size
MISSED = 1e-4  # chance that a pair right at the threshold shares no bucket; closer pairs are safer
BLOCK = 1000  # vectors that are compared at once with as many others


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes a table and tables: buckets stay small, and a pair at ``cosine`` meets in one almost surely."""
    bits = min(40, max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-meet))


def _signs(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table: on which sides of the table's hyperplanes it lies."""
    planes = np.random.default_rng(17).normal(size=(vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; NULL for those that have no direction."""
    for batch in batches:
        out = []
        for vector in batch.column("vector").to_pylist():
            data = np.array([np.nan if x is None else x for x in vector or []], dtype=np.float64) + 0.0  # no negative zeros
            out.append(data.tobytes() if len(data) and np.isfinite(data).all() and data.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], names=["vec_id", "data"])


def _directions(data) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data.to_pylist()), dtype=np.float64).reshape(len(data), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _buckets(bits: int, tables: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                codes = _signs(_directions(part.column("data")), bits, tables)
                node = np.repeat(part.column("node").to_numpy(), tables)
                table = np.tile(np.arange(tables, dtype=np.int32), part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(table), pa.array(codes.reshape(-1))], names=["node", "table", "code"])

    return of


def _confirmed(cosine: float, bits: int, tables: int):
    """How many vectors each one links with, counted in the first table where both meet, and links that connect them."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            if group.num_rows < 2:
                continue
            table, block, node, copies = (group.column(c).to_numpy() for c in ("table", "block", "node", "copies"))
            vectors = _directions(group.column("data"))
            linked = vectors @ vectors.T >= cosine
            np.fill_diagonal(linked, False)
            if block.min() != block.max():
                linked &= block[:, None] != block[None, :]  # each block also meets itself
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            star, head = star_links(linked)
            if table[0]:
                codes = _signs(vectors, bits, tables)[:, : table[0]]
                for t in range(table[0]):
                    new = codes[a, t] != codes[b, t]
                    a, b = a[new], b[new]
            count = np.bincount(a, copies[b], len(node)).astype(np.int64)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((node[some], node[star]))), pa.array(np.concatenate((count[some], np.zeros(len(star), dtype=np.int64)))), pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(node[head])])],
                names=["a", "links", "b"],
            )

    return of


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, vector).

    Vectors link if their cosine, in double precision, is ``cosine`` or more. component_id is
    the smallest vec_id that links reach, and the vector with that id is kept. Vectors that are
    NULL, empty, zero or hold NULL or non-finite numbers link with nothing, and so do vectors
    of different lengths. A row that repeats an id counts as another vector.
    """
    rows = stored(rows.mapInArrow(_usable, "vec_id long, data binary").withColumn("node", F.xxhash64("data", F.length("data"))).withColumn("node", F.expr("if(data is null, null, node)")), "vectors")
    distinct = stored(rows.where("data is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("data").alias("data")), "distinct")
    found = None
    for (length,) in distinct.select(F.length("data")).distinct().collect():  # one length, as a rule
        alike = distinct.where(F.length("data") == length)
        bits, tables = table_shape(alike.count(), cosine)
        buckets = alike.select("node", "data").mapInArrow(_buckets(bits, tables), "node long, table int, code long")
        sizes = buckets.groupBy("table", "code").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
        meetings = buckets.join(sizes, ["table", "code"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        meetings = meetings.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        meeting = F.xxhash64("table", "code", F.least("block", "with"), F.greatest("block", "with")).alias("meeting")
        some = (
            meetings.select(meeting, "table", "block", "node")
            .join(alike, "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting")
            .mapInArrow(_confirmed(cosine, bits, tables), "a long, links long, b long")
        )
        found = some if found is None else found.unionByName(some)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    groups = components(found.where("b is not null").select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.select("node", "copies")
        .join(counts, F.col("node") == F.col("a"), "left")
        .join(groups, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("head"))
    )
    rows = rows.select("vec_id", "node").join(nodes, "node", "left")
    first = rows.where("head is not null").groupBy("head").agg(F.min("vec_id").alias("first"))
    rows = rows.join(first, "head", "left").withColumn("component_id", F.coalesce("first", "vec_id"))
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.95 or more, and the one vector of each to keep."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return near_duplicate_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")))
