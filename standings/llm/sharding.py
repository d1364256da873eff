"""Shards that all hold the same mixture of sources, by proportional interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.ranks import SLOTS, numbered


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add shard (from 0) and slot, the row's place in its shard.

    Each source is shuffled by a seeded hash of ``key`` and its rows are spread evenly over
    the interval from 0 to 1; cutting all rows in that order into equal counts gives every
    shard each source's share, to a row or so. Shard sizes differ by one row at most. NULL is
    a source of its own; rows that repeat a key are placed one by one.
    """
    rows = rows.drop("shard", "slot")
    ties = [F.col(f"`{c}`") for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key)))
    top = F.shiftrightunsigned(F.col("_hash").bitwiseXOR(F.lit(-(2**63))), 52)  # the signed order, from 0
    rows = numbered(rows, [source], top, ["_hash", *ties], "_place", "_size")
    rows = rows.withColumn("_share", (F.col("_place") + 0.5) / F.col("_size"))
    rows = numbered(rows, [], F.floor(F.col("_share") * SLOTS), ["_share", "_hash", *ties], "_at", "_all")
    rows = rows.withColumn("shard", F.expr(f"cast(_at * {shards} div _all as int)"))
    return rows.withColumn("slot", F.expr(f"_at - (shard * _all + {shards - 1}) div {shards}")).drop("_hash", "_place", "_size", "_share", "_at", "_all")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in 40 shards of equal row counts and equal mixtures of sources."""
    text = F.col("text").cast("binary")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
    )
    return interleaved_shards(rows, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
