"""Bounded training samples and the split that keeps some documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by the checksum of their id; no model learns from them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), outside the held-out fifth.

    The choice depends on the ids alone, so it is the same in every run.
    """
    rows = rows.where(F.col(label).isNotNull() & ~held_out())
    shares = rows.groupBy(label).agg(F.least(F.lit(1.0), per_label / F.count("*")).alias("_share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return rows.join(F.broadcast(shares), label).where(chance < F.col("_share")).drop("_share")  # one row a label
