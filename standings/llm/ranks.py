"""Gapless numbering of rows in groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def numbered(rows: DataFrame, by: list[str], slot: Column, order: list[Column | str], number: str, total: str) -> DataFrame:
    """Add each row's place in its group, from 0, and the group's size.

    ``slot`` (0 to SLOTS - 1) must not fall where ``order`` rises. Tasks sort one slot of a
    group each; how many rows the earlier slots hold comes from their counts, of which a group
    has SLOTS at most.
    """
    rows = rows.withColumn("_slot", slot.cast("int"))
    counts = rows.groupBy(*by, "_slot").agg(F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_slot").alias("_of"), before.alias("_before"), F.sum("_rows").over(group).alias(total))
    same = F.col("_slot") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = F.row_number().over(Window.partitionBy(*by, "_slot").orderBy(*order)) - 1
    return rows.withColumn(number, place).join(counts, same).withColumn(number, F.col(number) + F.col("_before")).drop("_slot", "_of", "_before", *[f"_{c}" for c in by])
