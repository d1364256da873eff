"""Bringing stored silver and gold up to date when the sources themselves have changed.

New results only ever add rows or raise a pair's points. Sources change in other ways too: a race
moves to another date, a team gets another name, a delivery is withdrawn. A refresh therefore
compares each stored month with what the sources give now, rewrites the months that differ and
withdraws those that are gone. Gold follows from stored silver in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators.monthly import monthly_totals, with_growth
from standings.operators.quality import GOLD_COLUMNS, SILVER_COLUMNS
from standings.plans.incremental import GOLD_SCHEMA, SILVER_SCHEMA
from standings.plans.layers import standings_of
from standings.sources.months import MonthLayer, in_months, month_checksums
from standings.sources.raw import RawTables

_VALUES = ("constructor_name", "points_m", "mom_growth")
CHANGE_SCHEMA = "constructor_id bigint, m date, change string, constructor_name string, points_m double, mom_growth double"


def differing_months(stored: DataFrame, now: DataFrame) -> set:
    """Months whose rows differ between two states of a layer, those that only one has included."""
    before, after = month_checksums(stored), month_checksums(now)
    return {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)}


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per team and month that was added, removed or changed, with its present values."""
    old, new = before.alias("old"), after.alias("new")
    same_key = F.col("old.constructor_id").eqNullSafe(F.col("new.constructor_id")) & F.col("old.m").eqNullSafe(F.col("new.m"))
    both = old.withColumn("_old", F.lit(True)).alias("old").join(new.withColumn("_new", F.lit(True)).alias("new"), same_key, "full")
    differs = F.lit(False)
    for c in _VALUES:
        differs |= ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    key = [F.when(F.col("_new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in ("constructor_id", "m")]
    return both.select(*key, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in _VALUES]).where("change is not null")


class RefreshedLayers:
    """Stored silver and gold under ``root`` that follow every change of their sources."""

    def __init__(self, spark: SparkSession, root: str):
        self.silver = MonthLayer(spark, f"{root}/silver", SILVER_SCHEMA)
        self.gold = MonthLayer(spark, f"{root}/gold", GOLD_SCHEMA)
        self.spark, self.changes = spark, f"{root}/changes"

    def refresh(self, raw: RawTables) -> DataFrame:
        """Make both layers equal to a rebuild from ``raw``; return the gold rows that changed.

        The first refresh stores everything. Refreshing again without a change of the sources
        returns no rows. Gold is compared with silver whether or not silver changed just now, so
        a refresh also finishes one that stopped between the two layers.
        """
        silver = standings_of(raw)["silver"].select(*SILVER_COLUMNS)
        months = differing_months(self.silver.read(), silver)
        if months:
            self.silver.replace(silver.where(in_months(months)), months)
        totals = monthly_totals(self.silver.read()).select("constructor_id", "constructor_name", "m", "points_m")
        before = self.gold.read()
        after = with_growth(totals).select(*GOLD_COLUMNS)
        path = f"{self.changes}/{uuid.uuid4().hex}"
        gold_changes(before, after).write.parquet(path)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(path)
        touched = {r["m"] for r in changes.select("m").distinct().collect()}
        if touched:
            self.gold.replace(after.where(in_months(touched)), touched)
        return changes
