"""Leaderboards over gold: top k per month, chart data, month index and published order.

Ranking is by monthly points only: descending with NULL totals last, ties to the lower
entity id (NULL id last). Ranks are row numbers, never shared, so a top k holds at most
k rows. Every per-month ranking partitions by month, whose size is bounded by the number
of entities, and Spark limits each group to k rows before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standings.functions.columns import month_label
from standings.operators.enrich import broadcast_if_small

TOP_COLUMNS = ["m", "rank", "constructor_id", "constructor_name", "points_m"]


def leaderboard_order(points: str = "points_m", entity: str = "constructor_id") -> list[Column]:
    return [F.col(points).desc_nulls_last(), F.col(entity).asc_nulls_last()]


def ranked_by_month(gold: DataFrame, column: str = "rank") -> DataFrame:
    """Every gold row with its leaderboard position within its month (no cut)."""
    w = Window.partitionBy("m").orderBy(*leaderboard_order())
    return gold.withColumn(column, F.row_number().over(w))


def top_k_by_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of every month with data; a month with fewer rows shows them all."""
    if k <= 0:
        return ranked_by_month(gold).where(F.lit(False)).select(*TOP_COLUMNS)
    return ranked_by_month(gold).where(F.col("rank") <= k).select(*TOP_COLUMNS)


def top_k_for_month(gold: DataFrame, month: _dt.date, k: int = 10) -> DataFrame:
    """The first k rows of one month; no rows for an empty month or k <= 0.

    The month filter is on the bare ``m`` column, so it reaches the Parquet scan (and
    prunes partitions of a month-partitioned layer).
    """
    return top_k_by_month(gold.where(F.col("m") == F.lit(month)), k)


def latest_month_top_k(gold: DataFrame, k: int = 10) -> DataFrame:
    """Top k of the greatest month present in gold."""
    latest = gold.agg(F.max("m").alias("m"))
    return top_k_by_month(gold.join(F.broadcast(latest), on="m", how="left_semi"), k)


def chart_title(k: int, m: Column | str = "m") -> Column:
    return F.concat(F.lit(f"Top {k} Constructors - "), month_label(m))


def chart_series(top: DataFrame, k: int = 10) -> DataFrame:
    """Bar order (smallest first, NULL last, then lower id) and title for each month's top k."""
    w = Window.partitionBy("m").orderBy(F.col("points_m").asc_nulls_last(), F.col("constructor_id").asc_nulls_last())
    return top.select(
        "m",
        F.row_number().over(w).alias("bar_position"),
        "constructor_id",
        "constructor_name",
        "points_m",
        chart_title(k).alias("title"),
    )


def month_catalog(gold: DataFrame) -> DataFrame:
    """Distinct months with gold rows: label, position from 1 and number of rows.

    The numbering window runs over the distinct months only, a set bounded by the
    calendar, after the gold rows have been aggregated in parallel.
    """
    months = gold.groupBy("m").agg(F.count(F.lit(1)).alias("teams"))
    return months.select(
        "m",
        month_label("m").alias("label"),
        F.row_number().over(Window.orderBy("m")).alias("position"),
        "teams",
    )


def ordered_positions(gold: DataFrame) -> DataFrame:
    """Gold numbered from 1 by (constructor_id NULL last, m, constructor_name NULL last).

    Computed without moving gold into one task: each entity's row count gives its offset
    (a running sum over the small per-entity table) and rows are numbered within entity.
    """
    per_entity = gold.groupBy("constructor_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("constructor_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_entity.select(
        F.col("constructor_id").alias("_id"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("constructor_id").orderBy(
        F.col("m").asc(), F.col("constructor_name").asc_nulls_last()
    )
    numbered = gold.withColumn("_i", F.row_number().over(within))
    joined = numbered.join(
        broadcast_if_small(offsets),
        numbered["constructor_id"].eqNullSafe(F.col("_id")),
        "inner",
    )
    return joined.select(
        (F.col("_offset") + F.col("_i")).cast("bigint").alias("position"),
        "constructor_id",
        "constructor_name",
        "m",
        "points_m",
        "mom_growth",
    )


def month_has_data(gold: DataFrame, month_text: str, month: _dt.date, k: int) -> DataFrame:
    """One row: month, k, gold_rows of that month, shown = least(rows, k) (0 if k <= 0), has_data."""
    rows = gold.where(F.col("m") == F.lit(month)).agg(F.count(F.lit(1)).alias("gold_rows"))
    shown = F.least(F.col("gold_rows"), F.lit(k).cast("bigint")) if k > 0 else F.lit(0).cast("bigint")
    return rows.select(
        F.lit(month_text).alias("month"),
        F.lit(k).cast("int").alias("k"),
        "gold_rows",
        shown.alias("shown"),
    ).withColumn("has_data", F.col("shown") > 0)


def tie_at_cutoff(gold: DataFrame, k: int = 10) -> DataFrame:
    """Months with more than k rows where rows k and k+1 have equal points (NULL equal NULL).

    cut_points is that value, tied_rows the month's rows with it, shown how many of them
    are within the first k.
    """
    ranked = ranked_by_month(gold)
    cut = (
        ranked.where(F.col("rank").isin(k, k + 1))
        .groupBy("m")
        .agg(
            F.max(F.when(F.col("rank") == k, F.struct(F.col("points_m").alias("v")))).alias("kth"),
            F.max(F.when(F.col("rank") == k + 1, F.struct(F.col("points_m").alias("v")))).alias("next"),
        )
        .where(F.col("kth").isNotNull() & F.col("next").isNotNull())
        .where(F.col("kth.v").eqNullSafe(F.col("next.v")))
        .select("m", F.col("kth.v").alias("cut_points"))
    )
    tied = ranked.join(cut, on="m").where(F.col("points_m").eqNullSafe(F.col("cut_points")))
    return tied.groupBy("m", "cut_points").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        F.count_if(F.col("rank") <= k).alias("shown"),
    )


def growth_leaders(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k rows with the largest non-NULL growth (then points, then lower id)."""
    w = Window.partitionBy("m").orderBy(
        F.col("mom_growth").desc(), F.col("points_m").desc_nulls_last(), F.col("constructor_id").asc_nulls_last()
    )
    ranked = gold.where(F.col("mom_growth").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "m", "rank", "constructor_id", "constructor_name", "points_m", "mom_growth"
    )
