"""Cheap one-pass estimates used to size the build and plan for skew.

Distinct counts use HyperLogLog++ sketches, quantiles use Greenwald-Khanna summaries;
both are merged across tasks, so no key or group is ever gathered in one place. Key
shares are exact per-key counts with partial aggregation before the shuffle, which is
already a single pass and costs one small row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.005
# The same for counts per month, which keep a sketch for every month and need less.
MONTHLY_RSD = 0.02
# Accuracy of the quantile summaries (relative rank error is 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_pairs(raw_results: DataFrame) -> DataFrame:
    """Exact rows, estimated distinct (raceId, constructorId) pairs (NULL id counts once) and dropped."""
    return raw_results.agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(F.struct("raceId", "constructorId"), DISTINCT_RSD).alias("approx_pairs"),
    ).withColumn("approx_dropped", F.col("exact_rows") - F.col("approx_pairs"))


def approx_active_teams_per_month(silver: DataFrame) -> DataFrame:
    """Per month: estimated distinct teams (a NULL id counts once) and exact result rows."""
    return silver.groupBy("m").agg(
        F.approx_count_distinct(F.struct("constructor_id"), MONTHLY_RSD).alias("approx_teams"),
        F.count(F.lit(1)).alias("results"),
    )


def approx_month_points_quantiles(gold: DataFrame) -> DataFrame:
    """Per month with a non-NULL total: exact count, approximate median and 90th percentile."""
    totals = gold.where(F.col("points_m").isNotNull())
    q = F.percentile_approx("points_m", [0.5, 0.9], QUANTILE_ACCURACY)
    return totals.groupBy("m").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "m", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_keys(raw_results: DataFrame, key: str = "constructorId", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL counts as a key), with their share."""
    per_key = raw_results.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = raw_results.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_key.crossJoin(F.broadcast(total))
        .select(F.col(key).alias("constructor_id"), (F.col("_n") / F.col("_total")).alias("approx_share"))
        .where(F.col("approx_share") >= min_share)
    )
