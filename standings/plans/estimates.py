"""Jobs that estimate sizes and skew of the feed and the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standings.operators import estimates as est
from standings.plans.layers import standings_of
from standings.sources.raw import RawTables


def approx_distinct_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw feed and an estimate of its distinct (race, team) pairs."""
    return est.approx_distinct_pairs(RawTables.from_dir(spark, source_dir).results)


def approx_active_teams_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct teams per month of silver, with exact result counts."""
    return est.approx_active_teams_per_month(standings_of(RawTables.from_dir(spark, source_dir))["silver"])


def approx_month_points_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of team monthly totals per month."""
    return est.approx_month_points_quantiles(standings_of(RawTables.from_dir(spark, source_dir))["gold"])


def approx_heavy_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams holding at least 1% of raw results, the keys to plan skew handling for."""
    return est.heavy_keys(RawTables.from_dir(spark, source_dir).results)


# Reference SQL for the heavy keys; the shares are exact counts, so the SQL states them.
APPROX_HEAVY_TEAMS_SQL = """
SELECT constructorId AS constructor_id, count(*) / (SELECT count(*) FROM constructor_results) AS approx_share
FROM constructor_results GROUP BY constructorId
HAVING count(*) / (SELECT count(*) FROM constructor_results) >= 0.01
"""
