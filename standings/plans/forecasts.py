"""Jobs that forecast team totals and score delivered results for anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators.forecast import anomaly_scores, next_month_forecast
from standings.plans.layers import standings_of
from standings.sources.raw import RawTables, load_constructor_results


def team_points_forecast(spark: SparkSession, source_dir: str, window: int = 6) -> DataFrame:
    """Each team's forecast for its next active month, with its backtest error against a naive forecast."""
    return next_month_forecast(standings_of(RawTables.from_dir(spark, source_dir))["gold"], window)


def result_anomaly_scores(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Every delivered result scored against its team's and race's points."""
    raw = RawTables.from_dir(spark, source_dir)
    results = load_constructor_results(raw.results, keep=["constructorResultsId"]).withColumnRenamed(
        "constructorResultsId", "constructor_results_id"
    )
    return anomaly_scores(results.select("constructor_results_id", "race_id", "constructor_id", F.col("points")), threshold)
