"""Forecasts of a team's next monthly total, and anomaly scores for delivered results.

Forecast: the mean total of the team's last ``window`` months, NULL totals left out. Its accuracy is
measured on the team's own history: each month's forecast is compared with the total of
the team's next active month, next to a naive forecast (the last total), so a reader can
see whether the average beats carrying the last value forward. Windows run per team over
gold, which is bounded by the calendar.

Anomaly scores compare each result with its team's and its race's results (z-scores).
Team and race statistics are grouped aggregates (partial aggregation before the shuffle,
so a hot team costs one partial row per task) joined back to the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standings.operators.enrich import broadcast_if_small


def next_month_forecast(gold: DataFrame, window: int = 6, active_months: int = 12) -> DataFrame:
    """Per active team: its latest month, the forecast of its next active month and backtest errors.

    A team is active if it has a row in the last ``active_months`` months of gold.

    backtest_mae is the mean absolute error of the moving-average forecast over the team's
    history (each month's forecast against the next active month's total); naive_mae is
    the same for the last-total forecast; months_scored counts the months compared.
    """
    order = Window.partitionBy("constructor_id").orderBy(F.col("m"), F.col("constructor_name").asc_nulls_last())
    recent = order.rowsBetween(-(window - 1), Window.currentRow)
    hist = gold.select(
        "constructor_id",
        "constructor_name",
        "m",
        "points_m",
        F.avg("points_m").over(recent).alias("forecast"),
        F.lead("points_m").over(order).alias("_next"),
        F.row_number().over(order.orderBy(F.col("m").desc(), F.col("constructor_name").desc_nulls_first())).alias("_rev"),
    )
    scored = F.col("_next").isNotNull() & F.col("forecast").isNotNull() & F.col("points_m").isNotNull()
    latest = gold.agg(F.add_months(F.max("m"), -active_months).alias("_since"))  # one row
    teams = hist.groupBy("constructor_id").agg(
        F.max("constructor_name").alias("constructor_name"),
        F.max("m").alias("last_m"),
        F.max(F.when(F.col("_rev") == 1, F.col("forecast"))).alias("forecast_points"),
        F.avg(F.when(scored, F.abs(F.col("forecast") - F.col("_next")))).alias("backtest_mae"),
        F.avg(F.when(scored, F.abs(F.col("points_m") - F.col("_next")))).alias("naive_mae"),
        F.count_if(scored).alias("months_scored"),
    )
    return teams.join(F.broadcast(latest), F.col("last_m") > F.col("_since")).drop("_since")


def _as_rare(z: Column, n: Column) -> Column:
    """The normal deviation as rare as ``z``, measured by the mean and spread of the n - 1 other values.

    Such a ``z`` follows Student's t with n - 2 degrees of freedom, but for the mean's own
    error; Wallace's approximation turns t into a normal deviation.
    """
    freedom, t_squared = n - 2, z * z * (n - 1) / n
    return (8 * freedom + 1) / (8 * freedom + 3) * F.sqrt(freedom * F.log1p(F.try_divide(t_squared, freedom)))


def anomaly_scores(results: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-scores of each result's points against its team and its race; flagged above ``threshold``.

    ``results`` has constructor_results_id, race_id, constructor_id and points (NULL points
    get no score). score is the larger absolute z-score; a statistic with no spread gives
    no z-score. z_race compares a result with the race's other results: races are small, and
    one result among seven cannot lie three deviations from a mean that includes it. The
    fewer the others, the more often they lie close together by chance, so for the score
    z_race is reduced to the deviations that are as rare in a race of any size.
    """
    scored = results.where(F.col("points").isNotNull())
    team = scored.groupBy("constructor_id").agg(
        F.avg("points").alias("team_mean"), F.stddev_samp("points").alias("team_std")
    )
    race = scored.groupBy("race_id").agg(
        F.count("points").alias("race_n"), F.avg("points").alias("race_mean"), F.stddev_samp("points").alias("race_std")
    )
    joined = results.join(broadcast_if_small(team), on="constructor_id", how="left").join(race, on="race_id", how="left")
    z_team = F.try_divide(F.col("points") - F.col("team_mean"), F.nullif(F.col("team_std"), F.lit(0.0)))
    # The race's mean and variance without the result itself, from those with it.
    n, off = F.col("race_n"), F.col("points") - F.col("race_mean")
    others_variance = F.try_divide((n - 1) * F.col("race_std") ** 2 - off * off * F.try_divide(n, n - 1), n - 2)
    z_race = F.when(others_variance > 1e-9, off * F.try_divide(n, n - 1) / F.sqrt(others_variance))
    out = joined.select(
        "constructor_results_id",
        "race_id",
        "constructor_id",
        "points",
        "team_mean",
        "team_std",
        "race_mean",
        "race_std",
        z_team.alias("z_team"),
        z_race.alias("z_race"),
        _as_rare(z_race, n).alias("_race_score"),
    )
    score = F.greatest(F.abs("z_team"), F.col("_race_score"))
    return out.withColumn("score", score).drop("_race_score").withColumn("flagged", F.coalesce(F.col("score") > threshold, F.lit(False)))
