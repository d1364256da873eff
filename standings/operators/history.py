"""Analyses of the monthly history: per-team summaries, running totals, seasons, ranks,
shares, month totals, leader streaks, calendar gaps, late loads and reconciliation.

Windows partition by team (a team's gold history is bounded by the calendar) or by
month (bounded by the number of teams); nothing is ordered globally in one task except
tables that are themselves bounded by the calendar, such as the list of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standings.functions.columns import month_start, months_between_starts
from standings.operators.enrich import broadcast_if_small
from standings.operators.leaderboard import leaderboard_order, month_catalog, top_k_by_month

_TEAM = "constructor_id"


def _team_history_window() -> Window:
    return Window.partitionBy(_TEAM).orderBy(F.col("m").asc(), F.col("constructor_name").asc_nulls_last())


def team_history_summary(gold: DataFrame) -> DataFrame:
    """One row per team: span, active months, total points and best month (earliest on ties)."""
    best = Window.partitionBy(_TEAM).orderBy(F.col("points_m").desc_nulls_last(), F.col("m").asc())
    ranked = gold.withColumn("_r", F.row_number().over(best))
    is_best = (F.col("_r") == 1) & F.col("points_m").isNotNull()
    return ranked.groupBy(_TEAM).agg(
        F.max("constructor_name").alias("constructor_name"),
        F.min("m").alias("first_m"),
        F.max("m").alias("last_m"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("points_m").alias("total_points"),
        F.max(F.when(is_best, F.col("m"))).alias("best_m"),
        F.max(F.when(is_best, F.col("points_m"))).alias("best_points_m"),
    )


def cumulative_points(gold: DataFrame) -> DataFrame:
    """Running total of non-NULL monthly points per team; NULL while every total so far is NULL."""
    w = _team_history_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gold.select(_TEAM, "m", "points_m", F.sum("points_m").over(w).alias("cumulative_points"))


def season_standings(gold: DataFrame) -> DataFrame:
    """Teams ranked by points within each calendar year of their monthly totals."""
    per_year = gold.groupBy(F.year("m").alias("year"), _TEAM).agg(
        F.max("constructor_name").alias("constructor_name"),
        F.sum("points_m").alias("points"),
        F.count(F.lit(1)).alias("months"),
    )
    w = Window.partitionBy("year").orderBy(*leaderboard_order("points", _TEAM))
    return per_year.select(
        "year", _TEAM, "constructor_name", "points", F.row_number().over(w).alias("position"), "months"
    )


def month_rank_change(gold: DataFrame) -> DataFrame:
    """Each team's rank in its month against its rank in its previous active month."""
    ranked = gold.withColumn("rank", F.row_number().over(Window.partitionBy("m").orderBy(*leaderboard_order())))
    prev = F.lag("rank").over(_team_history_window())
    return ranked.select(
        _TEAM,
        "m",
        "rank",
        prev.alias("prev_rank"),
    ).withColumn("rank_change", F.col("prev_rank") - F.col("rank"))


def points_share_by_month(gold: DataFrame) -> DataFrame:
    """Each team's share of all non-NULL points of its month."""
    month_points = F.coalesce(F.sum("points_m").over(Window.partitionBy("m")), F.lit(0.0))
    return gold.select(_TEAM, "m", "points_m", month_points.alias("month_points")).withColumn(
        "share", F.try_divide(F.col("points_m"), F.nullif(F.col("month_points"), F.lit(0.0)))
    )


def month_totals(silver: DataFrame) -> DataFrame:
    """Per month: races, scoring teams (a NULL id counts once), results, points and missing points."""
    return silver.groupBy("m").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct(F.struct(_TEAM)).alias("teams"),
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
        F.count_if(F.col("points").isNull()).alias("missing_points"),
    )


def leader_streaks(gold: DataFrame) -> DataFrame:
    """Maximal runs of consecutive data months led by the same team (NULL id is a team).

    Months are consecutive when adjacent in the list of months with data, so calendar
    gaps do not break a run. Classic gaps-and-islands over one leader per month.
    """
    leaders = top_k_by_month(gold, 1).select("m", _TEAM)
    positions = month_catalog(gold).select("m", "position")
    led = leaders.join(positions, on="m")
    island = F.col("position") - F.row_number().over(Window.partitionBy(_TEAM).orderBy("position"))
    return (
        led.withColumn("_island", island)
        .groupBy(_TEAM, "_island")
        .agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"), F.count(F.lit(1)).alias("months"))
        .select(_TEAM, "first_m", "last_m", "months")
    )


def active_month_gaps(gold: DataFrame) -> DataFrame:
    """Gold rows whose previous active month lies more than one calendar month earlier."""
    prev_m = F.lag("m").over(_team_history_window())
    with_prev = gold.select(_TEAM, "m", prev_m.alias("prev_m"), "mom_growth")
    gap = (months_between_starts("m", "prev_m") - 1).cast("int")
    return with_prev.select(_TEAM, "m", "prev_m", gap.alias("gap_months"), "mom_growth").where(
        F.col("gap_months") >= 1
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds between two TIMESTAMP_NTZ values, independent of any time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end

    def micros_of_day(t: Column) -> Column:
        seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), t)
        return (seconds * 1_000_000).cast("bigint")

    days = F.datediff(e.cast("date"), s.cast("date")).cast("bigint")
    return days * 86_400_000_000 + micros_of_day(e) - micros_of_day(s)


def late_results_by_month(results: DataFrame, races: DataFrame, days: int = 30) -> DataFrame:
    """Per race month: results loaded more than ``days`` x 24 hours after their race.

    ``results`` holds race_id and ingested_at (raw rows, repeats kept); ``races`` holds
    race_id and race_date. Only months with at least one late row are returned.
    """
    joined = results.join(races, on="race_id", how="inner")
    delay = micros_between("race_date", "ingested_at")
    late = delay > F.lit(days * 86_400_000_000)
    staged = joined.select(month_start("race_date").alias("m"), "ingested_at", late.alias("_late"), delay.alias("_delay"))
    return (
        staged.groupBy("m")
        .agg(
            F.count_if("_late").alias("late_rows"),
            F.count(F.lit(1)).alias("all_rows"),
            F.min(F.when(F.col("_late"), F.col("ingested_at"))).alias("first_late"),
            F.max(F.when(F.col("_late"), F.col("ingested_at"))).alias("last_late"),
            F.max(F.when(F.col("_late"), F.floor(F.col("_delay") / F.lit(86_400_000_000)))).alias("max_delay_days"),
        )
        .where(F.col("late_rows") > 0)
        .withColumn("max_delay_days", F.col("max_delay_days").cast("bigint"))
    )


def reconcile_silver_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per month in either layer: row counts and point sums of silver and gold, and whether they agree."""
    s = silver.groupBy("m").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.coalesce(F.sum("points"), F.lit(0.0)).alias("silver_points")
    )
    g = gold.groupBy("m").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.coalesce(F.sum("points_m"), F.lit(0.0)).alias("gold_points")
    )
    joined = s.join(g, on="m", how="full_outer")
    return joined.select(
        "m",
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
        F.coalesce("silver_points", F.lit(0.0)).alias("silver_points"),
        F.coalesce("gold_points", F.lit(0.0)).alias("gold_points"),
    ).withColumn("agrees", F.col("silver_points") == F.col("gold_points"))


def gold_key_conflicts(gold: DataFrame) -> DataFrame:
    """(team, month) keys that gold holds under more than one name."""
    return gold.groupBy(_TEAM, "m").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)


def unknown_team_points(gold: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Gold rows without a name; known_id tells whether the id exists in the team table."""
    ids = known_ids.select(F.col(_TEAM).alias("_id")).distinct().withColumn("_known", F.lit(True))
    unnamed = gold.where(F.col("constructor_name").isNull())
    joined = unnamed.join(broadcast_if_small(ids), unnamed[_TEAM] == F.col("_id"), "left")
    return joined.select(_TEAM, "m", "points_m", F.coalesce(F.col("_known"), F.lit(False)).alias("known_id"))
