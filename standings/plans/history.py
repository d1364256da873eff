"""Jobs over the monthly history: totals, previous months, summaries, seasons, ranks,
shares, streaks, gaps, late loads and reconciliation of silver with gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators import history as h
from standings.operators.monthly import monthly_totals, with_previous
from standings.plans.layers import LAYERS_CTE_SQL, standings_of
from standings.sources.raw import RawTables, load_races


def _layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return standings_of(RawTables.from_dir(spark, source_dir))


def monthly_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's total points per month from silver, and its number of results."""
    totals = monthly_totals(_layers(spark, source_dir)["silver"])
    return totals.select("constructor_id", "constructor_name", "m", "points_m", "races")


def previous_month_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team-month with the team's previous active month and its total."""
    totals = monthly_totals(_layers(spark, source_dir)["silver"])
    return with_previous(totals).select("constructor_id", "m", "points_m", "prev_m", "prev_points_m")


def team_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per team: span, active months, total points and best month."""
    return h.team_history_summary(_layers(spark, source_dir)["gold"])


def cumulative_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's running total of points through its active months."""
    return h.cumulative_points(_layers(spark, source_dir)["gold"])


def season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams ranked by points within each calendar year."""
    return h.season_standings(_layers(spark, source_dir)["gold"])


def month_rank_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's monthly rank against its rank in its previous active month."""
    return h.month_rank_change(_layers(spark, source_dir)["gold"])


def points_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's share of all points of its month."""
    return h.points_share_by_month(_layers(spark, source_dir)["gold"])


def month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: races, scoring teams, results, total and missing points."""
    return h.month_totals(_layers(spark, source_dir)["silver"])


def leader_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive data months led by the same team."""
    return h.leader_streaks(_layers(spark, source_dir)["gold"])


def active_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar gaps that a team's growth silently crosses."""
    return h.active_month_gaps(_layers(spark, source_dir)["gold"])


def late_results_report(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per race month, results loaded more than ``days`` days after their race."""
    raw = RawTables.from_dir(spark, source_dir)
    results = raw.results.select(
        F.col("raceId").cast("bigint").alias("race_id"), F.col("ingested_at").cast("timestamp_ntz")
    )
    return h.late_results_by_month(results, load_races(raw.races), days)


def reconcile_silver_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: silver and gold row counts and point sums, and whether the sums agree."""
    layers = _layers(spark, source_dir)
    return h.reconcile_silver_gold(layers["silver"], layers["gold"])


_HISTORY = "WINDOW w AS (PARTITION BY constructor_id ORDER BY m, constructor_name NULLS LAST)"

MONTHLY_POINTS_SQL = LAYERS_CTE_SQL + "SELECT constructor_id, constructor_name, m, points_m, races FROM monthly"
PREVIOUS_MONTH_POINTS_SQL = LAYERS_CTE_SQL + (
    "SELECT constructor_id, m, points_m, lag(m) OVER w AS prev_m, lag(points_m) OVER w AS prev_points_m "
    f"FROM monthly {_HISTORY}"
)
TEAM_HISTORY_SUMMARY_SQL = LAYERS_CTE_SQL + """
SELECT constructor_id, max(constructor_name) AS constructor_name, min(m) AS first_m, max(m) AS last_m,
       count(*) AS active_months, sum(points_m) AS total_points,
       first(m ORDER BY points_m DESC, m ASC) FILTER (WHERE points_m IS NOT NULL) AS best_m,
       max(points_m) AS best_points_m
FROM gold GROUP BY constructor_id
"""
CUMULATIVE_POINTS_SQL = LAYERS_CTE_SQL + """
SELECT constructor_id, m, points_m,
       sum(points_m) OVER (PARTITION BY constructor_id ORDER BY m, constructor_name NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM gold
"""
SEASON_STANDINGS_SQL = LAYERS_CTE_SQL + """
, y AS (
  SELECT year(m) AS year, constructor_id, max(constructor_name) AS constructor_name,
         sum(points_m) AS points, count(*) AS months
  FROM gold GROUP BY year(m), constructor_id
)
SELECT year, constructor_id, constructor_name, points,
       row_number() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST, constructor_id ASC NULLS LAST) AS position,
       months
FROM y
"""
MONTH_RANK_CHANGE_SQL = LAYERS_CTE_SQL + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY points_m DESC NULLS LAST, constructor_id ASC NULLS LAST) AS rank
  FROM gold
)
SELECT constructor_id, m, rank, lag(rank) OVER w AS prev_rank, lag(rank) OVER w - rank AS rank_change
FROM ranked {_HISTORY}
"""
POINTS_SHARE_BY_MONTH_SQL = LAYERS_CTE_SQL + """
, s AS (SELECT *, coalesce(sum(points_m) OVER (PARTITION BY m), 0) AS month_points FROM gold)
SELECT constructor_id, m, points_m, month_points, points_m / NULLIF(month_points, 0) AS share FROM s
"""
MONTH_TOTALS_SQL = LAYERS_CTE_SQL + """
SELECT m, count(DISTINCT race_id) AS races,
       count(DISTINCT constructor_id) + max(CASE WHEN constructor_id IS NULL THEN 1 ELSE 0 END) AS teams,
       count(*) AS results, coalesce(sum(points), 0) AS total_points, count(*) - count(points) AS missing_points
FROM silver GROUP BY m
"""
LEADER_STREAKS_SQL = LAYERS_CTE_SQL + """
, leaders AS (
  SELECT m, constructor_id FROM (
    SELECT m, constructor_id,
           row_number() OVER (PARTITION BY m ORDER BY points_m DESC NULLS LAST, constructor_id ASC NULLS LAST) AS rank
    FROM gold
  ) WHERE rank = 1
), positions AS (
  SELECT m, row_number() OVER (ORDER BY m) AS position FROM (SELECT DISTINCT m FROM gold)
), islands AS (
  SELECT l.m, l.constructor_id,
         p.position - row_number() OVER (PARTITION BY l.constructor_id ORDER BY p.position) AS island
  FROM leaders l JOIN positions p ON l.m = p.m
)
SELECT constructor_id, min(m) AS first_m, max(m) AS last_m, count(*) AS months
FROM islands GROUP BY constructor_id, island
"""
ACTIVE_MONTH_GAPS_SQL = LAYERS_CTE_SQL + f"""
SELECT constructor_id, m, prev_m, date_diff('month', prev_m, m) - 1 AS gap_months, mom_growth FROM (
  SELECT constructor_id, m, lag(m) OVER w AS prev_m, mom_growth FROM gold {_HISTORY}
) WHERE prev_m IS NOT NULL AND date_diff('month', prev_m, m) > 1
"""
LATE_RESULTS_REPORT_SQL = LAYERS_CTE_SQL + """
, j AS (
  SELECT CAST(date_trunc('month', d.race_date) AS DATE) AS m, r.ingested_at,
         date_diff('microsecond', d.race_date, r.ingested_at) AS delay
  FROM results_typed r JOIN races_typed d ON r.race_id = d.race_id
)
SELECT m,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_rows,
       count(*) AS all_rows,
       min(ingested_at) FILTER (WHERE delay > 30 * 86400000000) AS first_late,
       max(ingested_at) FILTER (WHERE delay > 30 * 86400000000) AS last_late,
       max(delay // 86400000000) FILTER (WHERE delay > 30 * 86400000000) AS max_delay_days
FROM j GROUP BY m
HAVING count(*) FILTER (WHERE delay > 30 * 86400000000) > 0
"""
RECONCILE_SILVER_GOLD_SQL = LAYERS_CTE_SQL + """
, s AS (SELECT m, count(*) AS silver_rows, coalesce(sum(points), 0) AS silver_points FROM silver GROUP BY m)
, g AS (SELECT m, count(*) AS gold_rows, coalesce(sum(points_m), 0) AS gold_points FROM gold GROUP BY m)
SELECT coalesce(s.m, g.m) AS m, coalesce(silver_rows, 0) AS silver_rows, coalesce(gold_rows, 0) AS gold_rows,
       coalesce(silver_points, 0) AS silver_points, coalesce(gold_points, 0) AS gold_points,
       coalesce(silver_points, 0) = coalesce(gold_points, 0) AS agrees
FROM s FULL OUTER JOIN g ON s.m = g.m
"""
