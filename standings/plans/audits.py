"""Jobs that explain published totals, and restate them by other rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.functions.columns import month_start
from standings.operators.clean import blank_negative
from standings.operators.enrich import join_event_dates, spread
from standings.plans.layers import LAYERS_CTE_SQL, standings_of
from standings.sources.raw import RawTables, load_constructor_results, load_races

PAIR = ["race_id", "constructor_id"]


def explain_team_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery with its month, the delivery kept for its race and team, and whether it counted.

    fate is 'replaced' if another delivery is kept, else 'missing', 'negative' or 'counted'.
    The counted points of a team's month add up to its total.
    """
    raw = RawTables.from_dir(spark, source_dir)
    typed = spread(load_constructor_results(raw.results, keep=["constructorResultsId"]))
    deliveries = typed.groupBy(F.col("constructorResultsId").alias("constructor_results_id"), *PAIR, "points").agg(F.count(F.lit(1)).alias("copies"))
    best = Window.partitionBy(*PAIR).orderBy(F.col("points").desc_nulls_last(), "constructor_results_id")
    judged = join_event_dates(deliveries.withColumn("kept_id", F.first("constructor_results_id").over(best)), load_races(raw.races))
    fate = (
        F.when(F.col("kept_id") != F.col("constructor_results_id"), "replaced")
        .when(F.col("points").isNull(), "missing")
        .when(F.col("points") < 0, "negative")
        .otherwise("counted")
    )
    judged = judged.withColumns({"m": month_start("race_date"), "fate": fate})
    counted = F.when(F.col("fate") == "counted", F.col("points"))
    return judged.select("constructor_results_id", *PAIR, "m", "copies", "points", "kept_id", "fate", counted.alias("counted_points"))


def official_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published totals and ranks beside those in which the latest correction counts and disqualified results score 0."""
    raw = RawTables.from_dir(spark, source_dir)
    typed = load_constructor_results(raw.results, keep=["ingested_at", "constructorResultsId", "status"])
    valid = F.col("points") >= 0
    latest = F.max_by(F.struct("points", "status"), F.when(valid, F.struct("ingested_at", "constructorResultsId")))
    official = typed.groupBy(*PAIR).agg(latest.alias("kept"), F.max(valid).alias("any"))
    points = F.when(F.col("any"), F.when(F.col("kept.status") == "D", 0.0).otherwise(F.col("kept.points")))
    races = load_races(raw.races).select("race_id", month_start("race_date").alias("m"))
    restated = official.select(*PAIR, points.alias("points")).join(races, "race_id", "left").groupBy("constructor_id", "m").agg(F.sum("points").alias("official_points_m"))
    restated = restated.select(F.col("constructor_id").alias("_id"), F.col("m").alias("_m"), "official_points_m")
    gold = standings_of(raw)["gold"]
    both = gold.join(restated, F.col("constructor_id").eqNullSafe(F.col("_id")) & F.col("m").eqNullSafe(F.col("_m")), "left")

    def place(column: str):
        return F.row_number().over(Window.partitionBy("m").orderBy(F.col(column).desc_nulls_last(), F.col("constructor_id").asc_nulls_last()))

    return both.select("constructor_id", "constructor_name", "m", "points_m", "official_points_m", place("points_m").alias("rank"), place("official_points_m").alias("official_rank"))


EXPLAIN_TEAM_TOTALS_SQL = LAYERS_CTE_SQL + """
, deliveries AS (
  SELECT constructor_results_id, any_value(race_id) AS race_id, any_value(constructor_id) AS constructor_id, count(*) AS copies,
         max(points) AS points
  FROM results_typed GROUP BY constructor_results_id
), judged AS (
  SELECT *, first_value(constructor_results_id) OVER (
    PARTITION BY race_id, constructor_id ORDER BY points DESC NULLS LAST, constructor_results_id) AS kept_id
  FROM deliveries
), told AS (
  SELECT j.*, CAST(date_trunc('month', d.race_date) AS DATE) AS m,
         CASE WHEN kept_id <> constructor_results_id THEN 'replaced' WHEN points IS NULL THEN 'missing'
              WHEN points < 0 THEN 'negative' ELSE 'counted' END AS fate
  FROM judged j LEFT JOIN races_typed d ON j.race_id = d.race_id
)
SELECT constructor_results_id, race_id, constructor_id, m, copies, points, kept_id, fate,
       CASE WHEN fate = 'counted' THEN points END AS counted_points
FROM told
"""
OFFICIAL_MONTHLY_TOTALS_SQL = LAYERS_CTE_SQL + """
, told AS (
  SELECT r.raceId AS race_id, r.constructorId AS constructor_id, r.status, t.points,
         row_number() OVER (PARTITION BY r.raceId, r.constructorId ORDER BY r.ingested_at DESC, r.constructorResultsId DESC) AS place
  FROM constructor_results r JOIN (SELECT DISTINCT constructor_results_id, points FROM results_typed WHERE points >= 0) t
    ON t.constructor_results_id = r.constructorResultsId
), official AS (
  SELECT t.constructor_id, date_trunc('month', d.race_date) AS m, sum(CASE WHEN status = 'D' THEN 0 ELSE points END) AS points
  FROM told t JOIN races_typed d ON t.race_id = d.race_id WHERE place = 1 GROUP BY ALL
)
SELECT g.constructor_id, g.constructor_name, g.m, g.points_m, o.points AS official_points_m,
       row_number() OVER (PARTITION BY g.m ORDER BY g.points_m DESC NULLS LAST, g.constructor_id NULLS LAST) AS rank,
       row_number() OVER (PARTITION BY g.m ORDER BY o.points DESC NULLS LAST, g.constructor_id NULLS LAST) AS official_rank
FROM gold g LEFT JOIN official o ON g.m = o.m AND g.constructor_id IS NOT DISTINCT FROM o.constructor_id
"""
