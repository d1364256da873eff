"""Jobs that compare teams with each other and total points along several dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators.eras import performance_eras as eras_of
from standings.operators.history import points_share_by_month
from standings.operators.ratings import team_strengths
from standings.plans.layers import LAYERS_CTE_SQL, _sql_text, standings_of
from standings.functions.columns import MISSING_VALUE_TOKENS
from standings.plans.loads import load_circuits
from standings.session import shared_dir
from standings.sources.raw import RawTables, load_constructors


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two teams that met: races with points for both, and how often each had more.

    Teams meet within a race only, so the join grows with races times the square of the few
    teams in one; meetings are counted in part before they are shuffled by pair.
    """
    silver = standings_of(RawTables.from_dir(spark, source_dir))["silver"]
    entries = silver.where("points is not null and constructor_id is not null")
    a = entries.select("race_id", F.col("constructor_id").alias("team_a"), F.col("points").alias("points_a"))
    b = entries.select("race_id", F.col("constructor_id").alias("team_b"), F.col("points").alias("points_b"))
    return (
        a.join(b, "race_id")
        .where("team_a < team_b")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(F.col("points_a") > F.col("points_b")).alias("wins_a"),
            F.count_if(F.col("points_a") < F.col("points_b")).alias("wins_b"),
            F.count_if(F.col("points_a") == F.col("points_b")).alias("draws"),
        )
    )


def team_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team that met another, with its wins and its strength on one scale for all times.

    The meetings are stored first, since the fit reads them many times.
    """
    path = f"{shared_dir(spark, 'ratings')}/meetings"
    head_to_head(spark, source_dir).write.parquet(path)
    rated = team_strengths(spark.read.parquet(path))
    names = load_constructors(RawTables.from_dir(spark, source_dir).constructors)
    return rated.join(names, "constructor_id", "left").select("constructor_id", "constructor_name", "meetings", "wins", "strength")


def performance_eras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's eras of steady performance, from its share of every month's points."""
    return eras_of(points_share_by_month(standings_of(RawTables.from_dir(spark, source_dir))["gold"]))


def points_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races, results and points by venue country, year and team, with all subtotals.

    by_country, by_year and by_team tell a subtotal's NULL from a group whose value is NULL.
    Silver has one row per race and team, so with a team races are results; without one they
    are counted from one row per race. The subtotals therefore need no distinct count and
    are taken from totals, not from silver's rows.
    """
    raw = RawTables.from_dir(spark, source_dir)
    circuits = load_circuits(spark, source_dir).select("circuit_id", "country")
    races = raw.races.select(F.col("raceId").cast("bigint").alias("race_id"), F.col("circuitId").cast("bigint").alias("circuit_id"))
    venues = races.join(circuits, "circuit_id", "left").groupBy("race_id").agg(F.min("country").alias("country"))
    silver = standings_of(raw)["silver"]
    results = silver.join(venues, "race_id", "left").withColumn("year", F.year("m"))
    sums = [F.sum("results").alias("results"), F.sum("points").alias("points")]
    flags = [(F.grouping("country") == 0).alias("by_country"), (F.grouping("year") == 0).alias("by_year")]

    counted = [F.count(F.lit(1)).alias("results"), F.sum("points").alias("points")]
    by_team = results.groupBy("country", "year", "constructor_id").agg(*counted)
    levels = [["country", "year", "constructor_id"], ["country", "constructor_id"], ["year", "constructor_id"], ["constructor_id"]]
    with_team = by_team.groupingSets([[F.col(c) for c in level] for level in levels], "country", "year", "constructor_id")
    with_team = with_team.agg(*flags, *sums).withColumns({"by_team": F.lit(True), "races": F.col("results")})

    by_race = results.groupBy("country", "year", "race_id").agg(*counted)
    by_venue = by_race.groupBy("country", "year").agg(F.count(F.lit(1)).alias("races"), *sums)
    without_team = by_venue.cube("country", "year").agg(*flags, F.sum("races").alias("races"), *sums)
    without_team = without_team.withColumns({"by_team": F.lit(False), "constructor_id": F.lit(None).cast("bigint")})
    columns = ["by_country", "by_year", "by_team", "country", "year", "constructor_id", "races", "results", "points"]
    return with_team.select(columns).unionByName(without_team.select(columns))


HEAD_TO_HEAD_SQL = LAYERS_CTE_SQL + """
SELECT a.constructor_id AS team_a, b.constructor_id AS team_b, count(*) AS meetings,
       count(*) FILTER (a.points > b.points) AS wins_a, count(*) FILTER (a.points < b.points) AS wins_b,
       count(*) FILTER (a.points = b.points) AS draws
FROM silver a JOIN silver b ON a.race_id = b.race_id AND a.constructor_id < b.constructor_id
WHERE a.points IS NOT NULL AND b.points IS NOT NULL
GROUP BY ALL
"""
POINTS_CUBE_SQL = LAYERS_CTE_SQL + f"""
, venues AS (
  SELECT r.raceId AS race_id, min(CASE WHEN c.country NOT IN ({", ".join(map(_sql_text, MISSING_VALUE_TOKENS))}) THEN c.country END) AS country
  FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId GROUP BY r.raceId
), placed AS (
  SELECT v.country, CAST(year(s.m) AS INT) AS year, s.constructor_id, s.race_id, s.points
  FROM silver s LEFT JOIN venues v ON s.race_id = v.race_id
)
SELECT grouping(country) = 0 AS by_country, grouping(year) = 0 AS by_year, grouping(constructor_id) = 0 AS by_team,
       country, year, constructor_id, count(DISTINCT race_id) AS races, count(*) AS results, sum(points) AS points
FROM placed GROUP BY CUBE (country, year, constructor_id)
"""
