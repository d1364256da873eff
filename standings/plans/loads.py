"""Jobs that read one raw table into typed columns, and the race calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standings.functions.columns import month_label, month_start
from standings.plans.layers import LAYERS_CTE_SQL, _sql_text
from standings.functions.columns import MISSING_VALUE_TOKENS
from standings.sources import raw as sources
from standings.sources.raw import read_table, table_path


def load_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """race_id and the race's local date-time; an unparseable date fails the job."""
    return sources.load_races(read_table(spark, table_path(source_dir, sources.RACES)))


def load_constructors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team id and display name, missing-value tokens turned into NULL."""
    return sources.load_constructors(read_table(spark, table_path(source_dir, sources.CONSTRUCTORS)))


def load_constructor_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw team results with points parsed leniently; repeats kept."""
    return sources.load_constructor_results(read_table(spark, table_path(source_dir, sources.CONSTRUCTOR_RESULTS)))


def load_circuits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The venue table with declared types, text kept byte for byte."""
    return sources.load_circuits(read_table(spark, table_path(source_dir, sources.CIRCUITS)))


def race_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each race's local date-time, its month and the month's YYYY-MM label."""
    races = load_races(spark, source_dir)
    return races.select(
        "race_id", "race_date", month_start("race_date").alias("m"), month_label(month_start("race_date")).alias("label")
    )


LOAD_RACES_SQL = LAYERS_CTE_SQL + "SELECT race_id, race_date FROM races_typed"
LOAD_CONSTRUCTORS_SQL = LAYERS_CTE_SQL + "SELECT constructor_id, constructor_name FROM teams_typed"
LOAD_CONSTRUCTOR_RESULTS_SQL = LAYERS_CTE_SQL + "SELECT race_id, constructor_id, points FROM results_typed"
RACE_MONTH_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, race_date, CAST(date_trunc('month', race_date) AS DATE) AS m, "
    "strftime(race_date, '%Y-%m') AS label FROM races_typed"
)

_TOKENS = ", ".join(_sql_text(t) for t in MISSING_VALUE_TOKENS)
LOAD_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id,
       CASE WHEN circuitRef IN ({_TOKENS}) THEN NULL ELSE circuitRef END AS circuit_ref,
       CASE WHEN name IN ({_TOKENS}) THEN NULL ELSE name END AS name,
       CASE WHEN location IN ({_TOKENS}) THEN NULL ELSE location END AS location,
       CASE WHEN country IN ({_TOKENS}) THEN NULL ELSE country END AS country,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lng) THEN NULL ELSE lng END AS lng,
       alt,
       CASE WHEN url IN ({_TOKENS}) THEN NULL ELSE url END AS url
FROM circuits
"""
