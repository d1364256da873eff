"""The standings layers as lazy DataFrames: bronze, bronze with month, silver and gold.

Each function maps DataFrames to a DataFrame and runs nothing; the stored pipeline in
:mod:`standings.plans.pipeline` adds the checks and writes. Composing these functions
gives one Catalyst plan from the raw scans to gold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from standings.functions.columns import (
    MISSING_VALUE_TOKENS,
    NUMBER_PATTERN,
    OFFSET_PATTERN,
    instant_to_wall_clock,
    month_start,
    to_local_timestamp,
    to_number,
)
from standings.operators.clean import blank_negative
from standings.operators.dedupe import keep_best
from standings.operators.enrich import DEFAULT_BROADCAST_BYTES, attach_entity_names, attach_event_dates
from standings.operators.monthly import gold_from_silver
from standings.operators.quality import BRONZE_COLUMNS, SILVER_COLUMNS, require_columns
from standings.sources.raw import RawTables, load_constructor_results, load_constructors, load_races


def bronze_of(raw: RawTables, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row per raw result with its race date and team name attached.

    race_id, race_date, constructor_id, constructor_name, points. Rows are neither added
    nor dropped as long as race and team ids are unique in their tables.
    """
    return bronze_from_typed(
        load_constructor_results(raw.results),
        load_races(raw.races),
        load_constructors(raw.constructors),
        max_broadcast_bytes,
    )


def bronze_from_typed(
    results: DataFrame,
    races: DataFrame,
    teams: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bronze from already typed inputs.

    ``results`` has race_id, constructor_id and points (a number, or text parsed by the
    lenient rules); ``races`` has race_id and race_date; ``teams`` has constructor_id and
    constructor_name. Any other source shaped like this can feed the standings build.
    """
    if isinstance(results.schema["points"].dataType, StringType):
        results = results.withColumn("points", to_number("points"))
    else:
        results = results.withColumn("points", to_number("points", is_text=False))
    results = results.select("race_id", "constructor_id", "points", *keep)
    races = wall_clock(races.select("race_id", "race_date"), "race_date")
    teams = teams.select("constructor_id", "constructor_name")
    joined = attach_entity_names(attach_event_dates(results, races), teams, max_broadcast_bytes=max_broadcast_bytes)
    return joined.select(*BRONZE_COLUMNS, *keep)


def gold_from_typed(results: DataFrame, races: DataFrame, teams: DataFrame) -> DataFrame:
    """The whole standings build (bronze, month, dedupe, cleaning, totals, growth) lazily."""
    return gold_of(silver_of(with_month(bronze_from_typed(results, races, teams))))


def wall_clock(df: DataFrame, column: str = "race_date", source_tz: str = "UTC") -> DataFrame:
    """Make ``column`` a TIMESTAMP_NTZ on the local wall clock.

    Text is parsed (an unparseable value fails the job); a zoned TIMESTAMP is shown in
    ``source_tz``; a DATE becomes midnight.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return df.withColumn(column, to_local_timestamp(column, what=column))
    if isinstance(dtype, TimestampType):
        return df.withColumn(column, instant_to_wall_clock(column, source_tz))
    return df.withColumn(column, F.col(column).cast("timestamp_ntz"))


def with_month(bronze: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Bronze plus ``m``, the first day of race_date's month, replacing any existing ``m``."""
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    extra = [c for c in bronze.columns if c not in BRONZE_COLUMNS and c != "m"]
    df = wall_clock(bronze, "race_date", source_tz)
    return df.withColumn("m", month_start("race_date")).select(*BRONZE_COLUMNS, "m", *extra)


def ensure_month(df: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Keep and type an existing ``m`` (it is not compared with race_date); derive it otherwise."""
    df = wall_clock(df, "race_date", source_tz)
    if "m" not in df.columns:
        return df.withColumn("m", month_start("race_date"))
    dtype = df.schema["m"].dataType
    if isinstance(dtype, DateType):
        return df
    if isinstance(dtype, StringType):
        return df.withColumn("m", to_local_timestamp("m", what="month").cast("date"))
    return wall_clock(df, "m", source_tz).withColumn("m", F.col("m").cast("date"))


def normalized(bronze_or_month: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Silver's columns and types, with every delivered row."""
    require_columns(bronze_or_month, BRONZE_COLUMNS, "silver input")
    df = ensure_month(bronze_or_month, source_tz)
    if isinstance(df.schema["points"].dataType, StringType):
        df = df.withColumn("points", to_number("points"))
    return df.select(*SILVER_COLUMNS)


def deduped(bronze_or_month: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Normalized input with one best row per (race_id, constructor_id), before cleaning."""
    return keep_best(normalized(bronze_or_month, source_tz), by="points", tie_break=["race_date", "m", "constructor_name"])


def silver_of(bronze_or_month: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Silver: deduplicated rows with negative points blanked to NULL (zero stays)."""
    return deduped(bronze_or_month, source_tz).withColumn("points", blank_negative("points")).select(*SILVER_COLUMNS)


def gold_of(silver: DataFrame) -> DataFrame:
    """Gold: points per team and month with growth against the previous active month."""
    return gold_from_silver(silver)


def standings_of(raw: RawTables) -> dict[str, DataFrame]:
    """All four layers, lazily, from the raw tables."""
    bronze = bronze_of(raw)
    bronze_month = with_month(bronze)
    silver = silver_of(bronze_month)
    return {"bronze": bronze, "bronze_month": bronze_month, "silver": silver, "gold": gold_of(silver)}


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


# Reference SQL (DuckDB dialect) for the layers over the raw tables, written as CTEs that
# queries extend: results_typed, races_typed, teams_typed, bronze, bronze_month, silver,
# monthly and gold. Used by the tests as an independent statement of the rules.
LAYERS_CTE_SQL = (
    r"""
WITH results_typed AS (
  SELECT constructorResultsId AS constructor_results_id, raceId AS race_id, constructorId AS constructor_id,
         points AS points_text, ingested_at,
         CASE WHEN points IN (__TOKENS__) THEN NULL
              ELSE TRY_CAST(NULLIF(regexp_extract(points, '__NUMBER__', 1), '') AS DOUBLE) END AS points
  FROM constructor_results
), races_typed AS (
  SELECT raceId AS race_id,
         CASE WHEN date IN (__TOKENS__) THEN NULL
              ELSE CAST(regexp_replace(date, '__OFFSET__', '\1') AS TIMESTAMP) END AS race_date
  FROM races
), teams_typed AS (
  SELECT constructorId AS constructor_id,
         CASE WHEN name IN (__TOKENS__) THEN NULL ELSE name END AS constructor_name
  FROM constructors
), bronze AS (
  SELECT r.race_id, d.race_date, r.constructor_id, t.constructor_name, r.points
  FROM results_typed r
  LEFT JOIN races_typed d ON r.race_id = d.race_id
  LEFT JOIN teams_typed t ON r.constructor_id = t.constructor_id
), bronze_month AS (
  SELECT *, CAST(date_trunc('month', race_date) AS DATE) AS m FROM bronze
), best AS (
  SELECT race_id, constructor_id, any_value(race_date) AS race_date, any_value(m) AS m,
         any_value(constructor_name) AS constructor_name, max(points) AS points, count(*) AS copies
  FROM bronze_month GROUP BY race_id, constructor_id
), silver AS (
  SELECT race_id, race_date, m, constructor_id, constructor_name,
         CASE WHEN points >= 0 THEN points END AS points
  FROM best
), monthly AS (
  SELECT constructor_id, constructor_name, m, sum(points) AS points_m, count(*) AS races
  FROM silver GROUP BY constructor_id, constructor_name, m
), gold AS (
  SELECT constructor_id, constructor_name, m, points_m,
         (points_m - lag(points_m) OVER w) / NULLIF(lag(points_m) OVER w, 0) AS mom_growth
  FROM monthly
  WINDOW w AS (PARTITION BY constructor_id ORDER BY m, constructor_name NULLS LAST)
)
"""
    .replace("__TOKENS__", ", ".join(_sql_text(t) for t in MISSING_VALUE_TOKENS))
    .replace("__NUMBER__", NUMBER_PATTERN)
    .replace("__OFFSET__", OFFSET_PATTERN)
)

BRONZE_SQL = LAYERS_CTE_SQL + "SELECT race_id, race_date, constructor_id, constructor_name, points FROM bronze"
BRONZE_WITH_MONTH_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, race_date, constructor_id, constructor_name, points, m FROM bronze_month"
)
SILVER_SQL = LAYERS_CTE_SQL + "SELECT race_id, race_date, m, constructor_id, constructor_name, points FROM silver"
GOLD_SQL = LAYERS_CTE_SQL + "SELECT constructor_id, constructor_name, m, points_m, mom_growth FROM gold"
