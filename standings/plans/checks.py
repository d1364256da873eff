"""Jobs that check and profile the layers, and audit the raw feed.

Each returns its findings or counters as a DataFrame. Checks of columns, types and stages
look at the stored layers. The others compose the layers lazily from the raw tables, so
they run as one plan without storing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.functions.columns import MISSING_VALUE_TOKENS, month_label, parse_month_label
from standings.operators import dedupe, quality
from standings.operators.clean import null_negative_points as blank_negatives
from standings.operators.clean import quality_issue_counts as issue_counts
from standings.operators.history import gold_key_conflicts as key_conflicts
from standings.operators.history import unknown_team_points as unnamed_points
from standings.operators.leaderboard import month_has_data
from standings.plans.build import pipeline_for
from standings.plans.layers import LAYERS_CTE_SQL, _sql_text, deduped, standings_of
from standings.sources.raw import RawTables, load_constructors, read_table, table_path
from standings.session import shared_dir


def _layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return standings_of(RawTables.from_dir(spark, source_dir))


def _stored_layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The stored layers with the columns and types that their files have, built first if missing or stale."""
    pipeline = pipeline_for(spark, source_dir)
    pipeline.run()
    return {layer: spark.read.parquet(record["path"]) for layer, record in pipeline.store.latest_all().items()}


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns absent from each stored layer; empty when the layers are built correctly."""
    layers = _stored_layers(spark, source_dir)
    return quality.missing_columns(
        spark,
        {
            "bronze": (layers["bronze"], quality.BRONZE_COLUMNS),
            "bronze_month": (layers["bronze_month"], quality.BRONZE_COLUMNS),
            "silver": (layers["silver"], quality.SILVER_COLUMNS),
            "gold": (layers["gold"], quality.GOLD_COLUMNS),
        },
    )


def check_temporal_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the stored layers that must hold dates or date-times but have another type."""
    layers = _stored_layers(spark, source_dir)
    return quality.temporal_type_findings(
        spark,
        [
            ("bronze", layers["bronze"], "race_date"),
            ("bronze_month", layers["bronze_month"], "race_date"),
            ("bronze_month", layers["bronze_month"], "m"),
            ("silver", layers["silver"], "race_date"),
            ("silver", layers["silver"], "m"),
            ("gold", layers["gold"], "m"),
        ],
    )


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """(race_id, constructor_id) pairs occurring more than once in bronze, with copies."""
    return quality.repeated_keys(_layers(spark, source_dir)["bronze"])


def check_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze-with-month rows whose month is NULL or not a first day."""
    return quality.bad_month_rows(_layers(spark, source_dir)["bronze_month"])


def check_stage_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bronze before and after adding the month: counts, repeats, bad months, type, verdict."""
    layers = _stored_layers(spark, source_dir)
    return quality.stage_invariants(layers["bronze"], layers["bronze_month"], require_unique=False)


def check_month_has_data(spark: SparkSession, source_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    """Whether a month (YYYY-MM; default: the latest month with data) and k give a leaderboard."""
    gold = _layers(spark, source_dir)["gold"]
    if month is not None:
        return month_has_data(gold, month, parse_month_label(month), k)
    latest = gold.agg(F.max("m").alias("m"))
    rows = gold.join(latest, on="m", how="left_semi").agg(F.count(F.lit(1)).alias("gold_rows"))
    shown = F.least(F.col("gold_rows"), F.lit(k).cast("bigint")) if k > 0 else F.lit(0).cast("bigint")
    return latest.crossJoin(rows).select(
        month_label("m").alias("month"), F.lit(k).alias("k"), "gold_rows", shown.alias("shown")
    ).withColumn("has_data", F.col("shown") > 0)


def check_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw results with an unknown race, a NULL team id or an unknown team id."""
    raw = RawTables.from_dir(spark, source_dir)
    return quality.referential_findings(raw.results, raw.races, raw.constructors)


def quarantine_bad_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw results whose points are missing, not a number or negative, stored in their own table.

    The main flow is untouched: bronze keeps these rows (with NULL or negative points).
    """
    raw = RawTables.from_dir(spark, source_dir)
    path = f"{shared_dir(spark, 'quarantine')}/bad_points"
    quarantine = quality.quarantine_points(raw.results)
    quarantine.write.mode("errorifexists").parquet(path)
    return spark.read.schema(quarantine.schema).parquet(path)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows, NULL points and NULL race dates."""
    return quality.null_profile(_layers(spark, source_dir)["bronze"])


def quality_issue_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three counters of the silver stage, after dedupe and before blanking negatives."""
    return issue_counts(deduped(_layers(spark, source_dir)["bronze_month"]))


def dedupe_drop_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, distinct pairs out and rows removed by the keep-best dedupe."""
    return dedupe.drop_count(_layers(spark, source_dir)["bronze"])


def dedupe_keep_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (race, team): the largest points (any number beats NULL) and the number of copies."""
    return dedupe.best_per_pair(_layers(spark, source_dir)["bronze"])


def null_negative_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept points per pair with negatives blanked to NULL and flagged."""
    best = dedupe.best_per_pair(_layers(spark, source_dir)["bronze"])
    return blank_negatives(best).select("race_id", "constructor_id", "points", "was_negative")


def correction_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs delivered with different points, and the value the dedupe keeps."""
    return dedupe.conflicting_values(_layers(spark, source_dir)["bronze"])


def constructor_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team names lost to a token, padded with blanks or written in upper case."""
    return quality.name_audit(read_table(spark, table_path(source_dir, "constructors")))


def gold_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(team, month) keys held by gold under more than one name."""
    return key_conflicts(_layers(spark, source_dir)["gold"])


def unknown_team_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows without a team name, and whether the id is known to the team table."""
    raw = RawTables.from_dir(spark, source_dir)
    gold = standings_of(raw)["gold"]
    return unnamed_points(gold, load_constructors(raw.constructors))


_TOKENS = ", ".join(_sql_text(t) for t in MISSING_VALUE_TOKENS)

CHECK_UNIQUE_KEY_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, constructor_id, count(*) AS copies FROM bronze "
    "GROUP BY race_id, constructor_id HAVING count(*) > 1"
)
CHECK_MONTH_START_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, constructor_id, m FROM bronze_month WHERE m IS NULL OR day(m) <> 1"
)
CHECK_STAGE_INVARIANTS_SQL = LAYERS_CTE_SQL + """
, c AS (
  SELECT (SELECT count(*) FROM bronze) AS rows_before,
         (SELECT count(*) FROM bronze_month) AS rows_after,
         (SELECT count(*) FROM (SELECT 1 FROM bronze_month GROUP BY race_id, constructor_id HAVING count(*) > 1))
           AS repeated_pairs,
         (SELECT count(*) FROM bronze_month WHERE m IS NULL OR day(m) <> 1) AS bad_months
)
SELECT rows_before, rows_after, repeated_pairs, bad_months, true AS m_is_date,
       rows_before = rows_after AND bad_months = 0 AS passed
FROM c
"""
CHECK_MONTH_HAS_DATA_SQL = LAYERS_CTE_SQL + """
, latest AS (SELECT max(m) AS m FROM gold)
SELECT strftime(l.m, '%Y-%m') AS month, 10 AS k, count(g.m) AS gold_rows,
       least(count(g.m), 10) AS shown, least(count(g.m), 10) > 0 AS has_data
FROM latest l LEFT JOIN gold g ON g.m = l.m
GROUP BY l.m
"""
CHECK_REFERENTIAL_INTEGRITY_SQL = """
SELECT r.constructorResultsId AS constructor_results_id, r.raceId AS race_id, r.constructorId AS constructor_id,
       'unknown_race' AS reason
FROM constructor_results r WHERE NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId)
UNION ALL
SELECT constructorResultsId, raceId, constructorId, 'null_constructor'
FROM constructor_results WHERE constructorId IS NULL
UNION ALL
SELECT r.constructorResultsId, r.raceId, r.constructorId, 'unknown_constructor'
FROM constructor_results r
WHERE r.constructorId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = r.constructorId)
"""
QUARANTINE_BAD_POINTS_SQL = LAYERS_CTE_SQL + """
SELECT * FROM (
  SELECT constructor_results_id, race_id, constructor_id, points_text,
         CASE WHEN points_text IS NULL OR points_text IN (__TOKENS__) THEN 'missing'
              WHEN points IS NULL THEN 'not_a_number'
              WHEN points < 0 THEN 'negative' END AS reason
  FROM results_typed
) WHERE reason IS NOT NULL
""".replace("__TOKENS__", _TOKENS)
NULL_PROFILE_SQL = LAYERS_CTE_SQL + (
    "SELECT count(*) AS rows, count(*) - count(points) AS missing_points, "
    "count(*) - count(race_date) AS missing_race_date FROM bronze"
)
QUALITY_ISSUE_COUNTS_SQL = LAYERS_CTE_SQL + """
SELECT count(*) FILTER (WHERE points < 0) AS neg_points_found,
       count(*) FILTER (WHERE points IS NULL OR points < 0) AS missing_points,
       count(*) FILTER (WHERE constructor_name IS NULL) AS missing_constructor_name
FROM best
"""
DEDUPE_DROP_COUNT_SQL = LAYERS_CTE_SQL + """
SELECT count(*) AS rows_in, (SELECT count(*) FROM best) AS rows_out,
       count(*) - (SELECT count(*) FROM best) AS dropped
FROM bronze
"""
DEDUPE_KEEP_BEST_SQL = LAYERS_CTE_SQL + "SELECT race_id, constructor_id, points, copies FROM best"
NULL_NEGATIVE_POINTS_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, constructor_id, CASE WHEN points >= 0 THEN points END AS points, "
    "coalesce(points < 0, false) AS was_negative FROM best"
)
CORRECTION_REPORT_SQL = LAYERS_CTE_SQL + """
SELECT * FROM (
  SELECT race_id, constructor_id,
         count(DISTINCT points) + max(CASE WHEN points IS NULL THEN 1 ELSE 0 END) AS "values",
         max(points) AS kept_points, min(points) AS lowest_points
  FROM bronze GROUP BY race_id, constructor_id
) WHERE "values" >= 2
"""
CONSTRUCTOR_NAME_AUDIT_SQL = r"""
SELECT * FROM (
  SELECT constructorId AS constructor_id, name AS raw_name,
         CASE WHEN name IS NULL THEN 'null'
              WHEN name IN (__TOKENS__) THEN 'token'
              WHEN regexp_matches(name, '^\s|\s$') THEN 'padded'
              WHEN regexp_matches(name, '\pL') AND name = upper(name) THEN 'upper' END AS finding
  FROM constructors
) WHERE finding IS NOT NULL
""".replace("__TOKENS__", _TOKENS)
GOLD_KEY_CONFLICTS_SQL = LAYERS_CTE_SQL + (
    "SELECT constructor_id, m, count(*) AS names FROM gold GROUP BY constructor_id, m HAVING count(*) > 1"
)
UNKNOWN_TEAM_POINTS_SQL = LAYERS_CTE_SQL + """
SELECT g.constructor_id, g.m, g.points_m,
       EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = g.constructor_id) AS known_id
FROM gold g WHERE g.constructor_name IS NULL
"""
