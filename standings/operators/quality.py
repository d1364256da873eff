"""Data-quality checks. Each check returns a DataFrame of findings; ``enforce`` raises.

Schema checks (required columns, temporal types) need no job. Row checks are plain
aggregates or filters that run in parallel; only their findings reach the driver, and
``enforce`` fetches at most a handful of them for the error message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from standings.operators.enrich import broadcast_if_small
from standings.functions.columns import null_if_token, points_problem

BRONZE_COLUMNS = ("race_id", "race_date", "constructor_id", "constructor_name", "points")
SILVER_COLUMNS = ("race_id", "race_date", "m", "constructor_id", "constructor_name", "points")
GOLD_COLUMNS = ("constructor_id", "constructor_name", "m", "points_m", "mom_growth")
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class DataQualityError(RuntimeError):
    """A stage refused its input or output."""


class NoDataError(DataQualityError):
    """A requested leaderboard has no rows."""


def enforce(findings: DataFrame, what: str, sample: int = 5) -> None:
    """Raise :class:`DataQualityError` if ``findings`` has any row, quoting a few of them."""
    rows = findings.take(sample)
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise DataQualityError(f"{what}: {shown}")


def missing_columns(spark: SparkSession, layers: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per (layer, required column absent from it); names compared exactly."""
    rows = [
        (layer, col)
        for layer, (df, required) in layers.items()
        for col in required
        if col not in df.columns
    ]
    return spark.createDataFrame(rows, "layer string, missing_column string")


def require_columns(df: DataFrame, required: Sequence[str], layer: str) -> None:
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise DataQualityError(f"{layer} lacks required columns {absent}")


def is_temporal(df: DataFrame, column: str) -> bool:
    return column in df.columns and isinstance(df.schema[column].dataType, TEMPORAL_TYPES)


def temporal_type_findings(
    spark: SparkSession, checks: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """One row per (layer, column) whose type is not DATE, TIMESTAMP or TIMESTAMP_NTZ."""
    rows = [
        (layer, column, df.schema[column].dataType.simpleString() if column in df.columns else "absent")
        for layer, df, column in checks
        if not is_temporal(df, column)
    ]
    return spark.createDataFrame(rows, "layer string, column_name string, actual_type string")


def require_temporal(df: DataFrame, column: str, layer: str) -> None:
    if not is_temporal(df, column):
        actual = df.schema[column].dataType.simpleString() if column in df.columns else "absent"
        raise DataQualityError(f"{layer}.{column} must be a date or date-time, found {actual}")


def repeated_keys(df: DataFrame, keys: Sequence[str] = ("race_id", "constructor_id")) -> DataFrame:
    """Keys that occur in two or more rows, with ``copies``; NULL keys equal each other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def bad_month_start(m: str = "m"):
    """True when the month value is NULL or not on day 1 (a NULL is a finding, not a pass)."""
    return ~F.dayofmonth(F.col(m)).eqNullSafe(F.lit(1))


def bad_month_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``m`` is NULL or not the first day of a month."""
    return df.where(bad_month_start()).select("race_id", "constructor_id", "m")


def layer_profile(df: DataFrame, keys: Sequence[str], month: str | None = "m") -> dict:
    """rows, distinct keys (NULL keys counting as a value) and month coverage, in one job."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
    ]
    if month:
        aggs += [
            F.count_distinct(F.col(month)).alias("months"),
            F.min(month).alias("first_m"),
            F.max(month).alias("last_m"),
            F.count_if(bad_month_start(month)).alias("bad_months"),
        ]
    return df.agg(*aggs).first().asDict()


def stage_invariants(before: DataFrame, after: DataFrame, require_unique: bool = True) -> DataFrame:
    """One row comparing bronze before and after adding the month.

    passed needs equal row counts, no bad month, a temporal ``m`` and, when
    ``require_unique``, no repeated (race_id, constructor_id).
    """
    m_is_date = is_temporal(after, "m")
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(
        F.count(F.lit(1)).alias("rows_after"),
        (F.count_if(bad_month_start()) if "m" in after.columns else F.count(F.lit(1))).alias("bad_months"),
    )
    repeats = repeated_keys(after).agg(F.count(F.lit(1)).alias("repeated_pairs"))
    passed = (
        (F.col("rows_before") == F.col("rows_after"))
        & (F.col("bad_months") == 0)
        & F.lit(m_is_date)
    )
    if require_unique:
        passed = passed & (F.col("repeated_pairs") == 0)
    return (
        b.crossJoin(a)
        .crossJoin(repeats)
        .select(
            "rows_before",
            "rows_after",
            "repeated_pairs",
            "bad_months",
            F.lit(m_is_date).alias("m_is_date"),
            passed.alias("passed"),
        )
    )


def referential_findings(raw_results: DataFrame, raw_races: DataFrame, raw_constructors: DataFrame) -> DataFrame:
    """Raw results whose race is unknown, or whose team id is NULL or unknown.

    One row per result row and problem, repeats kept. The race side is joined by a
    shuffle (it grows with the data); the team table is broadcast after a size check.
    """
    races = raw_races.select(F.col("raceId").alias("_race"), F.lit(True).alias("_race_known")).distinct()
    teams = raw_constructors.select(F.col("constructorId").alias("_team"), F.lit(True).alias("_team_known")).distinct()
    results = raw_results.select(
        F.col("constructorResultsId").alias("constructor_results_id"),
        F.col("raceId").alias("race_id"),
        F.col("constructorId").alias("constructor_id"),
    )
    joined = results.join(races, results["race_id"] == races["_race"], "left").join(
        broadcast_if_small(teams), F.col("constructor_id") == F.col("_team"), "left"
    )
    reasons = F.array(
        F.when(F.col("_race_known").isNull(), F.lit("unknown_race")),
        F.when(F.col("constructor_id").isNull(), F.lit("null_constructor")),
        F.when(F.col("constructor_id").isNotNull() & F.col("_team_known").isNull(), F.lit("unknown_constructor")),
    )
    return joined.select(
        "constructor_results_id",
        "race_id",
        "constructor_id",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def quarantine_points(raw_results: DataFrame) -> DataFrame:
    """Raw results whose points text is missing, not a number or negative, with the reason."""
    reason = points_problem("points") if "points" in raw_results.columns else F.lit(None)
    return raw_results.select(
        F.col("constructorResultsId").alias("constructor_results_id"),
        F.col("raceId").alias("race_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("points").cast("string").alias("points_text"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def null_profile(bronze: DataFrame) -> DataFrame:
    """One row: bronze rows and its NULL points and NULL race dates."""
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("points").isNull()).alias("missing_points"),
        F.count_if(F.col("race_date").isNull()).alias("missing_race_date"),
    )


def name_audit(raw_constructors: DataFrame) -> DataFrame:
    """Team names lost to a token, padded with blanks or written all in upper case.

    The first finding that applies: null, token, padded, upper. Names are not repaired.
    """
    name = F.col("name")
    finding = (
        F.when(name.isNull(), F.lit("null"))
        .when(null_if_token(name).isNull(), F.lit("token"))
        .when(name.rlike(r"^\s|\s$"), F.lit("padded"))
        .when(name.rlike(r"\p{L}") & (name == F.upper(name)), F.lit("upper"))
    )
    return raw_constructors.select(
        F.col("constructorId").cast("bigint").alias("constructor_id"),
        name.alias("raw_name"),
        finding.alias("finding"),
    ).where(F.col("finding").isNotNull())
