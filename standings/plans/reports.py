"""Leaderboard jobs: one month's report, every month's report, chart data and exports.

Single-month reports read stored gold and filter on the bare month column, so the filter
reaches the Parquet scan. All-month reports read gold once and rank every month in one
job, instead of one pass per month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.functions.columns import month_label, parse_month_label
from standings.operators import leaderboard as lb
from standings.operators.quality import NoDataError
from standings.plans.build import pipeline_for, stored_gold
from standings.plans.layers import LAYERS_CTE_SQL, standings_of
from standings.sources.raw import RawTables


@dataclass
class MonthReport:
    """One month's leaderboard: the ranked rows, the chart title and the bars in chart order."""

    month: dt.date
    k: int
    rows: DataFrame
    title: str
    chart: DataFrame


def month_report_of(gold: DataFrame, month: str, k: int = 10) -> MonthReport:
    """Top k of ``month`` (YYYY-MM) from gold; :class:`NoDataError` if it would be empty."""
    first_day = parse_month_label(month)
    rows = lb.top_k_for_month(gold, first_day, k)
    if k <= 0 or rows.isEmpty():
        raise NoDataError(f"No data for month {month} with k={k}; choose a month present in gold.")
    return MonthReport(first_day, k, rows, f"Top {k} Constructors - {month}", lb.chart_series(rows, k))


def _lazy_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_of(RawTables.from_dir(spark, source_dir))["gold"]


def _latest_label(gold: DataFrame) -> str:
    latest = gold.agg(F.max("m").alias("m")).first()["m"]
    if latest is None:
        raise NoDataError("gold is empty")
    return latest.strftime("%Y-%m")


def month_report(spark: SparkSession, source_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    """The leaderboard of one month from stored gold (default: the latest month with data)."""
    gold = stored_gold(spark, source_dir)
    return month_report_of(gold, month or _latest_label(gold), k).rows


def all_months_report(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k of every month with data, its YYYY-MM label and whether it is the latest month.

    Reads stored gold once for all months, and stores the month index (positions and
    labels in ascending order) as a layer of its own for the report page.
    """
    pipeline = pipeline_for(spark, source_dir)
    gold_layer = pipeline.run()["gold"]
    gold = gold_layer.data
    index = lb.month_catalog(gold).select("position", "label")
    path, stored_index = pipeline.store.stage("month_index", index)
    pipeline.store.commit("month_index", path, stored_index.schema, f"gold:{gold_layer.version}", {})
    latest = gold.agg(F.max("m").alias("_latest"))
    top = lb.top_k_by_month(gold, k)
    return top.crossJoin(latest).select(
        *lb.TOP_COLUMNS,
        month_label("m").alias("label"),
        (F.col("m") == F.col("_latest")).alias("is_latest"),
    )


def top_k_for_month(spark: SparkSession, source_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    """The k teams with most points in one month (default: the latest month with data)."""
    gold = _lazy_gold(spark, source_dir)
    if month is None:
        return lb.latest_month_top_k(gold, k)
    return lb.top_k_for_month(gold, parse_month_label(month), k)


def top_k_all_months(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top k of every month, in one job."""
    return lb.top_k_by_month(_lazy_gold(spark, source_dir), k)


def chart_series(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Bar order and title of each month's top k chart."""
    return lb.chart_series(lb.top_k_by_month(_lazy_gold(spark, source_dir), k), k)


def latest_month_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top k of the most recent month with data."""
    return lb.latest_month_top_k(_lazy_gold(spark, source_dir), k)


def month_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months with gold rows in order, with YYYY-MM labels and row counts."""
    return lb.month_catalog(_lazy_gold(spark, source_dir))


def ordered_gold_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold with an explicit position in its published order (team, month, name)."""
    return lb.ordered_positions(_lazy_gold(spark, source_dir))


def tie_at_cutoff_months(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Months whose top-k cut falls inside a tie, decided by the id tie-break."""
    return lb.tie_at_cutoff(_lazy_gold(spark, source_dir), k)


def growth_leaders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per month, the k teams with the largest growth against their previous active month."""
    return lb.growth_leaders(_lazy_gold(spark, source_dir), k)


def stale_month_charts(spark: SparkSession, source_dir: str, published: str = "2020-01-01 00:00:00", k: int = 10) -> DataFrame:
    """Months whose top-k chart, drawn at ``published``, differs from the chart of all results known now.

    change is 'new' for a month that had no gold rows then, else 'changed'. Charts are equal
    if they show the same names and totals in the same order.
    """
    raw = RawTables.from_dir(spark, source_dir)
    known = raw.results.where(F.col("ingested_at") < F.lit(published).cast("timestamp_ntz"))
    bar = F.struct("rank", "constructor_name", "points_m")

    def charts(results: DataFrame, name: str) -> DataFrame:
        top = lb.top_k_by_month(standings_of(replace(raw, results=results))["gold"], k)
        return top.groupBy("m").agg(F.sort_array(F.collect_list(bar)).alias(name))  # k bars at most

    now, then = charts(raw.results, "now"), charts(known, "then").withColumnRenamed("m", "then_m")
    both = now.join(then, F.col("m").eqNullSafe(F.col("then_m")), "left").where(~F.col("now").eqNullSafe(F.col("then")))
    return both.select("m", month_label("m").alias("label"), F.when(F.col("then").isNull(), "new").otherwise("changed").alias("change"))


_RANKED = """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY points_m DESC NULLS LAST, constructor_id ASC NULLS LAST) AS rank
  FROM gold
)
"""
TOP_K_ALL_MONTHS_SQL = LAYERS_CTE_SQL + _RANKED + (
    "SELECT m, rank, constructor_id, constructor_name, points_m FROM ranked WHERE rank <= 10"
)
LATEST_MONTH_TOP_K_SQL = LAYERS_CTE_SQL + _RANKED + (
    "SELECT m, rank, constructor_id, constructor_name, points_m FROM ranked "
    "WHERE rank <= 10 AND m = (SELECT max(m) FROM gold)"
)
ALL_MONTHS_REPORT_SQL = LAYERS_CTE_SQL + _RANKED + """
SELECT m, rank, constructor_id, constructor_name, points_m, strftime(m, '%Y-%m') AS label,
       m = (SELECT max(m) FROM gold) AS is_latest
FROM ranked WHERE rank <= 10
"""
CHART_SERIES_SQL = LAYERS_CTE_SQL + _RANKED + """
SELECT m,
       row_number() OVER (PARTITION BY m ORDER BY points_m ASC NULLS LAST, constructor_id ASC NULLS LAST)
         AS bar_position,
       constructor_id, constructor_name, points_m,
       'Top 10 Constructors - ' || strftime(m, '%Y-%m') AS title
FROM ranked WHERE rank <= 10
"""
MONTH_CATALOG_SQL = LAYERS_CTE_SQL + """
SELECT m, strftime(m, '%Y-%m') AS label, row_number() OVER (ORDER BY m) AS position, count(*) AS teams
FROM gold GROUP BY m
"""
ORDERED_GOLD_EXPORT_SQL = LAYERS_CTE_SQL + """
SELECT row_number() OVER (ORDER BY constructor_id ASC NULLS LAST, m, constructor_name ASC NULLS LAST) AS position,
       constructor_id, constructor_name, m, points_m, mom_growth
FROM gold
"""
TIE_AT_CUTOFF_MONTHS_SQL = LAYERS_CTE_SQL + _RANKED + """
, cut AS (
  SELECT a.m, a.points_m AS cut_points
  FROM ranked a JOIN ranked b ON a.m = b.m AND a.rank = 10 AND b.rank = 11
  WHERE a.points_m IS NOT DISTINCT FROM b.points_m
)
SELECT c.m, c.cut_points, count(*) AS tied_rows, count(*) FILTER (WHERE r.rank <= 10) AS shown
FROM cut c JOIN ranked r ON r.m = c.m AND r.points_m IS NOT DISTINCT FROM c.cut_points
GROUP BY c.m, c.cut_points
"""
GROWTH_LEADERS_SQL = LAYERS_CTE_SQL + """
SELECT m, rank, constructor_id, constructor_name, points_m, mom_growth FROM (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY mom_growth DESC, points_m DESC NULLS LAST,
                                                   constructor_id ASC NULLS LAST) AS rank
  FROM gold WHERE mom_growth IS NOT NULL
) WHERE rank <= 10
"""
_CHARTS = _RANKED + """
SELECT m, list({'name': constructor_name, 'points': points_m} ORDER BY rank) AS bars FROM ranked WHERE rank <= 10 GROUP BY m
"""
STALE_MONTH_CHARTS_SQL = (
    "WITH latest AS (" + LAYERS_CTE_SQL + _CHARTS + "), before AS ("
    + LAYERS_CTE_SQL.replace("FROM constructor_results", "FROM constructor_results WHERE ingested_at < TIMESTAMP '2020-01-01'") + _CHARTS
    + """)
SELECT latest.m, strftime(latest.m, '%Y-%m') AS label, CASE WHEN before.bars IS NULL THEN 'new' ELSE 'changed' END AS change
FROM latest LEFT JOIN before ON latest.m IS NOT DISTINCT FROM before.m WHERE latest.bars IS DISTINCT FROM before.bars
"""
)
