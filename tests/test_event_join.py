"""Races are joined without sending them all to every task, and results are dealt over all tasks."""

import re

import pytest

from standings.operators import enrich
from standings.plans import audits, backfill, checks, estimates, history, reports

QUERIES = [
    checks.dedupe_keep_best,
    checks.check_unique_key,
    audits.explain_team_totals,
    history.active_month_gaps,
    estimates.approx_active_teams_per_month,
    estimates.approx_month_points_quantiles,
    reports.chart_series,
    history.cumulative_points,
    checks.gold_key_conflicts,
    reports.growth_leaders,
    history.leader_streaks,
    reports.month_catalog,
    history.month_rank_change,
    history.monthly_points,
]

# Queries whose tasks must not grow with the number of results.
GROWING = [
    checks.check_unique_key,
    history.active_month_gaps,
    estimates.approx_active_teams_per_month,
    estimates.approx_month_points_quantiles,
    reports.chart_series,
    history.cumulative_points,
    checks.gold_key_conflicts,
    reports.growth_leaders,
    history.leader_streaks,
    reports.month_catalog,
    history.month_rank_change,
    history.monthly_points,
    reports.ordered_gold_export,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two results of one race, made up for the tests."""
    root = str(tmp_path_factory.mktemp("raw"))
    results = spark.sql("SELECT id AS constructorResultsId, 1L AS raceId, id AS constructorId, '5' AS points, TIMESTAMP_NTZ '2021-03-08 10:00:00' AS ingested_at FROM range(2)")
    results.write.parquet(f"{root}/constructor_results.parquet")
    spark.sql("SELECT 1L AS raceId, '2021-03-07' AS date").write.parquet(f"{root}/races.parquet")
    spark.sql("SELECT 1L AS constructorId, 'Alder' AS name").write.parquet(f"{root}/constructors.parquet")
    return root


def _plan(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_are_dealt_over_all_tasks(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert "SortMergeJoin [race_id" in plan
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("query", GROWING, ids=lambda q: q.__name__)
def test_more_results_are_dealt_over_more_partitions(spark, folder, monkeypatch, query):
    monkeypatch.setattr(enrich, "ROWS_PER_PARTITION", 0.1)  # two results count as many
    assert re.search(r"hashpartitioning\(race_id#\d+L?, 20\), REPARTITION_BY_NUM", _plan(query(spark, folder)))


def test_backfill_deals_more_results_over_more_partitions(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(enrich, "ROWS_PER_PARTITION", 0.1)
    monkeypatch.setattr(backfill.MonthlyBackfill, "run", lambda self, silver: plans.append(_plan(silver)))
    monkeypatch.setattr(backfill.MonthlyBackfill, "gold", lambda self: None)
    backfill.monthly_backfill_in_order(spark, folder)
    assert re.search(r"hashpartitioning\(race_id#\d+L?, 20\), REPARTITION_BY_NUM", plans[0])
