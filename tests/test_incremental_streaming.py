import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from standings.operators.forecast import anomaly_scores, next_month_forecast
from standings.plans.layers import GOLD_SQL
from standings.sources.raw import RawTables

from sql_compare import assert_same

# A tiny made-up feed: corrections up and down, an exact repeat, a negative, junk,
# a late row for an old race and a team unknown to the team table.
RESULTS = [
    (1, 1, 10, "10", "2021-03-08 10:00:00"),
    (2, 1, 20, "8", "2021-03-08 11:00:00"),
    (3, 2, 10, "4", "2021-03-29 09:00:00"),
    (4, 2, 20, "dnf", "2021-03-29 09:00:00"),
    (5, 3, 10, "6", "2021-04-19 09:00:00"),
    (6, 3, 20, "-3", "2021-04-19 09:00:00"),
    (7, 1, 10, "12", "2021-04-20 09:00:00"),
    (8, 2, 20, "1", "2021-04-20 09:00:00"),
    (3, 2, 10, "4", "2021-04-20 09:00:00"),
    (9, 4, 10, "0", "2021-05-10 09:00:00"),
    (10, 4, 30, "5", "2021-05-10 09:00:00"),
    (11, 1, 20, "2", "2021-06-01 09:00:00"),
    (12, 3, 20, "7", "2021-06-01 09:00:00"),
    (13, 4, 10, "9", "2021-06-02 09:00:00"),
]
RACES = [(1, "2021-03-07"), (2, "2021-03-28"), (3, "2021-04-18"), (4, "2021-05-09")]
TEAMS = [(10, "Alder"), (20, "Birch")]


@pytest.fixture()
def feed_dir(spark, tmp_path):
    folder = str(tmp_path / "raw")
    results = spark.createDataFrame(
        [(i, r, c, p, dt.datetime.fromisoformat(t)) for i, r, c, p, t in RESULTS],
        "constructorResultsId bigint, raceId bigint, constructorId bigint, points string, ingested_at timestamp_ntz",
    )
    results.write.parquet(f"{folder}/constructor_results.parquet")
    spark.createDataFrame(RACES, "raceId bigint, date string").write.parquet(f"{folder}/races.parquet")
    spark.createDataFrame(TEAMS, "constructorId bigint, name string").write.parquet(f"{folder}/constructors.parquet")
    return folder


def _rows(df):
    return {(r.constructor_id, r.constructor_name, r.m): (r.points_m, r.mom_growth) for r in df.collect()}


def test_race_score_leaves_the_result_itself_out(spark):
    rows = [(i, 1, i, p) for i, p in enumerate([1.0, 2.0, 3.0, 2.0, 1.0, 3.0, 40.0])]
    df = spark.createDataFrame(rows, "constructor_results_id bigint, race_id bigint, constructor_id bigint, points double")
    got = {r.constructor_results_id: r for r in anomaly_scores(df).collect()}
    others = pd.Series([p for *_, p in rows[:-1]])
    assert got[6].z_race == pytest.approx((40 - others.mean()) / others.std())
    assert [i for i, r in got.items() if r.flagged] == [6]


def test_forecast_matches_pandas(spark):
    rows = [(1, "A", dt.date(2021, m, 1), float(v)) for m, v in [(1, 10), (2, 20), (4, 30), (5, 0), (7, 50)]]
    rows += [(2, "B", dt.date(2021, 1, 1), None), (2, "B", dt.date(2021, 3, 1), 5.0)]
    gold = spark.createDataFrame(rows, "constructor_id bigint, constructor_name string, m date, points_m double")
    got = {r.constructor_id: r for r in next_month_forecast(gold, window=3).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "name", "m", "p"]).sort_values(["id", "m"])
    for team, g in pdf.groupby("id"):
        fc = g["p"].rolling(3, min_periods=1).mean().tolist()
        nxt = g["p"].shift(-1).tolist()
        errs = [abs(f - n) for f, n, p in zip(fc, nxt, g["p"]) if pd.notna(n) and pd.notna(f) and pd.notna(p)]
        assert got[team].forecast_points == pytest.approx(fc[-1])
        assert got[team].months_scored == len(errs)
        if errs:
            assert got[team].backtest_mae == pytest.approx(sum(errs) / len(errs))


def test_anomaly_scores_match_pandas(spark):
    rows = [(i, i % 3, 10 + i % 2, None if v is None else float(v)) for i, v in enumerate([1, 2, 3, 40, 2, 1, 3, 2, 1, None])]
    df = spark.createDataFrame(rows, "constructor_results_id bigint, race_id bigint, constructor_id bigint, points double")
    got = {r.constructor_results_id: r for r in anomaly_scores(df, 1.0).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "race", "team", "p"])
    for _, r in pdf.iterrows():
        if pd.isna(r.p):
            assert got[r.id].score is None and got[r.id].flagged is False
            continue
        t = pdf[(pdf.team == r.team) & pdf.p.notna()].p
        zt = (r.p - t.mean()) / t.std()
        assert got[r.id].z_team == pytest.approx(zt)


def test_backfill_resumes_after_a_stop(spark, data_dir, tmp_path):
    from standings.plans.backfill import MonthlyBackfill
    from standings.plans.layers import standings_of

    source = os.path.join(data_dir, "sf0.001")
    silver = standings_of(RawTables.from_dir(spark, source))["silver"]
    backfill = MonthlyBackfill(spark, str(tmp_path / "backfill"), months_per_step=200)
    backfill.run(silver, stop_after_steps=1)
    first_stop = backfill.finished()
    assert first_stop is not None
    MonthlyBackfill(spark, str(tmp_path / "backfill"), months_per_step=200).run(silver)
    assert_same(backfill.gold(), source, GOLD_SQL)
    MonthlyBackfill(spark, str(tmp_path / "backfill"), months_per_step=200).run(silver)
    assert_same(backfill.gold(), source, GOLD_SQL)


def test_backfill_resumes_with_other_steps_and_changed_months(spark, tmp_path):
    from pyspark.sql import functions as F

    from standings.operators.monthly import monthly_totals, with_growth
    from standings.plans.backfill import MonthlyBackfill

    def silver(rows):
        schema = "constructor_id bigint, constructor_name string, m string, points double"
        return spark.createDataFrame(rows, schema).withColumn("m", F.col("m").cast("date"))

    def full(rows):
        gold = with_growth(monthly_totals(silver(rows)))
        return sorted((r.constructor_id, r.m, r.points_m, r.mom_growth) for r in gold.collect())

    def check(rows, size, stop=None):
        backfill = MonthlyBackfill(spark, str(tmp_path / "b"), months_per_step=size)
        backfill.run(silver(rows), stop_after_steps=stop)
        if stop is None:
            got = sorted((r.constructor_id, r.m, r.points_m, r.mom_growth) for r in backfill.gold().collect())
            assert repr(got) == repr(full(rows))

    # Made up for the test: two teams, one of which skips months.
    rows = [(1, "A", f"2020-{m:02d}-01", float(m)) for m in range(1, 13)] + [(2, "B", f"2020-{m:02d}-01", 2.0 * m) for m in (1, 4, 5, 11)]
    check(rows, 5, stop=1)
    check(rows, 3)
    late = rows + [(2, "B", "2020-03-01", 9.0), (3, "C", "2019-12-01", 1.0)]
    check(late, 4)
    check([r for r in late if r[2] != "2020-04-01"], 7)  # a month disappears
