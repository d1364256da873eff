"""Totals that become final in a stream, and the deliveries behind published totals."""

import datetime as dt

from pyspark.sql import functions as F

from standings.plans import audits

BRONZE_MONTH = "race_id bigint, constructor_id bigint, constructor_name string, points double, m date"


def test_deliveries_behind_a_total(spark, scratch):
    """Made-up deliveries of two teams in one race, with a repeat, a correction downwards and a disqualification."""
    results = [
        (1, 7, 10, "10", None, 1), (1, 7, 10, "10", None, 1), (2, 7, 10, "4", None, 2), (3, 7, 20, "6", "D", 1),
        (4, 8, 20, "-3", None, 1), (5, 8, 10, "dnf", "\\N", 1), (6, 8, None, "1", "d", 1),
    ]
    rows = [(*r[:5], dt.datetime(2021, 3, r[5])) for r in results]
    spark.createDataFrame(rows, "constructorResultsId long, raceId long, constructorId long, points string, status string, ingested_at timestamp_ntz").write.parquet(f"{scratch}/constructor_results.parquet")
    spark.createDataFrame([(7, "2021-03-07"), (8, "2021-03-28")], "raceId long, date string").write.parquet(f"{scratch}/races.parquet")
    spark.createDataFrame([(10, "Alder"), (20, "Birch")], "constructorId long, name string").write.parquet(f"{scratch}/constructors.parquet")
    told = {r.constructor_results_id: (r.copies, r.kept_id, r.fate, r.counted_points) for r in audits.explain_team_totals(spark, scratch).collect()}
    assert told == {
        1: (2, 1, "counted", 10.0), 2: (1, 1, "replaced", None), 3: (1, 3, "counted", 6.0),
        4: (1, 4, "negative", None), 5: (1, 5, "missing", None), 6: (1, 6, "counted", 1.0),
    }
    official = audits.official_monthly_totals(spark, scratch).where(F.col("m") == dt.date(2021, 3, 1))
    assert {(r.constructor_id, r.points_m, r.official_points_m, r["rank"], r.official_rank) for r in official.collect()} == {(10, 10.0, 4.0, 1, 1), (20, 6.0, 0.0, 2, 3), (None, 1.0, 1.0, 3, 2)}
