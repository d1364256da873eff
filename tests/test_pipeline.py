import datetime as dt

import pytest
from pyspark.sql import functions as F

from standings.operators.quality import DataQualityError, NoDataError
from standings.plans.layers import standings_of, silver_of
from standings.plans.pipeline import StandingsPipeline
from standings.plans.reports import month_report_of
from standings.operators import leaderboard as lb
from standings.sources.layers import LayerStore
from standings.sources.raw import RawTables

from fixtures import EXPECTED_GOLD, RACES_CSV, RESULTS_CSV, CONSTRUCTORS_CSV, write_raw_csv


def _gold_rows(df):
    return sorted(
        (r.constructor_id, r.constructor_name, r.m.isoformat(), r.points_m, r.mom_growth) for r in df.collect()
    )


def _pipeline(spark, folder, store_dir, **kw):
    raw = RawTables.from_dir(spark, folder, fmt="csv")
    return StandingsPipeline(spark, raw, LayerStore(spark, store_dir), **kw)


def test_end_to_end_from_csv(spark, scratch, tmp_path):
    folder = write_raw_csv(scratch)
    pipeline = _pipeline(spark, folder, str(tmp_path / "layers"))
    layers = pipeline.run()
    assert _gold_rows(layers["gold"].data) == sorted(EXPECTED_GOLD)
    bronze = layers["bronze"].metrics
    assert (bronze["rows"], bronze["missing_points"], bronze["missing_race_date"]) == (13, 2, 0)
    silver = layers["silver"].metrics
    assert silver["rows"] == 13 and silver["dropped"] == 0
    assert (silver["neg_points_found"], silver["missing_points"], silver["missing_constructor_name"]) == (1, 3, 1)
    metrics = {r.layer: r for r in pipeline.metrics_frame().collect()}
    assert metrics["gold"].distinct_keys == 12 and metrics["gold"].months == 5
    assert metrics["bronze"].months is None and metrics["silver"].dropped == 0


def test_lazy_layers_equal_stored_layers(spark, scratch):
    raw = RawTables.from_dir(spark, write_raw_csv(scratch), fmt="csv")
    assert _gold_rows(standings_of(raw)["gold"]) == sorted(EXPECTED_GOLD)


def test_leaderboards_follow_points_then_lower_id(spark, scratch):
    gold = standings_of(RawTables.from_dir(spark, write_raw_csv(scratch), fmt="csv"))["gold"]
    top1 = lb.top_k_for_month(gold, dt.date(2021, 3, 1), 1).collect()
    assert [r.constructor_id for r in top1] == [10]
    top3 = lb.top_k_for_month(gold, dt.date(2021, 4, 1), 3).collect()
    assert [(r.rank, r.constructor_id) for r in top3] == [(1, 10), (2, 40), (3, 20)]
    latest = lb.latest_month_top_k(gold, 10).collect()
    assert [r.constructor_id for r in latest] == [10]
    months = [r.label for r in lb.month_catalog(gold).orderBy("position").collect()]
    assert months == ["2021-03", "2021-04", "2021-05", "2021-07", "2022-01"]
    report = month_report_of(gold, "2021-04", 3)
    assert report.title == "Top 3 Constructors - 2021-04"
    bars = report.chart.orderBy("bar_position").collect()
    assert [r.points_m for r in bars] == [50.0, 50.0, None]
    assert [r.constructor_id for r in bars] == [10, 40, 20]


@pytest.mark.parametrize("month,k", [("2021-06", 10), ("2021-04", 0), ("2021-04", -1)])
def test_empty_month_report_fails(spark, scratch, month, k):
    gold = standings_of(RawTables.from_dir(spark, write_raw_csv(scratch), fmt="csv"))["gold"]
    with pytest.raises(NoDataError):
        month_report_of(gold, month, k)


def test_dedupe_then_clean(spark):
    rows = [
        (1, 10, 3.0), (1, 10, 9.0), (1, 10, None),
        (1, 20, None), (1, 20, None),
        (1, 30, -2.0), (1, 30, None),
        (2, 10, -5.0), (2, 10, 4.0),
        (2, 20, float("nan")), (2, 20, 1.0),
    ]
    bronze = spark.createDataFrame(
        [(r, dt.datetime(2021, 3, 7), c, "Team", p) for r, c, p in rows],
        "race_id bigint, race_date timestamp_ntz, constructor_id bigint, constructor_name string, points double",
    ).withColumn("points", F.nanvl("points", F.lit(None).cast("double")))
    silver = silver_of(bronze)
    got = sorted((r.race_id, r.constructor_id, r.points) for r in silver.collect())
    assert got == [(1, 10, 9.0), (1, 20, None), (1, 30, None), (2, 10, 4.0), (2, 20, 1.0)]
    # Applying the dedupe again changes nothing.
    again = sorted((r.race_id, r.constructor_id, r.points) for r in silver_of(silver).collect())
    assert again == got


def test_repeated_result_fails_bronze_when_unique_required(spark, scratch, tmp_path):
    folder = write_raw_csv(scratch, results=RESULTS_CSV + "1,10,10\n")
    with pytest.raises(DataQualityError, match="unique"):
        _pipeline(spark, folder, str(tmp_path / "a"), require_unique=True).run()
    # With the switch off the repeat reaches silver, where dedupe removes it.
    layers = _pipeline(spark, folder, str(tmp_path / "b"), require_unique=False).run()
    assert layers["silver"].metrics["dropped"] == 1


def test_repeated_constructor_multiplies_rows_and_fails(spark, scratch, tmp_path):
    folder = write_raw_csv(scratch, constructors=CONSTRUCTORS_CSV + "10,alder2,Alder Two\n")
    with pytest.raises(DataQualityError):
        _pipeline(spark, folder, str(tmp_path / "a"), require_unique=True).run()


def test_unknown_race_passes_bronze_but_fails_month_check(spark, scratch, tmp_path):
    folder = write_raw_csv(scratch, results=RESULTS_CSV + "99,10,1\n")
    pipeline = _pipeline(spark, folder, str(tmp_path / "a"))
    pipeline.run(stop_after="bronze")
    assert pipeline.results["bronze"].metrics["missing_race_date"] == 1
    with pytest.raises(DataQualityError, match="first day"):
        pipeline.run()
    # The failing layer was never published.
    assert LayerStore(spark, str(tmp_path / "a")).latest("bronze_month") is None


def test_unparseable_race_date_fails(spark, scratch, tmp_path):
    folder = write_raw_csv(scratch, races=RACES_CSV.replace("2021-05-09", "soon"))
    with pytest.raises(Exception, match="soon"):
        _pipeline(spark, folder, str(tmp_path / "a")).run()


def test_supplied_month_is_kept_and_checked(spark):
    schema = "race_id bigint, race_date timestamp_ntz, constructor_id bigint, constructor_name string, points double, m date"
    kept = spark.createDataFrame([(1, dt.datetime(2021, 3, 7), 10, "A", 1.0, dt.date(2021, 5, 1))], schema)
    assert silver_of(kept).first().m == dt.date(2021, 5, 1)
    from standings.operators.quality import bad_month_rows

    bad = spark.createDataFrame([(1, dt.datetime(2021, 3, 7), 10, "A", 1.0, dt.date(2021, 3, 15))], schema)
    assert bad_month_rows(silver_of(bad)).count() == 1


def test_rerun_reuses_layers_and_rebuilds_after_input_change(spark, scratch, tmp_path):
    store_dir = str(tmp_path / "layers")
    first = _pipeline(spark, write_raw_csv(scratch), store_dir).run()
    second = _pipeline(spark, scratch, store_dir).run()
    assert all(second[layer].reused for layer in second)
    assert second["gold"].version == first["gold"].version
    write_raw_csv(scratch, results=RESULTS_CSV + "6,20,7\n")
    third = _pipeline(spark, scratch, store_dir).run()
    assert not any(third[layer].reused for layer in third)
    rows = {(r.constructor_id, r.m.isoformat()): r.points_m for r in third["gold"].data.collect()}
    assert rows[(20, "2022-01-01")] == 7.0


def test_stages_deal_many_rows_over_more_partitions(spark, scratch, tmp_path, monkeypatch):
    dealt = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *by: dealt.append((n, *by)) or repartition(df, n, *by))
    monkeypatch.setattr("standings.operators.enrich.ROWS_PER_PARTITION", 0.5)  # 13 results count as many
    layers = _pipeline(spark, write_raw_csv(scratch), str(tmp_path / "layers")).run()
    assert dealt == [(26, "race_id")] * 4  # to join races, to keep the best rows, and to count the pairs of bronze and silver
    assert layers["bronze"].metrics["distinct_keys"] == layers["silver"].metrics["distinct_keys"] == 13
