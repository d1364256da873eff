"""Raw files with other column orders, times in nanoseconds, changed sources, and the history of totals."""

import datetime as dt
import os
from dataclasses import replace

import pandas as pd
import pytest
from fixtures import EXPECTED_GOLD, write_raw_csv
from pyspark.sql import functions as F

from standings.operators.quality import DataQualityError
from standings.plans.layers import standings_of
from standings.plans.refresh import RefreshedLayers
from standings.plans.takeover import take_over
from standings.sources import housekeeping
from standings.sources.layers import LayerStore
from standings.sources.raw import RawTables, load_races


def gold_rows(gold):
    return sorted((tuple(r[:2]) + (str(r.m), r.points_m, r.mom_growth) for r in gold.select("constructor_id", "constructor_name", "m", "points_m", "mom_growth").collect()), key=str)


def files(scratch, name, *texts):
    os.makedirs(f"{scratch}/{name}.csv")
    for k, text in enumerate(texts):
        with open(f"{scratch}/{name}.csv/part {k}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)


def test_csv_columns_are_found_by_each_files_header(spark, scratch):
    files(scratch, "constructor_results", "raceId,constructorId,points\n7,20,10\n", "points,note,constructorId,raceId\n5,\"a, \"\"b\"\"\n\",30,7\n")
    files(scratch, "races", "raceId,date\n7,2021-03-07\n")
    files(scratch, "constructors", "name,constructorId\n\" Birch, É \",20\n", "constructorId,name\n30,Cedar\n")
    gold = standings_of(RawTables.from_dir(spark, scratch, "csv"))["gold"]
    assert gold_rows(gold) == [(20, " Birch, É ", "2021-03-01", 10.0, None), (30, "Cedar", "2021-03-01", 5.0, None)]


def test_a_file_without_a_needed_column_fails(spark, scratch):
    for name in ("constructor_results", "constructors"):
        files(scratch, name, "constructorId,raceId,points,name\n1,7,1,A\n")
    files(scratch, "races", "raceId,date\n7,2021-03-07\n", "raceId,day\n8,2021-03-08\n")
    with pytest.raises(ValueError, match="date"):
        load_races(RawTables.from_dir(spark, scratch, "csv").races)


def test_a_pandas_layer_is_taken_over(spark, scratch):
    """The rows are made up: a missing id makes pandas store ids as fractions."""
    rows = pd.DataFrame({
        "race_id": [1, 2, 2], "race_date": pd.to_datetime(["1958-01-19 23:30", "2021-03-31 23:59:59.999999999", "2021-03-31"], format="ISO8601"),
        "constructor_id": [10, None, 10], "constructor_name": ["Alder", None, "Alder"], "points": [8.0, 1.0, -2.0],
    })
    rows["m"] = rows.race_date.dt.to_period("M").dt.to_timestamp()
    os.makedirs(f"{scratch}/own")
    rows.to_parquet(f"{scratch}/own/a.parquet", version="2.6")
    before = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong")
    store = LayerStore(spark, f"{scratch}/layers")
    gold = take_over(store, f"{scratch}/own")
    assert gold_rows(gold) == [(10, "Alder", "1958-01-01", 8.0, None), (10, "Alder", "2021-03-01", None, None), (None, None, "2021-03-01", 1.0, None)]
    assert str(store.read("silver").agg(F.min("race_date")).first()[0]) == "1958-01-19 23:30:00"
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == before
    rows["m"] = rows.race_date
    rows.to_parquet(f"{scratch}/own/a.parquet", version="2.6")
    with pytest.raises(DataQualityError, match="first day"):
        take_over(store, f"{scratch}/own")
    assert store.read("gold").count() == 3


def test_a_refresh_follows_moved_races_new_names_and_withdrawn_results(spark, scratch):
    raw = RawTables.from_dir(spark, write_raw_csv(scratch), "csv")
    layers = RefreshedLayers(spark, f"{scratch}/layers")
    assert layers.refresh(raw).where("change = 'added'").count() == len(EXPECTED_GOLD)
    assert layers.refresh(raw).count() == 0
    changed = replace(
        raw,
        races=raw.races.withColumn("date", F.when(F.col("raceId") == 6, "2021-12-31").otherwise(F.col("date"))),
        constructors=raw.constructors.withColumn("name", F.when(F.col("constructorId") == 30, "Cypress").otherwise(F.col("name"))),
        results=raw.results.where("constructorId <> 40 and not (raceId = 3 and constructorId = 10)"),
    )
    found = {(r.constructor_id, str(r.m), r.change, r.points_m) for r in layers.refresh(changed).collect()}
    assert found == {
        (10, "2022-01-01", "removed", None), (10, "2021-12-01", "added", 4.0),  # the race moved
        (30, "2021-03-01", "changed", 0.5), (30, "2021-04-01", "changed", None),  # the team's new name
        (40, "2021-04-01", "removed", None), (10, "2021-04-01", "removed", None),  # withdrawn
    }
    now = standings_of(changed)
    assert gold_rows(layers.gold.read()) == gold_rows(now["gold"])
    assert layers.silver.read().exceptAll(now["silver"]).count() == 0 == now["silver"].exceptAll(layers.silver.read()).count()
    assert layers.refresh(changed).count() == 0
    assert layers.refresh(replace(changed, results=changed.results.limit(0))).where("change <> 'removed'").count() == 0
    assert layers.gold.read().count() == 0


def stored_files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


@pytest.mark.parametrize("stop", [None, "stage", "commit", "remove_folder"])
def test_housekeeping_keeps_every_row_wherever_it_stops(spark, scratch, monkeypatch, stop):
    store = LayerStore(spark, f"{scratch}/layers")
    rows = spark.range(40).selectExpr("id % 7 as k", "'x' as t")
    for _ in range(2):
        path, stored = store.stage("gold", rows.repartition(4))
        record = store.commit("gold", path, stored.schema, "inputs", {})
    store.stage("gold", rows.limit(3))  # a run that stopped before its layer was published
    rows.write.parquet(f"{scratch}/layers/others")
    LayerStore(spark, f"{scratch}/layers").stage("silver", rows)

    def broken(*_, **__):
        raise RuntimeError("stopped")

    if stop:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(housekeeping if stop == "remove_folder" else LayerStore, stop, broken)
            housekeeping.tidy(store, ["gold"])
        assert store.read("gold").exceptAll(rows).count() == 0 and store.read("gold").count() == 40
    before = len(stored_files(f"{scratch}/layers/gold"))
    found = housekeeping.tidy(store, ["gold", "silver"])
    assert [f[:3] + f[4:] for f in found] == [("gold", 40, 40, 1, 0)] and found[0][3] == before
    assert store.latest("gold")["version"] == record["version"]  # so that layers built from it stay valid
    assert store.read("gold").exceptAll(rows).count() == 0 and store.read("gold").count() == 40
    files = stored_files(scratch)
    assert housekeeping.tidy(store, ["gold"]) == [("gold", 40, 40, 1, 1, 0)] and stored_files(scratch) == files
    assert any("/others/" in f for f in files) and any("/silver/" in f for f in files)
