"""Results, races and teams streamed in any order; the small tables are made up for the test."""

import pytest
from fixtures import write_raw_csv

from standings.plans.layers import standings_of
from standings.sources.raw import RawTables
from standings.streaming.all_sources import AllSourcesStandings, arrivals

TABLES = ("results", "races", "constructors")


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_a_batch_that_stopped_midway_is_repeated(spark, scratch, monkeypatch):
    raw = RawTables.from_dir(spark, write_raw_csv(scratch), fmt="csv")
    standings, everything = AllSourcesStandings(spark, f"{scratch}/layers"), arrivals(raw.results, raw.races, raw.constructors)
    standings.process_batch(everything.where("kind = 'result'"), 0)

    def stop(*_):
        raise RuntimeError("stopped between silver and gold")

    with monkeypatch.context() as patch:
        patch.setattr(standings.gold_layer, "replace", stop)
        with pytest.raises(RuntimeError):
            standings.process_batch(everything.where("kind <> 'result'"), 1)
    assert standings.gold().count() == 0
    for _ in range(2):
        standings.process_batch(everything.where("kind <> 'result'"), 1)
        assert rows_of(standings.gold()) == rows_of(standings_of(raw)["gold"])
        assert rows_of(standings.silver()) == rows_of(standings_of(raw)["silver"])


def test_a_batch_is_not_kept_in_memory(spark, scratch, monkeypatch):
    raw = RawTables.from_dir(spark, write_raw_csv(scratch), fmt="csv")
    everything = arrivals(raw.results, raw.races, raw.constructors)
    monkeypatch.setattr(type(everything), "persist", None)
    standings = AllSourcesStandings(spark, f"{scratch}/layers")
    standings.process_batch(everything, 0)
    assert rows_of(standings.gold()) == rows_of(standings_of(raw)["gold"])
