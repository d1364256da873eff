"""Silver and gold kept current while results, races and teams all arrive as streams.

A result may come long before its race or its team. It then waits in a table of its own, which
only ever grows, so no batch rewrites what still waits. When races arrive, the results that
waited for them join their months; when a team arrives, the months that it raced in are renamed.
Every step gives the same result when a batch is repeated after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators.monthly import monthly_totals, with_growth
from standings.operators.quality import GOLD_COLUMNS, SILVER_COLUMNS
from standings.plans.incremental import GOLD_SCHEMA, SILVER_SCHEMA
from standings.plans.layers import bronze_from_typed, silver_of, with_month
from standings.plans.refresh import differing_months
from standings.sources.months import MonthLayer, in_months
from standings.sources.raw import load_constructor_results, load_constructors, load_races

RACE_SCHEMA = "race_id bigint, race_date timestamp_ntz"
TEAM_SCHEMA = "constructor_id bigint, constructor_name string"
RESULT_SCHEMA = "race_id bigint, constructor_id bigint, points double"


def arrivals(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """The typed rows of the three raw tables as one stream, told apart by ``kind``."""
    parts = {"result": load_constructor_results(results), "race": load_races(races), "team": load_constructors(constructors)}
    result, race, team = (rows.withColumn("kind", F.lit(kind)) for kind, rows in parts.items())
    return result.unionByName(race, allowMissingColumns=True).unionByName(team, allowMissingColumns=True)


class AllSourcesStandings:
    """Silver and gold under ``root``, a folder on a shared file system, fed by :func:`arrivals`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.silver_layer = MonthLayer(spark, f"{self.root}/silver", SILVER_SCHEMA)
        self.gold_layer = MonthLayer(spark, f"{self.root}/gold", GOLD_SCHEMA)
        for name, schema in (("races", RACE_SCHEMA), ("teams", TEAM_SCHEMA), ("waiting", RESULT_SCHEMA)):
            self._add(name, spark.createDataFrame([], schema))  # so that no read meets a missing folder

    def _add(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def _arrived(self, name: str, schema: str) -> DataFrame:
        """What has arrived of one table; a repeated batch may have added its rows twice."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").distinct()

    def _enriched(self, results: DataFrame) -> DataFrame:
        """Results with the dates and names that are known by now, and their month."""
        return with_month(bronze_from_typed(results, self._arrived("races", RACE_SCHEMA), self._arrived("teams", TEAM_SCHEMA)))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take up one micro-batch of results, races and teams.

        Several steps read the batch. It is stored for them by kind, since Spark splits large files
        among tasks, but would give each partition of a batch in memory to one task.
        """
        path = f"{self.root}/batches/{uuid.uuid4().hex}"
        batch.write.partitionBy("kind").parquet(path)
        stored = self.spark.read.schema(batch.schema).parquet(path)
        results, races, teams = (
            stored.where(F.col("kind") == kind).select(*[c.split()[0] for c in schema.split(", ")])
            for kind, schema in (("result", RESULT_SCHEMA), ("race", RACE_SCHEMA), ("team", TEAM_SCHEMA))
        )
        self._add("races", races)
        self._add("teams", teams)
        known = self._arrived("races", RACE_SCHEMA).select("race_id")
        self._add("waiting", results.join(known, "race_id", "left_anti").select(*results.columns))
        waited = self._arrived("waiting", RESULT_SCHEMA).join(races, "race_id", "left_semi")
        path = f"{self.root}/due/{uuid.uuid4().hex}"
        results.join(known, "race_id", "left_semi").unionByName(waited).write.parquet(path)
        due = self.spark.read.schema(RESULT_SCHEMA).parquet(path)
        gold = self.gold_layer.read()
        of_named = gold.join(teams, "constructor_id", "left_semi").select("m")
        months = {r["m"] for r in self._enriched(due).select("m").union(of_named).distinct().collect()}
        if months:
            self._replace(due, months, gold)

    def _replace(self, due: DataFrame, months: set, gold: DataFrame) -> None:
        """Merge ``due`` into silver's ``months``, then bring the totals and growth of their teams up to date."""
        stored = self.silver_layer.read().where(in_months(months)).select(*due.columns)
        self.silver_layer.replace(silver_of(self._enriched(stored.unionByName(due))), months)

        key = ["constructor_id", "constructor_name", "m", "points_m"]
        totals = monthly_totals(self.silver_layer.read().where(in_months(months))).select(*key)
        teams = totals.select(F.col("constructor_id").alias("_team")).distinct()
        touched = gold["constructor_id"].eqNullSafe(teams["_team"])
        before = gold.join(teams, touched, "left_semi")
        after = with_growth(before.where(~in_months(months)).select(*key).unionByName(totals)).select(*GOLD_COLUMNS)
        changed = differing_months(before.select(*GOLD_COLUMNS), after)  # growth may change in later months too
        if changed:
            others = gold.join(teams, touched, "left_anti").select(*GOLD_COLUMNS)
            self.gold_layer.replace(others.unionByName(after).where(in_months(changed)), changed)

    def start(self, stream: DataFrame, trigger_once: bool = True):
        """Start the stream, or go on where it stopped; ``trigger_once`` ends it when all has been read."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def silver(self) -> DataFrame:
        """One best row per race and team; results that still wait for their race have no date."""
        known = self._arrived("races", RACE_SCHEMA)
        waiting = self._arrived("waiting", RESULT_SCHEMA).join(known, "race_id", "left_anti")
        return self.silver_layer.read().unionByName(silver_of(self._enriched(waiting))).select(*SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        """Totals and growth of all months; results that wait for their race belong to none."""
        return self.gold_layer.read().select(*GOLD_COLUMNS)
