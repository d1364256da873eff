"""Backfill of gold in calendar order, resumable after any finished step.

Silver is totalled by team and month once. The months then follow in ascending order,
``months_per_step`` at a time. A step seeds each team's growth with the team's last active
total before it (a small table bounded by the number of teams), stores its gold months and
the carried totals after it, and then records its months with a checksum of their totals. A
rerun starts again at the first month that is new, changed or gone, whatever the size of its
steps; months before it stay.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.operators.monthly import monthly_totals, with_growth
from standings.operators.quality import GOLD_COLUMNS
from standings.plans.incremental import GOLD_SCHEMA
from standings.plans.layers import standings_of
from standings.sources.layers import overwrite_months
from standings.sources.raw import RawTables
from standings.session import shared_dir

_CARRY_SCHEMA = "constructor_id bigint, constructor_name string, m date, points_m double"
_STEP_SCHEMA = "step int, from_m date, months array<struct<m:date,checksum:bigint>>, carry string"
_KEY = ["constructor_id", "constructor_name", "m", "points_m"]


class MonthlyBackfill:
    """Gold built step by step in calendar order under ``root``."""

    def __init__(self, spark: SparkSession, root: str, months_per_step: int = 120):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = months_per_step
        self.gold_path = f"{self.root}/gold_by_month"
        self.done_path = f"{self.root}/finished"

    def _steps(self) -> list:
        """Records of the finished steps, in order."""
        try:
            return sorted(self.spark.read.schema(_STEP_SCHEMA).parquet(self.done_path).collect(), key=lambda r: r["step"])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in (err.getCondition() or ""):
                return []
            raise

    @staticmethod
    def _state(steps: list) -> tuple[dict, dict]:
        """Checksum of each finished month, and where the totals after a step's last month lie."""
        months, carried = {}, {}
        for step in steps:  # a step replaces everything from its first month on
            months = {m: c for m, c in months.items() if m < step["from_m"]} | {r["m"]: r["checksum"] for r in step["months"]}
            carried = {m: p for m, p in carried.items() if m < step["from_m"]} | {max(months, default=step["from_m"]): step["carry"]}
        return months, carried

    def finished(self) -> dt.date | None:
        """The last finished month, if any."""
        return max(self._state(self._steps())[0], default=None)

    def run(self, silver: DataFrame, stop_after_steps: int | None = None) -> None:
        path = f"{self.root}/totals/{uuid.uuid4().hex}"
        monthly_totals(silver).select(*_KEY).write.parquet(path)
        totals = self.spark.read.schema(_CARRY_SCHEMA).parquet(path)
        rows = totals.groupBy("m").agg(F.bit_xor(F.xxhash64(*_KEY)).alias("checksum")).collect()  # one row a month
        wanted = {r["m"]: r["checksum"] for r in rows}
        steps = self._steps()
        done, carried = self._state(steps)
        differ = [m for m in wanted.keys() | done.keys() if wanted.get(m) != done.get(m)]
        if not differ:
            return
        left = sorted(m for m in wanted if m >= min(differ))
        chunks = [left[i : i + self.size] for i in range(0, len(left), self.size)] or [[]]
        before = max((m for m in wanted if m < min(differ)), default=None)
        carry = self._carried(carried.get(before), before)
        for number, chunk in enumerate(chunks[:stop_after_steps]):
            first = chunk[0] if number else min(differ)
            carry_path = self._run_step(totals, chunk, carry)
            record = (len(steps) + number, first, [(m, wanted[m]) for m in chunk], carry_path)
            self.spark.createDataFrame([record], _STEP_SCHEMA).write.mode("append").parquet(self.done_path)
            carry = self._carried(carry_path, None)

    def _carried(self, path: str | None, before: dt.date | None) -> DataFrame:
        """Each team's last active total: as a step stored it, or from the gold up to ``before``."""
        if path is not None:
            return self.spark.read.schema(_CARRY_SCHEMA).parquet(path)
        if before is None:
            return self.spark.createDataFrame([], _CARRY_SCHEMA)
        return self._newest(self.gold().where(F.col("m") <= F.lit(before)))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = Window.partitionBy("constructor_id").orderBy(F.col("m").desc(), F.col("constructor_name").desc_nulls_first())
        return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).select(*_KEY)

    def _run_step(self, totals: DataFrame, chunk: list, carried: DataFrame) -> str:
        """Store the gold of ``chunk`` and return the folder of the totals carried after it."""
        carry_path = f"{self.root}/carry/{uuid.uuid4().hex}"
        own = totals.where(F.col("m").isin(chunk)) if chunk else totals.limit(0)
        seeded = carried.withColumn("_seed", F.lit(True)).unionByName(own.withColumn("_seed", F.lit(False)))
        self._newest(seeded).write.parquet(carry_path)  # first, since ``carried`` may read the gold that is replaced next
        if chunk:
            overwrite_months(with_growth(seeded).where(~F.col("_seed")).select(*GOLD_COLUMNS), self.gold_path)
        return carry_path

    def gold(self) -> DataFrame:
        """The gold of all finished months."""
        months = list(self._state(self._steps())[0])
        if not months:
            return self.spark.createDataFrame([], GOLD_SCHEMA).select(*GOLD_COLUMNS)
        return self.spark.read.schema(GOLD_SCHEMA).parquet(self.gold_path).where(F.col("m").isin(months)).select(*GOLD_COLUMNS)


def monthly_backfill_in_order(spark: SparkSession, source_dir: str, months_per_step: int = 120) -> DataFrame:
    """Gold built in calendar order by steps of ``months_per_step`` months; equals a full build."""
    silver = standings_of(RawTables.from_dir(spark, source_dir))["silver"]
    backfill = MonthlyBackfill(spark, shared_dir(spark, "backfill"), months_per_step)
    backfill.run(silver)
    return backfill.gold()
