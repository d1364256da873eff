"""The stored layered build: raw tables to bronze, bronze with month, silver and gold.

Every stage writes its layer into a fresh version folder, runs its checks on the written
data and only then publishes it (see :class:`~standings.sources.layers.LayerStore`). A
failing check therefore stops the run before the failing layer becomes visible. Each
layer records what it was built from, so a rerun reuses layers whose inputs did not
change, finishes layers that are missing or were left half written, and rebuilds
everything downstream of a rebuilt layer.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from standings.operators.clean import blank_negative, issue_counters
from standings.operators.dedupe import distinct_keys
from standings.operators.enrich import DEFAULT_BROADCAST_BYTES, spread
from standings.operators.quality import (
    BRONZE_COLUMNS,
    SILVER_COLUMNS,
    DataQualityError,
    bad_month_start,
    repeated_keys,
    require_columns,
    require_temporal,
)
from standings.plans.layers import bronze_of, deduped, gold_of, with_month
from standings.sources.layers import LayerStore, input_fingerprint
from standings.sources.raw import RawTables

LAYERS = ("bronze", "bronze_month", "silver", "gold")
PAIR = ("race_id", "constructor_id")

METRICS_SCHEMA = (
    "layer string, rows bigint, months bigint, first_m date, last_m date, distinct_keys bigint, "
    "dropped bigint, neg_points_found bigint, missing_points bigint, missing_constructor_name bigint"
)
_METRIC_FIELDS = [f.split()[0] for f in METRICS_SCHEMA.split(", ")]


@dataclass
class LayerResult:
    layer: str
    data: DataFrame
    metrics: dict
    version: str
    reused: bool = False


@dataclass
class StandingsPipeline:
    """Builds and stores the four layers under ``store``.

    ``require_unique`` refuses bronze (and bronze with month) when a (race_id,
    constructor_id) pair repeats; turn it off to let repeated deliveries reach the
    keep-best dedupe of silver.
    """

    spark: SparkSession
    raw: RawTables
    store: LayerStore
    require_unique: bool = True
    source_tz: str = "UTC"
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    results: dict = field(default_factory=dict)

    # -- stages -----------------------------------------------------------------------

    def _publish(self, layer: str, path: str, stored: DataFrame, inputs: str, metrics: dict) -> LayerResult:
        record = self.store.commit(layer, path, stored.schema, inputs, metrics)
        return LayerResult(layer, stored, metrics, record["version"])

    def build_bronze(self, inputs: str) -> LayerResult:
        bronze = bronze_of(self.raw, self.max_broadcast_bytes)
        require_temporal(bronze, "race_date", "bronze")
        path, stored = self.store.stage("bronze", bronze)
        prof = stored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("points").isNull()).alias("missing_points"),
            F.count_if(F.col("race_date").isNull()).alias("missing_race_date"),
        ).first().asDict()
        prof["distinct_keys"] = distinct_keys(stored, prof["rows"])
        if self.require_unique and prof["distinct_keys"] != prof["rows"]:
            sample = [r.asDict() for r in repeated_keys(stored).take(5)]
            raise DataQualityError(f"(race_id, constructor_id) must be unique in bronze; repeated: {sample}")
        return self._publish("bronze", path, stored, inputs, prof)

    def build_bronze_month(self, bronze: LayerResult, inputs: str) -> LayerResult:
        require_columns(bronze.data, BRONZE_COLUMNS, "bronze")
        after = with_month(bronze.data, self.source_tz)
        require_temporal(after, "m", "bronze_month")
        path, stored = self.store.stage("bronze_month", after)
        # Adding the month maps rows one to one, so once the row count is proven equal the
        # distinct pairs are bronze's; they are recounted only when uniqueness is enforced.
        aggs = [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad_month_start()).alias("bad_months"),
            F.count_distinct("m").alias("months"),
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
        ]
        if self.require_unique:
            aggs.append(F.count_distinct(F.struct(*PAIR)).alias("distinct_keys"))
        prof = stored.agg(*aggs).first().asDict()
        prof.setdefault("distinct_keys", bronze.metrics["distinct_keys"])
        if prof["rows"] != bronze.metrics["rows"]:
            raise DataQualityError(f"row count changed from {bronze.metrics['rows']} to {prof['rows']}")
        if self.require_unique and prof["distinct_keys"] != prof["rows"]:
            raise DataQualityError("(race_id, constructor_id) repeats after adding the month")
        if prof["bad_months"]:
            sample = [r.asDict() for r in stored.where(bad_month_start()).select(*PAIR, "m").take(5)]
            raise DataQualityError(f"m must be the first day of a month and not NULL: {sample}")
        return self._publish("bronze_month", path, stored, inputs, prof)

    def build_silver(self, source: LayerResult, inputs: str) -> LayerResult:
        require_columns(source.data, BRONZE_COLUMNS, source.layer)
        best = deduped(spread(source.data, rows=source.metrics["rows"]), self.source_tz)
        observation = Observation("silver_counters")
        observed = best.observe(observation, *issue_counters())
        silver = observed.withColumn("points", blank_negative("points")).select(*SILVER_COLUMNS)
        path, stored = self.store.stage("silver", silver)
        counters = observation.get
        prof = stored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad_month_start()).alias("bad_months"),
            F.count_distinct("m").alias("months"),
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
        ).first().asDict()
        prof["distinct_keys"] = distinct_keys(stored, prof["rows"])
        if prof["bad_months"]:
            sample = [r.asDict() for r in stored.where(bad_month_start()).select(*PAIR, "m").take(5)]
            raise DataQualityError(f"m must be the first day of a month and not NULL: {sample}")
        if prof["distinct_keys"] != prof["rows"]:
            raise DataQualityError("(race_id, constructor_id) still repeats after dedupe")
        prof["dropped"] = source.metrics["rows"] - prof["rows"]
        prof.update({k: int(v) for k, v in counters.items()})
        return self._publish("silver", path, stored, inputs, prof)

    def build_gold(self, silver: LayerResult, inputs: str) -> LayerResult:
        require_columns(silver.data, SILVER_COLUMNS, "silver")
        gold = gold_of(silver.data)
        path, stored = self.store.stage("gold", gold)
        prof = stored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("constructor_id", "m")).alias("distinct_keys"),
            F.count_distinct("m").alias("months"),
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
        ).first().asDict()
        return self._publish("gold", path, stored, inputs, prof)

    # -- runs -------------------------------------------------------------------------

    def _reuse(self, record: dict | None, layer: str, inputs: str) -> LayerResult | None:
        if record is None or record["inputs"] != inputs:
            return None
        return LayerResult(layer, self.store.read_record(record), json.loads(record["metrics"]), record["version"], True)

    def run(self, stop_after: str | None = None, reuse: bool = True) -> dict[str, LayerResult]:
        """Build (or reuse) the layers in order, optionally stopping after ``stop_after``.

        A layer is reused only when its commit names exactly the current inputs: the raw
        files' fingerprint and settings for bronze, the upstream layer's version for the
        others. Anything else (missing, half written, stale) is rebuilt.
        """
        if stop_after is not None and stop_after not in LAYERS:
            raise ValueError(f"stop_after must be one of {LAYERS}")
        settings = f"unique={self.require_unique};tz={self.source_tz}"
        upstream = f"raw:{input_fingerprint(self.raw.results, self.raw.races, self.raw.constructors)};{settings}"
        builders = {
            "bronze": lambda inputs: self.build_bronze(inputs),
            "bronze_month": lambda inputs: self.build_bronze_month(self.results["bronze"], inputs),
            "silver": lambda inputs: self.build_silver(self.results["bronze_month"], inputs),
            "gold": lambda inputs: self.build_gold(self.results["silver"], inputs),
        }
        committed = self.store.latest_all() if reuse else {}
        for layer in LAYERS:
            result = self._reuse(committed.get(layer), layer, upstream) if reuse else None
            if result is None:
                result = builders[layer](upstream)
            self.results[layer] = result
            upstream = f"{layer}:{result.version}"
            if layer == stop_after:
                break
        return self.results

    def metrics_frame(self) -> DataFrame:
        """One row of metrics per built layer (silver's counters NULL on other layers)."""
        rows = []
        for layer in LAYERS:
            if layer not in self.results:
                continue
            m = dict(self.results[layer].metrics)
            m["layer"] = layer
            rows.append(tuple(_coerce(m.get(name), name) for name in _METRIC_FIELDS))
        return self.spark.createDataFrame(rows, METRICS_SCHEMA)


def _coerce(value, name: str):
    if value is None:
        return None
    if name in ("first_m", "last_m") and isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    return value
