"""Taking over a bronze layer that another tool stored, and building silver and gold from it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType

from standings.functions.columns import fraction_to_id, nanoseconds_to_wall_clock
from standings.operators.quality import BRONZE_COLUMNS, DataQualityError, bad_month_start, require_columns
from standings.plans.layers import ensure_month, gold_of, silver_of
from standings.sources.layers import LayerStore

_NANOSECONDS = "spark.sql.legacy.parquet.nanosAsLong"


@contextmanager
def _nanoseconds_as_numbers(spark: SparkSession) -> Iterator[None]:
    """Let Spark read times in nanoseconds, which it has no type for, as whole numbers."""
    before = spark.conf.get(_NANOSECONDS)
    spark.conf.set(_NANOSECONDS, "true")
    try:
        yield
    finally:
        spark.conf.set(_NANOSECONDS, before)


def with_own_types(bronze: DataFrame) -> DataFrame:
    """Bronze with month in this library's types, from times in nanoseconds and ids stored as fractions.

    Columns that have their types already stay as they are.
    """
    require_columns(bronze, [*BRONZE_COLUMNS, "m"], "bronze with month")
    for c in ("race_date", "m"):
        if isinstance(bronze.schema[c].dataType, LongType):
            bronze = bronze.withColumn(c, nanoseconds_to_wall_clock(c))
    for c in ("race_id", "constructor_id"):
        if isinstance(bronze.schema[c].dataType, (DoubleType, FloatType)):
            bronze = bronze.withColumn(c, fraction_to_id(c))
    return bronze.select(*BRONZE_COLUMNS, "m")


def take_over(store: LayerStore, path: str) -> DataFrame:
    """Store the Parquet files of ``path`` as bronze with month, then build and store silver and gold; return gold.

    Nothing is published if a column is missing or a month is not a first day.
    """
    spark = store.spark
    with _nanoseconds_as_numbers(spark):  # the setting must hold while the files are read
        typed = with_own_types(spark.read.parquet(path))
        # A month with a time of day is no first day either, which a DATE can't tell any more.
        late = typed.where(F.col("m").cast("timestamp_ntz") != F.col("m").cast("date").cast("timestamp_ntz"))
        bad = late.union(typed.where(bad_month_start())).take(5)
        if bad:
            raise DataQualityError(f"m must be the first day of a month and not NULL: {[r.asDict() for r in bad]}")
        folder, bronze = store.stage("bronze_month", ensure_month(typed))
    layers = {"bronze_month": (folder, bronze), "silver": store.stage("silver", silver_of(bronze))}
    layers["gold"] = store.stage("gold", gold_of(layers["silver"][1]))
    for layer, (folder, rows) in layers.items():
        store.commit(layer, folder, rows.schema, f"taken over from {path}", {})
    return layers["gold"][1]
