"""Monthly totals that become final, from a stream of results.

A month stays open while its results may still arrive. Once results of a month that begins
``lateness`` later have been seen, its totals are written for good and Spark drops what it
remembered of it; results that arrive after that no longer count. So the state holds the open
months alone, however long the stream runs. One batch may still bring the results of many years
at once, so the state is kept in RocksDB, on the executors' disks, and not in their heaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standings.operators.clean import blank_negative

LATENESS = "120 days"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
TOTALS_SCHEMA = "constructor_id bigint, constructor_name string, m date, points_m double, deliveries bigint"


def final_monthly_totals(bronze_month: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each team's total of every finished month, from a stream of bronze-with-month rows.

    As in silver, a race and team pair counts with its highest points, negative ones as missing.
    ``deliveries`` is the number of results behind a total, repeats included. Results without a
    month never become final and are left out.
    """
    # Watermarks need instants, and take those before 1970 for late; so months count from the year 1.
    start = F.to_date(F.lit("0001-01-01"))
    begins = F.timestamp_seconds(F.date_diff("m", start).cast("long") * 86_400)
    dated = bronze_month.where("m is not null").withColumn("begins", begins).withWatermark("begins", lateness)
    pairs = dated.groupBy("begins", "race_id", "constructor_id", "constructor_name").agg(F.max("points").alias("points"), F.count(F.lit(1)).alias("deliveries"))
    totals = pairs.groupBy("begins", "constructor_id", "constructor_name").agg(F.sum(blank_negative("points")).alias("points_m"), F.sum("deliveries").alias("deliveries"))
    month = F.date_add(start, (F.unix_seconds("begins") / 86_400).cast("int"))
    return totals.select("constructor_id", "constructor_name", month.alias("m"), "points_m", "deliveries")


def append_final_totals(totals: DataFrame, path: str, checkpoint: str):
    """Append the totals of finished months to a Parquet table until caught up; returns the started query.

    A query keeps the settings that its session has when it starts, so the session gets its own back.
    """
    conf = totals.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            conf.set(key, value)
        writer = totals.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def late_deliveries(bronze_month: DataFrame, totals: DataFrame) -> DataFrame:
    """Per finished month, how many of all results delivered until now came too late for its totals."""
    delivered = bronze_month.groupBy("m").agg(F.count(F.lit(1)).alias("delivered"))
    counted = totals.groupBy("m").agg(F.sum("deliveries").alias("counted"))
    return counted.join(delivered, "m").select("m", (F.col("delivered") - F.col("counted")).alias("late"))
