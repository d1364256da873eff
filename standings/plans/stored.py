"""Jobs on the stored layers: SQL over them by name, and the choice of silver's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.operators.quality import BRONZE_COLUMNS, require_columns
from standings.plans.build import pipeline_for
from standings.plans.layers import LAYERS_CTE_SQL, with_month
from standings.sources.layers import LayerMissing, LayerStore

LAYERS = ["bronze", "bronze_month", "silver", "gold"]

MONTHLY_GROWTH = """
WITH totals AS (
  SELECT constructor_id, constructor_name, m, sum(points) AS points_m
  FROM silver GROUP BY constructor_id, constructor_name, m
), compared AS (
  SELECT *, lag(points_m) OVER (PARTITION BY constructor_id ORDER BY m, constructor_name NULLS LAST) AS before
  FROM totals
)
SELECT constructor_id, constructor_name, m, points_m, (points_m - before) / nullif(before, 0) AS mom_growth
FROM compared
"""


def name_layers(store: LayerStore) -> None:
    """Make the newest version of every stored layer a temporary view of its name.

    A layer that isn't stored gets no view, and an earlier store's view of that name goes, so
    SQL that asks for it fails with the layer's name.
    """
    records = store.latest_all()
    for layer in LAYERS:
        if layer in records:
            store.read_record(records[layer]).createOrReplaceTempView(layer)
        else:
            store.spark.catalog.dropTempView(layer)


def query_layers(spark: SparkSession, source_dir: str, query: str = MONTHLY_GROWTH) -> DataFrame:
    """The rows of one SELECT over bronze, bronze_month, silver and gold, built first if missing or stale.

    By default each team's points and growth per month, computed from silver.
    """
    pipeline = pipeline_for(spark, source_dir)
    pipeline.run()
    name_layers(pipeline.store)
    return spark.sql(query)


def preferred_bronze(store: LayerStore) -> DataFrame:
    """Stored bronze with month if there is one, else plain bronze with its month added; source tells which.

    The choice depends on what is stored alone: a layer that is damaged or lacks a column
    fails the job, and the other one never takes its place.
    """
    records = store.latest_all()
    source = next((layer for layer in ("bronze_month", "bronze") if layer in records), None)
    if source is None:
        raise LayerMissing(f"neither bronze_month nor bronze is stored under {store.root}")
    rows = store.spark.read.parquet(records[source]["path"])
    require_columns(rows, [*BRONZE_COLUMNS, "m"] if source == "bronze_month" else BRONZE_COLUMNS, source)
    rows = rows if source == "bronze_month" else with_month(rows)
    return rows.select(*BRONZE_COLUMNS, "m", F.lit(source).alias("source"))


def load_preferred_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored input of silver for ``source_dir``, whose layers are built first if missing or stale."""
    pipeline = pipeline_for(spark, source_dir)
    pipeline.run()
    return preferred_bronze(pipeline.store)


LOAD_PREFERRED_BRONZE_SQL = LAYERS_CTE_SQL + (
    "SELECT race_id, race_date, constructor_id, constructor_name, points, m, 'bronze_month' AS source FROM bronze_month"
)
