"""Stored Parquet layers, published atomically.

A layer is written whole into a fresh version folder. Only after the stage's checks have
passed on the written data is a commit record appended for it; readers follow the latest
commit record, so they never see a layer that is partly written or failed its checks. A
run that stops midway leaves at most an uncommitted version folder, which is ignored and
replaced by the next run. Each commit records what the layer was built from, so a layer
whose inputs changed is rebuilt rather than reused.

Month-partitioned layers that are refreshed in place use Spark's dynamic partition
overwrite instead (see :func:`overwrite_months`).
"""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT_SCHEMA = "version string, path string, inputs string, committed_at bigint, schema string, metrics string"
_COMMIT_TABLE_SCHEMA = _COMMIT_SCHEMA + ", layer string"


class LayerMissing(LookupError):
    """No committed version of a layer exists."""


class LayerStore:
    """Committed Parquet layers under one root folder (a path on a shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()  # version folders that this store has written
        # The commit log is a JSON table partitioned by layer; appending an empty batch
        # creates it, so later reads never meet a missing folder.
        self.spark.createDataFrame([], _COMMIT_TABLE_SCHEMA).write.mode("append").partitionBy("layer").json(
            self._commit_log
        )

    @property
    def _commit_log(self) -> str:
        return f"{self.root}/_commits"

    def latest(self, layer: str) -> dict | None:
        """The newest commit record of ``layer``, or None."""
        return self.latest_all().get(layer)

    def latest_all(self) -> dict[str, dict]:
        """The newest commit record of every layer, from one read of the commit log."""
        records = self.spark.read.schema(_COMMIT_TABLE_SCHEMA).json(self._commit_log)
        newest = Window.partitionBy("layer").orderBy(F.col("committed_at").desc(), F.col("version").desc())
        rows = records.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n").collect()
        return {r["layer"]: r.asDict() for r in rows}

    def read_record(self, record: dict) -> DataFrame:
        """The data of one committed version."""
        return self.spark.read.schema(StructType.fromJson(json.loads(record["schema"]))).parquet(record["path"])

    def read(self, layer: str) -> DataFrame:
        """The latest committed version of ``layer``."""
        record = self.latest(layer)
        if record is None:
            raise LayerMissing(f"layer {layer!r} has no committed version under {self.root}")
        return self.read_record(record)

    def stage(self, layer: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
        """Write ``df`` into a new, uncommitted version folder and return it read back."""
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/v{version}"
        self.made.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        return path, stored

    def commit(self, layer: str, path: str, schema: StructType, inputs: str, metrics: dict, version: str | None = None) -> dict:
        """Publish a staged version; from now on readers see it.

        ``version`` names an earlier one whose rows these are, so that layers built from it stay valid.
        """
        record = {
            "version": version or path.rsplit("/v", 1)[-1],
            "path": path,
            "inputs": inputs,
            "committed_at": int(time.time() * 1000),
            "schema": schema.json(),
            "metrics": json.dumps(metrics, default=str, sort_keys=True),
        }
        (
            self.spark.createDataFrame([{**record, "layer": layer}], _COMMIT_TABLE_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .partitionBy("layer")
            .json(self._commit_log)
        )
        return record


def files_behind(df: DataFrame) -> list[str]:
    """Paths of the files that a file-based DataFrame reads, from Spark's own listing."""
    return [unquote(path) for path in df.inputFiles()]


def input_fingerprint(*frames: DataFrame) -> str:
    """Identity of the files behind file-based DataFrames: path, size and modification time.

    Any rewrite of an input changes it. Only the files' listing is read, not their content; one
    small row per input reaches the driver.
    """
    marks = []
    for df in frames:
        files = files_behind(df)
        mark = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        found = df.sparkSession.read.format("binaryFile").load(files).agg(mark).first()[0] if files else 0
        marks.append(f"{len(files)}:{found}")
    return "|".join(marks)


def _by_month(df: DataFrame, month: str, files_per_month: int) -> DataFrame:
    """Cluster rows by month before a partitioned write.

    Each month goes to ``files_per_month`` tasks (spread by a hash of the row), so a month
    is written as that many files; raise it for large layers so that no single task
    writes a whole month. The number of write tasks is fixed to the session's shuffle
    partitions so that adaptive execution does not merge all months into one writer.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if files_per_month > 1:
        spread = (F.xxhash64(*[c for c in df.columns if c != month]) % files_per_month).cast("int")
        return df.repartition(tasks, F.col(month), spread)
    return df.repartition(tasks, F.col(month))


def write_months(df: DataFrame, path: str, month: str = "m", files_per_month: int = 1) -> None:
    """Write a new month-partitioned layer into a folder that does not exist yet."""
    _by_month(df, month, files_per_month).write.mode("errorifexists").partitionBy(month).parquet(path)


def overwrite_months(df: DataFrame, path: str, month: str = "m", files_per_month: int = 1) -> None:
    """Replace exactly the month partitions present in ``df`` under ``path``.

    Uses dynamic partition overwrite, so months absent from ``df`` stay as they are. Rows
    are first clustered by month (spread over ``files_per_month`` tasks per month), so each
    month is written by few tasks instead of every task writing a file for every month.
    """
    (
        _by_month(df, month, files_per_month)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month)
        .parquet(path)
    )


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned layer with ``m`` typed as declared (DATE)."""
    return spark.read.schema(schema).parquet(path)
