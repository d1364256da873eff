"""Session matters of the text operators: stored intermediate results and the size of batches.

Intermediate results go to the cluster's shared folder, so that a lost executor costs no rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standings.session import shared_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet under the session's ``spark.checkpoint.dir`` and read them again."""
    path = shared_dir(rows.sparkSession, f"llm/{purpose}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """Send texts to Python in batches of about ``size``, unless the session sets a limit of its own.

    Spark's default of 64 MB is held several times over by the JVM and by each Python worker.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, size)
