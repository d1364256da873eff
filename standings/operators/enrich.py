"""Enrichment joins: facts get their event date and their entity's display name.

Both joins are left outer equi-joins, so no fact row is dropped or added as long as the
dimension keys are unique (the uniqueness check on the result catches a repeated key).
The event dimension grows with the data and is always joined by a shuffle. The entity
dimension is broadcast only after its size has been measured; beyond the limit it is joined
by a shuffle as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest entity dimension, in bytes of column data, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Most facts that one task gets on average when they are dealt out; it sorts them in memory.
ROWS_PER_PARTITION = 500_000

# Bytes counted for a value of a fixed-width column (ids, numbers, dates and times).
_FIXED_WIDTH = 8


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes of column data of ``df``, from one small aggregate job."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(_FIXED_WIDTH))
    width = widths[0] if len(widths) == 1 else sum(widths[1:], widths[0])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width.cast("bigint")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its measured size is within ``max_bytes``, else ``df`` unchanged."""
    _, size = measured_size(df)
    return F.broadcast(df) if size <= max_bytes else df


def spread(facts: DataFrame, key: str = "race_id", rows: int | None = None) -> DataFrame:
    """``facts`` dealt by ``key`` over partitions that stay small however many facts there are.

    They are at least the session's shuffle partitions, and more once those would hold over
    ``ROWS_PER_PARTITION`` facts each. Adaptive execution would merge partitions by their compressed
    size, and a few large tasks would then hold most of the data in memory. ``rows`` is the number
    of facts, which are counted if it is not given. A stream's batches are small and stay as they are.
    """
    if facts.isStreaming:
        return facts
    least = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = facts.count() if rows is None else rows
    return facts.repartition(max(least, math.ceil(rows / ROWS_PER_PARTITION)), key)


def join_event_dates(facts: DataFrame, events: DataFrame, key: str = "race_id") -> DataFrame:
    """Left-join each fact to its event, by sorting and merging both sides.

    Spark would judge the events by the compressed size of their files and might send millions
    of them through its driver to every task.
    """
    return facts.join(events.hint("merge"), on=key, how="left")


def attach_event_dates(facts: DataFrame, events: DataFrame, key: str = "race_id") -> DataFrame:
    """Left-join each fact to its event; an unmatched fact keeps a NULL date."""
    return join_event_dates(spread(facts, key), events, key)


def attach_entity_names(
    facts: DataFrame,
    entities: DataFrame,
    key: str = "constructor_id",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join each fact to its entity; a NULL or unknown id keeps a NULL name."""
    return facts.join(broadcast_if_small(entities, max_broadcast_bytes), on=key, how="left")
