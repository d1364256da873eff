"""Keep-best deduplication of repeated deliveries.

A (race, team) pair may arrive several times: exact repeats and corrections. The pair
keeps its row with the highest measure, any number beating NULL. This is a maximum, not a
sum and not the latest load. Equal measures are broken by the remaining columns so the
result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standings.operators.enrich import spread

PAIR = ("race_id", "constructor_id")


def keep_best(
    df: DataFrame,
    keys: Sequence[str] = PAIR,
    by: str = "points",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key: the one with the largest ``by``, NULL ``by`` last.

    NULL keys form a group of their own. Ties on ``by`` go to the smallest values of
    ``tie_break`` (default: every other column), NULL last. Planned as a ranking window
    limited to one row per group, so no global sort happens.
    """
    rest = list(tie_break) if tie_break is not None else [c for c in df.columns if c not in (*keys, by)]
    order = [F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_best", F.row_number().over(w)).where(F.col("_best") == 1).drop("_best")


def best_per_pair(df: DataFrame, keys: Sequence[str] = PAIR, by: str = "points") -> DataFrame:
    """Per key: the largest ``by`` (NULL only if all are NULL) and the number of copies.

    Plain grouped maximum, so partial aggregation runs before the shuffle.
    """
    return df.groupBy(*keys).agg(F.max(by).alias(by), F.count(F.lit(1)).alias("copies"))


def drop_count(df: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """One row: rows_in, rows_out (distinct keys, NULL keys equal) and dropped."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_distinct(F.struct(*keys)).alias("rows_out"),
    ).withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def distinct_keys(df: DataFrame, rows: int, keys: Sequence[str] = PAIR) -> int:
    """How many distinct ``keys`` the ``rows`` rows of ``df`` have, NULL keys equal.

    All rows of a first key meet in one task, and no task gets many of them.
    """
    return spread(df.select(*keys), keys[0], rows).distinct().count()


def conflicting_values(df: DataFrame, keys: Sequence[str] = PAIR, by: str = "points") -> DataFrame:
    """Keys delivered with at least two distinct values of ``by`` (NULL counting as a value).

    ``values`` is the number of distinct values, ``kept_points`` the largest non-NULL one
    (what keep-best keeps) and ``lowest_points`` the smallest non-NULL one.
    """
    distinct_values = F.count_distinct(F.struct(F.col(by).alias("v")))
    return (
        df.groupBy(*keys)
        .agg(
            distinct_values.alias("values"),
            F.max(by).alias("kept_points"),
            F.min(by).alias("lowest_points"),
        )
        .where(F.col("values") >= 2)
    )
