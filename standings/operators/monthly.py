"""Monthly totals per entity and the comparison with the entity's previous active month.

"Previous month" is the entity's previous row in month order, not the previous calendar
month: gaps of any length are crossed and a NULL total is not skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standings.functions.columns import growth


def monthly_totals(
    df: DataFrame,
    entity: str = "constructor_id",
    label: str = "constructor_name",
    month: str = "m",
    measure: str = "points",
) -> DataFrame:
    """Sum of the measure per (entity, label, month); NULL when every value is NULL.

    ``races`` is the number of rows in the group. NULL entity and NULL label are groups of
    their own. Partial sums are taken before the shuffle, so a hot entity costs one partial
    row per task rather than all of its rows.
    """
    return df.groupBy(entity, label, month).agg(
        F.sum(measure).alias("points_m"),
        F.count(F.lit(1)).alias("races"),
    )


def _previous_window(entity: str, month: str, label: str | None) -> Window:
    order = [F.col(month).asc()]
    if label:
        order.append(F.col(label).asc_nulls_last())
    return Window.partitionBy(entity).orderBy(*order)


def with_previous(
    monthly: DataFrame,
    entity: str = "constructor_id",
    month: str = "m",
    value: str = "points_m",
    label: str | None = "constructor_name",
) -> DataFrame:
    """Add ``prev_m`` and ``prev_points_m``: the same entity's previous row in month order.

    The window partitions by entity only (an entity's history is bounded by the calendar);
    the label, when given, orders two rows of one month deterministically.
    """
    w = _previous_window(entity, month, label)
    return monthly.withColumn("prev_m", F.lag(month).over(w)).withColumn(
        "prev_" + value, F.lag(value).over(w)
    )


def with_growth(
    monthly: DataFrame,
    entity: str = "constructor_id",
    month: str = "m",
    value: str = "points_m",
    label: str | None = "constructor_name",
) -> DataFrame:
    """Add ``mom_growth`` = (value - previous) / previous, NULL if previous is NULL or 0."""
    w = _previous_window(entity, month, label)
    return monthly.withColumn("mom_growth", growth(F.col(value), F.lag(value).over(w)))


def gold_from_silver(silver: DataFrame) -> DataFrame:
    """Gold: monthly totals with growth against the previous active month."""
    totals = monthly_totals(silver)
    return with_growth(totals).select("constructor_id", "constructor_name", "m", "points_m", "mom_growth")
