"""Value cleaning after dedupe, and the quality counters of that step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank_negative(points: Column | str = "points") -> Column:
    """The measure when zero or above; NULL when negative or NULL (a negative is not clamped to 0)."""
    p = F.col(points) if isinstance(points, str) else points
    return F.when(p >= 0, p)


def null_negative_points(df: DataFrame, by: str = "points") -> DataFrame:
    """Replace negative values of ``by`` by NULL, keep every row, add ``was_negative``."""
    return df.withColumn("was_negative", F.coalesce(F.col(by) < 0, F.lit(False))).withColumn(
        by, blank_negative(by)
    )


def issue_counters(points: str = "points", name: str = "constructor_name") -> list[Column]:
    """Counters over deduplicated rows, before negatives are blanked.

    neg_points_found counts negatives; missing_points counts NULL or negative values, so it
    includes the negatives; missing_constructor_name counts NULL names.
    """
    p = F.col(points)
    return [
        F.count_if(p < 0).alias("neg_points_found"),
        F.count_if(p.isNull() | (p < 0)).alias("missing_points"),
        F.count_if(F.col(name).isNull()).alias("missing_constructor_name"),
    ]


def quality_issue_counts(deduped: DataFrame) -> DataFrame:
    """One row with the three counters of the cleaning step."""
    return deduped.agg(*issue_counters())
