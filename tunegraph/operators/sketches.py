"""Frequency and cardinality summaries of the id stream.

Heavy hitters are found from counts aggregated map-side first, so the hot id
(a tenth of all records) is combined in each task before any shuffle; only the
per-task distinct ids move.  Distinct counts per topic partition use
HyperLogLog++ (``approx_count_distinct``), whose state per group is a few
kilobytes however many records the partition holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(ids: DataFrame, min_share: float, column: str = "id") -> DataFrame:
    """Ids holding at least ``min_share`` of the records that carry an id, with their share."""
    present = ids.where(F.col(column).isNotNull())
    total = present.count()
    if total == 0:
        return present.where(F.lit(False)).select(F.col(column).alias("id"), F.lit(0.0).alias("share"))
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(min_share * total)).select(
        F.col(column).alias("id"), (F.col("_c") / F.lit(float(total))).alias("share")
    )


def approx_distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))
