"""Order statistics of distributed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The exact ``k``-th largest value of a double column, or null if there
    are fewer. Each round counts the rows in equal bins of the range that
    holds the value and goes on within one bin; no row leaves its task."""
    values = df.select(F.col(column).alias("v")).filter("v is not null and not isnan(v)")
    low, high = values.agg(F.min("v"), F.max("v")).first()
    while low is not None:
        if low == high:
            return low
        spot = F.least(F.floor((F.col("v") - low) / (high - low) * BINS), F.lit(BINS - 1))
        bins = values.filter(F.col("v").between(low, high)).groupBy(spot.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        low = None
        for row in sorted(bins, key=lambda row: -row.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return None
