"""Describing logs: which topics and partitions hold records, and how many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_profile(log: DataFrame) -> DataFrame:
    """One row per (topic, partition) with records: counts, offset and time
    ranges, and null keys and values. Copies of a record count once.

    Copies are removed by a distinct on the narrow projection (position,
    time and two null flags), so the value bytes never reach the shuffle.
    """
    narrow = log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").isNull().alias("null_key"),
        F.col("value").isNull().alias("null_value"),
    ).distinct()
    return narrow.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("null_value").alias("null_values"),
    )
