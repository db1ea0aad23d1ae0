"""Time windows over record time.

Windows are ``[start, start + size)`` and aligned to the epoch: a record at
exactly ``start`` belongs to the window starting there and not to the one
ending there. A hopping window of size 10 s advancing by 2 s puts each record
in five windows. Windows always use the envelope's record time, never a time
field inside the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.ordered import offset_block, prior_max


def window_of(time_col: str, size: str, slide: str | None = None) -> Column:
    """The window struct (start, end); hopping when ``slide`` is given."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def assign_windows(df: DataFrame, size: str, slide: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """One row per (row, window containing its time): adds window_start, window_end."""
    return (
        df.withColumn("__w", window_of(time_col, size, slide))
        .withColumn("window_start", F.col("__w.start"))
        .withColumn("window_end", F.col("__w.end"))
        .drop("__w")
    )


def windowed_count(
    df: DataFrame,
    group_cols: list[str],
    size: str,
    slide: str | None = None,
    out: str = "count",
    time_col: str = "timestamp",
) -> DataFrame:
    """Rows per (group, window): ``group_cols, window_start, window_end, out``.

    Counting is partial on the map side, so hot groups shuffle only partial
    counts.
    """
    return (
        df.groupBy(*group_cols, window_of(time_col, size, slide).alias("__w"))
        .agg(F.count(F.lit(1)).alias(out))
        .select(*group_cols, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), out)
    )


def with_stream_time(
    records: DataFrame,
    partition_cols: tuple[str, ...] = ("topic", "partition"),
    time_col: str = "timestamp",
    out: str = "stream_time",
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: taking each log partition in offset order, the largest
    record time among the partition's earlier records (null for the first).
    This is the time a stream processor has seen when the record arrives."""
    return prior_max(records, list(partition_cols), ["offset"], offset_block("offset"), time_col, out, distinct)


def late_flag(retention: str, stream_time: str = "stream_time") -> Column:
    """True when a (record, window) row's ``window_end`` lies more than
    ``retention`` before the record's stream time: too late to update it."""
    cutoff = F.col(stream_time) - F.expr(f"INTERVAL {retention}")
    return F.coalesce(F.col("window_end") < cutoff, F.lit(False))


def with_retention(
    records: DataFrame,
    size: str,
    slide: str | None,
    retention: str,
    partition_cols: tuple[str, ...] = ("topic", "partition"),
    time_col: str = "timestamp",
    distinct: bool = False,
) -> DataFrame:
    """One row per (record, window) with ``late``: whether the window closed
    more than ``retention`` before the record's stream time. A record that is
    not late updates its window however late it arrives.

    The stream time is computed per record before windows are assigned, so
    no windowed row is ever joined back.
    """
    timed = with_stream_time(records, partition_cols, time_col, distinct=distinct)
    return assign_windows(timed, size, slide, time_col).withColumn("late", late_flag(retention)).drop("stream_time")
