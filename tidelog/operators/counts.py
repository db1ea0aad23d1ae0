"""Counting records per key: final tables and per-record changelogs.

Results come at two granularities. A *table* holds the final count per key
(or per key and window). A *changelog* holds one update per counted record:
the key's new count after that record, 1, 2, 3 ... in log order. The last
changelog row per key equals the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.ordered import offset_block, running_count
from tidelog.operators.windows import assign_windows


def count_by(df: DataFrame, group_cols: list[str], out: str = "count") -> DataFrame:
    """Rows per group; partial counts are combined on the map side."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out))


def count_changelog(df: DataFrame, key_cols: list[str], out: str = "count", distinct: bool = False) -> DataFrame:
    """One row per record with its key's running count in (offset, partition)
    order. A key's records sit in one partition, so this is log order. With
    ``distinct``, copies of a record are removed in the same shuffle."""
    return running_count(df, key_cols, ["offset", "partition"], offset_block("offset"), out, distinct)


def windowed_count_changelog(
    df: DataFrame, key_cols: list[str], size: str, slide: str | None = None, out: str = "count",
    distinct: bool = False,
) -> DataFrame:
    """One row per (record, window) with the running count of the key in that
    window; a 10 s window advancing by 2 s gives five rows per record. A window
    bounds the rows of one key, so they are numbered in one sort. With
    ``distinct``, equal rows count once."""
    windows = assign_windows(df.distinct() if distinct else df, size, slide)
    order = Window.partitionBy(*key_cols, "window_start").orderBy("offset", "partition")
    return windows.withColumn(out, F.row_number().over(order).cast("long"))
