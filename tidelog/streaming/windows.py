"""Continuous window counts that follow each partition's own record time.

A window is closed to a record if it ended more than the retention before the largest
record time among the partition's earlier records. That makes results independent of
where batches begin: after any stops and restarts they equal those of one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import primitives as P
from tidelog.operators.ingest import decode_topic
from tidelog.operators.windows import assign_windows, late_flag
from tidelog.plans.common import AMOUNTS, CLICKS, registry
from tidelog.session import run_dir
from tidelog.sources.logs import read_log_stream
from tidelog.streaming.jobs import amount_reason, list_failures
from tidelog.streaming.records import (
    AVAILABLE_NOW, LIVE, in_log_order, mark_seen, mark_times, new_records, partition_times, run_batches, seen_offsets, with_carried_time,
)
from tidelog.streaming.sinks import committed_batches, write_batch
from tidelog.streaming.tables import MOST_PARTS, LiveTable, read_live_table

RETENTION = "1 day"
LOG_KEY = ["topic", "partition", "key", "window_start", "window_end"]


def _still_open(windows: DataFrame, times: DataFrame, retention: str) -> DataFrame:
    timed = windows.join(F.broadcast(times.withColumnRenamed("time", "stream_time")), ["topic", "partition"])
    return timed.filter(~late_flag(retention)).drop("stream_time")


def count_clicks_by_window(spark: SparkSession, source_dir: str, registry_df: DataFrame, folder: str, checkpoint: str,
                           size: str = "10 seconds", slide: str = "2 seconds", retention: str = RETENTION,
                           each_record: bool = True, trigger: dict = LIVE, max_files: int | None = None,
                           most_parts: int = MOST_PARTS) -> StreamingQuery:
    """One update per click and window open to it: the key's clicks in that window so
    far, in the topic ``folder/changes`` (keys as they are, 8-byte big-endian counts).
    Without ``each_record`` a commit publishes each changed window once.

    Only counts of open windows are kept (``folder/windows``); closed ones go when
    the table's parts are merged. Undecodable values go to the quarantine.
    """
    seen, times = seen_offsets(folder), partition_times(folder)
    windows = LiveTable(f"{folder}/windows", LOG_KEY, {"clicks": "sum(clicks)"}, most_parts=most_parts)

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_topic(batch, registry_df, CLICKS[1]).filter("value is not null").select(
            "topic", "partition", "offset", "timestamp", "key", "rec.reason")
        records = new_records(decoded, seen, batch_id, batch).persist()
        list_failures(records, "reason", folder, batch_id)  # first, as it fills the cache in one pass
        counted = records.filter("reason is null and key is not null").drop("reason")
        placed = assign_windows(with_carried_time(counted, times, batch_id), size, slide)
        placed = placed.filter(~late_flag(retention)).drop("stream_time")
        if each_record:
            # dealt out by window once, both to number the rows and to count them
            placed = placed.repartition(*LOG_KEY).persist()
            part = placed.select(*LOG_KEY, F.lit(1).cast("long").alias("clicks"))
        else:
            part = placed.groupBy(*LOG_KEY).agg(F.count(F.lit(1)).alias("clicks")).persist()
        # a window bounds the rows of one key, so they are numbered in one sort
        nth = F.row_number().over(Window.partitionBy(*LOG_KEY).orderBy("offset")).cast("long")
        before, changes = windows.rows(spark, batch_id), placed.withColumn("clicks", nth) if each_record else part
        if before is not None:
            before = before.withColumnRenamed("clicks", "__before")
            changes = changes.join(before, LOG_KEY, "left").withColumn(
                "clicks", F.col("clicks") + F.coalesce("__before", F.lit(0))).drop("__before")
        write_batch(changes.withColumn("value", P.encode_int64("clicks")).drop("clicks"), f"{folder}/changes", batch_id)
        mark_times(counted, times, batch_id)
        windows.commit(part, batch_id, lambda rows: _still_open(rows, times.rows(spark), retention))
        mark_seen(records, seen, batch_id)
        part.unpersist()
        placed.unpersist()
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, CLICKS[0], max_files), each, checkpoint, trigger)


def count_amounts_by_window(spark: SparkSession, source_dir: str, folder: str, checkpoint: str, size: str = "20 seconds",
                            retention: str = RETENTION, trigger: dict = LIVE, max_files: int | None = None) -> StreamingQuery:
    """Amount records per key and window (``folder/counts``). Each record is either
    counted or, if its window is closed to it, listed in ``folder/dropped``.

    Batches add to the counts without reading them, so the only state is the record
    time of each partition and the offsets seen.
    """
    seen, times = seen_offsets(folder), partition_times(folder)
    counts = LiveTable(f"{folder}/counts", ["key", "window_start"], {"records": "sum(records)"})

    def each(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, seen, batch_id).withColumn("reason", amount_reason()).persist()
        counted = records.filter("reason is null and key is not null and value is not null").select(
            "topic", "partition", "offset", "timestamp", "key")
        placed = assign_windows(with_carried_time(counted, times, batch_id), size).withColumn("late", late_flag(retention)).persist()
        counts.commit(placed.filter("not late").select("key", "window_start", F.lit(1).cast("long").alias("records")), batch_id)
        write_batch(in_log_order(placed.filter("late").drop("late", "stream_time")), f"{folder}/dropped", batch_id)
        list_failures(records, "reason", folder, batch_id)
        mark_times(counted, times, batch_id)
        mark_seen(batch, seen, batch_id)
        placed.unpersist()
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, AMOUNTS[0], max_files), each, checkpoint, trigger)


# ------------------------------------------------- jobs of (spark, data_dir)


def window_changes(spark: SparkSession, data_dir: str, job: str, each_record: bool) -> DataFrame:
    """The updates that the windowed click count publishes by the end of the log."""
    base = run_dir(spark, job)
    count_clicks_by_window(spark, data_dir, registry(spark, data_dir), base, f"{base}/checkpoint", each_record=each_record,
                           trigger=AVAILABLE_NOW)
    return committed_batches(spark, f"{base}/changes").withColumn("clicks", P.decode_int64("value"))


def hopping_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed click count's updates: one per record and open window."""
    changes = window_changes(spark, data_dir, "hopping_count_changelog_stream", True)
    return changes.select(P.decode_utf8("key").alias("agent"), "window_start", "partition", F.col("offset").alias("log_offset"), "clicks")


def click_hopping_count_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per agent in 10 s windows every 2 s, late ones accepted for a day: the
    last published update of each window."""
    changes = window_changes(spark, data_dir, "click_hopping_count_by_agent", False)
    window = ["key", "window_start", "window_end"]
    # dealt out by window, the updates of all its partitions meet in one shuffle
    last = changes.repartition(*window).groupBy(*LOG_KEY).agg(F.max("clicks").alias("clicks"))
    return last.groupBy(*window).agg(F.sum("clicks").alias("clicks")).select(
        P.decode_utf8("key").alias("agent"), "window_start", "window_end", "clicks")


def late_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount records per product in 20 s windows, late ones accepted for a day."""
    base = run_dir(spark, "late_updates_stream")
    count_amounts_by_window(spark, data_dir, base, f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    return read_live_table(spark, f"{base}/counts").select(P.decode_utf8("key").alias("key_text"), "window_start", "records")
