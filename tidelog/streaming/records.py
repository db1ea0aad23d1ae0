"""What a stream over a log carries from batch to batch: which offsets it has seen,
and how far each partition's record time has come.

Seen offsets are bitmaps, one for each 32,768 offsets of a partition, so copies of a
record count once in whatever batch they arrive, and the state grows by one bit an
offset instead of one entry a record. A partition's time is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.windows import with_stream_time
from tidelog.streaming.tables import LiveTable

LIVE = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}
POSITION = ["topic", "partition", "offset"]
BLOCK = ["topic", "partition", "block"]


def run_batches(stream: DataFrame, each, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Hand every micro-batch to ``each(batch, batch_id)``. A trigger that ends
    by itself is waited for."""
    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def seen_offsets(folder: str) -> LiveTable:
    return LiveTable(f"{folder}/seen", BLOCK, {"bits": "bitmap_or_agg(bits)"})


def new_records(batch: DataFrame, seen: LiveTable, batch_id: int, source: DataFrame | None = None) -> DataFrame:
    """The records of ``batch`` that no earlier batch held, one row each. Given the
    ``source`` that ``batch`` was decoded from, nothing is decoded just to find the
    offsets."""
    spark = batch.sparkSession
    placed = batch.withColumn("block", F.bitmap_bucket_number("offset"))
    old, records = seen.rows(spark, batch_id), placed.dropDuplicates(POSITION)
    if old is None:
        return records.drop("block")
    lowest = (source or batch).agg(F.min(F.bitmap_bucket_number("offset"))).first()[0]
    byte = F.expr("cast(conv(hex(substring(bits, cast(bitmap_bit_position(offset) div 8 as int) + 1, 1)), 16, 10) as int)")
    known = F.expr("shiftright(byte, cast(bitmap_bit_position(offset) % 8 as int)) & 1")
    return (records.join(old.filter(F.col("block") >= F.lit(lowest)), BLOCK, "left").withColumn("byte", byte)
            .filter(F.coalesce(known, F.lit(0)) == 0).drop("block", "bits", "byte"))


def mark_seen(batch: DataFrame, seen: LiveTable, batch_id: int) -> None:
    bits = batch.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
    seen.commit(bits, batch_id)


def partition_times(folder: str) -> LiveTable:
    return LiveTable(f"{folder}/times", ["topic", "partition"], {"time": "max(time)"})


def with_carried_time(records: DataFrame, times: LiveTable, batch_id: int) -> DataFrame:
    """Adds ``stream_time``: the largest record time among the partition's earlier
    records, those of earlier batches included."""
    timed, before = with_stream_time(records), times.rows(records.sparkSession, batch_id)
    if before is None:
        return timed
    # one row for each partition of the log: a bounded broadcast
    timed = timed.join(F.broadcast(before), ["topic", "partition"], "left")
    return timed.withColumn("stream_time", F.greatest("stream_time", "time")).drop("time")


def mark_times(records: DataFrame, times: LiveTable, batch_id: int) -> None:
    times.commit(records.select("topic", "partition", F.col("timestamp").alias("time")), batch_id)


def in_log_order(records: DataFrame) -> DataFrame:
    """``records`` in offset order within each partition, from the first task to the
    last. A partition spreads over as many tasks as its share of the rows."""
    return records.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION)
