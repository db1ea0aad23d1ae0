"""Continuous jobs over log folders with Structured Streaming.

Each job reads a log folder as a stream from the earliest offset. Its checkpoint holds
the progress, its folder the output, the quarantine and what it carries from batch to
batch (:mod:`tidelog.streaming.records`). Reusing both resumes where the job stopped;
new ones replay the log from the start. A batch that runs again after a failure finds
everything as it was before that batch, so records are neither lost nor repeated.

``trigger`` selects how the job runs: ``LIVE`` commits every 10 seconds,
``AVAILABLE_NOW`` processes everything present and stops. The functions of
``(spark, data_dir)`` run a job to completion in a new folder under the cluster's
shared folder and return its final output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import primitives as P
from tidelog.operators.ingest import decode_topic, int_value_ok
from tidelog.plans.common import AMOUNTS, CLICKS, ORDERS, registry
from tidelog.plans.orders import stream_view
from tidelog.session import run_dir, shared_dir
from tidelog.sources.logs import read_log_stream
from tidelog.streaming.records import AVAILABLE_NOW, LIVE, in_log_order, mark_seen, new_records, run_batches, seen_offsets
from tidelog.streaming.sinks import committed_batches, write_batch
from tidelog.streaming.tables import LiveTable, read_live_table

# Every amount record once, as the stream delivers it by its end.
AMOUNT_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset" AS log_offset, "timestamp", key, value FROM amount_log
"""


def list_failures(records: DataFrame, reason: str, folder: str, batch_id: int) -> None:
    """Add the records with a ``reason`` to the job's quarantine."""
    write_batch(records.filter(F.col(reason).isNotNull()).select(
        "topic", "partition", F.col("offset").alias("log_offset"), F.lit("value").alias("part"),
        F.col(reason).alias("reason")), f"{folder}/quarantine", batch_id)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return committed_batches(spark, f"{folder}/quarantine").drop("batch")


def amount_reason() -> F.Column:
    """Why an amount can't be read: its value is neither null nor 4 bytes."""
    return F.when(~int_value_ok(), F.lit("bad_value"))


# ------------------------------------------------------------------ jobs


def mirror_log(spark: SparkSession, source_dir: str, table: str, folder: str, checkpoint: str,
               topic: str | None = None, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
               ) -> StreamingQuery:
    """Copy a log stream unchanged, copies of records removed, into the topic
    folder ``folder/records``, each partition in offset order."""
    seen = seen_offsets(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = in_log_order(new_records(batch, seen, batch_id))
        write_batch(records.withColumn("topic", F.lit(topic)) if topic else records, f"{folder}/records", batch_id)
        mark_seen(batch, seen, batch_id)

    return run_batches(read_log_stream(spark, source_dir, table, max_files), each, checkpoint, trigger)


def increment_amounts(spark: SparkSession, source_dir: str, folder: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW, max_files: int | None = None) -> StreamingQuery:
    """Stream job: every amount + 1 (wrapping) to the topic ``folder/records``, same
    keys and 4-byte values; malformed values to the quarantine. Each row names the
    topic, partition and offset of the record it came from."""
    seen = seen_offsets(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, seen, batch_id).withColumn("reason", amount_reason()).persist()
        value = P.encode_int32(P.increment_int32(P.decode_int32("value")))
        good = records.filter("reason is null").drop("reason").withColumn("value", value)
        write_batch(in_log_order(good), f"{folder}/records", batch_id)
        list_failures(records, "reason", folder, batch_id)
        mark_seen(batch, seen, batch_id)
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, AMOUNTS[0], max_files), each, checkpoint, trigger)


def count_clicks(spark: SparkSession, source_dir: str, registry_df: DataFrame, folder: str, checkpoint: str,
                 trigger: dict = LIVE, max_files: int | None = None) -> StreamingQuery:
    """Running click count per record key. Each commit publishes the keys whose
    count changed to the changelog topic ``folder/changes`` (UTF-8 keys, 8-byte
    big-endian counts); undecodable values go to the quarantine."""
    seen, counts = seen_offsets(folder), LiveTable(f"{folder}/counts", ["key"], {"clicks": "sum(clicks)"})

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_topic(batch, registry_df, CLICKS[1]).filter("value is not null").select(
            "topic", "partition", "offset", "key", "rec.reason")
        records = new_records(decoded, seen, batch_id).persist()
        part = records.filter("reason is null and key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("clicks"))
        before = counts.rows(spark, batch_id)
        new = part if before is None else part.join(before.withColumnRenamed("clicks", "__before"), "key", "left").select(
            "key", (F.col("clicks") + F.coalesce("__before", F.lit(0))).alias("clicks"))
        write_batch(new.select("key", P.encode_int64("clicks").alias("value"), F.current_timestamp().alias("timestamp")),
                    f"{folder}/changes", batch_id)
        list_failures(records, "reason", folder, batch_id)
        counts.commit(part, batch_id)
        mark_seen(batch, seen, batch_id)
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, CLICKS[0], max_files), each, checkpoint, trigger)


def materialize_orders_per_product(spark: SparkSession, source_dir: str, registry_df: DataFrame, folder: str,
                                   checkpoint: str, name: str | None = None, trigger: dict = LIVE,
                                   max_files: int | None = None) -> StreamingQuery:
    """Keep the orders per product and 20 s window as the live table
    ``folder/table``. After each commit it equals the query over everything read so
    far. Under ``name`` it is also in the catalog."""
    seen = seen_offsets(folder)
    table = LiveTable(f"{folder}/table", ["product", "window_start", "window_end"], {"orders": "sum(orders)"}, name=name)

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_topic(batch, registry_df, ORDERS[1]).filter("value is not null").select(
            "topic", "partition", "offset", "timestamp", "rec.product", "rec.reason")
        records = new_records(decoded, seen, batch_id).persist()
        table.commit(records.filter("reason is null").select(
            "product", F.window("timestamp", "20 seconds").alias("w"), F.lit(1).cast("long").alias("orders")).select(
            "product", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders"), batch_id)
        list_failures(records, "reason", folder, batch_id)
        mark_seen(batch, seen, batch_id)
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, ORDERS[0], max_files), each, checkpoint, trigger)


# ------------------------------------------------- jobs of (spark, data_dir)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount topic read as a checkpointed stream to its end: every record once."""
    base = run_dir(spark, "stream_source")
    mirror_log(spark, data_dir, AMOUNTS[0], base, f"{base}/checkpoint")
    return committed_batches(spark, f"{base}/records").select(
        "topic", "partition", F.col("offset").alias("log_offset"), "timestamp", "key", "value")


def stream_sink(spark: SparkSession, data_dir: str, topic: str = "web.clicks.mirror") -> DataFrame:
    """The click stream written continuously to a mirror topic folder."""
    base = f"{run_dir(spark, 'stream_sink')}/{topic}"
    mirror_log(spark, data_dir, CLICKS[0], base, f"{base}/checkpoint", topic=topic)
    return committed_batches(spark, f"{base}/records").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "partition", F.col("offset").alias("log_offset"), "timestamp", "key", "value")


def amount_stream_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream increment job run to the end of the log; its output topic."""
    base = run_dir(spark, "amount_stream_increment")
    increment_amounts(spark, data_dir, base, f"{base}/checkpoint")
    return committed_batches(spark, f"{base}/records").select(
        "topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
        P.decode_utf8("key").alias("key_text"), P.decode_int32("value").alias("amount"))


def app_folder(spark: SparkSession, app_id: str) -> str:
    """State, progress and output of one application id."""
    return f"{shared_dir(spark)}/apps/{app_id}"


def run_click_count(spark: SparkSession, data_dir: str, app_id: str, trigger: dict = AVAILABLE_NOW,
                    max_files: int | None = None) -> DataFrame:
    """Run (or resume) the click count under ``app_id``; return its table."""
    base = app_folder(spark, app_id)
    count_clicks(spark, data_dir, registry(spark, data_dir), base, f"{base}/checkpoint", trigger, max_files)
    return read_live_table(spark, f"{base}/counts").select(P.decode_utf8("key").alias("agent"), "clicks")


def resume_or_replay(spark: SparkSession, data_dir: str, app_id: str | None = None) -> DataFrame:
    """The click count under an application id: an existing id resumes from
    its checkpoint, a new id replays the topic from the earliest offset."""
    return run_click_count(spark, data_dir, app_id or f"click-count-{uuid.uuid4().hex}")


def click_count_by_agent_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running click count as deployed: a checkpointed stream publishing
    changed counts; returns the final table of the published changelog."""
    return resume_or_replay(spark, data_dir)


def orders_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The orders-per-product table under ``name`` after the stream has consumed
    all input. Any session of the application reads it by that name, and any
    application that shares the folder with ``read_live_table``."""
    base = run_dir(spark, name)
    materialize_orders_per_product(spark, data_dir, registry(spark, data_dir), base, f"{base}/checkpoint", name, AVAILABLE_NOW)
    return spark.table(name)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous orders-per-product query kept as the table ``top_products``."""
    return orders_table(spark, data_dir, "top_products")


def orders_per_product_20s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per product in 20 s windows: the order stream as SQL view ``orders``, and
    the count as the table ``orders_per_product``, kept current as orders arrive."""
    stream_view(spark, data_dir)
    return orders_table(spark, data_dir, "orders_per_product")
