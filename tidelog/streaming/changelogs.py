"""Changelog topics read continuously as live tables, whose changes are published.

A key's record with the highest offset wins and a null value deletes the key. The
table is kept as parts (:mod:`tidelog.streaming.tables`): a commit adds each key's last
record of the batch. Every record is published as a change, deletes included, so that
replaying the published topic gives the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import primitives as P
from tidelog.functions.avro import upgraded_wire
from tidelog.operators.ingest import decode_topic, subject_of
from tidelog.plans.common import AMOUNTS, RETAILERS, registry
from tidelog.session import run_dir
from tidelog.sources.logs import read_log_stream
from tidelog.sources.registry import latest_schema, subject_versions
from tidelog.streaming.jobs import amount_reason, list_failures
from tidelog.streaming.records import AVAILABLE_NOW, LIVE, in_log_order, mark_seen, new_records, run_batches, seen_offsets
from tidelog.streaming.sinks import committed_batches, write_batch
from tidelog.streaming.tables import LiveTable, read_live_table

LAST = {"row": "max_by(row, at)", "at": "max(at)"}


def last_records(folder: str, key: str, shown: str, name: str | None = None) -> LiveTable:
    """Each key's last record as ``row`` (null if it is a delete) and its place ``at``."""
    return LiveTable(folder, [key], LAST, f"{shown} FROM {{table}} WHERE row IS NOT NULL", name)


def _drop_deleted(rows: DataFrame) -> DataFrame:
    return rows.filter("row is not null")


def publish_amount_table(spark: SparkSession, source_dir: str, folder: str, checkpoint: str, name: str | None = None,
                         trigger: dict = LIVE, max_files: int | None = None) -> StreamingQuery:
    """The amount topic as a live table of amounts plus one (``folder/table``), and its
    changes as a topic with 4-byte big-endian values (``folder/changes``)."""
    seen = seen_offsets(folder)
    table = last_records(f"{folder}/table", "key", "SELECT make_valid_utf8(cast(key AS string)) AS key_text, row.amount, "
                         "at.partition, at.offset AS log_offset, row.timestamp", name)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, seen, batch_id).withColumn("reason", amount_reason()).persist()
        changes = records.filter("reason is null and key is not null").drop("reason").withColumn(
            "amount", P.increment_int32(P.decode_int32("value")))
        write_batch(in_log_order(changes.withColumn("value", P.encode_int32("amount")).drop("amount")), f"{folder}/changes", batch_id)
        list_failures(records, "reason", folder, batch_id)
        row = F.when(F.col("amount").isNotNull(), F.struct("amount", "timestamp"))
        table.commit(changes.select("key", row.alias("row"), F.struct("offset", "partition").alias("at")), batch_id, _drop_deleted)
        mark_seen(batch, seen, batch_id)
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, AMOUNTS[0], max_files), each, checkpoint, trigger)


def _retailer_records(batch: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Decoded retailer records: position, key, ``row`` (null for a delete), reason."""
    row = F.struct("timestamp", F.col("rec.retailerId").alias("retailer_id"), "rec.name",
                   F.col("rec.retailPrice").alias("retail_price"), "rec.location")
    decoded = decode_topic(batch, registry_df, RETAILERS[1])
    return decoded.select("topic", "partition", "offset", "timestamp", "key", "value", P.decode_int32("key").alias("key_id"),
                          F.when(F.col("value").isNotNull() & F.col("rec.reason").isNull(), row).alias("row"),
                          "rec.schema_id", "rec.reason")


def publish_retailer_table(spark: SparkSession, source_dir: str, registry_df: DataFrame, folder: str, checkpoint: str,
                           name: str | None = None, trigger: dict = LIVE, max_files: int | None = None) -> StreamingQuery:
    """The retailer topic as a live table (``folder/table``), and its changes as an Avro
    topic under the latest schema (``folder/changes``). A value already written under
    it stays as it is; an older one gets the new fields' defaults."""
    seen = seen_offsets(folder)
    versions, _ = subject_versions(registry_df, subject_of(RETAILERS[1]))
    latest, _ = latest_schema(registry_df, subject_of(RETAILERS[1]))
    table = last_records(f"{folder}/table", "key_id", "SELECT row.timestamp AS rowtime, key_id AS rowkey, row.retailer_id AS retailerid, "
                         "row.name, row.retail_price AS retailprice, row.location", name)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = new_records(_retailer_records(batch, registry_df), seen, batch_id).persist()
        included = records.filter("reason is null and key_id is not null")
        value = upgraded_wire(F.col("value"), F.col("schema_id"), versions, latest)
        write_batch(in_log_order(included.select("topic", "partition", "offset", "timestamp", "key", value.alias("value"))),
                    f"{folder}/changes", batch_id)
        list_failures(records, "reason", folder, batch_id)
        table.commit(included.select("key_id", "row", F.struct("offset", "partition").alias("at")), batch_id, _drop_deleted)
        mark_seen(batch, seen, batch_id)
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, RETAILERS[0], max_files), each, checkpoint, trigger)


def _groups(rows: DataFrame) -> DataFrame:
    """The group in which a live retailer counts: location and 20 s window of its last record."""
    return rows.filter("row.location is not null").select(
        F.window("row.timestamp", "20 seconds").start.alias("window_start"), F.col("row.location").alias("location"), "row", "at")


def count_retailers_per_location(spark: SparkSession, source_dir: str, registry_df: DataFrame, folder: str, checkpoint: str,
                                 name: str | None = None, trigger: dict = LIVE, max_files: int | None = None) -> StreamingQuery:
    """Live retailers per location and 20 s window of their last record, kept current
    in ``folder/groups``; every changed group is published to ``folder/changes``, with
    0 retailers once it is empty.

    A retailer's new record changes the group that it leaves and the one that it
    enters. Both are counted again over the live retailers; the others stay.
    """
    seen = seen_offsets(folder)
    table = last_records(f"{folder}/retailers", "key_id", "SELECT key_id, row, at")
    groups = LiveTable(f"{folder}/groups", ["window_start", "location"], {"last": "max_by(last, batch)", "batch": "max(batch)"},
                       "SELECT window_start, location, last.retailers, last.name FROM {table} WHERE last.retailers > 0", name)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = new_records(_retailer_records(batch, registry_df), seen, batch_id).persist()
        included = records.filter("reason is null and key_id is not null")
        part = included.select("key_id", "row", F.struct("offset", "partition").alias("at"))
        before = table.rows(spark, batch_id)
        # deleted retailers stay in the table until the groups that they left are counted
        table.commit(part, batch_id, _drop_deleted)
        after = table.rows(spark, batch_id + 1)
        touched = _groups(after.join(part.select("key_id").distinct(), "key_id", "left_semi").filter("row is not null"))
        if before is not None:
            touched = touched.unionByName(_groups(before.join(part.select("key_id").distinct(), "key_id", "left_semi")))
        touched = touched.select("window_start", "location").distinct()
        newest = F.struct("row.timestamp", "at.partition", "at.offset")
        counted = _groups(_drop_deleted(after)).groupBy("window_start", "location").agg(
            F.count(F.lit(1)).alias("retailers"), F.max_by("row.name", newest).alias("name"))
        changes = touched.join(counted, ["window_start", "location"], "left").fillna(0, ["retailers"]).persist()
        write_batch(changes, f"{folder}/changes", batch_id)
        list_failures(records, "reason", folder, batch_id)
        groups.commit(changes.select("window_start", "location", F.struct("retailers", "name").alias("last"), F.lit(batch_id).alias("batch")),
                      batch_id, lambda rows: rows.filter("last.retailers > 0"))
        mark_seen(batch, seen, batch_id)
        changes.unpersist()
        records.unpersist()

    return run_batches(read_log_stream(spark, source_dir, RETAILERS[0], max_files), each, checkpoint, trigger)


# ------------------------------------------------- jobs of (spark, data_dir)


def amount_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of amounts plus one after all input."""
    base = run_dir(spark, "amount_table_stream")
    publish_amount_table(spark, data_dir, base, f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    return read_live_table(spark, f"{base}/table")


def amount_table_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest amount of each product plus one; every change is published and
    malformed values go to the quarantine."""
    return amount_table_stream(spark, data_dir).select("key_text", "amount")


def retailer_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published changes of the live retailer table."""
    base = run_dir(spark, "retailer_table_stream")
    publish_retailer_table(spark, data_dir, registry(spark, data_dir), base, f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    return committed_batches(spark, f"{base}/changes").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp", "key", "value")


def retailers_per_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live retailers per location and 20 s window after all input."""
    base = run_dir(spark, "retailers_per_location_stream")
    count_retailers_per_location(spark, data_dir, registry(spark, data_dir), base, f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    return read_live_table(spark, f"{base}/groups")
