"""Shared pieces of the jobs: topic names, decoded topics, publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.ingest import decode_topic
from tidelog.operators.ordered import offset_block
from tidelog.operators.publish import next_offsets, place_records, write_topic
from tidelog.session import run_dir
from tidelog.sources.logs import read_log, read_table

# (export table, topic) of each log
CLICKS = ("click_log", "web.clicks")
ORDERS = ("order_log", "shop.orders")
RETAILERS = ("retailer_log", "shop.retailers")
AMOUNTS = ("amount_log", "shop.amounts")
TEXTS = ("text_log", "app.messages")
REGISTRY = "schema_registry"


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def decoded(spark: SparkSession, data_dir: str, log: tuple[str, str], where: Column | None = None) -> DataFrame:
    """The log with ``rec``: its values decoded under the topic's schemas.

    ``where`` filters records before decoding, so they are never decoded and
    the filter reaches the Parquet scan.
    """
    table, topic = log
    records = read_log(spark, data_dir, table)
    if where is not None:
        records = records.filter(where)
    return decode_topic(records, registry(spark, data_dir), topic)


def good_records(rows: DataFrame, job: str | None) -> DataFrame:
    """The rows whose ``reason`` is null, without that column.

    Given a ``job``, the rows are written once to a new run folder of it, and
    the failing ones are listed with position and reason in ``quarantine``
    beside them, so that values are decoded once for both. ``rows`` have
    ``topic``, ``partition`` and ``offset``.
    """
    if job:
        spark, folder = rows.sparkSession, run_dir(rows.sparkSession, job)
        rows.write.parquet(f"{folder}/records")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/records")
        rows.filter("reason is not null").select(
            "topic", "partition", F.col("offset").alias("log_offset"), F.lit("value").alias("part"), "reason",
        ).distinct().write.parquet(f"{folder}/quarantine")
    return rows.filter("reason is null").drop("reason")


def decoded_records(spark: SparkSession, data_dir: str, log: tuple[str, str], fields: dict[str, str],
                    keep_null_values: bool = False, extra: list[Column] | None = None,
                    job: str | None = None) -> DataFrame:
    """Distinct records whose value decodes (and null values when asked), with
    the envelope and the chosen fields ``{output name: record field}``. Given a
    ``job``, the others go to its quarantine."""
    d = decoded(spark, data_dir, log, None if keep_null_values else F.col("value").isNotNull())
    cols = [F.col(f"rec.{src}").alias(name) for name, src in fields.items()]
    rows = d.select("topic", "partition", "offset", "timestamp", "key", *cols, *(extra or []), "rec.reason")
    return good_records(rows, job).distinct()


def publish(records: DataFrame, job: str, topic: str, num_partitions: int, order: list | None = None,
            block: Column | None = None, compression: str = "snappy") -> DataFrame:
    """Place ``records`` on ``topic`` in a new run folder, write it once, and return
    what was written (the delivery report of the publish).

    ``records`` name their ``source_partition`` and ``source_offset``. Offsets rise in
    that order, or in ``order``. They are numbered in blocks of each source partition,
    so a hot target partition is the work of many tasks.
    """
    spark = records.sparkSession
    folder = f"{run_dir(spark, job)}/{topic}"
    source = ["source_partition", "source_offset"]
    if order is None:
        order, block = source, F.struct("source_partition", offset_block("source_offset").alias("block"))
    placed = place_records(records, topic, num_partitions, order, block, [F.col(c) for c in source],
                           existing=next_offsets(spark, folder))
    write_topic(placed, folder, compression=compression)
    return spark.read.schema(placed.schema).parquet(folder)


def written(df: DataFrame, job: str, write) -> DataFrame:
    """Checkpoint ``df``, hand it to ``write(df, folder)`` with a new run
    folder, and return it: the output and the written copy are the same rows."""
    df = df.checkpoint()
    write(df, run_dir(df.sparkSession, job))
    return df
