"""Jobs over the text topic (``app.messages``: 4-byte int keys, UTF-8 text values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.functions.text import consumer_line
from tidelog.operators.publish import write_lines
from tidelog.plans.common import TEXTS, publish
from tidelog.session import run_dir
from tidelog.plans.sql_fragments import be_int32
from tidelog.sources.logs import read_log

# Each text record labelled 'Message_' and its big-endian int key.
MESSAGE_LABELS_SQL = f"""
SELECT topic, "partition", log_offset, key_int, 'Message_' || CAST(key_int AS VARCHAR) AS label
FROM (SELECT DISTINCT topic, "partition", "offset" AS log_offset, {be_int32("key")} AS key_int FROM text_log)
"""


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct text records with key_int and value_text decoded."""
    return (
        read_log(spark, data_dir, TEXTS[0]).distinct()
        .withColumn("key_int", P.decode_int32("key"))
        .withColumn("value_text", P.decode_utf8("value"))
    )


def primitive_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary key and value as a big-endian int and UTF-8 text, with flags."""
    r = text_records(spark, data_dir)
    return r.select(
        "topic", "partition", F.col("offset").alias("log_offset"), "key_int",
        (F.col("key").isNull() | (P.byte_length("key") == 4)).alias("key_ok"),
        "value_text", F.coalesce(P.is_valid_utf8("value"), F.lit(True)).alias("value_ok"),
    )


def string_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record labelled 'Message_' followed by its integer key."""
    r = text_records(spark, data_dir)
    return r.select("topic", "partition", F.col("offset").alias("log_offset"), "key_int",
                    P.prefix("Message_", F.col("key_int")).alias("label"))


def text_log_consume(spark: SparkSession, data_dir: str, lines_folder: str | None = None) -> DataFrame:
    """Every record from the earliest offset rendered as a consumer line; the
    lines are also written to a text output."""
    r = text_records(spark, data_dir)
    out = r.select("topic", "partition", F.col("offset").alias("log_offset"), "key_int", "value_text")
    out = out.withColumn("line", consumer_line(F.col("topic"), F.col("partition"), F.col("log_offset"),
                                               F.col("key_int"), F.col("value_text")))
    write_lines(out, lines_folder or run_dir(spark, "text_log_consume"))
    return out


def text_log_publish(spark: SparkSession, data_dir: str, topic: str = "app.messages.copy",
                     num_partitions: int = 2) -> DataFrame:
    """Publish the decoded text records to a new topic; report placements."""
    r = text_records(spark, data_dir)
    records = r.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
        P.encode_int32("key_int").alias("key"), P.encode_utf8("value_text").alias("value"))
    placed = publish(records, "text_log_publish", topic, num_partitions)
    return placed.select("source_partition", "source_offset", "topic", "partition",
                         F.col("offset").alias("log_offset"), "timestamp", "key", "value")
