"""The record envelope from Kafka instead of log exports.

Spark's Kafka source already returns ``topic, partition, offset, timestamp,
key, value``, so the jobs run unchanged on it. It needs the spark-sql-kafka
package on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_kafka(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Every record of ``topics`` from the earliest offset, as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select(*ENVELOPE_COLUMNS)
    )


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str],
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """``topics`` as a stream starting at the earliest offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*ENVELOPE_COLUMNS)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Append ``key`` and ``value`` columns to a topic (at-least-once)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
