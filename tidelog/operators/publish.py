"""Publishing records to a topic folder in the envelope layout.

A topic folder is a Parquet dataset partitioned by ``partition`` holding the
envelope columns. Publishing places each record: equal non-null keys go to one
partition (a hash of the key bytes), null keys are spread by their source
position, and offsets continue after the partition's current end, rising in
the requested source order. Offsets are numbered in blocks of that order, so a
hot partition is numbered by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.ordered import running_count
from tidelog.session import path_exists

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def key_partition(key: Column, num_partitions: int, spread: Sequence[Column]) -> Column:
    """Partition of a record: hash of the key bytes, or of ``spread`` for a null key."""
    n = F.lit(num_partitions)
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), n)).otherwise(F.pmod(F.xxhash64(*spread), n)).cast("int")


def next_offsets(spark: SparkSession, folder: str) -> DataFrame | None:
    """(partition, next offset) of an existing topic folder, or None if empty.

    They come from the topic's own records, of which only the offsets are read, so
    an append that stopped half-way can't leave them behind or ahead.
    """
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).groupBy("partition").agg((F.max("offset") + 1).alias("__next"))


def place_records(
    records: DataFrame,
    topic: str,
    num_partitions: int,
    order: Sequence[str | Column],
    block: Column,
    spread: Sequence[Column],
    existing: DataFrame | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Adds ``topic``, ``partition`` and ``offset`` where each record lands.

    ``records`` needs a ``key`` column (bytes). ``partition`` overrides the
    key hash (e.g. to keep a mirror's source partitions). ``existing`` is the
    result of :func:`next_offsets` for appending after earlier records.
    """
    part = partition if partition is not None else key_partition(F.col("key"), num_partitions, spread)
    placed = records.withColumn("__p", part)
    placed = running_count(placed, ["__p"], order, block, "__rank")
    if existing is not None:
        # one row per topic partition: a bounded broadcast
        placed = placed.join(F.broadcast(existing.withColumnRenamed("partition", "__p")), "__p", "left")
        base = F.coalesce(F.col("__next"), F.lit(0))
    else:
        base = F.lit(0)
    return (
        placed.withColumn("topic", F.lit(topic))
        .withColumn("partition", F.col("__p"))
        .withColumn("offset", (base + F.col("__rank") - 1).cast("long"))
        .drop("__p", "__rank", "__next")
    )


def write_topic(placed: DataFrame, folder: str, compression: str = "snappy", mode: str = "append") -> None:
    """Write placed records to a topic folder, one sub-folder per partition.

    Every task writes its rows as offset-ordered runs into the partition
    folders, without another shuffle; no single task writes a whole
    partition. Columns besides the envelope, such as a record's source, stay.
    """
    (
        placed.sortWithinPartitions("partition", "offset")
        .write.mode(mode)
        .option("compression", compression)
        .partitionBy("partition")
        .parquet(folder)
    )


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """A topic folder written by :func:`write_topic`, as envelope rows."""
    return spark.read.parquet(folder).select(*ENVELOPE_COLUMNS)


def write_lines(lines: DataFrame, folder: str, line: str = "line") -> None:
    """Write one text line per row (a text sink)."""
    lines.select(F.col(line).alias("value")).write.mode("append").text(folder)
