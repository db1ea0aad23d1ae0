"""Jobs over the amount topic (``shop.amounts``: UTF-8 product keys, 4-byte
big-endian int values; a null value deletes the product), read both as a stream
of facts and as a changelog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.functions.text import printer_line
from tidelog.operators.counts import count_by
from tidelog.operators.ingest import int_value_ok, int_value_quarantine
from tidelog.operators.tables import latest_by_key
from tidelog.operators.windows import with_retention
from tidelog.operators.publish import write_lines
from tidelog.plans.common import AMOUNTS, publish, written
from tidelog.plans.sql_fragments import be_int32, plus_one_int32
from tidelog.session import run_dir
from tidelog.sources.logs import read_log

LATE_WINDOW = "20 seconds"
RETENTION = "1 day"

_V = be_int32("value")

# Records per key bytes: distinct positions with a key and a 4-byte value.
RECORDS_PER_KEY_SQL = """
SELECT decode(key) AS key_text, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM amount_log
      WHERE key IS NOT NULL AND octet_length(value) = 4)
GROUP BY key
"""

# The latest record per key bytes, absent when it is a tombstone.
LATEST_AMOUNT_BYTES_SQL = """
SELECT key, value, "partition", "offset" AS log_offset, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM amount_log WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

# Each null or 4-byte amount and the amount plus one, wrapping.
AMOUNT_INCREMENTS_SQL = f"""
SELECT topic, "partition", log_offset, amount_in, {plus_one_int32("amount_in")} AS amount_out
FROM (SELECT DISTINCT topic, "partition", "offset" AS log_offset, {_V} AS amount_in
      FROM amount_log WHERE value IS NULL OR octet_length(value) = 4)
"""

_STATE = """
SELECT key, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM amount_log WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 4))
WHERE rn = 1
"""

# The live amount table, each latest amount plus one.
INCREMENTED_AMOUNT_TABLE_SQL = f"""
SELECT decode(key) AS key_text, {plus_one_int32(_V)} AS amount
FROM ({_STATE}) WHERE value IS NOT NULL
"""

# Every key's current state plus one; tombstones give null and deleted.
MAPPED_AMOUNT_STATE_SQL = f"""
SELECT decode(key) AS key_text, CASE WHEN value IS NOT NULL THEN {plus_one_int32(_V)} END AS amount,
       value IS NULL AS deleted
FROM ({_STATE})
"""

# One incremented amount (or null for a delete) per keyed record.
INCREMENT_CHANGELOG_SQL = f"""
SELECT decode(key) AS key_text, "partition", "offset" AS log_offset, "timestamp",
       CASE WHEN value IS NOT NULL THEN {plus_one_int32(_V)} END AS amount
FROM (SELECT DISTINCT * FROM amount_log
      WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 4))
"""

# Keys and amounts re-encoded as UTF-8 and 4-byte big-endian bytes.
REENCODED_AMOUNTS_SQL = f"""
SELECT topic, "partition", log_offset, encode(decode(key)) AS key, v AS value, hex(v) AS value_hex
FROM (SELECT DISTINCT topic, "partition", "offset" AS log_offset, key,
             CASE WHEN value IS NOT NULL THEN
               unhex(lpad(hex(({_V}::BIGINT + 4294967296) % 4294967296), 8, '0')) END AS v
      FROM amount_log WHERE value IS NULL OR octet_length(value) = 4)
"""

# Printer lines '[amounts]: key, amount'.
AMOUNT_LINES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset" AS log_offset,
       '[amounts]: ' || coalesce(decode(key), 'null') || ', ' || coalesce(CAST({_V} AS VARCHAR), 'null') AS line
FROM amount_log WHERE value IS NULL OR octet_length(value) = 4
"""

# Records per key in 20 s windows, dropping records whose window ended more
# than a day before the largest earlier record time of their partition.
LATE_TOLERANT_WINDOW_COUNTS_SQL = """
WITH counted AS (
  SELECT DISTINCT topic, "partition", "offset", key, epoch_us("timestamp") AS t
  FROM amount_log WHERE key IS NOT NULL AND octet_length(value) = 4),
seen AS (
  SELECT *, (t // 20000000) * 20000000 AS ws,
         max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM counted)
SELECT decode(key) AS key_text, to_timestamp(ws // 1000000) AS window_start, count(*) AS records
FROM seen
WHERE stream_time IS NULL OR ws + 20000000 >= stream_time - 86400000000
GROUP BY key, ws
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, AMOUNTS[0])


def amount_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose value is null or 4 bytes, with key_text and amount."""
    return (
        _log(spark, data_dir).filter(int_value_ok()).distinct()
        .withColumn("key_text", P.decode_utf8("key"))
        .withColumn("amount", P.decode_int32("value"))
    )


def amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount records whose value is neither null nor 4 bytes."""
    return int_value_quarantine(_log(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key bytes: non-null keys and 4-byte values, over all time."""
    counted = (
        _log(spark, data_dir)
        .filter(F.col("key").isNotNull() & (P.byte_length("value") == 4))
        .select("topic", "partition", "offset", "key")
        .distinct()
    )
    return count_by(counted, ["key"], "records").select(P.decode_utf8("key").alias("key_text"), "records")


def latest_by_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount log as a table of raw bytes: highest offset per key wins and
    a tombstone deletes."""
    t = latest_by_key(_log(spark, data_dir), ["key"])
    return t.select("key", "value", "partition", F.col("offset").alias("log_offset"), "timestamp")


def int_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount plus one in 32-bit arithmetic, wrapping on overflow."""
    r = amount_records(spark, data_dir)
    return r.select("topic", "partition", F.col("offset").alias("log_offset"), F.col("amount").alias("amount_in"),
                    P.increment_int32("amount").alias("amount_out"))


def _table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null key the highest-offset valid record, tombstones kept."""
    valid = _log(spark, data_dir).filter(int_value_ok())
    return latest_by_key(valid, ["key"], keep_tombstones=True)


def amount_table_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of latest amounts per product, each plus one. Malformed
    values are listed in the job's quarantine."""
    int_value_quarantine(_log(spark, data_dir)).write.parquet(
        f"{run_dir(spark, 'amount_table_increment')}/quarantine")
    live = _table_state(spark, data_dir).filter(F.col("value").isNotNull())
    return live.select(P.decode_utf8("key").alias("key_text"),
                       P.increment_int32(P.decode_int32("value")).alias("amount"))


def table_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key's current state mapped to amount + 1; tombstones pass as null."""
    state = _table_state(spark, data_dir)
    amount = F.when(F.col("value").isNotNull(), P.increment_int32(P.decode_int32("value")))
    return state.select(P.decode_utf8("key").alias("key_text"), amount.alias("amount"),
                        F.col("value").isNull().alias("deleted"))


def amount_table_changelog(spark: SparkSession, data_dir: str, topic: str = "shop.amounts.incremented",
                           num_partitions: int = 4) -> DataFrame:
    """The table increment's changelog: per record the new amount + 1, or null
    for a delete, in log order. It is also published as a topic with the key
    bytes kept, 4-byte values and tombstones for deletes."""
    r = amount_records(spark, data_dir).filter(F.col("key").isNotNull())
    changes = r.select("key", "key_text", "partition", "offset", "timestamp",
                       P.increment_int32("amount").alias("amount")).checkpoint()
    records = changes.select("key", P.encode_int32("amount").alias("value"), "timestamp",
                             F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    publish(records, "amount_table_changelog", topic, num_partitions)
    return changes.select("key_text", "partition", F.col("offset").alias("log_offset"), "timestamp", "amount")


def primitive_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed keys and amounts written back as UTF-8 and 4-byte big-endian bytes."""
    r = amount_records(spark, data_dir)
    value = P.encode_int32("amount")
    return r.select("topic", "partition", F.col("offset").alias("log_offset"),
                    P.encode_utf8("key_text").alias("key"), value.alias("value"), F.hex(value).alias("value_hex"))


def print_sink(spark: SparkSession, data_dir: str, label: str = "amounts") -> DataFrame:
    """Each amount record as the line '[label]: key, amount'."""
    r = amount_records(spark, data_dir)
    out = r.select("topic", "partition", F.col("offset").alias("log_offset"),
                   printer_line(label, F.col("key_text"), F.col("amount")).alias("line"))
    return written(out, "print_sink", lambda df, folder: write_lines(df, f"{folder}/lines"))


def _late_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = (
        _log(spark, data_dir).filter(F.col("key").isNotNull() & (P.byte_length("value") == 4))
        .select("topic", "partition", "offset", "timestamp", "key")
    )
    return with_retention(counted, LATE_WINDOW, None, RETENTION, distinct=True)


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per product in 20 s windows; late records update old windows
    for one day of stream time and are dropped after that. The dropped ones are
    listed in the job's run folder, from the same pass over the log."""
    folder = run_dir(spark, "late_updates")
    flagged = _late_flagged(spark, data_dir)
    flagged.write.partitionBy("late").parquet(f"{folder}/windows")
    kept = spark.read.schema(flagged.schema).parquet(f"{folder}/windows").filter(~F.col("late"))
    return (kept.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("records"))
            .select(P.decode_utf8("key").alias("key_text"), "window_start", "records"))


def late_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``late_updates``: the records dropped as too late."""
    late = _late_flagged(spark, data_dir).filter(F.col("late"))
    return late.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
                       P.decode_utf8("key").alias("key_text"), "window_start")


def log_publish(spark: SparkSession, data_dir: str, topic: str = "shop.amounts.copy",
                num_partitions: int = 4) -> DataFrame:
    """Append the amount records to a new topic folder, equal keys in one
    partition with rising offsets; report where each record landed."""
    recs = _log(spark, data_dir).distinct().select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "timestamp", "key", "value")
    placed = publish(recs, "log_publish", topic, num_partitions)
    return placed.select("source_partition", "source_offset", "topic", "partition",
                         F.col("offset").alias("log_offset"), "timestamp", "key", "value")
