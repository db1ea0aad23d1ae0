"""Jobs over several logs at once: scanning, profiling and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.operators.ingest import QUARANTINE_COLUMNS
from tidelog.operators.ordered import exact_quantiles
from tidelog.operators.profile import log_profile as profile
from tidelog.operators.windows import with_stream_time
from tidelog.plans.common import AMOUNTS, CLICKS, ORDERS, RETAILERS, TEXTS, decoded, written
from tidelog.sources.logs import read_log

ALL_LOGS = (CLICKS, ORDERS, RETAILERS, AMOUNTS, TEXTS)

# Distinct records of the click and order logs together.
SUBSCRIBED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset" AS log_offset, "timestamp", key, value
FROM (SELECT * FROM click_log UNION ALL SELECT * FROM order_log)
"""

# Per topic partition of the five logs: record count, ranges and null counts.
PARTITION_PROFILE_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT * FROM (
        SELECT * FROM click_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM retailer_log
        UNION ALL SELECT * FROM amount_log UNION ALL SELECT * FROM text_log))
GROUP BY topic, "partition"
"""


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click and order topics subscribed together, every record once."""
    log = read_log(spark, data_dir, CLICKS[0], ORDERS[0]).distinct()
    return log.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp", "key", "value")


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics and partitions of the five logs with counts and ranges."""
    return profile(read_log(spark, data_dir, *[t for t, _ in ALL_LOGS]))


def _failures(spark: SparkSession, data_dir: str, log: tuple[str, str], int_keys: bool) -> DataFrame:
    """The failing parts of a log's records, found in one pass."""
    wire = log in (CLICKS, ORDERS, RETAILERS)
    records = decoded(spark, data_dir, log) if wire else read_log(spark, data_dir, log[0])
    bad_key = P.byte_length("key") != 4 if int_keys else ~P.is_valid_utf8("key")
    if wire:
        reason = F.col("rec.reason")
    else:
        reason = F.when(~P.is_valid_utf8("value") if log == TEXTS else P.byte_length("value") != 4, F.lit("bad_value"))
    part = lambda name, why: F.when(why.isNotNull(), F.struct(F.lit(name).alias("part"), why.alias("reason")))
    failing = F.array_compact(F.array(part("key", F.when(bad_key, F.lit("bad_key"))), part("value", reason)))
    return records.select("topic", "partition", F.col("offset").alias("log_offset"), F.explode(failing).alias("f")).select(
        "topic", "partition", "log_offset", "f.part", "f.reason")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record part of the five logs that fails its topic's format."""
    parts = [_failures(spark, data_dir, log, log in (RETAILERS, TEXTS)) for log in ALL_LOGS]
    out = reduce(DataFrame.unionByName, parts).select(*QUARANTINE_COLUMNS).distinct()
    return written(out, "quarantine_bad_records",
                   lambda df, folder: df.write.mode("overwrite").partitionBy("topic").parquet(f"{folder}/quarantine"))


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each topic's records arrive: behind the largest record time that their
    partition had reached, in milliseconds."""
    log = read_log(spark, data_dir, *[table for table, _ in ALL_LOGS]).select("topic", "partition", "offset", "timestamp")
    behind = F.unix_micros("stream_time") - F.unix_micros("timestamp")
    late = with_stream_time(log, distinct=True).select(
        "topic", F.when(behind > 0, F.call_function("div", behind, F.lit(1000))).otherwise(F.lit(0)).alias("late_ms"))
    counts = late.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("late_ms") > 0).alias("late_records"))
    return counts.join(exact_quantiles(late, ["topic"], "late_ms", {"p99_ms": (99, 100), "p999_ms": (999, 1000), "max_ms": (1, 1)}), "topic")
