"""Delivery reports: where each sent record landed, or that it never did.

Spark sinks give no per-record acknowledgement, so the report joins the
producer's send log with the topic: a send is delivered when the topic holds a
record with its key; with retries and copies the lowest offset counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import primitives as P


def delivery_report(sends: DataFrame, log: DataFrame, send_key: str = "order_id",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """sends(send_id, <send_key>, client_id, send_time) x log -> report, with
    the columns ``keep`` of ``sends``.

    The log side is reduced to one row per key before the join (partial
    aggregation on the map side), so the join is one-to-one per send.
    """
    first = (
        log.filter(F.col("key").isNotNull())
        .select(P.decode_utf8("key").alias("__k"), "partition", "offset", "timestamp")
        .groupBy("__k")
        .agg(F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("offset", "partition")).alias("__f"))
    )
    joined = sends.join(first, sends[send_key] == first["__k"], "left")
    elapsed = F.expr("(unix_micros(__f.timestamp) - unix_micros(send_time)) div 1000")
    return joined.select(
        "send_id",
        send_key,
        "client_id",
        F.col("__k").isNotNull().alias("delivered"),
        F.col("__f.partition").alias("partition"),
        F.col("__f.offset").alias("log_offset"),
        F.when(F.col("__k").isNotNull(), elapsed).alias("elapsed_ms"),
        *keep,
    )
