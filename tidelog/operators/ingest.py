"""Decoding wire-format topics into typed tables, with a quarantine.

Every record part that fails its topic's format is kept, with its position
and reason, in a quarantine table beside the clean output instead of failing
the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.functions.avro import with_decoded_wire
from tidelog.sources.registry import subject_versions

QUARANTINE_COLUMNS = ["topic", "partition", "log_offset", "part", "reason"]


def subject_of(topic: str) -> str:
    """Registry subject of a topic's values."""
    return f"{topic}-value"


def decode_topic(log: DataFrame, registry: DataFrame, topic: str, out: str = "rec",
                 partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the value decoded under the schema its header names,
    resolved to the subject's latest schema (see ``functions.avro``).

    Decoding runs where the log is read. Only with ``partitions`` are the
    records first dealt evenly over that many tasks, for a log held in fewer
    file splits than the cluster has cores."""
    if partitions:
        log = log.repartition(partitions)
    writers, reader = subject_versions(registry, subject_of(topic))
    return with_decoded_wire(log, writers, reader, "value", out)


def decoded_ok(rec: str = "rec") -> F.Column:
    """The value is present and decoded."""
    return F.col("value").isNotNull() & F.col(f"{rec}.reason").isNull()


def wire_quarantine(decoded: DataFrame, rec: str = "rec") -> DataFrame:
    """Distinct failing records of a decoded log, with the reason."""
    return (
        decoded.filter(F.col(f"{rec}.reason").isNotNull())
        .select(
            "topic",
            "partition",
            F.col("offset").alias("log_offset"),
            F.lit("value").alias("part"),
            F.col(f"{rec}.reason").alias("reason"),
        )
        .distinct()
    )


def int_value_quarantine(log: DataFrame) -> DataFrame:
    """Distinct records whose value is neither null nor exactly 4 bytes."""
    return (
        log.filter(F.col("value").isNotNull() & (P.byte_length("value") != 4))
        .select("topic", "partition", F.col("offset").alias("log_offset"), F.lit("value").alias("part"),
                F.lit("bad_value").alias("reason"))
        .distinct()
    )


def int_value_ok() -> F.Column:
    """The value is null (a tombstone) or exactly 4 bytes."""
    return F.col("value").isNull() | (P.byte_length("value") == 4)
