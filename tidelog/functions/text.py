"""Rendering records as text: consumer lines, printer lines and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shown(c: Column) -> Column:
    """A value as printed by a log client: null prints as the word null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def consumer_line(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    """'Topic: t, Partition: p, Offset: o, Key: k, Value: v'."""
    return F.concat(
        F.lit("Topic: "), _shown(topic),
        F.lit(", Partition: "), _shown(partition),
        F.lit(", Offset: "), _shown(offset),
        F.lit(", Key: "), _shown(key),
        F.lit(", Value: "), _shown(value),
    )


def printer_line(label: str, key: Column, value: Column) -> Column:
    """'[label]: key, value', as a stream printer writes each record."""
    return F.concat(F.lit(f"[{label}]: "), _shown(key), F.lit(", "), _shown(value))


def record_json(record: Column) -> Column:
    """A record as JSON text with null fields written as null, not left out.
    A NaN double is written as the string "NaN"."""
    return F.to_json(record, {"ignoreNullFields": "false"})
