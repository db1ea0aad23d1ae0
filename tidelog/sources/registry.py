"""Schemas of a subject from a schema-registry table.

The registry table (schema_id, subject, version, schema, registered_at) holds
one row per registered schema version; it grows with schema changes, not with
data. A job needs the schemas of one subject, which it fetches once when it is
built, as a log consumer does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fetch(registry: DataFrame, subject: str):
    rows = (
        registry.filter(F.col("subject") == subject)
        .select("schema_id", "version", "schema")
        .collect()
    )
    if not rows:
        raise ValueError(f"subject {subject!r} has no registered schema")
    return rows


def subject_versions(registry: DataFrame, subject: str) -> tuple[dict[int, str], str]:
    """({schema id: schema JSON} of every version, latest schema JSON), in one fetch."""
    rows = _fetch(registry, subject)
    latest = max(rows, key=lambda r: r.version)
    return {int(r.schema_id): r.schema for r in rows}, latest.schema


def latest_schema(registry: DataFrame, subject: str) -> tuple[int, str]:
    """(schema id, schema JSON) of the subject's highest version."""
    row = max(_fetch(registry, subject), key=lambda r: r.version)
    return int(row.schema_id), row.schema
