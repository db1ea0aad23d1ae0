"""Reading log exports, the schema registry and log streams."""

from tidelog.sources.logs import (
    ENVELOPE,
    read_log,
    read_log_stream,
    read_table,
)
from tidelog.sources.registry import latest_schema

__all__ = [
    "ENVELOPE",
    "latest_schema",
    "read_log",
    "read_log_stream",
    "read_table",
]
