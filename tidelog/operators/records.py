"""Record-level operators: dropping windows, opaque mappers."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value

_ARROW_RESULT = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}

ship_by_value(__name__)


def unwindow(df: DataFrame) -> DataFrame:
    """Drop the window from windowed rows, keeping rows that become equal."""
    return df.drop("window", "window_start", "window_end")


def apply_mapper(df: DataFrame, fn: Callable, value: str, return_type: str, out: str) -> DataFrame:
    """Apply an opaque one-in, one-out Python function to each non-null value.

    ``fn`` receives the value as a Python object (a dict for a struct) and is
    called once per non-null value, in Arrow batches; a null value gives null
    without calling it. An exception in ``fn`` fails the job.
    """
    arrow_type = _ARROW_RESULT[return_type]

    def run(v: pa.Array) -> pa.Array:
        return pa.array([None if x is None else fn(x) for x in v.to_pylist()], arrow_type)

    mapper = F.arrow_udf(run, return_type)
    return df.withColumn(out, mapper(F.col(value)))
