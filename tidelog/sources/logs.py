"""Log exports in the record envelope, read in batch or as a stream.

A log export is a Parquet table with one row per record:
``topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
key BINARY, value BINARY``. ``(topic, partition, offset)`` identifies a record;
an at-least-once export may hold a record more than once, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

POSITION = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """One or more log exports, subscribed together, as one envelope frame.

    Every partition is read from its earliest offset: the export holds the
    whole log. Nothing is decoded or filtered.
    """
    frames = [read_table(spark, data_dir, n).select(*ENVELOPE.fieldNames()) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_log_stream(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log folder as an unbounded stream of envelope rows.

    New Parquet files dropped into ``folder`` become new micro-batches. With
    ``name`` only the table ``<name>.parquet`` is read, whether it is one file or
    a folder of files, and others whose names begin like it.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder if name is None else f"{folder.rstrip('/')}/{name}*.parquet")
