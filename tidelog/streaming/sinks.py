"""Exactly-once output of a stream's batches.

Each micro-batch overwrites its own ``batch=<id>`` folder, which makes a re-run of a
batch after a failure harmless; a small commit file then makes it visible. A
committed batch is never written again, and readers see whole batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.streaming.commits import last_commit, write_commit

COMMITS = "_commits"


def write_batch(df: DataFrame, folder: str, batch_id: int, compression: str = "snappy") -> None:
    """Overwrite ``folder/batch=<batch_id>`` with ``df`` and commit it, unless that
    is done already."""
    spark = df.sparkSession
    last = last_commit(spark, f"{folder}/{COMMITS}")
    if last is None or last[0] < batch_id:
        df.write.mode("overwrite").option("compression", compression).parquet(f"{folder}/batch={batch_id}")
        write_commit(spark, f"{folder}/{COMMITS}", batch_id, {})


def committed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of committed batches, with their ``batch`` id column."""
    last = last_commit(spark, f"{folder}/{COMMITS}")
    if last is None:
        raise ValueError(f"no committed batch in {folder}")
    return spark.read.option("basePath", folder).parquet(f"{folder}/batch=*").filter(F.col("batch") <= last[0])
