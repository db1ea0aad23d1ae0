"""Reading the documents table, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import run_dir, shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: its
    lineage is cut, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    folder = run_dir(spark, job)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def kept(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder, for narrow tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def in_order(df: DataFrame, *order) -> DataFrame:
    """``df`` dealt over partitions by ranges of ``order``, with ``part``, the
    number of each row's range. Checkpointed, so that later steps see the same
    ranges. Meant for narrow rows; equal keys share a range."""
    return kept(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
