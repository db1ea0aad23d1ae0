"""Jobs over the retailer changelog (``shop.retailers``, int keys, Avro Retailer
values under two schema versions; a null value deletes the retailer).

Values written under the older schema lack ``location`` and take its declared
default, 'China'; an explicit null location under the newer schema stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.functions.avro import encode_wire
from tidelog.functions.text import record_json
from tidelog.operators.ingest import wire_quarantine
from tidelog.operators.tables import latest_by_key, table_changes
from tidelog.operators.publish import write_topic
from tidelog.plans.common import RETAILERS, decoded, good_records, publish, registry, written
from tidelog.sources.logs import read_log
from tidelog.sources.registry import latest_schema

# Log compaction: each non-null key's highest-offset record, tombstones kept.
COMPACTED_RETAILERS_SQL = """
SELECT key, topic, "partition", "offset" AS log_offset, "timestamp", value
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM retailer_log WHERE key IS NOT NULL)
WHERE rn = 1
"""

RETAILER_FIELDS = {"retailer_id": "retailerId", "name": "name", "retail_price": "retailPrice",
                   "location": "location"}


def retailer_records(spark: SparkSession, data_dir: str, keep_null_values: bool = True,
             distinct: bool = True, job: str | None = None) -> DataFrame:
    """Retailer records whose value decodes (or is null), with the key read
    as a big-endian int and the resolved fields; copies removed unless
    ``distinct`` is false (latest-wins tables are unchanged by copies). Given a
    ``job``, undecodable values go to its quarantine."""
    d = decoded(spark, data_dir, RETAILERS, None if keep_null_values else F.col("value").isNotNull())
    rows = d.select(
        "topic", "partition", "offset", "timestamp", "key",
        P.decode_int32("key").alias("key_id"), F.col("rec.schema_id").alias("schema_id"),
        F.col("value").isNull().alias("tombstone"),
        *[F.col(f"rec.{src}").alias(name) for name, src in RETAILER_FIELDS.items()], "rec.reason",
    )
    out = good_records(rows, job)
    return out.distinct() if distinct else out


def retailer_ingest_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer records decoded under either schema into the current columns."""
    return retailer_records(spark, data_dir, job="retailer_ingest_resolved").select(
        "topic", "partition", F.col("offset").alias("log_offset"), "timestamp", "key_id", "schema_id",
        *RETAILER_FIELDS)


def retailer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer records whose value fails to decode, with the reason."""
    return wire_quarantine(decoded(spark, data_dir, RETAILERS, F.col("value").isNotNull()))


def live_retailers(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """The live table: per 4-byte key the highest-offset record wins and a
    tombstone deletes. Columns: key_id, partition, offset, timestamp and the
    resolved fields."""
    return _latest_with_tombstones(spark, data_dir, job).filter(~F.col("tombstone")).drop("tombstone")


def _latest_with_tombstones(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    recs = retailer_records(spark, data_dir, distinct=False, job=job).filter(F.col("key_id").isNotNull()).drop(
        "key", "topic", "schema_id")
    return latest_by_key(recs, ["key_id"], keep_tombstones=True)


def register_retailers(live: DataFrame, name: str = "retailers") -> None:
    live.select(
        F.col("timestamp").alias("rowtime"), F.col("key_id").alias("rowkey"),
        F.col("retailer_id").alias("retailerid"), "name", F.col("retail_price").alias("retailprice"), "location",
    ).createOrReplaceTempView(name)


def table_view(spark: SparkSession, data_dir: str, name: str = "retailers") -> DataFrame:
    """Register the live retailer table as SQL table ``name`` keyed by id."""
    register_retailers(live_retailers(spark, data_dir), name)
    return spark.sql(f"SELECT * FROM {name}")


def retailer_table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` live retailers by (rowtime, rowkey)."""
    return table_view(spark, data_dir).orderBy("rowtime", "rowkey").limit(n)


def retailer_table_republish(spark: SparkSession, data_dir: str, topic: str = "shop.retailers.table",
                             num_partitions: int = 3) -> DataFrame:
    """Write the table's final state as an Avro changelog under the latest
    schema (tombstones for deleted keys) and return the live table."""
    reg = registry(spark, data_dir)
    schema_id, schema = latest_schema(reg, "shop.retailers-value")
    final = _latest_with_tombstones(spark, data_dir, "retailer_table_republish")
    record = F.when(~F.col("tombstone"), F.struct(
        F.col("retailer_id").alias("retailerId"), "name", F.col("retail_price").alias("retailPrice"), "location"))
    records = final.select(
        P.encode_int32("key_id").alias("key"),
        encode_wire(record, schema_id, schema).alias("value"),
        "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    publish(records, "retailer_table_republish", topic, num_partitions)
    return final.filter(~F.col("tombstone")).select(F.col("key_id").alias("retailer_id"), "name", "retail_price",
                                                    "location")


def _retailers_per_location(live: DataFrame, size: str) -> DataFrame:
    return (
        live.filter(F.col("location").isNotNull()).groupBy(F.window("timestamp", size).alias("w"), "location")
        .agg(F.count(F.lit(1)).alias("retailers"),
             F.max_by("name", F.struct("timestamp", "partition", "offset")).alias("name"))
        .select(F.col("w.start").alias("window_start"), "location", "retailers", "name")
    )


def retailers_per_location_20s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live retailers per location in 20 s windows of their last update, named
    after the group's latest retailer. The table is also registered for SQL."""
    live = live_retailers(spark, data_dir, "retailers_per_location_20s")
    register_retailers(live)
    return _retailers_per_location(live, "20 seconds")


def table_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live retailers per location in 1-hour windows of their last update."""
    return _retailers_per_location(live_retailers(spark, data_dir), "1 hour")


def record_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded retailer value as JSON, null fields kept."""
    recs = retailer_records(spark, data_dir, keep_null_values=False)
    record = F.struct(F.col("retailer_id").alias("retailerId"), "name",
                      F.col("retail_price").alias("retailPrice"), "location")
    return recs.select("topic", "partition", F.col("offset").alias("log_offset"),
                       record_json(record).alias("retailer_json"))


def table_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's changes: one upsert or delete per record, with the old name."""
    recs = retailer_records(spark, data_dir, distinct=False).filter(F.col("key_id").isNotNull())
    recs = recs.withColumn("__present", ~F.col("tombstone"))
    changes = table_changes(recs, "key_id", ["name"], "__present", distinct=True)
    return changes.select(F.col("key_id").alias("retailer_id"), "partition", F.col("offset").alias("log_offset"),
                          "timestamp", "op", "name", "location", "old_name")


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log compaction: each non-null key's highest-offset record, whatever its
    value (tombstones and undecodable values included)."""
    log = read_log(spark, data_dir, RETAILERS[0])
    kept = latest_by_key(log, ["key"], keep_tombstones=True)
    out = kept.select("key", "topic", "partition", F.col("offset").alias("log_offset"), "timestamp", "value")
    return written(out, "compact_changelog", lambda df, folder: write_topic(
        df.withColumnRenamed("log_offset", "offset"), f"{folder}/{RETAILERS[1]}"))
