"""Jobs over the order topic (``shop.orders``, Avro Order values keyed by order id),
including the SQL session: the ``orders`` stream view, its preview and the
orders-per-product window count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import primitives as P
from tidelog.functions.avro import encode_wire
from tidelog.operators.delivery import delivery_report as report_deliveries
from tidelog.operators.ingest import wire_quarantine
from tidelog.operators.ordered import exact_quantiles
from tidelog.plans.common import ORDERS, decoded, decoded_records
from tidelog.plans.clicks import registry_schema
from tidelog.sources.logs import read_log, read_table

ORDER_FIELDS = {"order_id": "orderId", "retailer_id": "retailerId", "quantity": "quantity", "product": "product"}
ORDER_SCHEMA_ID = 2

# Counts orders per product in 20-second tumbling windows of record time.
ORDERS_PER_PRODUCT_SQL = """
SELECT product, window.start AS window_start, window.end AS window_end, count(*) AS orders
FROM orders
GROUP BY product, window(rowtime, '20 seconds')
"""


# Each send with its first (lowest-offset) record in the order log, if any.
SEND_DELIVERIES_SQL = """
SELECT s.send_id, s.order_id, s.client_id, f.k IS NOT NULL AS delivered, f."partition",
       f."offset" AS log_offset,
       CASE WHEN f.k IS NOT NULL THEN
         sign(epoch_us(f."timestamp") - epoch_us(s.send_time))
         * (abs(epoch_us(f."timestamp") - epoch_us(s.send_time)) // 1000) END AS elapsed_ms
FROM order_sends s
LEFT JOIN (SELECT decode(key) AS k, "partition", "offset", "timestamp"
           FROM (SELECT *, row_number() OVER (PARTITION BY decode(key) ORDER BY "offset", "partition") AS rn
                 FROM order_log WHERE key IS NOT NULL)
           WHERE rn = 1) f
ON s.order_id = f.k
"""


def order_records(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """Distinct records whose value decodes, with envelope and order fields. Given a
    ``job``, undecodable values go to its quarantine."""
    return decoded_records(spark, data_dir, ORDERS, ORDER_FIELDS, job=job)


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order table: one row per distinct record whose value decodes."""
    return order_records(spark, data_dir, "order_ingest").select(
        "topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
        P.decode_utf8("key").alias("key_text"), *ORDER_FIELDS)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records whose value fails to decode, with the reason."""
    return wire_quarantine(decoded(spark, data_dir, ORDERS, F.col("value").isNotNull()))


def _view_rows(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    return order_records(spark, data_dir, job).select(
        F.col("timestamp").alias("rowtime"), P.decode_utf8("key").alias("rowkey"),
        F.col("order_id").alias("orderid"), F.col("retailer_id").alias("retailerid"), "quantity", "product",
        "partition", "offset")


def stream_view(spark: SparkSession, data_dir: str, name: str = "orders", job: str | None = None) -> DataFrame:
    """Register the order stream as SQL view ``name`` and return SELECT * of it.

    Columns: rowtime (record time), rowkey (record key) and the order fields.
    Given a ``job``, undecodable orders go to its quarantine.
    """
    _view_rows(spark, data_dir, job).drop("partition", "offset").createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders by (rowtime, partition, offset): a repeatable
    'SELECT * FROM orders LIMIT n'. Planned as a per-task top-n and a merge."""
    rows = _view_rows(spark, data_dir).orderBy("rowtime", "partition", "offset").limit(n)
    return rows.select("rowtime", "partition", F.col("offset").alias("log_offset"), "rowkey", "orderid",
                       "retailerid", "quantity", "product")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """'SELECT product, quantity FROM orders' over the order view."""
    stream_view(spark, data_dir, "orders")
    return spark.sql("SELECT product, quantity FROM orders")


def orders_per_product_20s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per product in 20 s tumbling windows, as SQL over the view."""
    stream_view(spark, data_dir, "orders", "orders_per_product_20s")
    return spark.sql(ORDERS_PER_PRODUCT_SQL)


def avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders back to wire values under the registered order schema."""
    t = order_records(spark, data_dir)
    schema = registry_schema(spark, data_dir, ORDER_SCHEMA_ID)
    record = F.struct(F.col("order_id").alias("orderId"), F.col("retailer_id").alias("retailerId"),
                      "quantity", "product")
    value = encode_wire(record, ORDER_SCHEMA_ID, schema)
    return t.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    P.encode_utf8("order_id").alias("key"), value.alias("value")).withColumn(
        "value_hex", F.hex("value"))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every send: where the order landed and how long it took, if at all."""
    return report_deliveries(read_table(spark, data_dir, "order_sends"), read_log(spark, data_dir, ORDERS[0]))


def producer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and hour of sending: orders sent, lost and appended more than once,
    and how long delivery took (exact median, 99th percentile and maximum)."""
    log = read_log(spark, data_dir, ORDERS[0])
    repeated = log.filter("key is not null").select("topic", "partition", "offset", P.decode_utf8("key").alias("order_id")).distinct().groupBy(
        "order_id").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    group = ["client_id", "hour_start"]
    sends = report_deliveries(read_table(spark, data_dir, "order_sends"), log, keep=("send_time",)).join(repeated, "order_id", "left").select(
        "client_id", F.window("send_time", "1 hour").start.alias("hour_start"), "delivered", "repeated", "elapsed_ms")
    times = exact_quantiles(sends, group, "elapsed_ms", {"median_ms": (1, 2), "p99_ms": (99, 100), "max_ms": (1, 1)})
    counts = sends.groupBy(*group).agg(F.count(F.lit(1)).alias("sends"), F.count_if(~F.col("delivered")).alias("lost"),
                                       F.count_if("repeated").alias("duplicated"))
    return counts.join(times, group, "left")
