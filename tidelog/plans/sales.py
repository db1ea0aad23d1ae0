"""Orders together with their retailers: what a retailer was called, charged and where
it was when an order was placed.

A retailer record counts from its own record time until the smallest record time among
the retailer's later records. These periods never overlap, so an order has at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.operators.ordered import following_min, latest_values, offset_block, time_block
from tidelog.plans.orders import order_records
from tidelog.plans.retailers import retailer_records

DETAILS = ["name", "retail_price", "location"]
ORDER = ["partition", "log_offset", "timestamp", "order_id", "retailer_id", "quantity", "product"]
TOP_PRODUCTS = 5


def retailer_periods(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """Every retailer record, deletes included, that was valid for some time:
    ``valid_from`` until ``valid_to`` (exclusive, null when still valid)."""
    records = retailer_records(spark, data_dir, distinct=False, job=job).filter("key_id is not null").select(
        F.col("key_id").alias("retailer_id"), "partition", F.col("offset").alias("log_offset"), F.col("timestamp").alias("valid_from"),
        "tombstone", *DETAILS)
    periods = following_min(records, ["retailer_id"], ["log_offset", "partition"], offset_block("log_offset"), "valid_from", "valid_to",
                            distinct=True)
    return periods.filter("valid_to is null or valid_to > valid_from")


def retailer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of a retailer with the period in which it was valid."""
    return retailer_periods(spark, data_dir, "retailer_history").filter("not tombstone").select(
        "retailer_id", "partition", "log_offset", *DETAILS, "valid_from", "valid_to")


def with_retailer(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """``orders`` with ``retailer_found`` and the retailer's details at their time.

    Orders and the beginnings of periods are put in one order of time per retailer, and
    each order takes the last beginning before it. Minutes of a retailer are handled
    apart, so one with a third of all orders spreads over many tasks.
    """
    version = F.struct("valid_to", "tombstone", *DETAILS)
    starts = periods.select("retailer_id", F.col("valid_from").alias("timestamp"), version.alias("version"), F.lit(0).alias("kind"))
    placed = latest_values(orders.withColumn("kind", F.lit(1)).unionByName(starts, allowMissingColumns=True), ["retailer_id"],
                           ["timestamp", "kind"], time_block("timestamp"), "version", "held")
    live = F.coalesce(~F.col("held.tombstone") & (F.col("held.valid_to").isNull() | (F.col("held.valid_to") > F.col("timestamp"))), F.lit(False))
    return placed.filter("kind = 1").select(
        *orders.columns, live.alias("retailer_found"), *[F.when(live, F.col(f"held.{c}")).alias(c) for c in DETAILS])


def orders_with_retailer(spark: SparkSession, data_dir: str, job: str | None = "orders_with_retailer") -> DataFrame:
    """Every order record with the retailer as it was when the order was placed."""
    orders = order_records(spark, data_dir, job).withColumnRenamed("offset", "log_offset").select(*ORDER)
    return with_retailer(orders, retailer_periods(spark, data_dir, job and f"{job}_periods"))


def counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: a producer's retries are the same order, of which the
    first record counts."""
    rows = orders_with_retailer(spark, data_dir, None)
    first = F.min_by(F.struct(*[c for c in rows.columns if c != "order_id"]), F.struct("timestamp", "partition", "log_offset"))
    return rows.groupBy("order_id").agg(first.alias("first")).select("order_id", "first.*")


def retailer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per retailer, at the price valid for each order."""
    revenue = F.when(F.col("retailer_found"), F.col("quantity") * F.col("retail_price"))
    return counted_orders(spark, data_dir).groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.count_if("retailer_found").alias("priced_orders"),
        F.sum(revenue).alias("revenue"))


def top_products_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products with the most orders in each retailer location, ties included."""
    sold = counted_orders(spark, data_dir).filter("location is not null").groupBy("location", "product").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    rank = F.rank().over(Window.partitionBy("location").orderBy(F.desc("orders")))
    return sold.withColumn("rank", rank).filter(F.col("rank") <= TOP_PRODUCTS).select("location", "rank", "product", "orders", "units")
