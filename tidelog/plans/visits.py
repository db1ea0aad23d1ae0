"""What visitors do on the web sites: sessions, ways through pages, traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.operators.ordered import previous_values, time_block
from tidelog.plans.common import CLICKS, decoded_records

AT = ["timestamp", "partition", "offset"]


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def site_of(url: Column) -> Column:
    """The url up to its first slash, question mark or hash, in lower case."""
    return lower_ascii(F.regexp_extract(url, r"^[^/?#]*", 0))


def page_of(url: Column) -> Column:
    """The url without query and fragment, its site in lower case."""
    page = F.regexp_extract(url, r"^[^?#]*", 0)
    site = F.substring_index(page, "/", 1)
    return F.concat(lower_ascii(site), page.substr(F.length(site) + 1, F.length(page)))


def session_clicks(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """Distinct clicks that belong to a session: position, time, sessionid, url."""
    clicks = decoded_records(spark, data_dir, CLICKS, {"sessionid": "sessionid", "url": "url"}, job=job)
    return clicks.filter("sessionid is not null").select(*AT, "sessionid", "url")


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's number of clicks, first and last time, entry and exit page."""
    return session_clicks(spark, data_dir).groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.min_by("url", F.struct(*AT)).alias("entry_url"), F.max_by("url", F.struct(*AT)).alias("exit_url"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors move from one page to another within a session. Clicks in a
    row on one page are one view."""
    views = session_clicks(spark, data_dir).withColumn("page", page_of(F.col("url"))).drop("url")
    moves = previous_values(views, ["sessionid"], AT, time_block("timestamp"), ["page"], "from_").filter("from_page <> page")
    each = moves.groupBy("from_page", F.col("page").alias("to_page"), "sessionid").agg(F.count(F.lit(1)).alias("moves"))
    return each.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("sessions"))


def site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, visitors and first-time visitors of each site per hour."""
    clicks = decoded_records(spark, data_dir, CLICKS, {"url": "url", "ip": "ip", "useragent": "useragent"})
    visitor = ["site", "ip", "useragent"]
    hours = clicks.withColumn("site", site_of(F.col("url"))).groupBy(
        *visitor, F.window("timestamp", "1 hour").start.alias("hour_start")).agg(F.count(F.lit(1)).alias("clicks"))
    first = F.min("hour_start").over(Window.partitionBy(*visitor)) == F.col("hour_start")
    return hours.withColumn("new", first).groupBy("site", "hour_start").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("visitors"), F.count_if("new").alias("new_visitors"))
