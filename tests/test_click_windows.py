"""Click windows without keys, against the typed clicks, and the topic of window updates."""

from collections import Counter

from pyspark.sql import functions as F

from tidelog.plans.clicks import publish_counts, url_tumbling_count
from tidelog.plans.common import CLICKS, decoded_records


def test_keyless_clicks_per_url(spark, odd):
    clicks = decoded_records(spark, odd, CLICKS, {"url": "url"}).select("url", "key", F.unix_micros("timestamp").alias("at")).collect()
    want = Counter((row.url, row.at // 20_000_000) for row in clicks if row.key is None)
    got = url_tumbling_count(spark, odd).select("url", F.unix_micros("window_start").alias("at"), "clicks").collect()
    assert want and {(row.url, row.at // 20_000_000): row.clicks for row in got} == want


def test_window_updates_are_numbered_by_many_tasks(spark, scratch):
    """Each offset stands for records of two partitions, with two windows each."""
    updates = spark.range(80_000).selectExpr(
        "if(id % 3 = 0, null, 'a') AS agent", "id AS clicks", "id div 4 AS log_offset", "cast(id div 2 % 2 AS int) AS partition",
        "id % 2 AS window_start")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_counts(updates, scratch, "counts", 1, ["log_offset", "partition", "window_start"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    topic = spark.read.parquet(f"{scratch}/counts")
    got = topic.select("offset", F.conv(F.hex("value"), 16, 10).cast("long")).collect()
    assert sorted(map(tuple, got)) == [(i, i) for i in range(80_000)]
    rows_of_tasks = [row["count"] for row in topic.groupBy(F.input_file_name()).count().collect()]
    assert max(rows_of_tasks) < 40_000
