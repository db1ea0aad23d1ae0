"""Jobs over the click topic (``web.clicks``, Avro Click values keyed by user agent).

Counting jobs group by the record key (the user agent the producer used), not
by fields inside the value, and window by record time, not by the click's own
timestamp field. Every job reads the whole log; copies of a record (the
export is at-least-once) count once, while producer retries at new offsets
count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value

from tidelog.functions import primitives as P
from tidelog.functions.avro import encode_wire
from tidelog.functions.text import consumer_line, record_json
from tidelog.operators.counts import count_by, count_changelog, windowed_count_changelog
from tidelog.operators.ingest import decoded_ok, wire_quarantine
from tidelog.operators.ordered import offset_block, time_block
from tidelog.operators.publish import place_records, write_lines, write_topic
from tidelog.operators.records import apply_mapper, unwindow
from tidelog.operators.windows import assign_windows, windowed_count, with_retention, with_stream_time
from tidelog.plans.common import CLICKS, decoded, decoded_records, good_records, publish, registry, written
from tidelog.session import run_dir
from tidelog.sources.logs import read_log

CLICK_FIELDS = {"ip": "ip", "ts_ms": "timestamp", "url": "url", "useragent": "useragent", "sessionid": "sessionid"}

HOP_SIZE, HOP_SLIDE = "10 seconds", "2 seconds"
TUMBLE_SIZE = "20 seconds"
RETENTION = "1 day"
# Log offsets whose window updates are numbered in one sort. An offset is a record in
# every source partition, each with an update for every window that holds it.
UPDATES_BLOCK = 1 << 11

# One row per click log position with its number of copies.
CLICK_POSITIONS_WITH_COPIES_SQL = """
SELECT topic, "partition", "offset" AS log_offset, "timestamp", key, value, count(*) AS copies
FROM click_log GROUP BY ALL
"""

# Each click record's five 10 s windows advancing by 2 s, by record time.
CLICK_HOPPING_WINDOWS_SQL = """
SELECT DISTINCT "partition", "offset" AS log_offset, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end
FROM (SELECT "partition", "offset", (epoch_us("timestamp") // 2000000 - i) * 2 AS s
      FROM click_log, range(5) AS r(i))
"""

ship_by_value(__name__)


def counted_clicks(spark: SparkSession, data_dir: str, distinct: bool = True, job: str | None = None) -> DataFrame:
    """Click records with a key and a decodable value: position, record time
    and key bytes only, so the shuffles stay narrow. Copies are removed unless
    ``distinct`` is false, for callers that remove them in their own shuffle.
    Given a ``job``, undecodable values go to its quarantine, keyed or not."""
    counted = F.col("value").isNotNull() if job else F.col("key").isNotNull() & F.col("value").isNotNull()
    rows = decoded(spark, data_dir, CLICKS, counted).select(
        "topic", "partition", "offset", "timestamp", "key", "rec.reason")
    counted = good_records(rows, job).filter("key is not null")
    return counted.distinct() if distinct else counted


def _agent(col: str = "key") -> F.Column:
    return P.decode_utf8(col).alias("agent")


def avro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click table: one row per distinct record whose value decodes."""
    t = decoded_records(spark, data_dir, CLICKS, CLICK_FIELDS, job="avro_ingest")
    return t.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
                    P.decode_utf8("key").alias("key_text"), *CLICK_FIELDS)


def click_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click records whose value fails to decode, with the reason."""
    return wire_quarantine(decoded(spark, data_dir, CLICKS, F.col("value").isNotNull()))


def field_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """The url field of each click value (null for a null value)."""
    t = decoded_records(spark, data_dir, CLICKS, {"url": "url"}, keep_null_values=True, job="field_access")
    return t.select("topic", "partition", F.col("offset").alias("log_offset"), "url")


def click_count_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count per record key over the whole topic."""
    counts = count_by(counted_clicks(spark, data_dir), ["key"], "clicks")
    return counts.select(_agent(), "clicks")


def count_by_key_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's running click count after every counted record."""
    log = count_changelog(counted_clicks(spark, data_dir, distinct=False), ["key"], "clicks", distinct=True)
    return log.select(_agent(), "partition", F.col("offset").alias("log_offset"), "clicks")


def hopping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per agent in 10 s windows advancing by 2 s, by record time."""
    counts = windowed_count(counted_clicks(spark, data_dir), ["key"], HOP_SIZE, HOP_SLIDE, "clicks")
    return counts.select(_agent(), "window_start", "window_end", "clicks")


def hopping_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update per counted record and window: that window's running count."""
    log = windowed_count_changelog(counted_clicks(spark, data_dir, distinct=False), ["key"], HOP_SIZE, HOP_SLIDE,
                                   "clicks", distinct=True)
    return log.select(_agent(), "window_start", "partition", F.col("offset").alias("log_offset"), "clicks")


def hopping_changelog_unwindowed(spark: SparkSession, data_dir: str,
                                 topic: str = "web.clicks.windowed-counts", num_partitions: int = 1) -> DataFrame:
    """The windowed job's output topic: every per-window count update keyed
    by plain agent (UTF-8 key, 8-byte big-endian count), window dropped.
    The topic is written to a new run folder; the updates are returned."""
    updates = hopping_count_changelog(spark, data_dir).checkpoint()
    publish_counts(updates, run_dir(spark, "hopping_changelog_unwindowed"), topic, num_partitions,
                   ["log_offset", "partition", "window_start"])
    return unwindow(updates).select("agent", "clicks")


def publish_counts(updates: DataFrame, folder: str, topic: str, num_partitions: int,
                   order: list[str]) -> None:
    """Write (agent, clicks) updates as a topic, UTF-8 keys and 8-byte
    big-endian counts, in ``order`` (led by a log offset)."""
    records = updates.select(
        P.encode_utf8("agent").alias("key"),
        P.encode_int64("clicks").alias("value"),
        F.current_timestamp().alias("timestamp"),
        *order,
    )
    block = offset_block(order[0], UPDATES_BLOCK)
    write_topic(place_records(records, topic, num_partitions, order, block, [F.col(order[0])]), f"{folder}/{topic}")


def unwindow_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hopping count table with the window dropped; equal rows all kept."""
    return unwindow(hopping_count(spark, data_dir)).select("agent", "clicks")


def record_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's five 10 s / 2 s windows by envelope record time."""
    recs = read_log(spark, data_dir, CLICKS[0]).select("topic", "partition", "offset", "timestamp").distinct()
    w = assign_windows(recs, HOP_SIZE, HOP_SLIDE)
    return w.select("partition", F.col("offset").alias("log_offset"), "window_start", "window_end")


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per useragent field in 20 s tumbling windows, whatever the key."""
    t = decoded_records(spark, data_dir, CLICKS, {"useragent": "useragent"})
    return windowed_count(t, ["useragent"], TUMBLE_SIZE, None, "clicks")


def count_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks re-keyed by their url field and counted, null keys included."""
    t = decoded_records(spark, data_dir, CLICKS, {"url": "url"})
    return count_by(t, ["url"], "clicks")


def url_tumbling_count(spark: SparkSession, data_dir: str, size: str = TUMBLE_SIZE) -> DataFrame:
    """Clicks without a record key, per url in tumbling windows."""
    t = decoded_records(spark, data_dir, CLICKS, {"url": "url"}).filter("key is null")
    return windowed_count(t, ["url"], size, None, "clicks")


def click_log_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro consumer view: every decodable or null-valued record rendered
    with its position, key and value as JSON."""
    t = decoded_records(spark, data_dir, CLICKS, CLICK_FIELDS, keep_null_values=True,
                        extra=[F.col("value").isNull().alias("__null")], job="click_log_consume")
    value_struct = F.struct(
        F.col("ip").alias("ip"), F.col("ts_ms").alias("timestamp"), F.col("url").alias("url"),
        F.col("useragent").alias("useragent"), F.col("sessionid").alias("sessionid"),
    )
    out = t.select(
        "topic", "partition", F.col("offset").alias("log_offset"), P.decode_utf8("key").alias("key_text"),
        *CLICK_FIELDS, F.when(~F.col("__null"), record_json(value_struct)).alias("value_json"),
    )
    out = out.withColumn("line", consumer_line(F.col("topic"), F.col("partition"), F.col("log_offset"),
                                               F.col("key_text"), F.col("value_json")))
    return written(out, "click_log_consume", lambda df, folder: write_lines(df, f"{folder}/lines"))


def click_log_publish(spark: SparkSession, data_dir: str, topic: str = "web.clicks.v2",
                      num_partitions: int = 12) -> DataFrame:
    """Re-encode decodable clicks under schema 1, keyed by their useragent
    field, and append them to a new topic; report where each one landed."""
    t = decoded_records(spark, data_dir, CLICKS, CLICK_FIELDS)
    schema_id, schema = 1, registry_schema(spark, data_dir, 1)
    value = encode_wire(F.struct(F.col("ip"), F.col("ts_ms").alias("timestamp"), "url", "useragent", "sessionid"),
                        schema_id, schema)
    records = t.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
        P.encode_utf8("useragent").alias("key"), value.alias("value"),
    )
    placed = publish(records, "click_log_publish", topic, num_partitions,
                     ["timestamp", "source_partition", "source_offset"], time_block("timestamp"))
    return placed.select("source_partition", "source_offset", "topic", "partition",
                         F.col("offset").alias("log_offset"), "timestamp", "key", "value")


def registry_schema(spark: SparkSession, data_dir: str, schema_id: int) -> str:
    """The schema JSON registered under ``schema_id`` (a single registry row)."""
    rows = registry(spark, data_dir).filter(F.col("schema_id") == schema_id).select("schema").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"schema id {schema_id} is not registered exactly once")
    return rows[0].schema


def stream_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click value replaced by 'https://' + its url; key, time, position kept."""
    t = decoded_records(spark, data_dir, CLICKS, {"url": "url"}, keep_null_values=True, job="stream_map_values")
    return t.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
                    P.decode_utf8("key").alias("key_text"),
                    F.when(F.col("url").isNotNull(), F.concat(F.lit("https://"), F.col("url"))).alias("value_text"))


def https_url(click: dict) -> str:
    """An example user mapper: the click's url with an https scheme."""
    return "https://" + click["url"]


def mapper_udf(spark: SparkSession, data_dir: str, fn=https_url) -> DataFrame:
    """An opaque user function applied once per decoded click value."""
    d = decoded(spark, data_dir, CLICKS)
    t = (
        d.filter(decoded_ok() | F.col("value").isNull())
        .select("topic", "partition", "offset", "timestamp", "key",
                F.when(F.col("value").isNotNull(), F.struct(*[F.col(f"rec.{f}").alias(f) for f in
                       ("ip", "timestamp", "url", "useragent", "sessionid")])).alias("click"))
        .distinct()
    )
    mapped = apply_mapper(t, fn, "click", "string", "value_text")
    return mapped.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp",
                         P.decode_utf8("key").alias("key_text"), "value_text")


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed click records: key is the decoded useragent field."""
    t = decoded_records(spark, data_dir, CLICKS, CLICK_FIELDS)
    return t.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    F.col("useragent").alias("key"), "timestamp", *CLICK_FIELDS)


def click_counts_log(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """Per key: the original key bytes and the count as 8-byte big-endian bytes."""
    counts = count_by(counted_clicks(spark, data_dir, job=job), ["key"], "clicks")
    return counts.select("key", P.encode_int64("clicks").alias("value"))


def click_wire_count_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes in, bytes out: count clicks per key bytes and write a counts log."""
    # one row a key, fixed before rows are numbered
    counts = click_counts_log(spark, data_dir, "click_wire_count_roundtrip").withColumn(
        "timestamp", F.current_timestamp()).checkpoint()
    counts = counts.withColumn("__seq", F.monotonically_increasing_id())
    placed = place_records(counts, "web.clicks.counts", 1, ["__seq"], offset_block("__seq"), [F.col("__seq")])
    write_topic(placed, f"{run_dir(spark, 'click_wire_count_roundtrip')}/web.clicks.counts")
    return counts.select("key", "value", F.hex("value").alias("count_hex"))


def counts_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a counts log back: UTF-8 keys and 8-byte big-endian long values."""
    log = click_counts_log(spark, data_dir)
    return log.select(P.decode_utf8("key").alias("agent"), P.decode_int64("value").alias("clicks"))


def hopping_with_retention(spark: SparkSession, data_dir: str, retention: str = RETENTION,
                           job: str | None = None) -> DataFrame:
    """(record, window) rows of the hopping count, flagged ``late`` when the
    window closed more than ``retention`` before the partition's stream time."""
    return with_retention(counted_clicks(spark, data_dir, distinct=False, job=job), HOP_SIZE, HOP_SLIDE, retention,
                          distinct=True)


def click_hopping_count_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hopping click counts per agent that accept late records for one day."""
    kept = hopping_with_retention(spark, data_dir, job="click_hopping_count_by_agent").filter(~F.col("late"))
    counts = kept.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(_agent(), "window_start", "window_end", "clicks")


def coalesced_updates(spark: SparkSession, data_dir: str, interval_s: int = 10) -> DataFrame:
    """What a click count emits that commits every ``interval_s`` seconds: for each
    commit the latest count of each agent whose count changed.

    The log is finished, so its own time sets the commits: a record belongs to the
    interval that holds the largest record time of its partition up to then."""
    timed = with_stream_time(counted_clicks(spark, data_dir, distinct=False), distinct=True)
    now = F.unix_micros(F.greatest("stream_time", "timestamp"))
    span = interval_s * 1_000_000
    commit = F.timestamp_micros(now - F.pmod(now, F.lit(span)) + span)
    changed = timed.groupBy("key", commit.alias("commit_time")).agg(F.count(F.lit(1)).alias("__new"))
    so_far = F.sum("__new").over(Window.partitionBy("key").orderBy("commit_time"))
    return changed.select(_agent(), "commit_time", so_far.alias("clicks"))


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position with the number of copies the export held."""
    log = read_log(spark, data_dir, CLICKS[0])
    out = log.groupBy("topic", "partition", "offset", "timestamp", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"))
    out = out.select("topic", "partition", F.col("offset").alias("log_offset"), "timestamp", "key", "value",
                     "copies")
    return written(out, "dedupe_redelivered_records", lambda df, folder: write_topic(
        df.withColumnRenamed("log_offset", "offset"), f"{folder}/{CLICKS[1]}"))


def log_layout(spark: SparkSession, data_dir: str, num_partitions: int = 2,
               compression: str = "gzip") -> DataFrame:
    """Rewrite the click log into ``num_partitions`` partitions by key,
    compressed, keeping each source partition's offset order."""
    recs = read_log(spark, data_dir, CLICKS[0]).distinct()
    records = recs.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                          "timestamp", "key", "value")
    placed = publish(records, "log_layout", CLICKS[1], num_partitions,
                     compression=compression)
    return placed.select("source_partition", "source_offset", "topic", "partition",
                         F.col("offset").alias("log_offset"), "timestamp", "key", "value")

