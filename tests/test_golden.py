"""Golden cases: keyed counts, hopping windows, URL counts, changelog tables,
table window counts and late records, on small logs built here."""

from pyspark.sql import functions as F

from tests.logs import at, secs, click_value, retailer_value, rows, write_log, write_registry
from tidelog.plans import amounts, clicks, retailers

T0_MS = 1704067200000


def click_dir(scratch, records):
    write_registry(scratch)
    write_log(scratch, "click_log", [("web.clicks", 0, i, t, k, v) for i, (t, k, v) in enumerate(records)])
    return scratch


def test_keyed_count_changelog(spark, scratch):
    firefox = click_value(agent="Firefox")
    d = click_dir(scratch, [(at(0), b"Firefox", firefox), (at(0), b"Firefox", firefox), (at(0), b"Safari", firefox)])
    assert rows(clicks.count_by_key_changelog(spark, d)) == sorted(
        [("Firefox", 0, 0, 1), ("Firefox", 0, 1, 2), ("Safari", 0, 2, 1)])
    assert rows(clicks.click_count_by_agent(spark, d)) == [("Firefox", 2), ("Safari", 1)]


def test_hopping_count_changelog_emits_five_updates_per_record(spark, scratch):
    firefox = click_value(agent="Firefox")
    d = click_dir(scratch, [(at(0), b"Firefox", firefox), (at(0), b"Firefox", firefox),
                            (at(0), b"Safari", firefox), (at(10), b"Firefox", firefox)])
    log = clicks.hopping_count_changelog(spark, d)
    got = sorted((r.agent, r.log_offset, int(secs(r.window_start)), r.clicks)
                 for r in log.collect())
    expected = sorted(
        [("Firefox", 0, s, 1) for s in (-8, -6, -4, -2, 0)]
        + [("Firefox", 1, s, 2) for s in (-8, -6, -4, -2, 0)]
        + [("Safari", 2, s, 1) for s in (-8, -6, -4, -2, 0)]
        + [("Firefox", 3, s, 1) for s in (2, 4, 6, 8, 10)]
    )
    assert got == expected
    table = clicks.hopping_count(spark, d)
    assert table.count() == 15
    assert table.agg(F.sum("clicks")).first()[0] == 20
    assert sorted(r.clicks for r in clicks.hopping_changelog_unwindowed(spark, d).collect()) == sorted(
        r[3] for r in expected)


def test_windows_use_record_time_not_click_time(spark, scratch):
    # the click's own timestamp field is a day off; only record time counts
    v = click_value(ts=T0_MS + 86_400_000)
    d = click_dir(scratch, [(at(0), b"Firefox", v)])
    starts = sorted(int(secs(r.window_start)) for r in clicks.record_time_windows(spark, d).collect())
    assert starts == [-8, -6, -4, -2, 0]


def test_count_by_url_accepts_null_keys(spark, scratch):
    cases = [("191.22.34.1", "www.confluent.io", "Firefox", 123), ("191.22.34.2", "www.google.de", "Safari", 124),
             ("191.22.34.3", "www.google.de", "Chrome", 125), ("191.22.34.4", "www.apache.com", "Safari", 126),
             ("191.22.34.5", "www.apache.com", "Safari", 127), ("191.22.34.6", "www.google.de", "Chrome", 128)]
    d = click_dir(scratch, [(at(0), None, click_value(ip=ip, url=u, agent=a, session=s)) for ip, u, a, s in cases])
    assert rows(clicks.count_by_field(spark, d)) == [("www.apache.com", 2), ("www.confluent.io", 1),
                                                     ("www.google.de", 3)]
    assert clicks.click_count_by_agent(spark, d).count() == 0


def be(n):
    return None if n is None else (n & 0xFFFFFFFF).to_bytes(4, "big")


def amount_dir(scratch):
    recs = [(10, b"a", 1), (5, b"a", 4), (11, b"b", 2), (12, b"b", None), (13, None, 9), (14, b"c", None),
            (15, b"c", 2147483647)]
    write_log(scratch, "amount_log", [("shop.amounts", 0, i, at(t), k, be(v)) for i, (t, k, v) in enumerate(recs)])
    return scratch


def test_changelog_table_highest_offset_wins(spark, scratch):
    d = amount_dir(scratch)
    assert rows(amounts.amount_table_increment(spark, d)) == [("a", 5), ("c", -2147483648)]
    latest = amounts.latest_by_key_table(spark, d).select("key", "log_offset")
    assert [(bytes(k), o) for k, o in rows(latest)] == [(b"a", 1), (b"c", 6)]
    log = amounts.amount_table_changelog(spark, d)
    assert sorted(r.log_offset for r in log.collect()) == [0, 1, 2, 3, 5, 6]
    mapped = {r.key_text: (r.amount, r.deleted) for r in amounts.table_map_values(spark, d).collect()}
    assert mapped == {"a": (5, False), "b": (None, True), "c": (-2147483648, False)}


def test_table_window_count_counts_each_retailer_once(spark, scratch):
    write_registry(scratch)
    recs = [(0, 1, "A", "China"), (1, 2, "B", "China"), (2, 3, "C", "China"), (3, 4, "D", None),
            (20, 1, "A", "Japan")]
    write_log(scratch, "retailer_log", [
        ("shop.retailers", 0, i, at(t), be(k), retailer_value(k, n, 1.0, loc)) for i, (t, k, n, loc) in
        enumerate(recs)])
    got = sorted((int(secs(r.window_start)), r.location, r.retailers, r.name)
                 for r in retailers.retailers_per_location_20s(spark, scratch).collect())
    assert got == [(0, "China", 2, "C"), (20, "Japan", 1, "A")]


def test_table_changes_carry_previous_name(spark, scratch):
    write_registry(scratch)
    recs = [(0, 1, "A"), (1, 1, "B"), (2, 1, None), (3, 1, "C"), (4, 2, None)]
    write_log(scratch, "retailer_log", [
        ("shop.retailers", 0, i, at(t), be(k), None if n is None else retailer_value(k, n, 1.0))
        for i, (t, k, n) in enumerate(recs)])
    got = [(r.log_offset, r.op, r.name, r.old_name) for r in
           retailers.table_to_stream(spark, scratch).orderBy("log_offset").collect()]
    assert got == [(0, "upsert", "A", None), (1, "upsert", "B", "A"), (2, "delete", None, "B"),
                   (3, "upsert", "C", None), (4, "delete", None, None)]
    assert rows(retailers.table_view(spark, scratch).select("rowkey", "name")) == [(1, "C")]


def test_late_records_update_old_windows_for_one_day(spark, scratch):
    times = [0, 100, 5, 172800, 172801, 6, 172790]
    write_log(scratch, "amount_log", [("shop.amounts", 0, i, at(t), b"k", be(1)) for i, t in enumerate(times)])
    got = sorted((int(secs(r.window_start)), r.records)
                 for r in amounts.late_updates(spark, scratch).collect())
    assert got == [(0, 2), (100, 1), (172780, 1), (172800, 2)]
    dropped = [r.log_offset for r in amounts.late_dropped_records(spark, scratch).collect()]
    assert dropped == [5]


def test_delivery_report(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    write_log(scratch, "order_log", [("shop.orders", 0, 3, at(2), b"o1", b"x"), ("shop.orders", 0, 5, at(3), b"o1", b"x"),
                                     ("shop.orders", 1, 0, at(1), b"o2", None)])
    pq.write_table(pa.table({
        "send_id": pa.array([1, 2, 3], pa.int64()), "order_id": ["o1", "o2", "O1"], "client_id": ["c", "c", "c"],
        "send_time": pa.array([at(0), at(1.5), at(0)], pa.timestamp("us", tz="UTC"))}),
        f"{scratch}/order_sends.parquet")
    from tidelog.plans import orders
    got = rows(orders.delivery_report(spark, scratch))
    assert got == [(1, "o1", "c", True, 0, 3, 2000), (2, "o2", "c", True, 1, 0, -500), (3, "O1", "c", False, None, None, None)]


def test_appending_continues_each_partitions_offsets(spark, scratch):
    from tidelog.operators.ordered import offset_block
    from tidelog.operators.publish import next_offsets, place_records, read_topic, write_topic

    def batch(start):
        rows_ = [(i, at(i), f"k{i % 3}".encode(), b"v") for i in range(start, start + 9)]
        return spark.createDataFrame(rows_, "source_offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")

    folder = f"{scratch}/topic"
    for start in (0, 9):
        placed = place_records(batch(start), "t", 2, ["source_offset"], offset_block("source_offset"),
                               [F.col("source_offset")], existing=next_offsets(spark, folder)).checkpoint()
        write_topic(placed, folder)
    got = read_topic(spark, folder).collect()
    assert len(got) == 18
    assert len({(r.partition, r.offset) for r in got}) == 18
    for p in {r.partition for r in got}:
        offsets = sorted(r.offset for r in got if r.partition == p)
        assert offsets == list(range(len(offsets)))
    by_key = {}
    for r in got:
        by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(parts) == 1 for parts in by_key.values())
