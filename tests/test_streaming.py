"""Streaming jobs: each file holds the next offsets of every partition, with some
copies of earlier records; the job stops after each file and starts again. It must end
at the result of one run over the whole log."""

import os
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import bruteforce as B
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.logs import ORDER_SCHEMA, at, click_value, retailer_value, rows, secs, write_log, write_registry
from tidelog.functions import primitives as P
from tidelog.functions.avro import WireEncoder
from tidelog.plans import amounts, clicks, orders, retailers
from tidelog.streaming import changelogs, jobs, records, tables, windows
from tidelog.streaming.sinks import committed_batches

AVAILABLE_NOW = records.AVAILABLE_NOW
SETS = ["odd", "sf0.001"]


class Feed:
    """A log folder that grows file by file."""

    def __init__(self, source, table, folder, parts=3):
        self.source, self.table, self.folder, self.dropped = source, table, folder, 0
        log = pq.read_table(f"{source}/{table}.parquet")
        self.schema, by_partition = log.schema, {}
        for row in log.to_pylist():
            by_partition.setdefault(row["partition"], []).append(row)
        self.files = [[] for _ in range(parts)]
        pick = random.Random(7)
        for own in by_partition.values():
            own.sort(key=lambda row: row["offset"])
            for i, row in enumerate(own):
                part = next(k for k in range(parts) if row["offset"] <= own[(len(own) * (k + 1) - 1) // parts]["offset"])
                self.files[part].append(row)
                if pick.random() < 0.05:
                    self.files[pick.randrange(part, parts)].append(row)
        os.makedirs(folder, exist_ok=True)
        pq.write_table(pq.read_table(f"{source}/schema_registry.parquet"), f"{folder}/schema_registry.parquet")

    def drop(self) -> bool:
        if self.dropped == len(self.files):
            return False
        rows_ = self.files[self.dropped]
        random.Random(self.dropped).shuffle(rows_)
        path = f"{self.folder}/{self.table}-{self.dropped}.parquet"
        pq.write_table(pa.Table.from_pylist(rows_, schema=self.schema), path)
        os.utime(path, (1_700_000_000 + self.dropped,) * 2)
        self.dropped += 1
        return True

    def so_far(self, folder: str) -> str:
        """A data folder with what was dropped so far as one table."""
        os.makedirs(folder, exist_ok=True)
        seen = [row for rows_ in self.files[:self.dropped] for row in rows_]
        pq.write_table(pa.Table.from_pylist(seen, schema=self.schema), f"{folder}/{self.table}.parquet")
        pq.write_table(pq.read_table(f"{self.folder}/schema_registry.parquet"), f"{folder}/schema_registry.parquet")
        return folder


@pytest.fixture(params=SETS)
def data_dir(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def registry(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/schema_registry.parquet")


def test_mirror_delivers_every_record_once_and_in_order(spark, scratch, data_dir):
    feed, out = Feed(data_dir, "click_log", f"{scratch}/in", 4), f"{scratch}/out"
    feed.drop(), feed.drop()
    # two files wait, each with records of every partition; then one at a time
    while True:
        jobs.mirror_log(spark, f"{scratch}/in", "click_log", out, f"{scratch}/cp", "web.clicks.mirror", max_files=1)
        if not feed.drop():
            break
    got = committed_batches(spark, f"{out}/records").collect()
    positions = [(r.partition, r.offset) for r in got]
    assert len(positions) == len(set(positions)) and {r.topic for r in got} == {"web.clicks.mirror"}
    assert set(positions) == {(r["partition"], r["offset"]) for r in B.records(data_dir, "click_log")}
    highest = {}
    for batch in range(4):
        lines = []
        folder = f"{out}/records/batch={batch}"
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
            lines += pq.read_table(f"{folder}/{name}").select(["partition", "offset"]).to_pylist()
        assert lines
        for line in lines:
            assert line["offset"] > highest.get(line["partition"], -1)
            highest[line["partition"]] = line["offset"]


def test_click_count_resume_and_replay(spark, scratch, odd):
    feed, app = Feed(odd, "click_log", f"{scratch}/in"), f"resume-{uuid.uuid4().hex}"
    totals = []
    while feed.drop():
        table = rows(jobs.run_click_count(spark, f"{scratch}/in", app))
        assert table == rows(clicks.click_count_by_agent(spark, feed.so_far(f"{scratch}/{feed.dropped}")))
        totals.append(sum(count for _, count in table))
    assert totals == sorted(set(totals))
    assert table == rows(clicks.click_count_by_agent(spark, odd))
    base = jobs.app_folder(spark, app)
    replayed = {}
    for r in committed_batches(spark, f"{base}/changes").orderBy("batch").collect():
        replayed[bytes(r.key)] = int.from_bytes(r.value, "big")
    assert sorted(replayed.values()) == sorted(count for _, count in table)
    assert spark_rows(jobs.read_quarantine(spark, base)) == spark_rows(clicks.click_quarantine(spark, odd))
    assert rows(jobs.run_click_count(spark, f"{scratch}/in", f"replay-{uuid.uuid4().hex}")) == table


def test_named_table_equals_query_after_each_commit(spark, scratch, data_dir):
    feed, other = Feed(data_dir, "order_log", f"{scratch}/in"), spark.newSession()
    while feed.drop():
        jobs.materialize_orders_per_product(spark, f"{scratch}/in", registry(spark, data_dir), f"{scratch}/out", f"{scratch}/cp",
                                            "orders_by_window", AVAILABLE_NOW)
        want = rows(orders.orders_per_product_20s(spark, feed.so_far(f"{scratch}/{feed.dropped}")))
        assert rows(other.table("orders_by_window")) == want
        assert rows(tables.read_live_table(other, f"{scratch}/out/table")) == want
    assert want == rows(orders.orders_per_product_20s(spark, data_dir))


def test_increment_stream_resumes(spark, scratch, odd):
    feed = Feed(odd, "amount_log", f"{scratch}/in")
    while feed.drop():
        jobs.increment_amounts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp")
    got = [(r.partition, r.offset, r.v) for r in committed_batches(spark, f"{scratch}/out/records").select(
        "partition", "offset", P.decode_int32("value").alias("v")).collect()]
    want = {(r.partition, r.log_offset, r.amount_out) for r in amounts.int_increment(spark, odd).collect()}
    assert len(got) == len(want) and set(got) == want
    assert spark_rows(jobs.read_quarantine(spark, f"{scratch}/out")) == spark_rows(amounts.amount_quarantine(spark, odd))


def test_live_amounts_after_each_commit(spark, scratch, data_dir):
    feed = Feed(data_dir, "amount_log", f"{scratch}/in", 4)
    while feed.drop():
        changelogs.publish_amount_table(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", trigger=AVAILABLE_NOW)
        table = tables.read_live_table(spark, f"{scratch}/out/table")
        want = spark_rows(amounts.amount_table_increment(spark, feed.so_far(f"{scratch}/{feed.dropped}")))
        assert spark_rows(table.select("key_text", "amount")) == want
    latest = {(r["partition"], r["offset"]): r["timestamp"] for r in B.records(data_dir, "amount_log")}
    assert all(B.micros(r.timestamp) == B.micros(latest[r.partition, r.log_offset]) for r in table.collect())
    replayed = {}
    for r in committed_batches(spark, f"{scratch}/out/changes").orderBy("offset").collect():
        replayed[bytes(r.key)] = None if r.value is None else int.from_bytes(r.value, "big", signed=True)
    assert sorted((B.text(k), v) for k, v in replayed.items() if v is not None) == sorted(
        (r.key_text, r.amount) for r in table.collect())
    assert spark_rows(jobs.read_quarantine(spark, f"{scratch}/out")) == spark_rows(amounts.amount_quarantine(spark, data_dir))


def expected_retailer_changes(data_dir):
    """Values as published: those of the older schema get the new header and location."""
    out = {}
    for r, reason, _, _ in B.decoded(data_dir, "retailer_log", "shop.retailers"):
        value = r["value"]
        if B.be_int(r["key"]) is None or (value is not None and reason is not None):
            continue
        if value is not None and value[4] == 3:
            value = b"\0\0\0\0\4" + value[5:] + bytes.fromhex("020A4368696E61")
        out[r["partition"], r["offset"]] = (r["key"], value)
    return out


def test_published_retailers_replay_to_the_table(spark, scratch, data_dir):
    feed, reg = Feed(data_dir, "retailer_log", f"{scratch}/in", 4), registry(spark, data_dir)
    while feed.drop():
        changelogs.publish_retailer_table(spark, f"{scratch}/in", reg, f"{scratch}/out", f"{scratch}/cp", "live_retailers",
                                          trigger=AVAILABLE_NOW)
        want = spark_rows(retailers.table_view(spark, feed.so_far(f"{scratch}/{feed.dropped}")))
        assert spark_rows(spark.newSession().table("live_retailers")) == want
    changes = committed_batches(spark, f"{scratch}/out/changes").collect()
    got = {(r.partition, r.offset): (bytes(r.key), None if r.value is None else bytes(r.value)) for r in changes}
    assert len(changes) == len(got) and got == expected_retailer_changes(data_dir)
    last = {}
    for (_, offset), (key, value) in sorted(got.items(), key=lambda item: item[0][1]):
        last[B.be_int(key)] = value
    live = {key: value for key, value in last.items() if value is not None}
    assert set(live) == {r.rowkey for r in retailers.table_view(spark, data_dir).collect()}
    assert spark_rows(jobs.read_quarantine(spark, f"{scratch}/out")) == spark_rows(retailers.retailer_quarantine(spark, data_dir))


def test_retailers_per_location_follow_every_change(spark, scratch, data_dir):
    feed, reg = Feed(data_dir, "retailer_log", f"{scratch}/in", 4), registry(spark, data_dir)
    while feed.drop():
        changelogs.count_retailers_per_location(spark, f"{scratch}/in", reg, f"{scratch}/out", f"{scratch}/cp", trigger=AVAILABLE_NOW)
        got = spark_rows(tables.read_live_table(spark, f"{scratch}/out/groups"))
        assert got == spark_rows(retailers.retailers_per_location_20s(spark, feed.so_far(f"{scratch}/{feed.dropped}")))
    replayed = {}
    for r in committed_batches(spark, f"{scratch}/out/changes").orderBy("batch").collect():
        replayed[r.window_start, r.location] = (r.retailers, r.name)
    assert sum(n for n, _ in replayed.values()) == sum(row[2] * count for row, count in got.items())
    assert len([1 for n, _ in replayed.values() if n]) == sum(got.values())


def expected_window_changes(data_dir):
    """Every counted click in offset order against the windows still open to it."""
    out, by_partition = set(), {}
    for r, _ in B.counted_clicks(data_dir):
        by_partition.setdefault(r["partition"], []).append(r)
    for own in by_partition.values():
        counts, time = {}, None
        for r in sorted(own, key=lambda r: r["offset"]):
            t = B.micros(r["timestamp"])
            for start in B.hop_starts(t):
                if time is None or start + 10 * B.SEC >= time - 86400 * B.SEC:
                    counts[r["key"], start] = counts.get((r["key"], start), 0) + 1
                    out.add((B.text(r["key"]), start, r["partition"], r["offset"], counts[r["key"], start]))
            time = t if time is None else max(time, t)
    return out


def test_window_updates_per_record(spark, scratch, data_dir):
    feed, out = Feed(data_dir, "click_log", f"{scratch}/in"), f"{scratch}/out"
    while feed.drop():
        windows.count_clicks_by_window(spark, f"{scratch}/in", registry(spark, data_dir), out, f"{scratch}/cp", trigger=AVAILABLE_NOW,
                                       most_parts=1)
    changes = committed_batches(spark, f"{out}/changes").withColumn("clicks", P.decode_int64("value")).collect()
    got = {(B.text(bytes(r.key)), B.micros(r.window_start), r.partition, r.offset, r.clicks) for r in changes}
    assert len(changes) == len(got) and got == expected_window_changes(data_dir)
    assert spark_rows(jobs.read_quarantine(spark, out)) == spark_rows(clicks.click_quarantine(spark, data_dir))


def test_window_counts_per_commit(spark, scratch, odd):
    feed, out = Feed(odd, "click_log", f"{scratch}/in"), f"{scratch}/out"
    while feed.drop():
        windows.count_clicks_by_window(spark, f"{scratch}/in", registry(spark, odd), out, f"{scratch}/cp", each_record=False,
                                       trigger=AVAILABLE_NOW)
    last = {}
    for r in committed_batches(spark, f"{out}/changes").orderBy("batch").collect():
        last[B.text(bytes(r.key)), B.micros(r.window_start)] = int.from_bytes(r.value, "big")
    assert last == B.hopping_counts(odd, 86400)
    assert spark_rows(windows.click_hopping_count_by_agent(spark, odd)) == spark_rows(clicks.click_hopping_count_by_agent(spark, odd))


@pytest.mark.parametrize("each_record, updates", [
    (True, [(0, b"", 1), (0, b"a", 1), (0, b"a", 2), (1, b"a", 3)]),
    (False, [(0, b"", 1), (0, b"a", 2), (1, b"a", 3)]),
])
def test_window_counts_read_a_batch_once(spark, scratch, each_record, updates):
    """Made-up clicks: repeated positions, missing keys or values and a damaged value,
    some of them again in a second batch."""
    folder, good = f"{scratch}/in", click_value()
    os.makedirs(folder)
    write_registry(folder)
    first = [(0, b"a", good), (0, b"a", good), (1, None, good), (2, b"a", None), (3, b"a", b"\1"), (4, b"a", good), (5, b"", good)]
    for i, batch in enumerate([first, [*first, (6, b"a", good)]]):
        write_log(folder, "click_log", [("web.clicks", 0, offset, at(0), key, value) for offset, key, value in batch],
                  name=f"click_log-{i}")
        os.utime(f"{folder}/click_log-{i}.parquet", (1_700_000_000 + i,) * 2)
    query = windows.count_clicks_by_window(spark, folder, registry(spark, folder), f"{scratch}/out", f"{scratch}/cp",
                                           each_record=each_record, trigger=AVAILABLE_NOW, max_files=1)
    assert query.recentProgress[0]["numInputRows"] == len(first)
    changes = committed_batches(spark, f"{scratch}/out/changes").filter(f"window_start = '{at(0):%F %T}'")
    assert rows(changes.select("batch", "key", P.decode_int64("value"))) == updates
    assert rows(jobs.read_quarantine(spark, f"{scratch}/out").select("log_offset")) == [(3,)]


def test_final_window_counts_take_one_shuffle(spark, scratch):
    """The agent "a" has clicks in two partitions; a missing key counts nowhere."""
    write_log(scratch, "click_log", [("web.clicks", partition, offset, at(0), key, click_value()) for partition, offset, key in [
        (0, 0, b"a"), (0, 1, b"a"), (0, 1, b"a"), (1, 0, b"a"), (1, 1, None), (1, 2, b"b")]])
    write_registry(scratch)
    counts = windows.click_hopping_count_by_agent(spark, scratch)
    assert rows(counts.filter(f"window_start = '{at(0):%F %T}'").select("agent", "clicks")) == [("a", 3), ("b", 1)]
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def timed_amounts(folder, batches):
    """One partition with records at the given seconds, a file for each batch."""
    offset = 0
    for i, times in enumerate(batches):
        write_log(folder, "amount_log", [("shop.amounts", 0, offset + j, at(t), b"k", b"\0\0\0\1") for j, t in enumerate(times)],
                  name=f"amount_log-{i}")
        offset += len(times)
        os.utime(f"{folder}/amount_log-{i}.parquet", (1_700_000_000 + i,) * 2)


@pytest.mark.parametrize("batches", [[[0], [100], [5], [172800], [172801], [6, 172790]], [[0, 100, 5, 172800, 172801, 6, 172790]]])
def test_late_records_update_their_window_for_a_day(spark, scratch, batches):
    timed_amounts(f"{scratch}/in", batches)
    windows.count_amounts_by_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", trigger=AVAILABLE_NOW, max_files=1)
    table = tables.read_live_table(spark, f"{scratch}/out/counts")
    assert sorted((int(secs(r.window_start)), r.records) for r in table.collect()) == [(0, 2), (100, 1), (172780, 1), (172800, 2)]
    dropped = committed_batches(spark, f"{scratch}/out/dropped").collect()
    assert [int(secs(r.timestamp)) for r in dropped] == [6]


def test_late_counts_and_dropped_records_are_all_records(spark, scratch, data_dir):
    feed = Feed(data_dir, "amount_log", f"{scratch}/in")
    while feed.drop():
        windows.count_amounts_by_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", trigger=AVAILABLE_NOW)
    table = tables.read_live_table(spark, f"{scratch}/out/counts").select(P.decode_utf8("key").alias("key_text"), "window_start", "records")
    assert spark_rows(table) == spark_rows(amounts.late_updates(spark, data_dir))
    dropped = committed_batches(spark, f"{scratch}/out/dropped").select("partition", "offset").collect()
    late = amounts.late_dropped_records(spark, data_dir).select("partition", "log_offset").collect()
    assert sorted(map(tuple, dropped)) == sorted(map(tuple, late))


def test_closed_windows_leave_the_state(spark, scratch):
    """Clicks two days apart: after a merge only the new windows are kept."""
    folder = f"{scratch}/in"
    os.makedirs(folder)
    write_registry(folder)
    for i, t in enumerate([0, 1, 172800, 172801]):
        write_log(folder, "click_log", [("web.clicks", 0, i, at(t), b"a", click_value())], name=f"click_log-{i}")
        os.utime(f"{folder}/click_log-{i}.parquet", (1_700_000_000 + i,) * 2)
    state = tables.LiveTable(f"{scratch}/out/windows", windows.LOG_KEY, {"clicks": "sum(clicks)"})
    windows.count_clicks_by_window(spark, folder, registry(spark, folder), f"{scratch}/out", f"{scratch}/cp", trigger=AVAILABLE_NOW,
                                   max_files=1, most_parts=2)
    starts = [int(secs(r.window_start)) for r in state.rows(spark).collect()]
    assert len(starts) == 5 and min(starts) == 172792


def test_a_batch_run_again_changes_nothing(spark, scratch):
    table = tables.LiveTable(f"{scratch}/t", ["k"], {"n": "sum(n)"}, most_parts=2)
    part = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, n long")
    for batch in [0, 0, 1, 1, 2, 3, 3]:
        table.commit(part, batch)
    assert rows(table.rows(spark)) == [("a", 12), ("b", 20)]
    assert rows(table.rows(spark, before=1)) == [("a", 3), ("b", 5)]
    assert rows(tables.LiveTable(f"{scratch}/t", ["k"], {"n": "sum(n)"}).rows(spark)) == [("a", 12), ("b", 20)]


def small_logs(folder, parts):
    """Four records of each log, as one file or as a folder of ``parts`` files."""
    order = WireEncoder(2, ORDER_SCHEMA)
    logs = {
        "amount_log": ("shop.amounts", lambda i: b"k%d" % (i % 2), lambda i: bytes([0, 0, 0, i])),
        "click_log": ("web.clicks", lambda i: b"a%d" % (i % 2), lambda i: click_value()),
        "order_log": ("shop.orders", lambda i: b"o%d" % i, lambda i: order.encode(
            {"orderId": f"o{i}", "retailerId": 1, "quantity": i, "product": f"p{i % 2}"})),
        "retailer_log": ("shop.retailers", lambda i: bytes([0, 0, 0, i % 3]), lambda i: retailer_value(i % 3, f"r{i}", 1.5)),
    }
    for table, (topic, key, value) in logs.items():
        records_ = [(topic, 0, i, at(i), key(i), value(i)) for i in range(4)]
        if parts == 1:
            write_log(folder, table, records_)
        for part in range(parts if parts > 1 else 0):
            write_log(f"{folder}/{table}.parquet", table, records_[part::parts], name=f"part-{part}")
    write_registry(folder)
    return folder


@pytest.mark.parametrize("job", [
    jobs.amount_stream_increment,
    changelogs.amount_table_increment,
    changelogs.amount_table_stream,
    jobs.click_count_by_agent_stream,
    windows.hopping_count_changelog_stream,
    windows.click_hopping_count_by_agent,
    windows.late_updates_stream,
    jobs.materialize_table,
    jobs.orders_per_product_20s,
    changelogs.retailer_table_stream,
    jobs.resume_or_replay,
    changelogs.retailers_per_location_stream,
    jobs.stream_sink,
    jobs.stream_source,
], ids=lambda job: job.__name__)
def test_a_log_may_be_a_folder_of_files(spark, scratch, job):
    got = spark_rows(job(spark, small_logs(f"{scratch}/several", 2)))
    assert got and got == spark_rows(job(spark, small_logs(f"{scratch}/one", 1)))
