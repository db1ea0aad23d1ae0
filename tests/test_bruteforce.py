"""Jobs over Avro topics compared with the plain-Python restatements in
``bruteforce``, on the odd tables (nulls, copies, damaged values) and sf0.01."""

import json
import math
from collections import Counter

import pytest

from tests import bruteforce as B
from tests.conftest import data_root
from tidelog.plans import clicks, logs, orders, retailers, texts

TABLE_SETS = ["odd", "sf0.01"]


@pytest.fixture(params=TABLE_SETS)
def data_dir(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def us(ts):
    return B.micros(ts)


def test_click_counts(spark, data_dir):
    got = Counter({r.agent: r.clicks for r in clicks.click_count_by_agent(spark, data_dir).collect()})
    assert got == B.click_counts(data_dir)
    decoded = {r.agent: r.clicks for r in clicks.counts_log_decode(spark, data_dir).collect()}
    assert decoded == dict(got)


def test_click_count_changelog(spark, data_dir):
    got = {(r.agent, r.partition, r.log_offset, r.clicks) for r in
           clicks.count_by_key_changelog(spark, data_dir).collect()}
    assert got == B.click_changelog(data_dir)


def test_hopping_counts(spark, data_dir):
    got = Counter()
    for r in clicks.hopping_count(spark, data_dir).collect():
        assert us(r.window_end) - us(r.window_start) == 10 * B.SEC
        got[(r.agent, us(r.window_start))] += r.clicks
    want = B.hopping_counts(data_dir)
    assert got == want
    assert sum(want.values()) == 5 * sum(B.click_counts(data_dir).values())


def test_hopping_changelog(spark, data_dir):
    got = {(r.agent, us(r.window_start), r.partition, r.log_offset, r.clicks)
           for r in clicks.hopping_count_changelog(spark, data_dir).collect()}
    assert got == B.hopping_changelog(data_dir)


def test_hopping_counts_with_one_day_retention(spark, data_dir):
    got = Counter({(r.agent, us(r.window_start)): r.clicks
                   for r in clicks.click_hopping_count_by_agent(spark, data_dir).collect()})
    assert got == B.hopping_counts(data_dir, retention_s=86400)


def test_counts_by_value_fields(spark, data_dir):
    clicks_ = B.decodable_clicks(data_dir)
    want_ua = Counter((f["useragent"], (B.micros(r["timestamp"]) // (20 * B.SEC)) * 20 * B.SEC) for r, f in clicks_)
    got_ua = Counter({(r.useragent, us(r.window_start)): r.clicks
                      for r in clicks.tumbling_count(spark, data_dir).collect()})
    assert got_ua == want_ua
    assert Counter({r.url: r.clicks for r in clicks.count_by_field(spark, data_dir).collect()}) == Counter(
        f["url"] for _, f in clicks_)


def test_click_table_and_maps(spark, data_dir):
    want = {(r["partition"], r["offset"]): (B.text(r["key"]), f["ip"], f["timestamp"], f["url"], f["useragent"],
                                            f["sessionid"]) for r, f in B.decodable_clicks(data_dir)}
    got = {(r.partition, r.log_offset): (r.key_text, r.ip, r.ts_ms, r.url, r.useragent, r.sessionid)
           for r in clicks.avro_ingest(spark, data_dir).collect()}
    assert got == want
    nulls = {(r["partition"], r["offset"]) for r in B.records(data_dir, "click_log") if r["value"] is None}
    mapped = {(r.partition, r.log_offset): r.value_text for r in clicks.stream_map_values(spark, data_dir).collect()}
    assert mapped == {**{p: "https://" + v[3] for p, v in want.items()}, **{p: None for p in nulls}}
    via_udf = {(r.partition, r.log_offset): r.value_text for r in clicks.mapper_udf(spark, data_dir).collect()}
    assert via_udf == mapped
    keyed = {(r.source_partition, r.source_offset): r.key for r in clicks.key_by(spark, data_dir).collect()}
    assert keyed == {p: v[4] for p, v in want.items()}


def test_click_consumer_lines(spark, data_dir):
    for r in clicks.click_log_consume(spark, data_dir).collect():
        shown = "null" if r.key_text is None else r.key_text
        assert r.line.startswith(f"Topic: {r.topic}, Partition: {r.partition}, Offset: {r.log_offset}, Key: {shown}, ")
        if r.value_json is None:
            assert r.line.endswith("Value: null") and r.url is None
        else:
            parsed = json.loads(r.value_json)
            assert parsed == {"ip": r.ip, "timestamp": r.ts_ms, "url": r.url, "useragent": r.useragent,
                              "sessionid": r.sessionid}


def test_quarantine(spark, data_dir):
    got = {tuple(r) for r in logs.quarantine_bad_records(spark, data_dir).collect()}
    assert got == B.quarantine(data_dir)


def test_orders(spark, data_dir):
    want = [(r, f) for r, reason, _, f in B.decoded(data_dir, "order_log", "shop.orders")
            if r["value"] is not None and reason is None]
    got = {(r.partition, r.log_offset): (r.key_text, r.order_id, r.retailer_id, r.quantity, r.product)
           for r in orders.order_ingest(spark, data_dir).collect()}
    assert got == {(r["partition"], r["offset"]): (B.text(r["key"]), f["orderId"], f["retailerId"], f["quantity"],
                                                   f["product"]) for r, f in want}
    per_window = Counter((f["product"], (B.micros(r["timestamp"]) // (20 * B.SEC)) * 20 * B.SEC) for r, f in want)
    got_w = Counter({(r.product, us(r.window_start)): r.orders
                     for r in orders.orders_per_product_20s(spark, data_dir).collect()})
    assert got_w == per_window
    first = sorted(want, key=lambda rf: (B.micros(rf[0]["timestamp"]), rf[0]["partition"], rf[0]["offset"]))[:5]
    preview = [(r.partition, r.log_offset) for r in orders.preview_limit(spark, data_dir).collect()]
    assert sorted(preview) == sorted((r["partition"], r["offset"]) for r, _ in first)
    assert orders.select_columns(spark, data_dir).count() == len(want)
    for r in orders.avro_export(spark, data_dir).collect():
        src = next(x for x, _ in want if (x["partition"], x["offset"]) == (r.source_partition, r.source_offset))
        assert bytes(r.value) == src["value"]


def test_retailer_tables(spark, data_dir):
    live = B.live_retailers(data_dir)
    got = {r.retailer_id: (r.name, r.retail_price, r.location) for r in
           retailers.retailer_table_republish(spark, data_dir).collect()}
    assert set(got) == set(live)
    for k, (r, f) in live.items():
        name, price, loc = got[k]
        assert (name, loc) == (f["name"], f["location"])
        assert (math.isnan(price) and math.isnan(f["retailPrice"])) or price == f["retailPrice"]
    for size, job in [(20, retailers.retailers_per_location_20s), (3600, retailers.table_tumbling_count)]:
        got_w = {(us(r.window_start), r.location, r.retailers, r.name) for r in job(spark, data_dir).collect()}
        assert got_w == B.retailers_per_location(data_dir, size)


def test_retailer_changes_replay_to_table(spark, data_dir):
    table = {}
    names = {}
    for r in retailers.table_to_stream(spark, data_dir).orderBy("log_offset", "partition").collect():
        prev = names.get(r.retailer_id)
        assert r.old_name == prev
        if r.op == "upsert":
            table[r.retailer_id] = r.name
            names[r.retailer_id] = r.name
        else:
            table.pop(r.retailer_id, None)
            names[r.retailer_id] = None
    assert table == {k: f["name"] for k, (_, f) in B.live_retailers(data_dir).items()}


def test_record_json_keeps_nulls(spark, data_dir):
    for r in retailers.record_to_text(spark, data_dir).collect():
        parsed = json.loads(r.retailer_json)
        assert set(parsed) == {"retailerId", "name", "retailPrice", "location"}


def placement_ok(report, key_col="key", order=("source_partition", "source_offset")):
    rows = report.collect()
    seen = set()
    by_key = {}
    for r in rows:
        pos = (r.partition, r.log_offset)
        assert pos not in seen
        seen.add(pos)
        k = r[key_col]
        if k is not None:
            by_key.setdefault(bytes(k), []).append(r)
    for rs in by_key.values():
        assert len({r.partition for r in rs}) == 1
        in_source = sorted(rs, key=lambda r: tuple(r[c] for c in order))
        assert [r.log_offset for r in in_source] == sorted(r.log_offset for r in rs)
    return rows


def test_publishing(spark, data_dir):
    from tidelog.plans import amounts
    amount_rows = placement_ok(amounts.log_publish(spark, data_dir))
    assert len(amount_rows) == len(B.records(data_dir, "amount_log"))
    text_rows = placement_ok(texts.text_log_publish(spark, data_dir))
    assert len(text_rows) == len(B.records(data_dir, "text_log"))
    click_rows = placement_ok(clicks.click_log_publish(spark, data_dir),
                              order=("timestamp", "source_partition", "source_offset"))
    assert len(click_rows) == len(B.decodable_clicks(data_dir))
    layout = clicks.log_layout(spark, data_dir).collect()
    assert len(layout) == len(B.records(data_dir, "click_log"))
    assert {r.partition for r in layout} <= {0, 1}
