"""Rows of the simple views and conversions, each against a plain loop."""

import json
import math
from collections import Counter

import pytest

from tests import bruteforce as B
from tests.conftest import data_root
from tidelog.plans import clicks, orders, retailers, texts


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def readable(data_dir, table, topic):
    return [(r, f) for r, reason, _, f in B.decoded(data_dir, table, topic) if r["value"] is not None and reason is None]


def is_text(raw):
    try:
        return raw is None or raw.decode("utf-8") is not None
    except UnicodeDecodeError:
        return False


def test_text_keys_and_values(spark, data_dir):
    want = {(r["partition"], r["offset"]): (B.be_int(r["key"]), B.text(r["value"])) for r in B.records(data_dir, "text_log")}
    rows = texts.primitive_decode(spark, data_dir).collect()
    assert {(r.partition, r.log_offset): (r.key_int, r.value_text) for r in rows} == want and len(rows) == len(want)
    source = {(r["partition"], r["offset"]): r for r in B.records(data_dir, "text_log")}
    for r in rows:
        raw = source[r.partition, r.log_offset]
        assert r.key_ok == (raw["key"] is None or len(raw["key"]) == 4) and r.value_ok == is_text(raw["value"])
    lines = {(r.partition, r.log_offset): r.line for r in texts.text_log_consume(spark, data_dir).collect()}
    assert set(lines) == set(want)
    for (partition, offset), (key, value) in want.items():
        shown = ["null" if x is None else str(x) for x in (key, value)]
        assert lines[partition, offset] == f"Topic: app.messages, Partition: {partition}, Offset: {offset}, Key: {shown[0]}, Value: {shown[1]}"


def test_order_view_and_its_columns(spark, data_dir):
    rows = readable(data_dir, "order_log", "shop.orders")
    got = Counter((B.micros(r.rowtime), r.rowkey, r.orderid, r.retailerid, r.quantity, r.product)
                  for r in orders.stream_view(spark, data_dir).collect())
    assert got == Counter((B.micros(r["timestamp"]), B.text(r["key"]), *f.values()) for r, f in rows)
    assert Counter(map(tuple, orders.select_columns(spark, data_dir).collect())) == Counter((f["product"], f["quantity"]) for _, f in rows)


def test_click_urls(spark, data_dir):
    got = {(r.partition, r.log_offset): r.url for r in clicks.field_access(spark, data_dir).collect()}
    nulls = {(r["partition"], r["offset"]): None for r in B.records(data_dir, "click_log") if r["value"] is None}
    assert got == nulls | {(r["partition"], r["offset"]): f["url"] for r, f in readable(data_dir, "click_log", "web.clicks")}


def test_retailers_as_json(spark, data_dir):
    want = {(r["partition"], r["offset"]): f for r, f in readable(data_dir, "retailer_log", "shop.retailers")}
    got = {(r.partition, r.log_offset): json.loads(r.retailer_json) for r in retailers.record_to_text(spark, data_dir).collect()}
    assert set(got) == set(want)
    for place, fields in want.items():
        price = got[place].pop("retailPrice")
        assert price in ("NaN", None) or math.isnan(price) if math.isnan(fields["retailPrice"]) else price == fields["retailPrice"]
        assert got[place] == {name: value for name, value in fields.items() if name != "retailPrice"}


def test_first_retailers(spark, data_dir):
    live = sorted((B.micros(r["timestamp"]), key, f["name"]) for key, (r, f) in B.live_retailers(data_dir).items())[:5]
    assert [(B.micros(r.rowtime), r.rowkey, r.name) for r in retailers.retailer_table_preview(spark, data_dir).collect()] == live


def test_windows_dropped_from_counts(spark, data_dir):
    want = Counter((agent, n) for (agent, _), n in B.hopping_counts(data_dir).items())
    assert Counter(map(tuple, clicks.unwindow_key(spark, data_dir).collect())) == want
