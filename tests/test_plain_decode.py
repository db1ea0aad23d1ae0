"""The Avro ingest jobs and the quarantine checked against a second, plain
byte-by-byte reading of the wire format written here, which shares no code
with the library's decoders."""

import json
import math
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tidelog.plans import clicks, logs, orders, retailers


class Damaged(Exception):
    pass


def read_varint(b: bytes, i: int) -> tuple[int, int]:
    acc, shift = 0, 0
    while True:
        if i >= len(b):
            raise Damaged("body ends inside a number")
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return (acc >> 1) ^ -(acc & 1), i
        if shift >= 70:
            raise Damaged("number too long")


def read_value(t, b: bytes, i: int):
    if isinstance(t, list):
        branch, i = read_varint(b, i)
        if not 0 <= branch < len(t):
            raise Damaged("bad union index")
        return read_value(t[branch], b, i)
    if t == "null":
        return None, i
    if t in ("int", "long"):
        v, i = read_varint(b, i)
        if t == "int" and not -(2 ** 31) <= v < 2 ** 31:
            raise Damaged("int out of range")
        return v, i
    if t == "double":
        if i + 8 > len(b):
            raise Damaged("body ends inside a double")
        return struct.unpack("<d", b[i:i + 8])[0], i + 8
    if t == "string":
        n, i = read_varint(b, i)
        if n < 0 or i + n > len(b):
            raise Damaged("body ends inside a string")
        try:
            return b[i:i + n].decode("utf-8"), i + n
        except UnicodeDecodeError:
            raise Damaged("invalid UTF-8") from None
    raise AssertionError(f"type {t} is not used by the registered schemas")


def wire_reader(data_dir: str, subject: str):
    schemas = {r["schema_id"]: json.loads(r["schema"])
               for r in pq.read_table(f"{data_dir}/schema_registry.parquet").to_pylist() if r["subject"] == subject}

    def read(v: bytes):
        """(reason, schema id, fields) for a non-null value."""
        if len(v) < 5 or v[0] != 0:
            return "bad_header", None, None
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in schemas:
            return "unknown_schema", sid, None
        i, fields = 5, {}
        try:
            for f in schemas[sid]["fields"]:
                fields[f["name"]], i = read_value(f["type"], v, i)
            if i != len(v):
                raise Damaged("bytes left over")
        except Damaged:
            return "bad_body", sid, None
        return None, sid, fields

    return read


def positions(data_dir: str, table: str) -> dict:
    return {(r["topic"], r["partition"], r["offset"]): r
            for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()}


def utf8(b):
    return None if b is None else b.decode("utf-8", "replace")


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def assert_rows(got: dict, want: dict):
    assert set(got) == set(want)
    bad = [k for k in want if not all(same(got[k][c], v) for c, v in want[k].items())]
    assert not bad, [(want[k], got[k]) for k in bad[:3]]


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def by_position(df) -> dict:
    return {(r["topic"], r["partition"], r["log_offset"]): r.asDict() for r in df.collect()}


def test_clicks_and_their_counts(spark, data_dir):
    read = wire_reader(data_dir, "web.clicks-value")
    want = {}
    for pos, r in positions(data_dir, "click_log").items():
        if r["value"] is None:
            continue
        reason, _, f = read(r["value"])
        if reason is None:
            want[pos] = dict(key_text=utf8(r["key"]), ip=f["ip"], ts_ms=f["timestamp"], url=f["url"],
                             useragent=f["useragent"], sessionid=f["sessionid"])
    assert_rows(by_position(clicks.avro_ingest(spark, data_dir)), want)
    per_agent = Counter(w["key_text"] for w in want.values() if w["key_text"] is not None)
    got = {r["agent"]: r["clicks"] for r in clicks.click_count_by_agent(spark, data_dir).collect()}
    assert got == dict(per_agent)


def test_orders(spark, data_dir):
    read = wire_reader(data_dir, "shop.orders-value")
    want = {}
    for pos, r in positions(data_dir, "order_log").items():
        if r["value"] is None:
            continue
        reason, _, f = read(r["value"])
        if reason is None:
            want[pos] = dict(key_text=utf8(r["key"]), order_id=f["orderId"], retailer_id=f["retailerId"],
                             quantity=f["quantity"], product=f["product"])
    assert_rows(by_position(orders.order_ingest(spark, data_dir)), want)


def test_retailers_under_both_versions(spark, data_dir):
    read = wire_reader(data_dir, "shop.retailers-value")
    want = {}
    for pos, r in positions(data_dir, "retailer_log").items():
        key = r["key"]
        key_id = int.from_bytes(key, "big", signed=True) if key is not None and len(key) == 4 else None
        if r["value"] is None:
            want[pos] = dict(key_id=key_id, schema_id=None, retailer_id=None, name=None, retail_price=None,
                             location=None)
            continue
        reason, sid, f = read(r["value"])
        if reason is None:
            want[pos] = dict(key_id=key_id, schema_id=sid, retailer_id=f["retailerId"], name=f["name"],
                             retail_price=f["retailPrice"], location=f.get("location", "China"))
    assert_rows(by_position(retailers.retailer_ingest_resolved(spark, data_dir)), want)


def test_quarantine_reasons(spark, data_dir):
    want = {}
    topics = [("click_log", "web.clicks"), ("order_log", "shop.orders"), ("retailer_log", "shop.retailers"),
              ("amount_log", "shop.amounts"), ("text_log", "app.messages")]
    for table, topic in topics:
        read = wire_reader(data_dir, f"{topic}-value")
        for pos, r in positions(data_dir, table).items():
            key, value = r["key"], r["value"]
            if key is not None:
                if topic in ("web.clicks", "shop.orders", "shop.amounts"):
                    if utf8(key).encode("utf-8") != key:
                        want[(*pos, "key")] = "bad_key"
                elif len(key) != 4:
                    want[(*pos, "key")] = "bad_key"
            if value is None:
                continue
            if topic == "shop.amounts":
                if len(value) != 4:
                    want[(*pos, "value")] = "bad_value"
            elif topic == "app.messages":
                if utf8(value).encode("utf-8") != value:
                    want[(*pos, "value")] = "bad_value"
            else:
                reason, _, _ = read(value)
                if reason is not None:
                    want[(*pos, "value")] = reason
    got = {(r["topic"], r["partition"], r["log_offset"], r["part"]): r["reason"]
           for r in logs.quarantine_bad_records(spark, data_dir).collect()}
    assert got == want
