"""Building small log tables for tests, and reading results back as rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidelog.functions.avro import WireEncoder

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

CLICK_SCHEMA = (
    '{"type":"record","name":"Click","fields":[{"name":"ip","type":"string"},'
    '{"name":"timestamp","type":"long"},{"name":"url","type":"string"},'
    '{"name":"useragent","type":"string"},{"name":"sessionid","type":["null","int"],"default":null}]}'
)
ORDER_SCHEMA = (
    '{"type":"record","name":"Order","fields":[{"name":"orderId","type":"string"},'
    '{"name":"retailerId","type":"int"},{"name":"quantity","type":"int"},{"name":"product","type":"string"}]}'
)
RETAILER_V1 = (
    '{"type":"record","name":"Retailer","fields":[{"name":"retailerId","type":"int"},'
    '{"name":"name","type":"string"},{"name":"retailPrice","type":"double"}]}'
)
RETAILER_V2 = (
    '{"type":"record","name":"Retailer","fields":[{"name":"retailerId","type":"int"},'
    '{"name":"name","type":"string"},{"name":"retailPrice","type":"double"},'
    '{"name":"location","type":["null","string"],"default":"China"}]}'
)

ENVELOPE = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary()),
])


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def secs(ts: dt.datetime) -> float:
    """Seconds from T0 of a timestamp Spark returned (naive, UTC)."""
    return (ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()


def write_log(folder: str, table: str, rows: list[tuple], name: str | None = None) -> str:
    """rows: (topic, partition, offset, timestamp, key, value)."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in ENVELOPE]
    t = pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(cols, ENVELOPE)], schema=ENVELOPE)
    path = f"{folder}/{name or table}.parquet"
    pq.write_table(t, path)
    return path


def write_registry(folder: str) -> None:
    t = pa.table({
        "schema_id": pa.array([1, 2, 3, 4], pa.int64()),
        "subject": ["web.clicks-value", "shop.orders-value", "shop.retailers-value", "shop.retailers-value"],
        "version": pa.array([1, 1, 1, 2], pa.int32()),
        "schema": [CLICK_SCHEMA, ORDER_SCHEMA, RETAILER_V1, RETAILER_V2],
        "registered_at": pa.array([T0] * 4, pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(t, f"{folder}/schema_registry.parquet")


def click_value(ip="192.1.1.1", ts=1704067200000, url="www.example.com", agent="Firefox", session=None) -> bytes:
    return WireEncoder(1, CLICK_SCHEMA).encode(
        {"ip": ip, "timestamp": ts, "url": url, "useragent": agent, "sessionid": session})


def retailer_value(rid, name, price, location="China", schema_id=4) -> bytes:
    schema = RETAILER_V2 if schema_id == 4 else RETAILER_V1
    return WireEncoder(schema_id, schema).encode(
        {"retailerId": rid, "name": name, "retailPrice": price, "location": location})


def rows(df) -> list[tuple]:
    """The rows of ``df`` as tuples, sorted with nulls last."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, x) for x in r))


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
