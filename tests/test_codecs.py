"""Byte-level codecs: big-endian integers, UTF-8 and Avro wire values."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.logs import CLICK_SCHEMA, ORDER_SCHEMA, RETAILER_V1, RETAILER_V2
from tests.wire import PlainDecoder
from tidelog.functions import primitives as P
from tidelog.functions.avro import (
    BAD_BODY, BAD_HEADER, UNKNOWN_SCHEMA, UnsupportedSchema, WireDecoder, WireEncoder, decode_wire, encode_wire,
    parse_schema,
)

# Avro bodies produced independently (by the Apache Avro jar), hex.
CLICK_1 = "1031302E302E302E3180D08FA598630C612E746573740E46697265666F7802F601"
CLICK_2 = "000104C3A904494500"
ORDER_1 = "046F310E800108686F726E"
RETAILER_1 = "0202410000000000000440020A4A6170616E"
RETAILER_2 = "040242000000000000000000"


def decode(d: WireDecoder, value: bytes | None):
    """(reason, schema id, field values) that a batch of one value gives."""
    reason, sid, *fields = d.decode_arrow(pa.array([value], pa.binary()))[0].as_py().values()
    return reason, sid, fields


def header(sid: int) -> bytes:
    return b"\x00" + sid.to_bytes(4, "big")


def test_int_vectors(spark):
    df = spark.createDataFrame(
        [(5,), (-1,), (-2147483648,), (2147483647,), (None,)], "x INT")
    out = df.select(F.hex(P.encode_int32("x")).alias("h"), P.decode_int32(P.encode_int32("x")).alias("back"),
                    P.increment_int32("x").alias("inc")).collect()
    assert [r.h for r in out] == ["00000005", "FFFFFFFF", "80000000", "7FFFFFFF", None]
    assert [r.back for r in out] == [5, -1, -2147483648, 2147483647, None]
    assert [r.inc for r in out] == [6, 0, -2147483647, -2147483648, None]


def test_long_vectors(spark):
    df = spark.createDataFrame([(2,), (-9223372036854775808,), (-1,)], "x BIGINT")
    out = df.select(F.hex(P.encode_int64("x")).alias("h"), P.decode_int64(P.encode_int64("x")).alias("b")).collect()
    assert [r.h for r in out] == ["0000000000000002", "8000000000000000", "FFFFFFFFFFFFFFFF"]
    assert [r.b for r in out] == [2, -9223372036854775808, -1]


def test_int_decode_needs_exactly_four_bytes(spark):
    df = spark.createDataFrame([(b"\x00\x00\x01",), (b"\x00\x00\x00\x00\x01",), (b"",)], "b BINARY")
    assert [r[0] for r in df.select(P.decode_int32("b")).collect()] == [None, None, None]


def test_utf8_replacement_matches_maximal_subparts(spark):
    samples = [b"a\x80b", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80", b"\xc0\xafA", b"\xf4\x90\x80\x80",
               b"plain", b"", b"line\nbreak"]
    df = spark.createDataFrame([(s,) for s in samples], "b BINARY")
    got = df.select(P.decode_utf8("b").alias("t"), P.is_valid_utf8("b").alias("ok")).collect()
    for s, r in zip(samples, got):
        assert r.t == s.decode("utf-8", "replace")
        try:
            s.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


def test_avro_encoder_matches_reference_bodies():
    click = WireEncoder(1, CLICK_SCHEMA)
    assert click.encode({"ip": "10.0.0.1", "timestamp": 1704067200000, "url": "a.test", "useragent": "Firefox",
                         "sessionid": 123}) == header(1) + bytes.fromhex(CLICK_1)
    assert click.encode({"ip": "", "timestamp": -1, "url": "é", "useragent": "IE", "sessionid": None}) == \
        header(1) + bytes.fromhex(CLICK_2)
    order = WireEncoder(2, ORDER_SCHEMA)
    assert order.encode({"orderId": "o1", "retailerId": 7, "quantity": 64, "product": "horn"}).hex().upper() == \
        "0000000002" + ORDER_1
    retailer = WireEncoder(4, RETAILER_V2)
    assert retailer.encode({"retailerId": 1, "name": "A", "retailPrice": 2.5, "location": "Japan"}) == \
        header(4) + bytes.fromhex(RETAILER_1)
    assert retailer.encode({"retailerId": 2, "name": "B", "retailPrice": 0.0, "location": None}) == \
        header(4) + bytes.fromhex(RETAILER_2)


def test_avro_decoder_reasons():
    d = WireDecoder({1: CLICK_SCHEMA}, CLICK_SCHEMA)
    good = header(1) + bytes.fromhex(CLICK_1)
    assert decode(d, good) == (None, 1, ["10.0.0.1", 1704067200000, "a.test", "Firefox", 123])
    assert decode(d, None) == (None, None, [None] * 5)
    assert decode(d, b"")[0] == BAD_HEADER
    assert decode(d, b"\x00\x00\x00")[0] == BAD_HEADER
    assert decode(d, b"\x01" + good[1:])[0] == BAD_HEADER
    assert decode(d, header(9) + bytes.fromhex(CLICK_1))[0] == UNKNOWN_SCHEMA
    assert decode(d, good[:-1])[0] == BAD_BODY
    assert decode(d, good + b"\x00")[0] == BAD_BODY
    assert decode(d, header(1))[0] == BAD_BODY
    bad_union = header(1) + bytes.fromhex(CLICK_2)[:-1] + b"\x04"
    assert decode(d, bad_union)[0] == BAD_BODY
    # made-up body whose ip string holds an invalid UTF-8 byte
    bad_text = header(1) + b"\x02\xff" + bytes.fromhex(CLICK_2)[2:]
    assert decode(d, bad_text)[0] == BAD_BODY


def test_avro_schema_resolution_applies_declared_default():
    d = WireDecoder({3: RETAILER_V1, 4: RETAILER_V2}, RETAILER_V2)
    old = WireEncoder(3, RETAILER_V1).encode({"retailerId": 9, "name": "Z", "retailPrice": float("nan")})
    reason, sid, fields = decode(d, old)
    assert (reason, sid, fields[:2], fields[3]) == (None, 3, [9, "Z"], "China")
    assert math.isnan(fields[2])
    new = header(4) + bytes.fromhex(RETAILER_2)
    assert decode(d, new) == (None, 4, [2, "B", 0.0, None])


def test_unsupported_schemas_fail():
    for schema in ('{"type":"record","name":"r","fields":[{"name":"a","type":{"type":"array","items":"int"}}]}',
                   '{"type":"record","name":"r","fields":[{"name":"a","type":["int","string"]}]}',
                   '"int"'):
        with pytest.raises(UnsupportedSchema):
            parse_schema(schema)


def test_wire_round_trip_in_spark_keeps_nan_and_nulls(spark):
    rows = [(header(4) + bytes.fromhex(RETAILER_1),), (header(4) + bytes.fromhex(RETAILER_2),),
            (WireEncoder(3, RETAILER_V1).encode({"retailerId": 3, "name": "N", "retailPrice": float("nan")}),),
            (None,), (b"\x07junk",)]
    df = spark.createDataFrame(rows, "value BINARY")
    dec = df.select(decode_wire("value", {3: RETAILER_V1, 4: RETAILER_V2}, RETAILER_V2).alias("r"))
    got = dec.select("r.*").collect()
    assert [g.reason for g in got] == [None, None, None, None, BAD_HEADER]
    assert [g.location for g in got] == ["Japan", None, "China", None, None]
    assert math.isnan(got[2].retailPrice) and got[3].retailPrice is None
    rec = F.when(F.col("r.reason").isNull() & F.col("value").isNotNull(),
                 F.struct("r.retailerId", "r.name", "r.retailPrice", "r.location"))
    back = df.select("value", decode_wire("value", {4: RETAILER_V2}, RETAILER_V2).alias("r"))
    enc = back.select("value", encode_wire(rec, 4, RETAILER_V2).alias("again")).collect()
    assert enc[0].again == enc[0].value and enc[1].again == enc[1].value


def test_batch_decoder_agrees_with_plain_decoder_on_damaged_values():
    import random

    rnd = random.Random(3)
    click = WireEncoder(1, CLICK_SCHEMA)
    old = WireEncoder(3, RETAILER_V1)
    new = WireEncoder(4, RETAILER_V2)
    values = []
    for i in range(3000):
        kind = rnd.randrange(3)
        if kind == 0:
            v = click.encode({"ip": f"10.0.0.{i % 256}", "timestamp": rnd.randint(-2**63, 2**63 - 1),
                              "url": "é" * rnd.randrange(4) + "x", "useragent": "UA" * rnd.randrange(300),
                              "sessionid": rnd.choice([None, rnd.randint(-2**31, 2**31 - 1)])})
        elif kind == 1:
            v = old.encode({"retailerId": rnd.randint(-2**31, 2**31 - 1), "name": "n", "retailPrice": rnd.random()})
        else:
            v = new.encode({"retailerId": i, "name": "m" * rnd.randrange(200), "retailPrice": float("inf"),
                            "location": rnd.choice([None, "Japan"])})
        # made-up damage: cut, extend, flip body bytes, or break the header
        v = bytearray(v)
        op = rnd.randrange(6)
        if op == 0:
            del v[rnd.randrange(0, len(v)):]
        elif op == 1:
            v += bytes([rnd.randrange(256)])
        elif op == 2:
            v[rnd.randrange(5, len(v))] = rnd.randrange(256)
        elif op == 3:
            v[rnd.randrange(0, 5)] = rnd.randrange(256)
        values.append(None if rnd.random() < 0.05 else bytes(v))
    arr = pa.array(values, pa.binary())

    for writers, reader in [({1: CLICK_SCHEMA}, CLICK_SCHEMA), ({3: RETAILER_V1, 4: RETAILER_V2}, RETAILER_V2)]:
        d, plain = WireDecoder(writers, reader), PlainDecoder(writers, reader)
        want = []
        for reason, sid, fields in map(plain.decode, values):
            want.append([reason, None if reason else sid, *(fields or [None] * len(plain.names))])
        # NaN never equals itself, so compare rendered rows
        assert [repr([*row.values()]) for row in d.decode_arrow(arr).to_pylist()] == [*map(repr, want)]
        assert [repr([*row.values()]) for row in d.decode_arrow(arr.slice(17, 400)).to_pylist()] == [*map(repr, want[17:417])]


def test_batches_are_encoded_as_plain_values_read():
    import random

    pick = random.Random(5)
    rows = [None if i % 11 == 0 else {
        "ip": "é" * pick.randrange(3), "timestamp": pick.choice([0, -1, 63, 64, 2**63 - 1, -2**63, pick.randrange(10**12)]),
        "url": "u" * pick.choice([0, 1, 63, 64, 9000]), "useragent": "", "sessionid": pick.choice([None, 0, -2**31, 2**31 - 1])} for i in range(400)]
    encoder, plain = WireEncoder(1, CLICK_SCHEMA), PlainDecoder({1: CLICK_SCHEMA}, CLICK_SCHEMA)
    batch = pa.array(rows, pa.struct(encoder.schema.arrow_fields()))
    for first, part in ((0, batch), (7, batch.slice(7, 100)), (1, batch.slice(1, 5)), (0, batch.slice(0, 0))):
        values = encoder.encode_arrow(part).to_pylist()
        assert len(values) == len(part)
        for row, value in zip(rows[first:], values):
            assert (value is None) == (row is None)
            assert row is None or plain.decode(value) == (None, 1, [*row.values()])
    with pytest.raises(ValueError):
        encoder.encode({"ip": None, "timestamp": 1, "url": "", "useragent": "", "sessionid": None})
