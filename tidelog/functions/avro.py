"""Avro wire values for flat records, as Arrow-batched column functions.

A wire value is one zero byte, a 4-byte big-endian schema id, then the Avro
binary encoding of a record under that schema. Spark's own ``from_avro`` needs
the external spark-avro module and cannot report *why* a value is bad, so the
codec here runs inside Arrow UDFs: Spark reads, partitions and shuffles the data;
Python only turns a batch of values into columns of fields and back.

Supported schemas are records whose fields are the primitive types
``boolean, int, long, float, double, bytes, string`` or a union of ``null``
and one of them. Any other schema raises :class:`UnsupportedSchema` when a
job is built, so a job never silently mis-reads data.

Decoding resolves the writer's schema (named by the header) to a reader
schema: reader fields missing in the writer take the reader's declared
default, writer fields unknown to the reader are skipped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.avro_batch import decode_batch, encode_batch
from tidelog.functions.shipping import ship_by_value

# Reasons a wire value fails, in the order they are checked.
BAD_HEADER = "bad_header"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_PRIMITIVES = ("boolean", "int", "long", "float", "double", "bytes", "string")

_SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
}

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}

_NO_DEFAULT = object()

ship_by_value(__name__)


class UnsupportedSchema(ValueError):
    """The schema uses a type outside flat records of primitives."""


@dataclass(frozen=True)
class AvroField:
    name: str
    branches: tuple[str, ...]  # one primitive, or a union such as ("null", "int")
    default: Any = _NO_DEFAULT

    @property
    def value_type(self) -> str:
        return next(b for b in self.branches if b != "null")

    @property
    def nullable(self) -> bool:
        return "null" in self.branches


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    def spark_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, _SPARK_TYPES[f.value_type], True) for f in self.fields]
        )

    def arrow_fields(self) -> list[pa.Field]:
        return [pa.field(f.name, _ARROW_TYPES[f.value_type]) for f in self.fields]


def _type_name(t: Any) -> str:
    if isinstance(t, dict):
        t = t.get("type")
    if t == "null" or t in _PRIMITIVES:
        return t
    if isinstance(t, dict) and "logicalType" in t:
        raise UnsupportedSchema(f"logical types are not supported: {t!r}")
    raise UnsupportedSchema(f"unsupported Avro type: {t!r}")


def parse_schema(schema_json: str) -> AvroRecord:
    """Parse a record schema; raise UnsupportedSchema for anything else."""
    doc = json.loads(schema_json) if isinstance(schema_json, str) else schema_json
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise UnsupportedSchema("the schema must be a record")
    fields = []
    for f in doc.get("fields", []):
        t = f["type"]
        if isinstance(t, dict) and "logicalType" in t:
            raise UnsupportedSchema(f"field {f['name']}: logical types are not supported")
        branches = tuple(_type_name(b) for b in t) if isinstance(t, list) else (_type_name(t),)
        non_null = [b for b in branches if b != "null"]
        if len(non_null) != 1 or len(set(branches)) != len(branches):
            raise UnsupportedSchema(f"field {f['name']}: only null plus one type may form a union")
        fields.append(AvroField(f["name"], branches, f.get("default", _NO_DEFAULT)))
    return AvroRecord(doc.get("name", "record"), tuple(fields))


# ---------------------------------------------------------------- decoding


class WireDecoder:
    """Decodes wire values written under any of ``writers`` into ``reader``."""

    def __init__(self, writers: dict[int, str], reader: str):
        self.reader = parse_schema(reader)
        self._fills: dict[int, list] = {}
        self._writers: dict[int, AvroRecord] = {}
        for sid, text in writers.items():
            writer = parse_schema(text)
            self._writers[int(sid)] = writer
            written = {f.name for f in writer.fields}
            fill = []
            for i, f in enumerate(self.reader.fields):
                if f.name in written:
                    wf = next(w for w in writer.fields if w.name == f.name)
                    if wf.value_type != f.value_type:
                        raise UnsupportedSchema(f"field {f.name}: type changes are not supported")
                elif f.default is not _NO_DEFAULT:
                    fill.append((i, f.default))
                elif f.nullable:
                    fill.append((i, None))
                else:
                    raise UnsupportedSchema(f"field {f.name} has no default for schema {sid}")
            self._fills[int(sid)] = fill

    def output_type(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("reason", T.StringType(), True),
                T.StructField("schema_id", T.IntegerType(), True),
                *self.reader.spark_schema().fields,
            ]
        )

    def decode_arrow(self, values: pa.Array) -> pa.StructArray:
        """Decode a batch: all values at once with NumPy (see ``avro_batch``)."""
        return decode_batch(values, self._writers, self._fills, self.reader, self.reader.arrow_fields())


def decode_wire(value: Column | str, writers: dict[int, str], reader: str) -> Column:
    """Column of ``struct<reason, schema_id, <reader fields>>``.

    ``reason`` is null for a decoded value and for a null value; otherwise it
    is ``bad_header``, ``unknown_schema`` or ``bad_body``. ``schema_id`` is the
    writer's id of a decoded value.
    """
    decoder = WireDecoder(writers, reader)

    def run(v: pa.Array) -> pa.Array:
        return decoder.decode_arrow(v)

    udf = F.arrow_udf(run, decoder.output_type())
    return udf(F.col(value) if isinstance(value, str) else value)


def with_decoded_wire(df: DataFrame, writers: dict[int, str], reader: str, value: str = "value",
                      out: str = "rec") -> DataFrame:
    """``df`` with ``out`` added: ``value`` decoded as by :func:`decode_wire`.

    This form runs as one Arrow map over whole batches: the other columns pass
    through as Arrow buffers, and filters on the decoded fields stay above
    the decoding instead of being moved below a preceding repartition.
    """
    decoder = WireDecoder(writers, reader)
    schema = T.StructType([*df.schema.fields, T.StructField(out, decoder.output_type(), True)])

    def run(batches):
        for batch in batches:
            rec = decoder.decode_arrow(batch.column(value))
            yield pa.RecordBatch.from_arrays([*batch.columns, rec], names=[*batch.schema.names, out])

    return df.mapInArrow(run, schema)


# ---------------------------------------------------------------- encoding


class WireEncoder:
    """Encodes rows of a record's fields as wire values under one schema id."""

    def __init__(self, schema_id: int, schema: str):
        self.schema = parse_schema(schema)
        self.header = wire_header(schema_id)

    def encode_arrow(self, rows: pa.StructArray) -> pa.Array:
        return encode_batch(rows, self.schema.fields, self.header)

    def encode(self, row: dict | None) -> bytes | None:
        """One row, for constants and examples."""
        return self.encode_arrow(pa.array([row], pa.struct(self.schema.arrow_fields())))[0].as_py()


def wire_header(schema_id: int) -> bytes:
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)


def upgraded_wire(value: Column, schema_id: Column, versions: dict[int, str], latest: int) -> Column:
    """Wire values of older versions rewritten under schema id ``latest`` without
    decoding them. This needs versions whose fields begin the latest schema's
    fields: what is missing at the end is appended with its defaults."""
    target, out = parse_schema(versions[latest]), F.when(schema_id == latest, value)
    for version, schema in versions.items():
        known = parse_schema(schema).fields
        if version == latest:
            continue
        if [(f.name, f.branches) for f in known] != [(f.name, f.branches) for f in target.fields[:len(known)]]:
            raise UnsupportedSchema(f"schema {version} is not the beginning of schema {latest}")
        added = target.fields[len(known):]
        row = {f.name: None if f.default is _NO_DEFAULT else f.default for f in added}
        defaults = encode_batch(pa.array([row], pa.struct(AvroRecord("added", added).arrow_fields())), added, b"")[0].as_py()
        out = out.when(schema_id == version, F.concat(F.lit(wire_header(latest)), F.substring(value, 6, 2**31 - 1), F.lit(defaults)))
    return out


def encode_wire(record: Column, schema_id: int, schema: str) -> Column:
    """Wire value of a struct column whose field names match the schema.

    A null struct gives a null value (a tombstone); a null in a field that the
    schema does not allow to be null fails the job.
    """
    encoder = WireEncoder(schema_id, schema)

    def run(v: pa.Array) -> pa.Array:
        return encoder.encode_arrow(v)

    return F.arrow_udf(run, T.BinaryType())(record)
