"""A plain reader of wire values, one byte after the other, to compare with."""

from __future__ import annotations

import json
import struct


class Damaged(Exception):
    pass


class PlainDecoder:
    """Reads values written under any of ``writers`` as fields of ``reader``."""

    def __init__(self, writers: dict[int, str], reader: str):
        self.writers = {sid: json.loads(schema)["fields"] for sid, schema in writers.items()}
        self.fields = json.loads(reader)["fields"]
        self.names = [f["name"] for f in self.fields]

    def decode(self, value: bytes | None):
        """(reason, schema id, field values)."""
        if value is None:
            return None, None, None
        if len(value) < 5 or value[0] != 0:
            return "bad_header", None, None
        sid = int.from_bytes(value[1:5], "big", signed=True)
        if sid not in self.writers:
            return "unknown_schema", sid, None
        self.data, self.at = value, 5
        try:
            found = {f["name"]: self.read(f["type"]) for f in self.writers[sid]}
            if self.at != len(value):
                raise Damaged
        except (Damaged, UnicodeDecodeError):
            return "bad_body", sid, None
        return None, sid, [found.get(f["name"], f.get("default")) for f in self.fields]

    def take(self, n: int) -> bytes:
        if n < 0 or self.at + n > len(self.data):
            raise Damaged
        self.at += n
        return self.data[self.at - n:self.at]

    def number(self, bits: int) -> int:
        total = 0
        for i in range(5 if bits == 32 else 10):
            byte = self.take(1)[0]
            total |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                total &= 2**bits - 1
                return (total >> 1) ^ -(total & 1)
        raise Damaged

    def read(self, kind):
        if isinstance(kind, list):
            branch = self.number(64)
            if not 0 <= branch < len(kind):
                raise Damaged
            return self.read(kind[branch])
        if kind == "null":
            return None
        if kind in ("int", "long"):
            return self.number(32 if kind == "int" else 64)
        if kind == "double":
            return struct.unpack("<d", self.take(8))[0]
        assert kind == "string"
        return self.take(self.number(64)).decode("utf-8")
