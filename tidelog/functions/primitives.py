"""Primitive wire codecs as JVM-side column expressions.

Keys and values of a log are raw bytes. These helpers turn them into typed
columns and back without leaving whole-stage codegen:

* big-endian two's-complement 32- and 64-bit integers,
* UTF-8 text, with invalid sequences replaced by U+FFFD,
* 32-bit integer arithmetic that wraps instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_SPAN = 2**32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: Column | str) -> Column:
    """Number of bytes of a binary column (null stays null)."""
    return F.octet_length(_col(c))


def wrap_int32(long_expr: Column) -> Column:
    """Reduce a 64-bit integer to 32-bit two's complement, as Java's int does."""
    return (F.pmod(long_expr - F.lit(INT32_MIN), F.lit(INT32_SPAN)) + F.lit(INT32_MIN)).cast("int")


def decode_int32(c: Column | str) -> Column:
    """4 bytes big-endian -> int; null when null or not exactly 4 bytes."""
    b = _col(c)
    unsigned = F.conv(F.hex(b), 16, 10).cast("long")
    return F.when(byte_length(b) == 4, wrap_int32(unsigned))


def decode_int64(c: Column | str) -> Column:
    """8 bytes big-endian -> long; null when null or not exactly 8 bytes."""
    b = _col(c)
    return F.when(byte_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))


def encode_int32(c: Column | str) -> Column:
    """int -> 4 bytes big-endian two's complement (null stays null)."""
    x = _col(c).cast("long")
    return F.unhex(F.substring(F.lpad(F.hex(x), 16, "0"), 9, 8))


def encode_int64(c: Column | str) -> Column:
    """long -> 8 bytes big-endian two's complement (null stays null)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def decode_utf8(c: Column | str) -> Column:
    """Bytes -> string; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null stays null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """string -> UTF-8 bytes (null stays null)."""
    return _col(c).cast("binary")


def increment_int32(c: Column | str) -> Column:
    """x + 1 in 32-bit two's complement: 2147483647 + 1 gives -2147483648."""
    return wrap_int32(_col(c).cast("long") + F.lit(1))


def prefix(literal: str, c: Column | str) -> Column:
    """Prepend a literal to a value rendered in plain decimal or as text."""
    return F.concat(F.lit(literal), _col(c).cast("string"))
