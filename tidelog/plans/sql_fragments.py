"""DuckDB expressions shared by the reference SQL of the jobs.

The reference SQL restates a job's result in plain DuckDB over the same
tables, so tests can compare the Spark job against an independent engine.
"""


def be_int32(col: str) -> str:
    """A 4-byte big-endian two's-complement blob as an integer, else NULL."""
    return (f"CASE WHEN octet_length({col}) = 4 THEN "
            f"(((('0x' || hex({col}))::BIGINT + 2147483648) % 4294967296) - 2147483648)::INTEGER END")


def plus_one_int32(expr: str) -> str:
    """expr + 1 wrapped to 32-bit two's complement."""
    return f"(((({expr})::BIGINT + 1 + 2147483648) % 4294967296) - 2147483648)::INTEGER"
