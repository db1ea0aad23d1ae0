"""Reading a log as a changelog table.

A changelog record replaces the earlier value of its key; a null value (a
tombstone) deletes the key until a later record brings it back. "Later" means
a higher offset: record time never decides. A key's records sit in one
partition, so the offset orders them; the partition breaks any tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.ordered import offset_block, previous_values


def latest_by_key(
    log: DataFrame,
    keys: Sequence[str] = ("key",),
    order: Sequence[str] = ("offset", "partition"),
    keep_tombstones: bool = False,
    value: str = "value",
) -> DataFrame:
    """One row per non-null key: its highest-ordered record.

    With ``keep_tombstones`` a key whose last record is a tombstone keeps that
    row (log compaction); otherwise the key is absent (the live table). The
    aggregate is partial on the map side, so a hot key costs one row per task
    in the shuffle. Copies of a record are equal rows and change nothing.
    """
    keys = list(keys)
    rest = [c for c in log.columns if c not in keys]
    winner = F.max_by(F.struct(*rest), F.struct(*order)).alias("__win")
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    table = (
        log.filter(not_null)
        .groupBy(*keys)
        .agg(winner)
        .select(*keys, "__win.*")
    )
    if not keep_tombstones:
        table = table.filter(F.col(value).isNotNull())
    return table


def table_changes(
    records: DataFrame,
    key: str,
    cols: Sequence[str],
    value_present: str,
    distinct: bool = False,
) -> DataFrame:
    """The table's change stream: one row per record, in offset order.

    Adds ``op`` ('upsert' when ``value_present`` is true, else 'delete') and,
    for each of ``cols``, ``old_<c>``: the value of the key's previous record
    when that record was an upsert. Applying the rows in offset order gives
    back the live table. With ``distinct``, copies of a record are removed
    in the same shuffle that orders the key's records.
    """
    with_op = records.withColumn("op", F.when(F.col(value_present), F.lit("upsert")).otherwise(F.lit("delete")))
    prev = previous_values(
        with_op, [key], ["offset", "partition"], offset_block("offset"), [*cols, "op"], prefix="__prev_",
        distinct=distinct,
    )
    for c in cols:
        prev = prev.withColumn(f"old_{c}", F.when(F.col("__prev_op") == "upsert", F.col(f"__prev_{c}")))
    return prev.drop(*[f"__prev_{c}" for c in [*cols, "op"]])
