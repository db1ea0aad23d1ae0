"""Order-dependent operators that stay balanced under hot keys.

A running count, a previous-row lookup or a running maximum "per key in log
order" is naturally a window function partitioned by the key. One hot key (a
third of a log) would then be sorted by a single task. Every operator here
splits the key's rows into *blocks* (ranges of the ordering, e.g. offset
ranges), works within (key, block) in parallel, and carries the effect of the
earlier blocks in from a small per-(key, block) summary. The summary has one
row per block, so even a hot key's summary is small.

``block`` must never decrease along ``order`` within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: large enough to keep summaries small, small enough that
# one block of one key is an easy sort for one task.
OFFSET_BLOCK = 1 << 17
# Record-time block for orders led by a timestamp: one minute.
TIME_BLOCK_MICROS = 60_000_000

_BLK = "__block"


# Blocks are never null (a null ordering value falls in block -1), so joins
# on them infer no extra filters and both sides of the self-join keep one
# identical input plan that Spark computes once and reuses.


def offset_block(offset: str = "offset", width: int = OFFSET_BLOCK) -> Column:
    return F.coalesce(F.floor(F.col(offset) / F.lit(width)), F.lit(-1))


def time_block(ts: str = "timestamp", width_micros: int = TIME_BLOCK_MICROS) -> Column:
    return F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros)), F.lit(-1))


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _blocked(df: DataFrame, keys: Sequence[str], block: Column, distinct: bool) -> DataFrame:
    """Adds the block column. With ``distinct``, copies of rows are removed
    after one shuffle by (keys, block): that shuffle already groups equal rows
    together and is also the one the per-block work needs, so deduplication
    costs no extra exchange."""
    b = df.withColumn(_BLK, block)
    if distinct:
        b = b.repartition(*keys, _BLK).distinct()
    return b


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    out: str,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row among its key's rows in
    ``order`` (1, 2, 3 ... without gaps). Keys must not be null. With
    ``distinct``, equal rows count once."""
    b = _blocked(df, keys, block, distinct)
    per_block = b.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    base = per_block.select(*keys, _BLK, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__base"))
    within = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order))
    ranked = b.withColumn("__rn", F.row_number().over(within))
    return (
        ranked.join(base, [*keys, _BLK])
        .withColumn(out, (F.col("__rn") + F.col("__base")).cast("long"))
        .drop(_BLK, "__rn", "__base")
    )


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    cols: Sequence[str],
    prefix: str = "prev_",
    distinct: bool = False,
) -> DataFrame:
    """Adds ``<prefix><c>`` for each of ``cols``: the value in the key's
    previous row in ``order``, null for its first row. Keys must not be null.
    With ``distinct``, equal rows appear once."""
    b = _blocked(df, keys, block, distinct)
    within = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order))
    lagged = b.select(
        "*",
        F.row_number().over(within).alias("__rn"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in cols],
    )
    order_struct = F.struct(*_cols(order))
    last = b.groupBy(*keys, _BLK).agg(F.max_by(F.struct(*cols), order_struct).alias("__last"))
    carry = last.select(
        *keys, _BLK, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_BLK)).alias("__carry")
    )
    out = lagged.join(carry, [*keys, _BLK])
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.when(F.col("__rn") == 1, F.col(f"__carry.{c}")).otherwise(F.col(f"__lag_{c}"))
        )
    return out.drop(_BLK, "__rn", "__carry", *[f"__lag_{c}" for c in cols])


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    col: str,
    out: str,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: the largest ``col`` among the key's strictly earlier rows
    in ``order``; null for the first row. With ``distinct``, equal rows
    appear once."""
    b = _blocked(df, keys, block, distinct)
    within = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("__in", F.max(col).over(within))
    per_block = b.groupBy(*keys, _BLK).agg(F.max(col).alias("__bm"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, _BLK, F.max("__bm").over(earlier).alias("__carry"))
    return (
        inner.join(carry, [*keys, _BLK])
        .withColumn(out, F.greatest("__in", "__carry"))
        .drop(_BLK, "__in", "__carry")
    )


def following_min(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    col: str,
    out: str,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: the smallest ``col`` among the key's strictly later rows in
    ``order``; null for the last row. With ``distinct``, equal rows appear
    once."""
    b = _blocked(df, keys, block, distinct)
    within = Window.partitionBy(*keys, _BLK).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    inner = b.withColumn("__in", F.min(col).over(within))
    per_block = b.groupBy(*keys, _BLK).agg(F.min(col).alias("__bm"))
    later = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(1, Window.unboundedFollowing)
    carry = per_block.select(*keys, _BLK, F.min("__bm").over(later).alias("__carry"))
    return inner.join(carry, [*keys, _BLK]).withColumn(out, F.least("__in", "__carry")).drop(_BLK, "__in", "__carry")


def latest_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    col: str,
    out: str,
) -> DataFrame:
    """Adds ``out``: the last non-null ``col`` at or before each row in ``order``."""
    b = _blocked(df, keys, block, False)
    within = Window.partitionBy(*keys, _BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("__in", F.last(col, True).over(within))
    at = F.when(F.col(col).isNotNull(), F.struct(*order))
    per_block = b.groupBy(*keys, _BLK).agg(F.max_by(col, at).alias("__bl"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, _BLK, F.last("__bl", True).over(earlier).alias("__carry"))
    return inner.join(carry, [*keys, _BLK]).withColumn(out, F.coalesce("__in", "__carry")).drop(_BLK, "__in", "__carry")


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, shares: dict[str, tuple[int, int]],
                    width: int = 1 << 16) -> DataFrame:
    """Per group the whole-number ``value`` at position ``n * a / b``, rounded up and
    counted from 1 in ascending order, for each ``{name: (a, b)}`` of ``shares``.
    These are values that occur. Equal values are counted first, and their counts
    summed up in blocks of ``width`` values, so no task sorts a whole group."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn(_BLK, F.floor(F.col(value) / F.lit(width)))
    totals = counts.groupBy(*group, _BLK).agg(F.sum("__n").alias("__bn"))
    earlier = Window.partitionBy(*group).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, _BLK, F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).alias("__before"),
                           F.sum("__bn").over(Window.partitionBy(*group)).alias("__all"))
    reached = F.sum("__n").over(Window.partitionBy(*group, _BLK).orderBy(value)) + F.col("__before")
    placed = counts.join(totals, [*group, _BLK]).withColumn("__reached", reached)
    return placed.groupBy(*group).agg(*[
        F.min(F.when(F.col("__reached") * b >= F.col("__all") * a, F.col(value))).alias(name) for name, (a, b) in shares.items()])
