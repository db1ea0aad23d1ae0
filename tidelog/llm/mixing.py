"""Mixing of sources to target weights along a low-discrepancy schedule.

Training text is drawn in slots. The ``i``-th slot goes to the source whose
share of the cumulative weights holds the fractional part of ``i`` times the
golden ratio, so every stretch of the schedule is near the target mix. The
slots of a source are ranked; the source's documents stand in shuffled order on
a line that is cut into blocks of equal size, one for each slot, and slot and
block of the same rank are joined. A source with a target above its size starts
its line again.

Shuffled positions and ranks come from counts over slices of a source, so a
source that holds a third of all rows is still spread over many tasks.

Defined results: a null or empty text has size 0 and is never taken. A null
source is a source like any other, the last in order. Repeated rows are taken
each on their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import documents, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SLOT_WORDS = 256
SEED = 11
# Rows in a slice of a source's shuffled order, about.
SLICE_ROWS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
_STEP = 1 << 20
# The fractional part of 2^20 times the golden ratio's fraction, from integers.
_GOLDEN_STEP = ((math.isqrt(5 << 200) - (1 << 100)) * _STEP // 2 % (1 << 100)) / (1 << 100)


def source_targets(sizes: list[int], weights: tuple[float, ...], share: float, most_repeats: float) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, at most
    ``most_repeats`` times a source; what is over goes to the others by weight."""
    own = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(share, most_repeats) * sum(sizes)
    while free:
        unit = left / sum(own[i] for i in free)
        above = {i for i in free if unit * own[i] > most_repeats * sizes[i]}
        for i in above or free:
            targets[i] = float(most_repeats * sizes[i]) if above else unit * own[i]
        left -= sum(targets[i] for i in above)
        free = free - above if above else set()
    return targets


def schedule(spark: SparkSession, slots: int, targets: list[float]) -> DataFrame:
    """``slot, source_no, rank``: which source each slot draws from, and the
    slot's number among that source's slots."""
    total, upto, bounds = sum(targets) or 1.0, 0.0, []
    for target in targets[:-1]:
        upto += target
        bounds.append(F.lit(upto / total))
    # i = 2^20 * high + low keeps the fraction exact enough for any table
    high, low = F.floor(F.col("slot") / _STEP), F.col("slot") % _STEP
    turn = high * F.lit(_GOLDEN_STEP) % 1 + low * F.lit(GOLDEN) % 1
    source = F.size(F.filter(F.array(*bounds), lambda bound: bound <= F.col("point"))) if bounds else F.lit(0)
    # and one last slot for each source, so that a very small one is not missed
    last = spark.range(slots, slots + len(targets)).select("id", (F.col("id") - slots).cast("int").alias("source_no"))
    drawn = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", turn % 1).select(
        "slot", source.alias("source_no")).union(last).withColumn("slice", F.floor(F.col("slot") / SLICE_ROWS))
    return _running(drawn.withColumn("one", F.lit(1)), "source_no", "one", ["slot"], "rank").drop("slice", "one")


def _running(rows: DataFrame, group: str, amount: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows before each one in its
    group, by ``slice`` and then ``order``."""
    totals = rows.groupBy(group, "slice").agg(F.sum(amount).alias("in_slice"))
    before = totals.select(group, "slice", (
        F.sum("in_slice").over(Window.partitionBy(group).orderBy("slice")) - F.col("in_slice")).alias("before"))
    own = F.sum(amount).over(Window.partitionBy(group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("own", own - F.col(amount)).join(before, [group, "slice"]).withColumn(
        name, F.col("before") + F.col("own")).drop("before", "own")


def scaled(count: Column, by: Column, of: Column, up: bool = False) -> Column:
    """``count * by / of`` in whole numbers, rounded down or ``up``. The product may
    have 38 digits, so it holds for any number of words."""
    product = count.cast("decimal(19,0)") * by.cast("decimal(19,0)")
    return F.call_function("div", product + (of - 1).cast("decimal(19,0)") if up else product, of.cast("decimal(19,0)"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
        slot_words: int = SLOT_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``sized``, a row for each document with its ``row`` number,
    ``size``, ``source_size`` and ``target``; and ``mixture``, which documents
    fill each ``slot``: ``row``, ``from_word``, ``n_words``."""
    spark = docs.sparkSession
    sized = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle")), "document-sizes")
    # one row a source
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row["size"] for row in totals]
    targets = source_targets(sizes, weights, share, most_repeats)
    slots = max(1, round(sum(targets) / slot_words)) if sum(targets) else 0
    slices = 2 ** max(0, math.ceil(math.log2(max([1, *(row.n for row in totals)]) / SLICE_ROWS)))
    sources = spark.createDataFrame(
        [(i, row.source, row["size"], target) for i, (row, target) in enumerate(zip(totals, targets))],
        "source_no int, its_source string, source_size long, target double")
    sized = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")

    drawn = written(schedule(spark, slots, targets), "slots")
    in_source = drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("slots"))
    placed = _running(sized.filter("size > 0").withColumn("slice", F.pmod(F.shiftright("shuffle", 20), F.lit(slices))),
                      "source_no", "size", ["shuffle", "doc_id", "row"], "start").join(F.broadcast(in_source), "source_no")
    # the line again and again, up to the target, which rounds to whole words
    end = F.round("target").cast("long")
    turns = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))).withColumn(
        "at", F.col("start") + F.col("turn") * F.col("source_size")).withColumn(
        "to", F.least(F.col("at") + F.col("size"), end)).filter("at < to")
    block = lambda word: scaled(word, F.col("slots"), end)
    border = lambda rank: scaled(rank, end, F.col("slots"), up=True)
    parts = turns.withColumn("rank", F.explode(F.sequence(block(F.col("at")), block(F.col("to") - 1)))).withColumn(
        "first", F.greatest("at", border(F.col("rank")))).withColumn("last", F.least("to", border(F.col("rank") + 1)))
    mixture = drawn.join(parts.filter("first < last"), ["source_no", "rank"]).select(
        "slot", "row", "turn", (F.col("first") - F.col("at")).alias("from_word"), (F.col("last") - F.col("first")).alias("n_words"))
    return sized, mixture


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """Each document's size and the words that the mixture takes of it."""
    sized, mixture = mix(docs, **settings)
    taken = mixture.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "text_hash")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` in the mixture's proportions: each row as often as its words
    are taken, to the nearest whole number of times."""
    copies = taken_words(docs, **settings).filter("size > 0").groupBy("doc_id", "source", "text_hash").agg(
        F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).filter("copies > 0").select(
        F.col("doc_id").alias("its_id"), F.col("source").alias("its_source"), F.col("text_hash").alias("its_hash"), "copies")
    marked = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("mix_id"),
                         F.col("source").cast("string").alias("mix_source"), F.xxhash64("text").alias("mix_hash"))
    same = F.col("mix_hash").eqNullSafe(F.col("its_hash")) & F.col("mix_id").eqNullSafe(F.col("its_id")) & F.col(
        "mix_source").eqNullSafe(F.col("its_source"))
    return marked.join(copies, same).dropDuplicates(["mix_id", "mix_source", "mix_hash"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture of one and a half times all words takes of each document:
    ``doc_id, size, source_size, target, taken``."""
    return taken_words(documents(spark, data_dir)).drop("source", "text_hash")
