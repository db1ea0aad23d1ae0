"""SimHash fingerprints of documents, and search within a Hamming radius.

Each word of a text votes on 64 bits: for a bit if it is set in the word's
hash, against it otherwise, with a weight that grows with the word's length,
since short words say little about a text. The majority of the weight sets the
fingerprint's bits, so similar texts differ in few of them. Votes are added up
in 32 pairs of 32-bit counters, two to a long.

``within_radius`` finds all fingerprints near given ones. The 64 bits are cut
into two more blocks than the radius, so at least two blocks of any match are
equal; there is one table for each pair of blocks, keyed by their bits.

Everything runs as DataFrame expressions. Defined results: a text without words
has fingerprint 0. Rows are ordered by descending ``doc_id`` (none last), then
by a hash of the text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import documents, written

RADIUS = 3
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Ids are divided at this many quantiles, and each stretch evenly into slices.
QUANTILES = 64
SLICE_CHARS = 1 << 24


def _votes(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``bits``, the fingerprint of column ``text``; ``keys`` must
    tell rows apart."""
    words = texts.select(*keys, F.explode_outer(F.split("text", WHITE_SPACE)).alias("word"))
    length = F.least(F.length("word"), F.lit(12)).cast("long")
    hashed = words.select(*keys, F.xxhash64("word").alias("h"), F.coalesce(length * length, F.lit(0)).alias("w"))
    pair = 0x0000000100000001
    sums = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(pair)) * F.col("w")).alias(f"v{j}") for j in range(32)]
    voted = hashed.groupBy(*keys).agg(F.sum("w").alias("all"), *sums)
    bits = F.lit(0).cast("long")
    for j in range(32):
        low, high = F.col(f"v{j}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{j}", 32)
        for votes, bit in ((low, j), (high, j + 32)):
            value = 1 << bit if bit < 63 else -(1 << 63)
            bits = bits.bitwiseOR(F.when(2 * votes > F.col("all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return voted.select(*keys, bits.alias("bits"))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def _slice_of(docs: DataFrame) -> Column:
    """A number that never rises with ``doc_id`` and cuts the rows into slices
    of about ``SLICE_CHARS`` characters. Rows without ``doc_id`` are last."""
    at = [i / QUANTILES for i in range(QUANTILES + 1)]
    row = docs.agg(F.percentile_approx("doc_id", at, 10_000), F.min("doc_id"), F.max("doc_id"), F.sum(F.length("text"))).first()
    if row[1] is None:
        return F.lit(0).cast("long")
    bounds = sorted({row[1], *row[0], row[2] + 1 if row[2] < 2**63 - 1 else row[2]})
    each = max(1, round((row[3] or 0) / SLICE_CHARS / QUANTILES))
    lows = F.array(*(F.lit(b).cast("long") for b in bounds))
    stretch = F.greatest(F.size(F.filter(lows, lambda low: low <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(lows, stretch).cast("double"), F.try_element_at(lows, stretch + 1).cast("double")
    inner = F.coalesce(F.floor((F.col("doc_id") - low) / (high - low) * each), F.lit(0))
    return F.coalesce(-(stretch * each + F.least(inner, F.lit(each - 1))), F.lit(1)).cast("long")


def _with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: ``column`` of the next row, and of the first after the
    last. ``rows`` have ``slice``, ``doc_id`` and ``text_hash``. Neighbours
    within a slice come from a window, those of its last row from the first row
    of the next slice."""
    first = rows.groupBy("slice").agg(F.max_by(F.struct(column), F.struct("doc_id", "text_hash")).alias("first"))
    slices = Window.orderBy("slice")  # one row a slice
    follows = rows.groupBy("slice").count().select(
        F.col("slice").alias("before"), F.coalesce(F.lead("slice").over(slices), F.min("slice").over(Window.partitionBy())).alias("slice"))
    after = follows.join(first, "slice").select(F.col("before").alias("slice"), "first")
    order = Window.partitionBy("slice").orderBy(F.desc_nulls_last("doc_id"), F.desc("text_hash"))
    return rows.withColumn("following", F.lead(F.struct(column)).over(order)).join(after, "slice").withColumn(
        name, F.coalesce("following", "first")[column]).drop("following", "first")


def fingerprint(docs: DataFrame) -> DataFrame:
    """``row, doc_id, bits``: the fingerprint of each row's text."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return _votes(texts, ["row", "doc_id"])


def within_radius(queries: DataFrame, bits: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``query, found`` of a fingerprint of ``queries`` and one of
    ``bits`` (both with a column ``bits``) that differ in at most ``radius``
    bits, each pair of values once."""
    count = radius + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    tables = [signed(a | b) for a, b in combinations(masks, 2)]
    keyed = lambda df, name: df.select(F.col("bits").alias(name)).filter(F.col(name).isNotNull()).distinct().select(
        name, F.posexplode(F.array(*(F.col(name).bitwiseAND(mask) for mask in tables))).alias("table", "key"))
    differ = F.col("query").bitwiseXOR(F.col("found"))
    # a pair that meets in several tables counts in the first
    first = F.coalesce(*(F.when(differ.bitwiseAND(mask) == 0, F.lit(i)) for i, mask in enumerate(tables)))
    q, b = keyed(queries, "query").alias("q"), keyed(bits, "found").alias("b")
    return q.join(b, (F.col("q.table") == F.col("b.table")) & (F.col("q.key") == F.col("b.key")) & (
        F.bit_count(differ) <= radius) & (first == F.col("q.table"))).select("query", "found")


def fingerprint_edits(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of each text and of the text with its second half replaced
    by the start of the next document; how near both are, and how near the next
    document is. For every hundredth id, ``n_near`` counts the documents within
    ``radius`` bits, itself included."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), _slice_of(docs).alias("slice"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = _with_next(rows, "text", "next_text").select(
        F.monotonically_increasing_id().alias("row"), "slice", "doc_id", "text_hash", F.length("text").cast("long").alias("n_chars"), "text",
        F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"))
    about = ["row", "slice", "doc_id", "text_hash", "n_chars"]
    both = edited.select(*about, F.sha2("edited", 256).alias("edited_sha256"), F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("t"))
    voted = _votes(both.select(*about, "edited_sha256", "t.*"), [*about, "edited_sha256", "is_edited"])
    prints = written(voted.groupBy(*about, "edited_sha256").agg(
        F.max(F.when(~F.col("is_edited"), F.col("bits"))).alias("bits"), F.max(F.when(F.col("is_edited"), F.col("bits"))).alias("edited_bits")), "fingerprints")
    asked = prints.filter("doc_id % 100 = 0")
    counts = prints.groupBy(F.col("bits").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    near = within_radius(asked, prints, radius).join(counts, "found").groupBy(F.col("query").alias("bits")).agg(F.sum("n").alias("n_near"))
    near = asked.select("row", "bits").join(near, "bits").select("row", "n_near")
    text = lambda bits: F.lower(F.lpad(F.hex(bits), 16, "0"))
    return _with_next(prints, "bits", "next_bits").join(near, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", text("bits").alias("fingerprint"), text("edited_bits").alias("edited_fingerprint"),
        likeness("bits", "edited_bits").alias("near_edited"), likeness("bits", "next_bits").alias("near_next"), "n_near")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(documents(spark, data_dir))
