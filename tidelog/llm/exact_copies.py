"""Exact copies of documents, found by naming blocks of their texts.

Texts are equal when they are identical without white space. Each text is cut
into blocks of a fixed size; equal blocks get one integer name, then adjacent
pairs of names get one name, and so on until a document has a single name.
Names compare whole blocks, never digests, so different texts never share one.

A name is the least row number among the rows with equal values. Values held
by many rows (a large group of copies) are first named within slices of their
rows; the few slice names are then joined into one. So no task sees a whole
hot group.

Defined results: a null text counts as empty, and empty texts are copies of
each other. Rows without ``doc_id`` rank after those with one. Rows repeated
whole are copies like any others: one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import documents, kept, written

BLOCK_CHARS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A value is hot above this share of the rows, or this number of rows if that is less.
HOT_SHARE, SLICE_ROWS = 1 / 256, 1 << 16
LEAST_SLICES = 64


def _named(rows: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` with ``values`` replaced by the integer ``name`` of their
    combination, written once so that names stay fixed."""
    digest = F.xxhash64(*values)
    counts = rows.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    # no slice holds more than about SLICE_ROWS rows, however many a value has
    slices = F.greatest(F.lit(LEAST_SLICES), F.ceil(F.col("n") / SLICE_ROWS)).cast("int")
    hot = kept(counts.filter(F.col("n") > min(max(total * HOT_SHARE, LEAST_SLICES), SLICE_ROWS)).select("digest", slices.alias("slices")))
    # a row for each SLICE_ROWS rows at most, or 1 / HOT_SHARE of them
    numbered = rows.withColumn("spot", F.monotonically_increasing_id()).withColumn("digest", digest).join(
        F.broadcast(hot), "digest", "left").withColumn("slice", F.coalesce(F.pmod(F.xxhash64("row"), "slices"), F.lit(0)))
    first = F.min("spot").over(Window.partitionBy(*values, "slice"))
    named = numbered.withColumn("name", first).withColumn(
        "hot_value", F.when(F.col("slices").isNotNull() & (F.col("spot") == F.col("name")), F.struct(*values)))
    named = written(named.drop("spot", "digest", "slices", "slice", *values), "block-names")
    if hot.isEmpty():
        return named.drop("hot_value")
    # a row for each slice of a hot value
    joined = named.filter("hot_value is not null").select(
        F.col("name").alias("sliced"), F.min("name").over(Window.partitionBy("hot_value")).alias("whole"))
    return named.drop("hot_value").join(F.broadcast(joined), F.col("name") == F.col("sliced"), "left").withColumn(
        "name", F.coalesce("whole", "name")).drop("sliced", "whole")


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays of its group: most code points, then least ``doc_id``),
    ``group_size``, ``kept``, ``text_sha256`` of the text without white space,
    and ``n_chars`` of the original text."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), normalised(F.col("text")).alias("plain"))
    blocks = texts.select(
        "row", "doc_id", "n_chars", F.sha2("plain", 256).alias("text_sha256"),
        F.posexplode_outer(F.regexp_extract_all("plain", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))).alias("place", "block"))
    blocks = blocks.withColumn("place", F.coalesce("place", F.lit(0))).withColumn("block", F.coalesce("block", F.lit("")))
    about = ["row", "doc_id", "n_chars", "text_sha256"]
    names, level, whole = _named(blocks, ["block"]), 0, None
    while True:
        last = names.groupBy(*about).agg(F.max("place").alias("last"), F.min("name").alias("name"))
        single = last.filter("last = 0").select(*about, F.lit(level).alias("level"), "name")
        whole = single if whole is None else whole.union(single)
        several = names.join(last.filter("last > 0").select("row"), "row", "left_semi")
        pairs = several.groupBy(*about, F.floor(F.col("place") / 2).cast("int").alias("half")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")
        ).withColumnRenamed("half", "place")
        if several.isEmpty():
            break
        names, level = _named(pairs, ["left", "right"]), level + 1
    order = F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = whole.groupBy("level", "name").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256", "n_chars")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    keys = {"copy_id": F.col("doc_id").cast("long"), "copy_chars": F.coalesce(F.char_length("text"), F.lit(0)).cast("long"),
            "copy_sha256": F.sha2(normalised(F.col("text")), 256)}
    stay = find_copies(docs).filter("kept").select(
        F.col("doc_id").alias("stay_id"), F.col("n_chars").alias("stay_chars"), F.col("text_sha256").alias("stay_sha256"))
    marked = docs.select(F.struct(*docs.columns).alias("document"), *[value.alias(name) for name, value in keys.items()])
    same = (F.col("copy_sha256") == F.col("stay_sha256")) & (F.col("copy_chars") == F.col("stay_chars")) & F.col(
        "copy_id").eqNullSafe(F.col("stay_id"))
    return marked.join(stay, same, "left_semi").dropDuplicates(list(keys)).select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return find_copies(documents(spark, data_dir))
