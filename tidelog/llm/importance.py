"""Selection of documents that resemble good text, by importance resampling.

Two generative models over hashed n-grams (words, punctuation runs, and pairs
of them) are estimated: one of the target text, the documents labelled good,
and one of the raw text, all documents. A document's importance is the log
ratio of its probabilities under the two. The ``k`` documents with the largest
importance plus Gumbel noise are a sample without replacement in proportion to
importance; ``k`` is the number of documents on the good side of the importance
that best divides labelled good from labelled bad documents.

Labels are used from a bounded sample (``max_labels`` a class): half of them
give the target text and the other half the dividing importance, so that it
holds for unlabelled documents too. Counts and scores cover every whole text. The noise depends on ``seed``, ``doc_id`` and
the importance, so reruns agree.

Defined results: null and empty texts have importance 0. Without labels of both
classes every document stays. Rows that share a ``doc_id`` are scored each by
their own text; repeated or contradicting labels count as good if any is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.selection import kth_largest
from tidelog.llm.shingles import WordHasher, mix, text_chunks
from tidelog.llm.tables import documents, written

BUCKETS = 1 << 16
MAX_LABELS = 20_000
SEED = 7
# Occurrences added to every bucket of both models, at the size of the target text.
PRIOR = 8.0


def _features(column: pa.Array, hasher: WordHasher):
    """For each chunk of texts: bucket of every word and word pair, and the
    bounds of each text's words. A word repeated at once is one common pair."""
    for _, _, data, offsets in text_chunks(column):
        words, bounds = hasher(data, offsets)
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        pairs[words[:-1] == words[1:]] = 0
        inside = np.ones(len(pairs), dtype=bool)
        inside[bounds[(bounds > 0) & (bounds <= len(pairs))] - 1] = False
        yield (words >> np.uint64(48)).astype(np.int64), (pairs >> np.uint64(48)).astype(np.int64), inside, bounds


def _count(batches):
    """The task's n-gram counts: of all its texts and of the target text."""
    hasher = WordHasher(split_punctuation=True)
    raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        chosen = batch["target"].fill_null(False)
        for counts, texts in ((raw, batch["text"]), (target, batch["text"].filter(chosen))):
            for words, pairs, inside, _ in _features(texts, hasher):
                counts += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs[inside], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def _labelled(labels: DataFrame, max_labels: int) -> DataFrame:
    """``label_id, good, target``: at most ``max_labels`` documents of each
    class, and whether a document's text belongs to the target text."""
    one = labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("label_id")).agg(
        (F.max("quality") > 0).alias("good"))
    some = [one.filter(side).orderBy(F.xxhash64("label_id"), "label_id").limit(max_labels) for side in ("good", "not good")]
    target = F.col("good") & (F.pmod(F.xxhash64(F.lit("target"), "label_id"), F.lit(2)) == 0)
    return written(some[0].union(some[1]).withColumn("target", target), "label-sample")


def log_importance(docs: DataFrame, labelled: DataFrame) -> Column:
    """Fits both models over ``docs`` and returns the importance of ``text``
    as a column expression."""
    marked = docs.select(F.col("doc_id").alias("label_id"), "text").join(F.broadcast(labelled), "label_id", "left")
    counts = marked.select("text", "target").mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw"), F.sum("target")).collect()  # BUCKETS rows at most
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, all_texts, target_texts in counts:
        raw[bucket], target[bucket] = all_texts, target_texts
    ratio = np.log(target + PRIOR) - np.log(raw * (target.sum() / max(raw.sum(), 1)) + PRIOR)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def importance(texts: pa.Array) -> pa.Array:
        hasher, ratio, out = WordHasher(split_punctuation=True), shared.value, [np.zeros(0)]
        for words, pairs, inside, bounds in _features(texts, hasher):
            each = ratio[words]
            each[:-1] += ratio[pairs] * inside
            upto = np.concatenate([[0.0], np.cumsum(each)])
            out.append(upto[bounds[1:]] - upto[bounds[:-1]])
        return pa.array(np.concatenate(out).round(6))

    return importance("text")


def _dividing_importance(scored: DataFrame, labelled: DataFrame) -> float | None:
    """The importance from which on a document counts as good: the one with the
    best mean of both classes' accuracy over the sampled labels."""
    rows = scored.join(F.broadcast(labelled.filter("not target")), scored.doc_id == labelled.label_id).select("importance", "good").toPandas()
    rows = rows.sort_values("importance")
    good = rows["good"].to_numpy(dtype=bool)
    if good.all() or not good.any():
        return None
    lost = np.concatenate([[0], np.cumsum(good)[:-1]]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(~good)[:-1]]) / (~good).sum()
    return float(rows["importance"].to_numpy()[np.argmax(caught - lost)])


def selection_rule(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = SEED) -> tuple[Column, Column]:
    """Two expressions over ``docs``: a document's importance, and whether it
    belongs to the sample."""
    labelled = _labelled(labels, max_labels)
    importance = log_importance(docs, labelled)
    uniform = lambda score: (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), score), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = lambda score: score - F.log(-F.log(uniform(score)))
    scored = written(docs.select(F.col("doc_id").cast("long"), importance.alias("importance")), "importance")
    divide = _dividing_importance(scored, labelled)
    if divide is None:
        return importance, F.lit(True)
    k = scored.filter(F.col("importance") >= divide).count()
    least = kth_largest(scored.select(noisy(F.col("importance")).alias("key")), "key", k)
    return importance, noisy(importance) >= F.lit(least)


def resample(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the sample holds, with all their columns."""
    return docs.filter(selection_rule(docs, labels, max_labels, seed)[1])


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled documents: ``doc_id`` and ``importance``."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    importance, chosen = selection_rule(docs, labels)
    return docs.filter(chosen).select("doc_id", importance.alias("importance"))


ship_by_value(__name__)
