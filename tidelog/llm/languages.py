"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of their vectors, the second rotated by one place and the third by
two; white space, digits and punctuation act as one boundary letter. A text is
the sum of its runs, a language the sum of its training texts, and a text gets
the language with the largest cosine.

Only the text enters a prediction. Defined results: a text that is null or has
no letter is ``und`` with score 0, as is every text when nothing was learned.
Equal cosines go to the first language in alphabetical order. Repeated rows are
predicted each on their own. Very long texts are read whole; their runs are added up
a few thousand at a time, so memory grows only with the text itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.shingles import mix
from tidelog.llm.tables import documents

DIMENSIONS = 1024
CHUNK_CHARS = 1 << 18
CHUNK_TEXTS = 64
CHUNK_RUNS = 8192
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """Each code point's own number if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.int64, count=0x110000)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """Random signs as packed bits, a row for each letter."""
    words = DIMENSIONS // 64
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(words, dtype=np.uint64)
    return np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """Signs of runs of three letters (21 bits a letter) as +1 and -1."""
    letters, spots = np.unique(np.concatenate([runs >> 42, (runs >> 21) & 0x1FFFFF, runs & 0x1FFFFF]), return_inverse=True)
    own = _letter_vectors(letters)
    first, second, third = spots.reshape(3, -1)
    bits = own[first] ^ np.roll(own, 1, axis=1)[second] ^ np.roll(own, 2, axis=1)[third]
    return 1.0 - 2.0 * bits.astype(np.float32)


def _text_vectors(texts: list[str | None], table: np.ndarray):
    """The vectors of runs of texts, a matrix for each run of texts."""
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and last - first < CHUNK_TEXTS and (
                last == first or chars + len(texts[last] or "") <= CHUNK_CHARS):
            chars += len(texts[last] or "")
            last += 1
        lowered = [f" {(text or '').lower()} " for text in texts[first:last]]
        symbols = table[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        owner = np.repeat(np.arange(last - first), [len(text) for text in lowered])
        at = np.flatnonzero(symbols[1:-1]) + 1
        runs, spots = np.unique(symbols[at - 1] << 42 | symbols[at] << 21 | symbols[at + 1], return_inverse=True)
        counts = np.bincount(owner[at] * len(runs) + spots, minlength=(last - first) * len(runs)).reshape(last - first, len(runs))
        vectors = np.zeros((last - first, DIMENSIONS), dtype=np.float32)
        for part in range(0, len(runs), CHUNK_RUNS):
            vectors += counts[:, part:part + CHUNK_RUNS].astype(np.float32) @ _run_vectors(runs[part:part + CHUNK_RUNS])
        yield vectors
        first = last


def _bundle(batches):
    """The task's sum of text vectors for each language."""
    table, sums = _letter_table(), {}
    for batch in batches:
        langs, first = batch["lang"].to_pylist(), 0
        for vectors in _text_vectors(batch["text"].to_pylist(), table):
            for lang, vector in zip(langs[first:first + len(vectors)], vectors):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
            first += len(vectors)
    for lang, vector in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS)), pa.array(vector)], ["lang", "place", "value"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each non-null ``lang`` of ``labelled`` texts. What
    arrives here is one vector a language."""
    texts = labelled.filter("lang is not null and text is not null").select(F.col("lang").cast("string"), "text")
    rows = texts.mapInArrow(_bundle, "lang string, place long, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).collect()
    profiles: dict[str, np.ndarray] = {}
    for lang, place, value in rows:
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: vector / norm for lang, vector in sorted(profiles.items()) if (norm := np.linalg.norm(vector)) > 0}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, the
    cosine (0 if negative)."""
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values()], dtype=np.float32).reshape(len(profiles), DIMENSIONS)

    def predict(batches):
        table = _letter_table()
        for batch in batches:
            best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for vectors in _text_vectors(batch["text"].to_pylist(), table):
                norms = np.linalg.norm(vectors, axis=1)
                cosines = (vectors @ matrix.T) / np.maximum(norms, 1e-9)[:, None]
                known = (norms > 0) & (len(profiles) > 0)
                best.append(np.where(known, cosines.argmax(axis=1) if len(profiles) else 0, len(profiles)))
                score.append(np.where(known, cosines.max(axis=1, initial=0), 0).clip(0, 1))
            said = pa.array(names, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), said, pa.array(np.concatenate(score).astype(np.float64))],
                                             [*keep, "lang_pred", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them:
    ``doc_id, held_out, lang_pred, score``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", fold.alias("fold"))
    profiles = learn_profiles(docs.filter("fold <> 2"))
    return identify(docs.withColumn("held_out", F.coalesce(F.col("fold") == 2, F.lit(False))), profiles, ["doc_id", "held_out"])


ship_by_value(__name__)
