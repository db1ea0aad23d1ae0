"""Hard negatives for contrastive training: rows of another label that score
close to, but clearly below, an anchor's positives.

Scores are integer inner products of vectors in steps of 1/256, so they are exact
and ties are real. Anchors and candidates are packed into tiles; each anchor tile
meets each candidate tile, and Strassen's recursion multiplies them. Every pair of
tiles gives its best rows only, and Spark merges these heaps. A first pass over
the tiles finds the positives, a second one what lies in the score window of each.

Defined results: rows without id, label or usable vector (see ``whitening``; here
entries stay below 2**15) take no part. Of rows that share an id, the one with the
least label and vector counts. Equal scores go to the smaller id. An anchor with no
other row of its label has no positives and no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.tables import written
from tidelog.llm.whitening import usable_vectors, whole_steps

TILE_ROWS = 1024
LEAF = 32
LARGEST = 2**15
TILE = "ids binary, labels binary, vectors binary, positives binary, floors binary, ceilings binary"
KINDS = {"id": "ids", "label": "labels", "x": "vectors", "positive": "positives", "floor": "floors", "ceiling": "ceilings"}


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices. Sums may wrap on the way: the result is
    exact whenever it fits 64 bits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = (size // 2 for size in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _pack(batches):
    """Rows as tiles of int64 matrices, in the columns of ``TILE``."""
    for batch in batches:
        for first in range(0, batch.num_rows, TILE_ROWS):
            part, out = batch.slice(first, TILE_ROWS), {}
            for name, column in KINDS.items():
                values = part[name] if name in part.schema.names else None
                flat = values.flatten() if values is not None and pa.types.is_list(values.type) else values
                out[column] = [None if flat is None else flat.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(column, pa.binary()) for column in KINDS.values()]))


def _tiles(rows: DataFrame, job: str) -> DataFrame:
    return written(rows.mapInArrow(_pack, TILE), job)


def _matrix(value: pa.Scalar, rows: int) -> np.ndarray:
    return np.frombuffer(value.as_py(), dtype=np.int64).reshape(rows, -1)


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < most]


def _best_pairs(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int):
    """(row, column) of the ``most`` best allowed columns of each row."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    if masked.shape[1] > most:
        bar = np.partition(masked, -most, axis=1)[:, -most]
        allowed = allowed & (masked >= bar[:, None])
    at, column = np.nonzero(allowed)
    best = first_of_each(at, scores[at, column], ids[column], most)
    return at[best], column[best]


def _scored(batches):
    """Each pair of tiles: ids and labels of both sides, their scores, and the row."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, anchors = (np.frombuffer(batch[name][row].as_py(), dtype=np.int64) for name in ("ids", "anchor_ids"))
            labels, own = (np.frombuffer(batch[name][row].as_py(), dtype=np.int64) for name in ("labels", "anchor_labels"))
            scores = strassen(_matrix(batch["anchor_vectors"][row], len(anchors)), _matrix(batch["vectors"][row], len(ids)).T)
            yield ids, anchors, own[:, None] == labels[None, :], scores, lambda name, row=row, batch=batch: _matrix(
                batch[f"anchor_{name}"][row], len(anchors))


def _positives(most: int):
    def search(batches):
        for ids, anchors, same, scores, _ in _scored(batches):
            at, column = _best_pairs(scores, same & (anchors[:, None] != ids[None, :]), ids, most)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[at]), pa.array(ids[column]), pa.array(scores[at, column])],
                                             ["id", "positive", "score"])
    return search


def _negatives(most: int):
    def search(batches):
        for ids, anchors, same, scores, own in _scored(batches):
            for positive, floor, ceiling in zip(*(own(name).T for name in ("positives", "floors", "ceilings"))):
                inside = (scores >= floor[:, None]) & (scores <= ceiling[:, None])
                at, column = _best_pairs(scores, inside & ~same, ids, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[at]), pa.array(positive[at]), pa.array(ids[column]), pa.array(scores[at, column])],
                    ["id", "positive", "negative", "negative_score"])
    return search


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _windows(found: DataFrame, low: int, high: int, most: int) -> DataFrame:
    """For each anchor ``most`` windows of whole scores s with ``low * score <=
    100 * s <= high * score``; missing positives have empty ones."""
    floor, ceiling = -_hundredth(-F.col("score") * low), _hundredth(F.col("score") * high)
    one = F.struct("positive", floor.alias("floor"), ceiling.alias("ceiling"))
    none = F.struct(F.lit(0).cast("long").alias("positive"), F.lit(1).cast("long").alias("floor"), F.lit(0).cast("long").alias("ceiling"))
    lists = found.groupBy("id").agg(F.collect_list(one).alias("w"))
    padded = lists.select("id", F.slice(F.concat("w", F.array_repeat(none, most)), 1, most).alias("w"))
    return padded.select("id", F.col("w.positive").alias("positive"), F.col("w.floor").alias("floor"), F.col("w.ceiling").alias("ceiling"))


def _meet(candidates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every anchor tile beside every candidate tile. Spark sends the anchor tiles
    to all tasks only if they are small."""
    return candidates.select("ids", "labels", "vectors").crossJoin(
        anchors.select(*[F.col(name).alias(f"anchor_{name}") for name in KINDS.values()]))


def _leading(rows: DataFrame, groups: list[str], score: str, tie: str, most: int) -> DataFrame:
    """The first rows of each group with their ``rank``; tasks cut their own rows first."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(rows: DataFrame, anchor: Column, id: str, vector: str, label: str, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each row that meets ``anchor`` and each of its first ``positives`` rows
    of the same label, the first ``negatives`` rows of other labels that score
    between the two percentages ``window`` of the positive: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``."""
    usable = usable_vectors(rows.filter(F.col(id).isNotNull() & F.col(label).isNotNull()), vector, LARGEST)
    usable = usable.select(F.col(id).cast("long").alias("id"), anchor.alias("anchor"), F.struct(
        F.col(label).cast("long").alias("label"), whole_steps(vector).alias("x"), anchor.alias("anchor")).alias("row"))
    usable = written(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives-rows")
    tasks = max(usable.sparkSession.sparkContext.defaultParallelism, usable.count() // (64 * TILE_ROWS))
    candidates = _tiles(usable.select("id", "label", "x").repartition(tasks), "negatives-candidates").repartition(tasks)
    anchors = usable.filter("anchor").select("id", "label", "x")

    found = _meet(candidates, _tiles(anchors.coalesce(1 + anchors.count() // (8 * TILE_ROWS)), "negatives-anchors")).mapInArrow(
        _positives(positives), "id long, positive long, score long")
    found = written(_leading(found, ["id"], "score", "positive", positives).drop("rank"), "negatives-positives")
    windows = anchors.join(_windows(found, *window, positives), "id").select("id", "label", "x", "positive", "floor", "ceiling")
    hard = _meet(candidates, _tiles(windows, "negatives-windows")).mapInArrow(
        _negatives(negatives), "id long, positive long, negative long, negative_score long")
    hard = _leading(hard, ["id", "positive"], "negative_score", "negative", negatives)
    return hard.join(found, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        F.col("score").alias("positive_score"), "negative_score")


ship_by_value(__name__)
