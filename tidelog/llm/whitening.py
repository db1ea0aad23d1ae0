"""Whitening of embeddings with distributed block matrices.

Entries are first rounded down to multiples of 1/256, as whole numbers, so that
counts, sums and deviations are exact. Mean and scatter come from the distinct
vectors: a passage copied a million times weighs as much as one. The centred
rows form a block matrix; its transpose times itself is the scatter, whose
eigenvectors (a matrix of the size of one vector) are found in one place, and a
second block multiplication projects every row on them.

Defined results: rows are left out if their vector is null, has a null, infinite
or NaN entry, an entry of 2**31 or more, or another length than most vectors.
Repeated rows are all returned. Directions without variance are no components, so
a table of equal vectors gives no rows, as does an empty one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import written

STEPS = 256
BLOCK_ROWS = 2048
TASK_BITS = 33
LEAST_SHARE = 1e-12


def whole_steps(vector: str) -> Column:
    """The entries rounded down to steps of 1/256, counted as whole numbers."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS))


def usable_vectors(rows: DataFrame, vector: str, limit: int = 2**31) -> DataFrame:
    """``rows`` whose ``vector`` has the usual length and no null, NaN or
    infinite entry, nor one of ``limit`` or more."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(limit)))
    rows = rows.filter(F.col(vector).isNotNull() & good & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size(vector) == (usual.length if usual else 0))


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written with ``row``, counted from 0 without gaps."""
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), job)
    task = F.shiftright("row", TASK_BITS)
    sizes = rows.groupBy(task.alias("task")).count().orderBy("task").collect()  # one row a task
    starts = dict(zip([size.task for size in sizes], np.cumsum([0, *(size["count"] for size in sizes)]).tolist()))
    start = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]) if starts else F.lit(None)
    return rows.withColumn("row", start[task] + F.col("row").bitwiseAND(F.lit((1 << TASK_BITS) - 1))) if starts else rows


def _blocks(rows: DataFrame, mean: np.ndarray, count: int) -> BlockMatrix:
    """Centred vectors ``x`` at their ``row``; absent rows are zero and add nothing."""
    centred = F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x - m)
    frame = rows.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(frame, "vector"), count, len(mean))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(mean))


def _scatter(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """Transpose times matrix. The sum over rows is dealt over ``splits`` tasks,
    which Spark offers for JVM matrices only."""
    left, right = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper._java_model
    product = BlockMatrix(left.call("multiply", right, splits), blocks.numCols(), blocks.numCols())
    return product.toLocalMatrix().toArray()


def _components(scatter: np.ndarray, count: int, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading eigenvalues and unit eigenvectors (as columns) of the
    covariance, and its trace."""
    values, vectors = np.linalg.eigh((scatter + scatter.T) / (2 * count))
    kept = [i for i in np.argsort(-values)[:most] if values[i] > LEAST_SHARE * max(values.max(), 0)]
    return values[kept], vectors[:, kept], float(np.trace(scatter)) / count


def whiten(rows: DataFrame, vector: str, components: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each usable row with ``n`` (distinct vectors),
    ``deviation`` (its squared distance from the mean, times n squared, exact),
    ``whitened`` and ``explained`` (one entry a component) and
    ``identity_error``: how far the covariance of whitened distinct vectors is
    from the identity. ``deviation`` is null where a long can't hold it."""
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    rows = numbered(usable_vectors(rows, vector).select(whole_steps(vector).alias("x"), *kept), "whitening-rows")
    distinct = written(rows.groupBy("x").agg(F.min("row").alias("row")), "whitening-distinct")
    first = distinct.select(F.size("x").alias("length")).first()
    length, count = first.length if first else 0, rows.count()
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(length)]).first()
    mean = np.array(sums, dtype=np.float64) / max(n, 1)
    values, vectors, trace = np.zeros(0), np.zeros((length, 0)), 0.0
    if n > 1:
        blocks = _blocks(distinct, mean, count)
        values, vectors, trace = _components(_scatter(blocks, max(1, min(64, count // BLOCK_ROWS))), n, components)
    names = [F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)]
    if not len(values):
        empty = "cast(null as {}) as {}"
        return rows.limit(0).select(*names, F.lit(n).alias("n"), *[F.expr(empty.format(kind, name)) for kind, name in (
            ("long", "deviation"), ("array<double>", "whitened"), ("array<double>", "explained"), ("double", "identity_error"))])

    matrix = DenseMatrix(length, len(values), (vectors / np.sqrt(values)).ravel(order="F"))
    whitening = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), matrix)], 1), length, len(values))
    projected = _blocks(rows, mean, count).multiply(whitening).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    whole = "decimal(19,0)"
    squares = F.zip_with("x", F.lit([int(s) for s in sums]), lambda x, s: (x * n - s).cast(whole) * (x * n - s).cast(whole))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    out = written(rows.join(whitened, "row").select("row", *names, deviation.try_cast("long").alias("deviation"), "whitened"), "whitened")
    axes = range(len(values))
    pairs = [(i, j) for i in axes for j in axes if i <= j]
    covariance = out.join(distinct.select("row"), "row", "left_semi").agg(
        *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
    return out.select(*keep, F.lit(n).alias("n"), "deviation", "whitened",
                      F.lit((values / trace).tolist()).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its first four components, a row for each."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    out = whiten(rows, "embedding", 4, ["vec_id"])
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return out.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error")
