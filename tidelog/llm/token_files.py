"""Token ids of documents in compact files, and reading them back.

``write_tokens`` fills a new folder with two Parquet tables:

* ``codes``: ``id, bits``, the length of each id's code word, from counts over
  all documents. The canonical code follows from the lengths.
* ``blocks``: documents in rising ``doc_id`` order (none last), about
  ``BLOCK_IDS`` ids a row: ``part`` and ``block`` give the order of the rows,
  ``doc_ids`` and ``sizes`` the documents in a block, ``data`` their ids'
  code words, ``checkpoints`` the bit offset of every 256th id.

Blocks decode on their own, so reading spreads over any number of tasks.

Defined results: a null or empty text holds just the end id. Repeated rows are
written each; rows that share a ``doc_id`` stand together.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.huffman import Code, code_lengths
from tidelog.llm.tables import documents, written
from tidelog.llm.tokens import encoded_batches, shared_tokenizer, tokenizer_path
from tidelog.session import run_dir

BLOCK_IDS = 1 << 17

_PLACE = "part int, block int, doc_ids array<long>, sizes array<long>, n_ids long"
_BLOCKS = f"{_PLACE}, checkpoints binary, data binary"


def _id_blocks(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents in order, in blocks of ids. ``planes`` holds the ids' first
    bytes, then their second ones and so on, which compresses well."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer_file)

    def blocks(batches):
        part, number, doc_ids, run, size = None, 0, [], [], 0

        def block():
            planes = np.frombuffer(b"".join(run), dtype=np.uint8).reshape(-1, 4).T.tobytes()
            columns = [[part], [number], [doc_ids], [[len(ids) // 4 for ids in run]], [size], [planes]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                              ["part", "block", "doc_ids", "sizes", "n_ids", "planes"])

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch["part"]) else part
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded_batches(shared.value, batch["text"])):
                doc_ids.append(doc_id)
                run.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, run, size, number = [], [], 0, number + 1
        if run:
            yield block()

    order = F.col("doc_id").asc_nulls_last()
    return docs.repartitionByRange(order).withColumn("part", F.spark_partition_id()).sortWithinPartitions(
        order, "text").mapInArrow(blocks, f"{_PLACE}, planes binary")


def _ids_of(planes) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def _count(batches):
    counts = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for planes in batch["planes"]:
            own = np.bincount(_ids_of(planes), minlength=len(counts))
            own[:len(counts)] += counts
            counts = own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _shared_code(codes: DataFrame):
    """The code as a broadcast of one entry for each id of the vocabulary."""
    rows = np.array([tuple(row) for row in codes.select("id", "bits").orderBy("id").collect()], dtype=np.int64).reshape(-1, 2)
    return codes.sparkSession.sparkContext.broadcast({"ids": rows[:, 0], "bits": rows[:, 1].astype(np.uint8)})


def _code(state: dict) -> Code:
    if "code" not in state:
        state["code"] = Code(state["ids"], state["bits"])
    return state["code"]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Writes the ids of every whole text, each with an end id, to ``folder``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ids = written(_id_blocks(docs, tokenizer_file), "token-ids", compression="zstd")
    # one row for each id of the vocabulary
    found = ids.select("planes").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n")).orderBy("id").collect()
    counts = np.array([tuple(row) for row in found], dtype=np.int64).reshape(-1, 2)
    lengths = code_lengths(counts[:, 1])
    spark.createDataFrame(list(zip(counts[:, 0].tolist(), lengths.tolist())), "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")
    shared = _shared_code(spark.read.schema("id long, bits int").parquet(f"{folder}/codes"))

    def encoded(batches):
        for batch in batches:
            pairs = [_code(shared.value).encode(_ids_of(planes)) for planes in batch["planes"]]
            data, checkpoints = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(checkpoints, pa.binary()), pa.array(data, pa.binary())], [*batch.schema.names[:-1], "checkpoints", "data"])

    ids.mapInArrow(encoded, _BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of each document in a
    folder; ``start`` counts the ids of all documents before it."""
    shared = _shared_code(spark.read.schema("id long, bits int").parquet(f"{folder}/codes"))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # one row for each written partition
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    spots = blocks.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("own"))
    starts = spots.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("own")).alias("start"))

    def documents_of(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], dtype=np.int64)
                ids = _code(shared.value).decode(row["data"], row["checkpoints"], row["n_ids"]).astype("<u4")
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[end - size:end]) for size, end in zip(sizes.tolist(), ends.tolist())]
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(crcs, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "sizes", "n_ids", "checkpoints", "data").mapInArrow(
        documents_of, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents and describes what they hold."""
    folder = run_dir(spark, "token-files")
    write_tokens(documents(spark, data_dir), folder, tokenizer_path())
    return read_tokens(spark, folder).drop("ids")


ship_by_value(__name__)
