"""Best-fit packing of tokenized documents into sequences of equal capacity.

The plan is made from the number of pieces of each length, not from the
documents: lengths go from long to short, each into the sequences with the
least room that still holds it, many equal sequences at a time. The histogram
has one row a length, so the plan stays small at any number of documents.
Pieces then take planned places by their rank within their length.

A document longer than the capacity is cut; its first piece takes the
remainder and the others are full. Defined results: null and empty texts are
one piece holding only the end id. Repeated rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.shipping import ship_by_value
from tidelog.llm.tables import documents, in_order, written
from tidelog.llm.tokens import encoded_batches, shared_tokenizer, tokenizer_path

CAPACITY = 2048


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, pieces a sequence, first sequence, offset)``:
    the piece of rank ``r`` within its length goes to sequence ``first sequence
    + (r - first rank) // pieces a sequence``."""
    runs, rooms, groups, next_sequence = [], [], {}, 0

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                insort(rooms, room)
            groups.setdefault(room, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, count = capacity, next_sequence, -(-left // (capacity // length))
                next_sequence += count
            each = room // length
            taken = min(left, each * count)
            runs.append((length, rank, each, first, capacity - room))
            full, rest = divmod(taken, each)
            put_back(room - each * length, first, full)
            if rest:
                put_back(room - rest * length, first + full, 1)
            used = full + (rest > 0)
            put_back(room, first + used, count - used)
            rank, left = rank + taken, left - taken
    return runs


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of each text."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded_batches(shared.value, batch["text"])):
                n = len(ids) // 4
                ends = range(n % capacity or capacity, n + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset``."""
    pieces = written(token_pieces(docs, tokenizer_file, capacity), "token-pieces")
    ordered = in_order(pieces, "length", F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    counts = ordered.groupBy("length", "part").count()
    # one row for each length and range: ranges follow length, so about as many as both together
    before = counts.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = ordered.withColumn("own", F.row_number().over(within) - 1).join(before, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("own")).alias("rank"))

    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(plan_sequences(histogram, capacity), dtype=np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    names = pieces.columns
    lengths, starts = np.unique(plan[:, 0], return_index=True)
    ends = np.append(starts[1:], len(plan))

    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "rank"))
            run = np.zeros(len(length), dtype=np.int64)
            for one in np.unique(length):
                at, k = length == one, np.searchsorted(lengths, one)
                run[at] = starts[k] + np.searchsorted(plan[starts[k]:ends[k], 1], rank[at], side="right") - 1
            _, first_rank, each, first, offset = plan[run].T
            nth = rank - first_rank
            columns = [*(batch[c] for c in names), pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(documents(spark, data_dir), tokenizer_path())


ship_by_value(__name__)
