"""Small commit files, by which a batch of a stream becomes visible as a whole.

A commit is one JSON file named after its batch, written beside its final name and
then renamed, so readers see all of it or nothing. Batches commit in order. A run
removes its own old commits, as only the last ones are read.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


KEPT_COMMITS = 100
_written: dict[str, list[int]] = {}


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_commit(spark: SparkSession, folder: str, batch_id: int, content: dict) -> None:
    draft, fs = _path(spark, f"{folder}/_{batch_id:012d}.json")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    fs.rename(draft, _path(spark, f"{folder}/{batch_id:012d}.json")[0])
    own = _written.setdefault(folder, [])
    own.append(batch_id)
    if len(own) > KEPT_COMMITS:
        remove(spark, f"{folder}/{own.pop(0):012d}.json")


def last_commit(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int, dict] | None:
    """(batch id, content) of the last commit, or of the last one before a batch."""
    place, fs = _path(spark, folder)
    if not fs.exists(place):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(place)]
    done = [int(name[:-5]) for name in names if name.endswith(".json") and name[0] != "_"]
    done = [batch for batch in done if before is None or batch < before]
    if not done:
        return None
    stream = fs.open(_path(spark, f"{folder}/{max(done):012d}.json")[0])
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return max(done), json.loads(text)


def remove(spark: SparkSession, name: str) -> None:
    path, fs = _path(spark, name)
    fs.delete(path, True)
