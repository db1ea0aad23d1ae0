"""Tables that a stream keeps current, one whole commit at a time.

A commit adds one *part*: what a batch contributes to each key, such as a count, a
largest time or a last row. Parts merge by an aggregate (``sum``, ``max``, ``max_by``),
so a commit costs as much as its batch, whatever the table's size, and the order of
parts doesn't matter. Now and then all parts are merged into one, without rows that
are no longer needed.

The commit file names the parts and holds the SQL that reads them. So any session
that reaches the folder can read the table, always at the last whole commit. With a
``name`` the table is also a catalog view, replaced at every commit.

A batch that runs again after a stop reads the table as it was before that batch and
commits nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.streaming.commits import last_commit, remove, write_commit

# Parts are merged once there are this many; readers may use a commit until this many later ones.
MOST_PARTS = 10


@dataclass
class LiveTable:
    """``merged`` maps each value column to the SQL aggregate that merges it.
    ``shown`` is a SELECT over ``{table}`` that gives readers their columns."""

    folder: str
    keys: list[str]
    merged: dict[str, str]
    shown: str = "SELECT * FROM {table}"
    name: str | None = None
    most_parts: int = MOST_PARTS
    _made: dict[str, int] = field(default_factory=dict)

    def _merging(self, parts: list[str]) -> str:
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in parts)
        values = ", ".join(f"{how} AS {column}" for column, how in self.merged.items())
        return f"SELECT {', '.join(self.keys)}, {values} FROM ({rows}) GROUP BY {', '.join(self.keys)}"

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The merged rows after the last commit (before batch ``before``), or None."""
        last = last_commit(spark, f"{self.folder}/commits", before)
        return spark.sql(self._merging(last[1]["parts"])) if last else None

    def commit(self, part: DataFrame, batch_id: int, needed: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Add ``part`` (unmerged rows will do) as batch ``batch_id``. ``needed``
        keeps the rows that a merge of all parts carries on."""
        spark = part.sparkSession
        last = last_commit(spark, f"{self.folder}/commits")
        if last and last[0] >= batch_id:
            return
        parts = last[1]["parts"] if last else []
        rows = part.groupBy(*self.keys).agg(*[F.expr(how).alias(column) for column, how in self.merged.items()])
        parts = [*parts, self._written(rows, f"part-{batch_id}", batch_id)]
        if len(parts) > self.most_parts:
            whole = spark.sql(self._merging(parts))
            parts = [self._written(needed(whole) if needed else whole, f"whole-{batch_id}", batch_id)]
        sql = self.shown.format(table=f"({self._merging(parts)})")
        write_commit(spark, f"{self.folder}/commits", batch_id, {"parts": parts, "sql": sql})
        if self.name:
            spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {sql}")
        self._remove_unused(spark, parts, batch_id)

    def _written(self, rows: DataFrame, name: str, batch_id: int) -> str:
        path = f"{self.folder}/{name}"
        rows.write.mode("overwrite").parquet(path)
        self._made[path] = batch_id
        return path

    def _remove_unused(self, spark: SparkSession, parts: list[str], batch_id: int) -> None:
        """Remove merged parts that this run wrote, once readers are done with them."""
        for path, last_used in list(self._made.items()):
            if path in parts:
                self._made[path] = batch_id
            elif last_used < batch_id - MOST_PARTS:
                remove(spark, path)
                del self._made[path]


def read_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table kept in ``folder`` as of its last whole commit, from any session."""
    last = last_commit(spark, f"{folder}/commits")
    if last is None:
        raise ValueError(f"no commit in {folder}")
    return spark.sql(last[1]["sql"])
