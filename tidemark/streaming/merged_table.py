"""A keyed table that a stream updates: a snapshot, and the changes made since.

Each micro-batch adds a small folder of changes. Every few micro-batches all of them are
merged into a new snapshot, so reading the table costs its current size and not its
history. A snapshot counts only once Spark has marked it as complete; until then the one
before it and the changes since are read, so a stop in the middle of the merge loses
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.sinks import BATCH_COL, read_batches


@dataclass
class MergedTable:
    """The table in folder ``path``; ``merge`` makes one row per key of several partial ones."""

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = 10
    written: list[tuple[int, str]] = field(default_factory=list)

    def _files(self, path: str):
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return there.getFileSystem(self.spark._jsc.hadoopConfiguration()), there

    def snapshots(self) -> list[int]:
        """The micro-batches up to which there are complete snapshots, in order."""
        fs, marks = self._files(f"{self.path}/snapshots/*/_SUCCESS")
        return sorted(int(s.getPath().getParent().getName()) for s in fs.globStatus(marks) or [])

    def read(self, snapshots: list[int] | None = None) -> DataFrame:
        """The current row of every key."""
        snapshots = self.snapshots() if snapshots is None else snapshots
        newest = snapshots[-1] if snapshots else -1
        changes = read_batches(self.spark, f"{self.path}/changes", self.schema, keep_batch=True)
        rows = changes.where(F.col(BATCH_COL) > newest).drop(BATCH_COL)
        if snapshots:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{newest}"))
        return self.merge(rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes, and a snapshot if it is time for one.

        A micro-batch that is run again writes the same changes to the same folder.
        """
        snapshots = self.snapshots()
        if snapshots and batch_id <= snapshots[-1]:
            return  # run again after its snapshot was complete
        self._write(self.merge(rows), batch_id, f"changes/{BATCH_COL}={batch_id}")
        if batch_id - (snapshots[-1] if snapshots else -1) >= self.every:
            self._write(self.read(snapshots), batch_id, f"snapshots/{batch_id}")
            self._tidy(snapshots[-1] if snapshots else -1)

    def _write(self, rows: DataFrame, batch_id: int, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self.written.append((batch_id, name))

    def _tidy(self, until: int) -> None:
        """Remove what this run wrote and the last snapshot but one already holds.

        That snapshot itself stays for those who are still reading it.
        """
        for batch_id, name in [w for w in self.written if w[0] < until or w[0] == until and w[1].startswith("changes")]:
            fs, folder = self._files(f"{self.path}/{name}")
            fs.delete(folder, True)
            self.written.remove((batch_id, name))
