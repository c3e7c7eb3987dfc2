"""Run a streaming job over stored input to the end, as it would run over a topic.

A stored table is read as a stream from its folder (one micro-batch per file, or
``max_files`` files per batch). Each source is the union of the data and a
control folder of the same schema. A run processes everything available and
stops; then one end-of-input row per source - far in the future and valid for
the job's filters - is appended to the control folders and the job is restarted
from its checkpoint. The end rows move the watermark past every real window, so
the last windows close, timers fire and pending rows are reported, exactly as
later traffic would make them in a live deployment. What derives from the end
rows is told by their time, or is nothing at all, and so never mixed up with real
rows of the same key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.durations import to_micros
from tidemark.session import run_dir

STATE_PARTITIONS_CONF = "tidemark.streaming.statePartitions"

# End-of-input rows carry this event time: 9999-01-01 00:00:00 UTC. Streams whose rows
# pass through pandas use 2261-01-01, near the last time that pandas can hold.
END_EPOCH_S = 253_370_764_800
END_PANDAS_S = 9_183_110_400
END_TS = dt.datetime(9999, 1, 1)


@dataclass
class Source:
    """A stored table read as a stream: the files of ``path`` matching ``glob``."""

    path: str
    schema: T.StructType | str
    glob: str | None = None
    max_files: int | None = None
    end_row: tuple | None = None
    text_layout: str | None = None

    def _replace_end(self, end_row):
        return Source(self.path, self.schema, self.glob, self.max_files, end_row, self.text_layout)

    def _read_text(self, spark: SparkSession) -> DataFrame:
        """Lines of the text files of a folder as ``log_file, line``.

        ``text_layout="files"``: files at any depth, named by their path in the
        folder; ``"partitioned"``: ``log_file=<name>`` sub-folders.
        """
        reader = spark.readStream.format("text")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        if self.text_layout == "files":
            lines = reader.option("recursiveFileLookup", "true").load(self.path)
            root = self.path.rstrip("/")
            lines = lines.withColumn("log_file", F.regexp_extract(F.input_file_name(), r"\Q" + root + r"\E/(.*)$", 1))
        elif self.text_layout == "partitioned":
            lines = reader.load(self.path)
        else:
            raise ValueError(f"unknown text layout {self.text_layout!r}")
        return lines.select("log_file", F.col("value").alias("line"))

    def read(self, spark: SparkSession, control: str | None) -> DataFrame:
        if self.text_layout:
            data = self._read_text(spark)
        else:
            reader = spark.readStream.schema(self.schema)
            if self.glob:
                reader = reader.option("pathGlobFilter", self.glob)
            if self.max_files:
                reader = reader.option("maxFilesPerTrigger", self.max_files)
            data = reader.parquet(self.path)
        if control is None:
            return data
        return data.unionByName(spark.readStream.schema(self.schema).parquet(control))


def table_source(data_dir: str, table: str, schema, end_row: tuple | None, max_files: int | None = None) -> Source:
    """The stored table ``<data_dir>/<table>.parquet``, a file or a folder, as a stream source.

    Its file system is asked which it is, so any path that Spark reads will do. A
    missing table is an error.
    """
    spark = SparkSession.active()
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    if there.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(there).isDirectory():
        return Source(path, schema, None, max_files, end_row)
    return Source(data_dir, schema, f"{table}.parquet", max_files, end_row)


@dataclass
class Replay:
    """One streaming job over stored sources, with its checkpoint and sinks."""

    spark: SparkSession
    name: str
    sources: dict[str, Source]
    base: str = ""
    controls: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.base = self.base or run_dir(self.spark, self.name)
        for key, src in self.sources.items():
            if src.end_row is not None:
                path = f"{self.base}/end-{key}"
                self.spark.createDataFrame([], src.schema).write.mode("ignore").parquet(path)
                self.controls[key] = path

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def streams(self) -> dict[str, DataFrame]:
        return {k: s.read(self.spark, self.controls.get(k)) for k, s in self.sources.items()}

    def state_partitions(self) -> int:
        """Partitions of the query's state, fixed when its checkpoint is created.

        ``tidemark.streaming.statePartitions`` sets it; by default it is the
        cluster's parallelism, one state partition per core.
        """
        value = self.spark.conf.get(STATE_PARTITIONS_CONF, None)
        return int(value) if value else self.spark.sparkContext.defaultParallelism

    def run(self, start: Callable[[dict[str, DataFrame]], object]) -> None:
        """Run ``start(streams)`` (which starts one query) until all input is processed."""
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions()))
        try:
            query = start(self.streams())
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def end_input(self) -> None:
        for key, path in self.controls.items():
            src = self.sources[key]
            self.spark.createDataFrame([src.end_row], src.schema).write.mode("append").parquet(path)

    def run_to_end(self, start: Callable[[dict[str, DataFrame]], object], ended: bool = True) -> None:
        """Run over the stored input, then once more after the end-of-input rows.

        Unless the input has ``ended``: what is open then stays open, and a later run with
        the same ``base`` goes on from there.
        """
        self.run(start)
        if ended:
            self.end_input()
            self.run(start)


def with_delay(df: DataFrame, ts_col: str, delay: str) -> DataFrame:
    """A watermark that keeps rows up to and including ``delay`` behind the newest.

    Spark drops rows at the watermark too, so it is set a millisecond later.
    """
    return df.withWatermark(ts_col, f"{to_micros(delay) // 1000 + 1} milliseconds")


def append_to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append"):
    """Start a query writing ``df`` to a parquet folder, processing what is available."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


def before_end(df: DataFrame, ts_col: str = "window_end") -> DataFrame:
    """Rows not derived from the end-of-input rows."""
    return df.where(F.col(ts_col) < F.lit(END_TS))
