"""Sinks for streaming jobs.

``per_batch`` runs a batch function on each micro-batch (``foreachBatch``) and
writes each of its outputs to ``<root>/<name>/batch_id=<id>``, replacing that
folder. A micro-batch that is run again after a failure rewrites the same
folders with the same rows, so every row lands exactly once.

Keyed tables updated by upsert are kept merge-on-read: each micro-batch writes
the new values of the keys it changed, and :func:`latest_by_key` reads the table
as the last written value of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def per_batch(
    df: DataFrame,
    root: str,
    finish: Callable[[DataFrame, int], dict[str, DataFrame]],
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    reused: bool = False,
):
    """Start a query that writes ``finish(batch, batch_id)`` outputs per micro-batch.

    ``trigger`` holds the arguments of Spark's ``trigger``; by default the query ends once
    the available input is used up. ``reused`` says that ``finish`` itself runs jobs over
    the micro-batch, which is then stored first.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        if reused:
            batch.persist()
        outputs = finish(batch, batch_id)
        if len(outputs) > 1 and not reused:  # computed once for all of them
            batch.persist()
        for name, frame in outputs.items():
            frame.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH_COL}={batch_id}")
        batch.unpersist()

    return (
        df.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, keep_batch: bool = False) -> DataFrame:
    """All rows written by :func:`per_batch` under ``path``."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], full)
    return df if keep_batch else df.drop(BATCH_COL)


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row of every key (the highest batch id)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", BATCH_COL)
