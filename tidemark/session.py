"""Session helpers: a UTC session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidemark", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends.

    Spark otherwise keeps them until the session's memory is next tidied, so that the
    steps of a long job fill the disk together.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_CONF) if before is None else spark.conf.set(CLEANUP_CONF, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        path = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


_SHIPPED: set[str] = set()


def add_package(spark: SparkSession) -> None:
    """Put this package on the import path of the session's Python workers.

    A worker then needs nothing installed beyond PySpark and its Arrow
    dependencies, and what a module keeps (caches, loaded models) lasts as long as
    the worker does. Done once per application.
    """
    import zipfile

    import tidemark

    sc = spark.sparkContext
    key = f"{sc.applicationId}"
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(tidemark.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def ship_package(spark: SparkSession) -> None:
    """Like :func:`add_package`, for workers of keyed streaming state.

    Those workers do not read the session's added files, so the package's functions
    and classes are also pickled by value.
    """
    from pyspark import cloudpickle

    import tidemark

    cloudpickle.register_pickle_by_value(tidemark)
    add_package(spark)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's rows as Parquet in a run's folder and read them back.

    It cuts the lineage: later steps read the table, and a lost executor costs only
    the tasks that it ran. The step's shuffle files go once it is written.
    """
    path = f"{folder}/{name}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one table of a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
