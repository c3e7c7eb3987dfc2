"""Topic records: unkeyed ``key, value`` text records, written to and read from a topic.

A topic target is either a Kafka topic (``{"kafka.bootstrap.servers": ..., "topic": ...}``)
or a folder path, where records are kept as parquet with the same two columns
(a topic-shaped sink for tests and for replays). Writing to Kafka needs the
Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "key string, value string"


def to_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed records: ``key`` null, ``value`` the text line."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))


def write_topic(records: DataFrame, target) -> None:
    """Append records to a Kafka topic or a topic-shaped folder."""
    if isinstance(target, dict):
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format("kafka").options(**target).save()
    else:
        records.write.mode("append").parquet(target)


def read_topic(spark: SparkSession, target) -> DataFrame:
    """Read back ``key, value`` records as text."""
    if isinstance(target, dict):
        opts = dict(target)
        topic = opts.pop("topic")
        df = spark.read.format("kafka").options(subscribe=topic, **opts).load()
        return df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
    return spark.read.schema(RECORD_SCHEMA).parquet(target)
