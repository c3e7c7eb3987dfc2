"""Running values over a whole table in time order, without ordering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def highest_before(rows: DataFrame, at: str, value: str, into: str) -> DataFrame:
    """Add the highest ``value`` among all rows with a smaller ``at`` (microseconds, bigint).

    It is null for the earliest rows. Rows are put in order within one second of
    ``at`` only. What came before a second is found from one row per second, within its
    hour, and what came before an hour from one row per hour.
    """
    earlier = (Window.unboundedPreceding, -1)
    second, hour = F.floor(F.col(at) / 1_000_000), F.floor(F.col("second") / 3600)
    rows = rows.withColumn("second", second)
    seconds = rows.groupBy("second").agg(F.max(value).alias("top")).withColumn("hour", hour)
    hours = seconds.groupBy("hour").agg(F.max("top").alias("top"))
    hours = hours.select("hour", F.max("top").over(Window.orderBy("hour").rowsBetween(*earlier)).alias("before_hour"))
    in_hour = F.max("top").over(Window.partitionBy("hour").orderBy("second").rowsBetween(*earlier))
    seconds = seconds.withColumn("in_hour", in_hour).join(hours, "hour")
    seconds = seconds.select("second", F.greatest("in_hour", "before_hour").alias("before_second"))
    in_second = F.max(value).over(Window.partitionBy("second").orderBy(at).rangeBetween(*earlier))
    found = rows.withColumn("in_second", in_second).join(seconds, "second")
    return found.withColumn(into, F.greatest("in_second", "before_second")).drop("second", "in_second", "before_second")
