"""The user-behaviour message topic.

A message is ``user_id,item_id,category_id,behavior,epoch_s`` as text. The topic
archive has one row per stored message with ``kafka_partition``,
``kafka_offset``, ``kafka_ts`` and ``value``; a message can be archived more than
once, as identical rows, so ``(kafka_partition, kafka_offset)`` identifies it.

Parsing splits on commas, trims U+0020 spaces from each field and ignores fields
after the fifth. Fields 1, 2 and 5 must be bigint, field 3 an int and field 4 a
non-empty behaviour (case and other characters kept). The reason a message is
rejected is ``null_value``, ``too_few_fields`` or ``bad_field``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.fields import field, split_fields, strict_int, strict_long
from tidemark.functions.timefmt import seconds_ts
from tidemark.session import shuffle_partitions

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

PARSED_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]

# Columns of the archive of a topic as it is stored.
ARCHIVE_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def parse_stage(archive: DataFrame) -> DataFrame:
    """The archive with typed fields and ``error`` (null when valid) added.

    The text is split once, the five fields trimmed once, and then typed; each
    step is a projection over the previous one's columns. Spark keeps the steps
    apart because the split is costly and used many times, so every generated
    expression stays small and each message is split only once.
    """
    base = archive.columns
    split = archive.withColumn("_parts", split_fields(F.col("value")))
    fields = split.select(
        *base, F.size("_parts").alias("_nf"), *[field(F.col("_parts"), i).alias(f"_f{i}") for i in range(1, 6)]
    )
    epoch_s = strict_long(F.col("_f5"))
    typed = fields.select(
        *base,
        "_nf",
        strict_long(F.col("_f1")).alias("user_id"),
        strict_long(F.col("_f2")).alias("item_id"),
        strict_int(F.col("_f3")).alias("category_id"),
        F.col("_f4").alias("behavior"),
        epoch_s.alias("epoch_s"),
        seconds_ts(epoch_s).alias("ts"),
    )
    well_typed = (
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
        & F.col("ts").isNotNull() & (F.col("behavior") != "")
    )
    error = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_nf") < 5, F.lit("too_few_fields"))
        .when(~well_typed, F.lit("bad_field"))
    )
    return typed.withColumn("error", error).drop("_nf")


def parse_messages(archive: DataFrame) -> DataFrame:
    """Every archived row with its parsed fields, or nulls and an error reason.

    Copies of a message are kept; see :func:`distinct_messages`.
    """
    parsed = parse_stage(archive.select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    valid = F.col("error").isNull()
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        *[F.when(valid, F.col(c)).alias(c) for c in PARSED_COLUMNS],
        "error",
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies share partition and offset and are identical.

    Messages are dealt to as many tasks as the session has shuffle partitions, which Spark
    does not merge: the table of messages that a task holds is many times what it reads.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def parse_behavior(archive: DataFrame) -> DataFrame:
    """One parsed row per message, with ``error`` null exactly when it is valid."""
    return distinct_messages(parse_messages(archive))


def valid_events(archive: DataFrame, behavior: str | None = None, columns=("user_id", "item_id", "ts")) -> DataFrame:
    """Valid messages, once each, as typed events with only the columns asked for.

    The validity test is applied through a generator (``inline`` of a one-element
    or null array) rather than a filter: a filter would be pushed below the
    parsing projections and split the text again for every field it tests.
    Invalid messages are dropped before the de-duplication shuffle, which carries
    only the message key and the needed columns; copies are identical rows, so
    filtering first is exact.
    """
    parsed = parse_stage(archive.select(*MESSAGE_KEY, *(c for c in columns if c == "kafka_ts"), "value"))
    ok = F.col("error").isNull()
    keep = ok if behavior is None else ok & (F.col("behavior") == behavior)
    return distinct_messages(keep_rows(parsed, keep, [*MESSAGE_KEY, *columns])).drop(*MESSAGE_KEY)


def invalid_messages(archive: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, kafka_ts, value, error`` of each invalid message, once."""
    parsed = parse_stage(archive.select(*MESSAGE_KEY, "kafka_ts", "value"))
    bad = keep_rows(parsed, F.col("error").isNotNull(), [*MESSAGE_KEY, "kafka_ts", "value", "error"])
    return distinct_messages(bad)


def keep_rows(df: DataFrame, cond, columns: list[str]) -> DataFrame:
    """Rows where ``cond`` holds, with only ``columns``, tested after the projections below."""
    return df.select(F.inline(F.when(cond, F.array(F.struct(*columns)))))


def kafka_to_archive(kafka_df: DataFrame) -> DataFrame:
    """Map a Kafka source's columns onto the archive layout (value read as text)."""
    return kafka_df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )
