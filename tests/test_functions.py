from pyspark.sql import functions as F

from tidemark.functions import bitmap_slot, parse_utc, strict_int, strict_long, utc_text
from tidemark.operators.durations import to_micros, to_seconds


def test_bitmap_slot_examples(spark):
    df = spark.createDataFrame([(0,), (7,), (123456,), (9223372036854775807,), (60928,), (873335,)], "u bigint")
    got = dict(df.select("u", bitmap_slot(F.col("u")).alias("s")).collect())
    assert got == {0: 48, 7: 55, 123456: 213352473, 9223372036854775807: 206843804, 60928: 221914793, 873335: 289171909}


def test_bitmap_slot_small_bitmap_collides(spark):
    df = spark.createDataFrame([(1,), (9,)], "u bigint")
    slots = {r.s for r in df.select(bitmap_slot(F.col("u"), bits=3).alias("s")).collect()}
    assert slots == {1}


def test_bitmap_slot_of_negative_id_uses_minus_sign(spark):
    df = spark.createDataFrame([(-1,)], "u bigint")
    assert df.select(bitmap_slot(F.col("u")).alias("s")).first().s == (45 * 61 + 49) % (1 << 29)


def test_strict_numbers(spark):
    df = spark.createDataFrame([("12",), ("-0012",), ("+5",), ("1.0",), ("",), ("99999999999999999999",), ("2147483648",), ("undefined",)], "s string")
    got = df.select("s", strict_long(F.col("s")).alias("l"), strict_int(F.col("s")).alias("i")).collect()
    as_dict = {r.s: (r.l, r.i) for r in got}
    assert as_dict["12"] == (12, 12)
    assert as_dict["-0012"] == (-12, -12)
    assert as_dict["+5"] == (None, None)
    assert as_dict["1.0"] == (None, None)
    assert as_dict[""] == (None, None)
    assert as_dict["99999999999999999999"] == (None, None)
    assert as_dict["2147483648"] == (2147483648, None)
    assert as_dict["undefined"] == (None, None)


def test_utc_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("03/03/2025:00:19:38",)], "s string")
        r = df.select(parse_utc(F.col("s"), "dd/MM/yyyy:HH:mm:ss").alias("t")).select(
            F.unix_seconds("t").alias("u"), utc_text(F.col("t")).alias("txt")
        ).first()
        assert r.u == 1740961178
        assert r.txt == "2025-03-03 00:19:38"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_durations():
    assert to_seconds("1 hour") == 3600
    assert to_seconds("5 minutes") == 300
    assert to_seconds("10 seconds") == 10
    assert to_micros("500 milliseconds") == 500_000
    assert to_seconds(86400) == 86400


def test_a_final_newline_is_no_number_and_extreme_times_are_null(spark):
    from tidemark.functions.fields import strict_long
    from tidemark.functions.timefmt import seconds_ts

    df = spark.createDataFrame([("100\n",), ("-9223372036854775808",), ("100",)], "v string")
    got = df.select(strict_long(F.col("v")).alias("n")).select("n", seconds_ts(F.col("n")).isNull().alias("none")).collect()
    assert [tuple(r) for r in got] == [(None, True), (-(2**63), True), (100, False)]


def test_utc_text_in_the_hour_that_comes_twice(spark):
    from tidemark.functions.timefmt import utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.timestamp_seconds(F.lit(1762063200))  # 2025-11-02 06:00 UTC
        assert spark.range(1).select(utc_text(ts)).first()[0] == "2025-11-02 06:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_distinct_estimate_does_not_depend_on_partitions(spark):
    from tidemark.operators.distinct import sketch_distinct

    rows = spark.range(50_000).select("id", F.lit(0).alias("window_start"), F.lit(1).alias("window_end"))
    assert len({sketch_distinct(rows.repartition(n), "id").first().uv for n in (1, 3, 7)}) == 1
