from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.sources.access_log import classify_access_log, parse_access_log
from tidemark.sources.delimited import parse_ad_click_lines, parse_login_lines, parse_order_lines, parse_receipt_lines
from tidemark.sources.topic import parse_behavior, valid_events

ZWSP = "​"


def _archive(spark, values):
    ts = datetime(2025, 3, 3, tzinfo=timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(0, i, ts, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def test_behavior_reasons(spark):
    values = [
        "1,2,3,pv,100",
        " 1 , 2 , 3 , pv , 100 ",
        "1,2,3,PV,100",
        "1,2,3,pv" + ZWSP + ",100",
        "1,2,3,pv,100,app",
        None,
        "1,2,3,pv",
        "undefined,2,3,pv,100",
        "1,2,3,,100",
        "1,2,3,pv," + "x" * 2000,
        "1,2,99999999999,pv,100",
        "",
    ]
    got = {r.kafka_offset: r for r in parse_behavior(_archive(spark, values)).collect()}
    assert got[0].error is None and got[0].behavior == "pv" and got[0].user_id == 1
    assert got[1].error is None and got[1].behavior == "pv"
    assert got[2].error is None and got[2].behavior == "PV"
    assert got[3].error is None and got[3].behavior == "pv" + ZWSP
    assert got[4].error is None
    assert got[5].error == "null_value"
    assert got[6].error == "too_few_fields"
    assert got[7].error == "bad_field" and got[7].user_id is None
    assert got[8].error == "bad_field"
    assert got[9].error == "bad_field"
    assert got[10].error == "bad_field"
    assert got[11].error == "too_few_fields"


def test_copies_count_once(spark):
    ts = datetime(2025, 3, 3)
    df = spark.createDataFrame(
        [(0, 1, ts, "1,2,3,pv,100"), (0, 1, ts, "1,2,3,pv,100"), (1, 1, ts, "1,2,3,pv,100")],
        "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
    )
    assert valid_events(df, behavior="pv").count() == 2
    assert parse_behavior(df).count() == 2


def test_access_log_reasons(spark):
    lines = [
        "10.0.0.1 - - 03/03/2025:00:19:38 +0000 GET /index.html",
        "10.0.0.1 - - 03/03/2025:00:19:38 +0000 GET /a?x=1 200 512",
        "10.0.0.1 - - 03/03/2025:00:19:38 +0000  GET /a",
        "10.0.0.1 - - 2025-03-03T00:19:38 +0000 GET /a",
        "10.0.0.1 - - 33/03/2025:00:19:38 +0000 GET /a",
        "10.0.0.1 - - 03/13/2025:00:19:38 +0000 GET /a",
        "10.0.0.1 - - 03/03/2025:00:19:38",
        "",
        "10.0.0.1 - - 03/03/2025:00:19:38 +0000 GET ",
    ]
    df = spark.createDataFrame([("web-001/a.log", x) for x in lines], "log_file string, line string")
    reasons = [r.reason for r in classify_access_log(df).collect()]
    assert reasons == [None, None, "empty_field", "bad_time", "bad_time", "bad_time", "too_few_fields", "too_few_fields", "empty_field"]
    ok = parse_access_log(df).collect()
    assert [(r.method, r.url) for r in ok] == [("GET", "/index.html"), ("GET", "/a?x=1")]
    assert ok[0].ts == datetime(2025, 3, 3, 0, 19, 38)


def _lines(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "value string")


def test_ad_click_lines(spark):
    got = parse_ad_click_lines(_lines(spark, [" 1 , 2 , a , b , 3 ", "1,2,a,b", "x,2,a,b,3", "4,5,,,6,extra"])).collect()
    assert [tuple(r) for r in got] == [(1, 2, "a", "b", 3), (4, 5, None, None, 6)]


def test_login_order_receipt_lines(spark):
    logins = parse_login_lines(_lines(spark, [" 5 , 10.0.0.1 , fail , 9 ", "5,10.0.0.1,fail", "u5,10.0.0.1,fail,9", "6,,success,1"])).collect()
    assert [tuple(r) for r in logins] == [(5, "10.0.0.1", "fail", 9), (6, None, "success", 1)]
    orders = parse_order_lines(_lines(spark, [" 8 , pay , t1 , 9 ", "8,pay,t1", "o8,pay,t1,9", "9,create,,3"])).collect()
    assert [tuple(r) for r in orders] == [(8, "pay", "t1", 9), (9, "create", None, 3)]
    receipts = parse_receipt_lines(_lines(spark, [" t9 , card , 7 ", "t9,card", "t9,card,seven"])).collect()
    assert [tuple(r) for r in receipts] == [("t9", "card", 7)]


def test_failing_parse_raises(spark):
    import pytest

    with pytest.raises(Exception):
        parse_ad_click_lines(_lines(spark, ["x,2,a,b,3"]), on_error="fail").collect()


def test_messages_are_told_apart_in_as_many_tasks_as_the_session_allows(spark):
    """Spark would merge these small partitions into one, which would then hold all messages."""
    archive = spark.range(4000).select(
        F.lit(0).alias("kafka_partition"), (F.col("id") % 2000).alias("kafka_offset"), F.lit("1,2,3,pv,1740960010").alias("value")
    )
    events = valid_events(archive)
    assert events.count() == 2000
    assert events.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
