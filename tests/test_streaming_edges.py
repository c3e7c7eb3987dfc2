"""Streams at their limits: paths as URIs, lagging partitions, rows exactly at the delay, odd keys."""

from datetime import datetime, timedelta

from tidemark.plans import logins, traffic, visits
from tidemark.streaming import logins as stream_logins
from tidemark.streaming import traffic as stream_traffic

from .test_streaming import LOGINS, TOPIC, same, write_batches

BASE = 1740960000


def test_a_folder_table_is_read_by_uri(spark):
    rows = [(0, i, datetime(2025, 3, 3), f"{i},1,1,pv,{BASE + i}") for i in range(5)]
    data = write_batches(spark, "behavior_topic", TOPIC, [rows[:2], rows[2:]])
    got = stream_traffic.stream_page_views(spark, f"file://{data}")
    assert got.collect()[0].pv == 5
    same(got, traffic.page_views(spark, data))


def test_ingest_keeps_messages_of_a_lagging_partition(spark):
    now = datetime(2025, 3, 3, 12)
    ahead = [(0, i, now + timedelta(minutes=i), f"1,2,3,pv,{BASE}") for i in range(3)]
    behind = [(1, 1, now - timedelta(hours=3), f"4,5,6,buy,{BASE}"), (1, 2, now - timedelta(hours=3), "bad"), (1, 2, now - timedelta(hours=3), "bad")]
    data = write_batches(spark, "behavior_topic", TOPIC, [ahead, ahead, ahead[:1], behind])
    from tidemark.session import run_dir

    base = run_dir(spark, "test-ingest")
    got = stream_traffic.ingest_behavior_topic(spark, data, max_files=1, base=base)
    assert sorted((r.kafka_partition, r.kafka_offset) for r in got.collect()) == [(0, 0), (0, 1), (0, 2), (1, 1)]
    assert stream_traffic.quarantined_messages(spark, base).count() == 1
    assert stream_traffic.ingest_behavior_topic(spark, data, max_files=1, base=base).count() == 4  # nothing new


def test_logins_of_any_user_and_exactly_at_the_delay(spark):
    event = lambda user, t: (user, None, "fail", BASE + t)
    batches = [[event(-1, 0), event(-1, 1), event(5, 100)], [event(6, 100)], [event(7, 94), event(7, 95)], [event(8, 200)]]
    data = write_batches(spark, "login_events", LOGINS, batches)
    same(stream_logins.stream_login_bursts(spark, data, max_files=1), logins.login_fail_bursts(spark, data))
    same(stream_logins.stream_login_pairs(spark, data, max_files=1), logins.login_fail_pairs(spark, data))


def test_invalid_messages_are_counted_once_over_batches(spark):
    at = lambda minutes: datetime(2025, 3, 3) + timedelta(minutes=minutes)
    first = [(0, 1, at(0), None), (0, 2, at(1), "1,2"), (0, 3, at(59), "x,2,3,pv,5"), (0, 4, at(59), f"1,2,3,pv,{BASE}")]
    batches = [first, [first[2], (0, 5, at(60), None)], [(0, 6, at(200), "1,2,3,,5"), (0, 6, at(200), "1,2,3,,5")]]
    data = write_batches(spark, "behavior_topic", TOPIC, batches)
    got = stream_traffic.stream_invalid_message_counts(spark, data, max_files=1)
    assert got.count() == 5
    same(got, traffic.invalid_message_counts(spark, data))


def test_visits_go_on_across_midnight(spark):
    event = lambda i, user, item, behavior, t: (0, i, datetime(2025, 3, 3), f"{user},{item},1,{behavior},{BASE + t}")
    night = 86400
    rows = [event(1, 1, 10, "pv", night - 1700), event(2, 1, 10, "pv", night - 100), event(3, 1, 11, "buy", night + 1700),
            event(4, 1, 10, "cart", night + 3501), event(5, 1, 10, "pv", night + 3501), event(6, 2, 10, "fav", night)]
    data = write_batches(spark, "behavior_topic", TOPIC, [rows, rows[:1]])
    got = {(r.user_id, r.events, r.views, r.items, r.bought) for r in visits.user_sessions(spark, data).collect()}
    assert got == {(1, 3, 2, 2, True), (1, 2, 1, 1, False), (2, 1, 0, 1, False)}
