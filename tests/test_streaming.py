"""Streaming jobs over several micro-batches: one file per micro-batch."""

import os
import tempfile
import time
from collections import Counter
from datetime import datetime, timezone

import pytest

from tidemark.plans import logins, orders, traffic, weblogs
from tidemark.streaming import logins as stream_logins
from tidemark.streaming import orders as stream_orders
from tidemark.streaming import traffic as stream_traffic


def write_batches(spark, table, schema, batches):
    """A data folder whose ``table`` is a folder holding one file per batch, oldest first."""
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    path = os.path.join(root, f"{table}.parquet")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        for f in os.listdir(path):
            full = os.path.join(path, f)
            if f.endswith(".parquet") and not f.startswith("."):
                st = os.stat(full)
                if st.st_mtime > time.time() - 5:
                    os.utime(full, (st.st_atime, 1_700_000_000 + i))
    return root


def same(a, b):
    ca = Counter(tuple(r) for r in a.collect())
    cb = Counter(tuple(r) for r in b.select(*a.columns).collect())
    assert ca == cb, (list((ca - cb).items())[:5], list((cb - ca).items())[:5])


TOPIC = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def test_page_views_and_hot_items_over_batches(spark):
    ts = datetime(2025, 3, 3)
    base = 1740960000
    batches = []
    offset = 0
    for b in range(3):
        rows = []
        for i in range(40):
            t = base + b * 2000 + i * 50
            rows.append((0, offset, ts, f"{i % 7},{i % 5},1,pv,{t}"))
            if i % 9 == 0:
                rows.append((0, offset, ts, f"{i % 7},{i % 5},1,pv,{t}"))  # an archived copy
            offset += 1
        rows.append((1, offset, ts, "junk"))
        offset += 1
        batches.append(rows)
    data = write_batches(spark, "behavior_topic", TOPIC, batches)
    same(stream_traffic.stream_page_views(spark, data, max_files=1), traffic.page_views(spark, data))
    same(stream_traffic.stream_hot_items(spark, data, max_files=1), traffic.hot_items(spark, data))
    same(stream_traffic.stream_unique_visitors(spark, data, max_files=1), traffic.unique_visitors(spark, data))


def test_ingest_is_exact_over_batches_with_copies_across_files(spark):
    ts = datetime(2025, 3, 3)
    one = [(0, 1, ts, "1,2,3,pv,1740960000"), (0, 2, ts, "bad")]
    two = [(0, 1, ts, "1,2,3,pv,1740960000"), (0, 3, ts, "4,5,6,buy,1740960100")]  # offset 1 archived again later
    data = write_batches(spark, "behavior_topic", TOPIC, [one, two])
    got = stream_traffic.ingest_behavior_topic(spark, data, max_files=1)
    assert sorted(r.kafka_offset for r in got.collect()) == [1, 3]


LOGS = "log_file string, line string"


def _line(t):
    return datetime.fromtimestamp(t, tz=timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")


CLICKS = "user_id bigint, ad_id bigint, province string, city string, ts_s bigint"


LOGINS = "user_id bigint, ip string, event_type string, ts_s bigint"


def test_login_alerts_with_disorder_within_delay(spark):
    events = []
    for u in range(3):
        for t in [0, 1, 2, 10, 13, 14, 20, 21, 22, 23, 40, 41, 43]:
            events.append((u, "10.0.0.1", "success" if t in (21, 43) else "fail", 1000 + t + u))
    events.append((9, None, "logout", 1000))
    events.sort(key=lambda e: e[3])
    # batches in time order, each in reverse time order inside
    batches = [sorted(events[i:i + 9], key=lambda e: -e[3]) for i in range(0, len(events), 9)]
    data = write_batches(spark, "login_events", LOGINS, batches)
    same(stream_logins.stream_login_bursts(spark, data, max_files=1), logins.login_fail_bursts(spark, data))
    same(stream_logins.stream_login_pairs(spark, data, max_files=1), logins.login_fail_pairs(spark, data))


ORDERS = "order_id bigint, event_type string, tx_id string, ts_s bigint"


def test_order_status_over_batches(spark):
    events = []
    for o in range(6):
        c = 1000 + o * 300
        events.append((o, "create", "", c))
        if o % 3 == 0:
            events.append((o, "pay", f"t{o}", c + 899))
        elif o % 3 == 1:
            events.append((o, "pay", f"t{o}", c + 900))
    events.sort(key=lambda e: e[3])
    batches = [events[i:i + 3] for i in range(0, len(events), 3)]
    data = write_batches(spark, "order_events", ORDERS, batches)
    same(stream_orders.stream_order_status(spark, data, max_files=1), orders.order_payment_status(spark, data))


def test_running_uv_grows_and_ends_at_batch_count(spark):
    ts = datetime(2025, 3, 3)
    base = 1740960000
    batches, offset = [], 0
    for b in range(3):
        rows = []
        for i in range(30):
            rows.append((0, offset, ts, f"{(i * 7 + b) % 23},1,1,{'pv' if i % 2 else 'cart'},{base + b * 1200 + i * 30}"))
            offset += 1
        batches.append(rows)
    data = write_batches(spark, "behavior_topic", TOPIC, batches)
    same(stream_traffic.stream_running_uv(spark, data, max_files=1), traffic.unique_visitors_bitmap(spark, data))


MARKETING = "user_id string, behavior string, channel string, ts_ms bigint"


RECEIPTS = "tx_id string, pay_channel string, ts_s bigint"


def test_payment_streams_over_batches(spark):
    from tidemark.plans import payments
    from tidemark.streaming import payments as stream_payments

    base = 1740960000
    pays = [(i, "pay", f" t{i % 12} ", base + i * 20) for i in range(36)]
    receipts = [(f"t{i % 12}", "card", base + i * 20 + (i % 4) * 3) for i in range(36)]
    root = write_batches(spark, "order_events", ORDERS, [pays[i:i + 12] for i in range(0, 36, 12)])
    rec_root = write_batches(spark, "pay_receipts", RECEIPTS, [receipts[i:i + 12] for i in range(0, 36, 12)])
    os.rename(os.path.join(rec_root, "pay_receipts.parquet"), os.path.join(root, "pay_receipts.parquet"))
    same(stream_payments.stream_match_payments(spark, root, max_files=1), payments.match_payments(spark, root))
    same(stream_payments.stream_reconcile(spark, root, max_files=1), payments.reconcile_payments(spark, root))
