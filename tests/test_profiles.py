"""User profiles as a compacted table: any split into micro-batches, stops, and half-written snapshots."""

import os
import random
from datetime import datetime

from tidemark.plans import visits_sql
from tidemark.session import run_dir
from tidemark.streaming import profiles
from tidemark.streaming.merged_table import MergedTable

from .conftest import assert_same_rows, duck
from .test_streaming import TOPIC, write_batches


def _messages(n, seed=1):
    rng = random.Random(seed)
    kinds = ["pv", "pv", "cart", "fav", "buy", "Buy"]
    rows = [(0, i, datetime(2025, 3, 3), f"{rng.randint(1, 9)},{rng.randint(1, 5)},1,{rng.choice(kinds)},{1740960000 + rng.randint(0, 50)}") for i in range(n)]
    return rows + [(1, 1, datetime(2025, 3, 3), "junk"), (1, 2, datetime(2025, 3, 3), None)]


def _expected(spark, rows, schema=TOPIC):
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    con.register("given", spark.createDataFrame(rows, schema).toPandas())
    con.execute("CREATE OR REPLACE TEMP VIEW behavior_topic AS SELECT * FROM given")
    return con.execute(visits_sql.USER_PROFILES_SQL).df()


def test_profiles_over_batches_a_stop_and_compaction(spark):
    rows = _messages(200)
    copies = rows[:20]  # archived again, in a later micro-batch
    data = write_batches(spark, "behavior_topic", TOPIC, [rows[i : i + 50] for i in range(0, 200, 50)])
    base = run_dir(spark, "test-profiles")
    profiles.stream_user_profiles(spark, data, max_files=1, base=base, every=2)
    more = write_batches(spark, "behavior_topic", TOPIC, [copies + rows[200:], _messages(260, 2)[202:260]])
    for name in os.listdir(f"{more}/behavior_topic.parquet"):
        if name.endswith(".parquet") and not name.startswith("."):
            os.rename(f"{more}/behavior_topic.parquet/{name}", f"{data}/behavior_topic.parquet/more-{name}")
    got = profiles.stream_user_profiles(spark, data, max_files=1, base=base, every=2)
    assert_same_rows(got.toPandas(), _expected(spark, rows + _messages(260, 2)[202:260]))


def test_reading_costs_the_current_size_and_survives_a_stop_while_compacting(spark):
    merge = lambda df: df.groupBy("k").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
    table = MergedTable(spark, run_dir(spark, "test-merged"), "k int, n bigint", merge, every=4)
    change = spark.createDataFrame([(1, 1), (2, 1), (2, 1)], "k int, n bigint")
    for batch in range(11):
        table.add(change, batch)
    total = lambda: {r.k: r.n for r in table.read().collect()}
    assert total() == {1: 11, 2: 22} and table.snapshots() == [3, 7]
    assert len(table.read().inputFiles()) <= 1 + 3 * 8  # one snapshot and three changes
    assert sorted(os.listdir(f"{table.path}/changes"))[0] != "batch_id=0"  # merged and removed

    os.makedirs(f"{table.path}/snapshots/10")  # a snapshot that was never finished
    assert total() == {1: 11, 2: 22} and table.snapshots() == [3, 7]
    again = MergedTable(spark, table.path, table.schema, merge, every=4)
    again.add(change, 10)  # the micro-batch that was stopped runs again
    again.add(change, 11)
    again.add(change, 3)  # long since merged
    assert {r.k: r.n for r in again.read().collect()} == {1: 12, 2: 24} and again.snapshots() == [3, 7, 11]
