"""Steps stored in a run's folder."""

import time

from tidemark.session import CLEANUP_CONF, run_dir, write_table


def test_a_stored_step_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}
    before, setting = shuffled(), spark.conf.get(CLEANUP_CONF, None)
    stored = write_table(spark.range(1000).repartition(4, "id"), run_dir(spark, "test-step"), "ids")
    until = time.time() + 20
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.2)  # Spark removes them in the background
    assert not left
    assert spark.conf.get(CLEANUP_CONF, None) == setting
    assert stored.count() == 1000
