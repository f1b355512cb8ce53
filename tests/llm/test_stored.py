"""Intermediate tables leave no shuffle files behind."""

import time

from auditlake.llm.stored import CLEANUP, stored


def test_shuffle_files_go_once_a_table_is_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles().mkString("\n").split("\n")
        return {f for f in files if "/shuffle_" in f}
    before, setting = shuffled(), spark.conf.get(CLEANUP)
    table = stored(spark.range(1000).repartition(5, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(CLEANUP) == setting
    assert table.count() == 1000
