"""Behaviour counts kept in a store: new events are folded in once per batch id, without the full history.

The store has two slots for the count table and a record of the applied batches. A batch adds its counts to those in
the current slot, writes the sums to the other slot and only then goes on record with it. A batch that was interrupted
is not on record, so it starts anew; one that is on record is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.baselines import behavior_counts

APPLIED = "turn int, batch_id long, slot int"


def _slot(store: str, slot: int) -> str:
    return os.path.join(store, f"slot{slot}")


def _record(spark: SparkSession, store: str, turn: int, batch_id: int | None, slot: int) -> None:
    row = spark.createDataFrame([(turn, batch_id, slot)], APPLIED).coalesce(1)
    row.write.mode("append").parquet(os.path.join(store, "applied"))


def _latest(spark: SparkSession, store: str) -> tuple[int, int]:
    """The turn of the last applied batch and the slot that it filled."""
    applied = spark.read.schema(APPLIED).parquet(os.path.join(store, "applied"))
    last = applied.agg(F.max(F.struct("turn", "slot")).alias("last")).first()[0]
    return last.turn, last.slot


def store_base_counts(counts: DataFrame, store: str) -> None:
    """Fill a new store with the counts of all events so far."""
    counts.write.parquet(_slot(store, 0))
    _record(counts.sparkSession, store, 0, None, 0)


def apply_count_batch(spark: SparkSession, store: str, new_enriched: DataFrame, batch_id: int) -> None:
    """Fold the behaviour counts of one batch of newly arrived, enriched events into the stored table."""
    applied = spark.read.schema(APPLIED).parquet(os.path.join(store, "applied"))
    if not applied.where(F.col("batch_id") == batch_id).isEmpty():
        return
    turn, slot = _latest(spark, store)
    rows = spark.read.parquet(_slot(store, slot)).unionByName(behavior_counts(new_enriched))
    sums = rows.groupBy("user_id", "feature", "value").agg(F.sum("n").alias("n"))
    sums.write.mode("overwrite").parquet(_slot(store, 1 - slot))
    _record(spark, store, turn + 1, batch_id, 1 - slot)


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored count table after the last applied batch."""
    return spark.read.parquet(_slot(store, _latest(spark, store)[1]))
