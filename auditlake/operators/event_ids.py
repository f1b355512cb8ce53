"""Dense 0-based positions in a total order, without a single-partition window.

A global ``row_number()`` funnels every row through one task. Instead the rows
are range-partitioned on the ordering key (sampling balances the ranges even
when one key is hot, because the tie-breaker is part of the key), sorted within
each partition, and numbered by partition-local position plus the running total
of the sizes of all earlier partitions. The local numbering is written to the
shared checkpoint folder first, so a lost executor cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, order_cols: list, name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Append ``name``: 0..n-1 following ``order_cols`` (which must order rows totally)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    local = local.checkpoint(eager=True)
    # monotonically_increasing_id is (partition << 33) + position in partition.
    local = local.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_part", "_mono", "_pos", "_offset")


def assign_event_ids(events: DataFrame) -> DataFrame:
    """event_idx: position by timestamp ascending, ties by event_id ascending."""
    narrow = events.select("event_id", "timestamp")
    return dense_positions(narrow, [F.col("timestamp").asc(), F.col("event_id").asc()], "event_idx").select(
        "event_id", "event_idx")
