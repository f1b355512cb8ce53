"""Dense positions against a brute-force ranking, including ties and skewed keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from auditlake.operators.event_ids import assign_event_ids, dense_positions


def test_event_idx_matches_sorted_order(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        # A third of the rows share one instant, so ties are common and one range is hot.
        ts = base if i % 3 == 0 else base + dt.timedelta(seconds=rnd.randint(0, 5000))
        rows.append((rnd.randint(0, 10**9) * 10 + i % 10, ts))
    df = spark.createDataFrame(rows, "event_id long, timestamp timestamp").repartition(7)
    got = {r.event_id: r.event_idx for r in assign_event_ids(df).collect()}
    expected = {eid: i for i, (eid, _) in enumerate(sorted(set(rows), key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_positions_descending_with_nulls(spark):
    rows = [(i, None if i % 5 == 0 else i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = dense_positions(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], "pos", num_partitions=5)
    got = {r.k: r.pos for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i for i, (k, _) in enumerate(order)}
