"""Column-by-column comparison of two result tables keyed by event_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_runs(left: DataFrame, right: DataFrame, key: str = "event_id") -> DataFrame:
    """Per column: mismatching keys present on both sides, and the first such row.

    One full outer join on the key, then a single aggregate with one
    ``count_if`` and one ``min`` of a (key, left, right) struct per column;
    a '__rows__' row counts keys present on one side only.
    """
    cols = [c for c in left.columns if c != key]
    lhs = left.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in cols]).alias("_l"))
    rhs = right.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in cols]).alias("_r"))
    joined = lhs.join(rhs, key, "full_outer")
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    aggs = []
    for c in cols:
        lv, rv = F.col(f"_l.{c}"), F.col(f"_r.{c}")
        bad = both & ~lv.eqNullSafe(rv)
        aggs.append(F.count_if(bad).alias(f"n_{c}"))
        aggs.append(F.min(F.when(bad, F.struct(F.col(key).alias("k"), lv.alias("l"), rv.alias("r")))).alias(f"f_{c}"))
    one_side = ~both
    aggs.append(F.count_if(one_side).alias("n___rows__"))
    aggs.append(F.min(F.when(one_side, F.struct(F.col(key).alias("k"), F.lit(None).cast("string").alias("l"),
                                                 F.lit(None).cast("string").alias("r")))).alias("f___rows__"))
    wide = joined.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_mismatch"),
                 F.col(f"f_{c}.k").alias("first_event_id"), F.col(f"f_{c}.l").alias("left_value"),
                 F.col(f"f_{c}.r").alias("right_value"))
        for c in cols + ["__rows__"]]))
    return wide.select(rows.alias("d")).select("d.*")
