"""Accounts that take sensitive data out slowly, in many exports that raise no alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.policy import DEFAULT_POLICY, Policy

EXPORTED_LEVELS = ("medium", "high", "restricted")
DAY = 86_400_000_000  # microseconds


def quiet_exports(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(user_id, at, resource) of each export of sensitive data that isn't flagged; ``at`` is in microseconds."""
    c = F.col
    return scored.where(c("user_id").isNotNull() & (c("action") == "export_data") & c("resource_sensitivity").isin(*EXPORTED_LEVELS)
                        & (c("adjusted_risk_score") < policy.flag_threshold)).select("user_id", F.unix_micros("timestamp").alias("at"), "resource")


def slow_exfiltration(exports: DataFrame, days: int = 30) -> DataFrame:
    """Per user, the ``days`` days with the most exports, both limits included; of equal ones the earliest.

    ``exports`` comes from ``quiet_exports`` and is read twice, so it should be a written table. A window begins at an
    export. Its exports are those up to its end less those before its start. Both are running counts, taken within
    each of the user's days and added to the total of the days before, so that no task needs all exports of a busy
    account.
    """
    c = F.col
    moments = exports.groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    # An end comes after the exports of its instant.
    ends = moments.select("user_id", (c("at") + days * DAY).alias("at"), F.lit(0).alias("n"), F.lit(1).alias("end"))
    rows = moments.withColumn("end", F.lit(0)).unionByName(ends).withColumn("day", F.floor(c("at") / DAY))
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("user_id", "day").agg(F.sum("n").alias("n_day")).select(
        "user_id", "day", F.coalesce(F.sum("n_day").over(earlier_days), F.lit(0)).alias("n_before"))
    counted = rows.withColumn("so_far", F.sum("n").over(in_day)).join(before, ["user_id", "day"])
    position = c("n_before") + c("so_far")
    windows = counted.groupBy("user_id", (c("at") - c("end") * days * DAY).alias("start")).agg(
        F.sum(F.when(c("end") == 1, position).otherwise(c("n") - position)).alias("n_exports"))
    fullest = windows.groupBy("user_id").agg(F.max(F.struct("n_exports", (-c("start")).alias("earliest"))).alias("w")).select(
        "user_id", (-c("w.earliest")).alias("start"), "w.n_exports")
    first_day = F.floor(c("start") / DAY)
    by_day = fullest.withColumn("day", F.explode(F.sequence(first_day, first_day + days)))
    inside = exports.withColumn("day", F.floor(c("at") / DAY)).join(by_day, ["user_id", "day"]).where(
        c("at").between(c("start"), c("start") + days * DAY))
    return inside.groupBy("user_id", "n_exports").agg(
        F.timestamp_micros(F.min("at")).alias("first_export"), F.timestamp_micros(F.max("at")).alias("last_export"),
        F.count_distinct("resource").alias("n_resources")).select("user_id", "first_export", "last_export", "n_exports", "n_resources")
