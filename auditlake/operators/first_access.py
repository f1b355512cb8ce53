"""Access for the first time: resources and addresses that an account, or its cohort where that counts, had not used before."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.policy import DEFAULT_POLICY, Policy
from auditlake.sources.sinks import write_parquet

FEATURES = ("resource", "source_ip")


def thin_history_ends(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(user_id, thin_until): the last instant at which a user still has too few earlier events to be judged alone.

    Users who never have enough aren't listed.
    """
    in_order = Window.partitionBy("user_id").orderBy("timestamp")
    return events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("timestamp").alias("thin_until"), F.row_number().over(in_order).alias("n")).where(
        F.col("n") == policy.low_confidence_events).drop("n")


def first_uses(accesses: DataFrame) -> DataFrame:
    """(user_id, cohort, feature, value, timestamp): when each user first used a resource or an address."""
    long = accesses.unpivot(["user_id", "cohort", "timestamp"], list(FEATURES), "feature", "value")
    return long.groupBy("user_id", "cohort", "feature", "value").agg(F.min("timestamp").alias("timestamp"))


def first_time_access(events: DataFrame, profiles: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per event of a profiled user: whether its resource and its address are new to those whose habits count.

    That is the user alone or, for admins and while the user has few earlier events, also everybody with the same
    privilege level. Nobody's set of known values is built: a value is new to a user only at the instant of its first
    use, so events are matched to first uses by user, value and time, and first uses of users to those of cohorts
    likewise. Time in the keys also spreads the events of busy accounts. Users, their events and first uses are written
    below ``folder``, so that events meet users once; ``events`` is read twice, once for its users and times alone.
    """
    c = F.col
    spark = events.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, os.path.join(folder, name)))

    users = profiles.select("user_id", c("privilege_level").alias("cohort")).join(thin_history_ends(events, policy), "user_id", "left")
    accesses = written(events.select("event_id", "user_id", "timestamp", *FEATURES).fillna("unknown", list(FEATURES)).join(
        written(users, "users"), "user_id"), "accesses")
    uses = written(first_uses(accesses), "first_uses")
    of_cohorts = uses.groupBy("cohort", "feature", "value").agg(F.min("timestamp").alias("timestamp")).withColumn("leads", F.lit(True))
    uses = uses.join(of_cohorts, ["cohort", "feature", "value", "timestamp"], "left").withColumn(
        "new_to_cohort", c("cohort").isNull() | c("leads").isNotNull())

    alone = c("thin_until") < c("timestamp")
    is_admin = F.coalesce(c("cohort") == policy.admin_privilege, F.lit(False))
    rows = accesses.withColumn("uses_cohort", is_admin | ~F.coalesce(alone, F.lit(False)))
    for feature, name in zip(FEATURES, ("new_resource", "new_ip")):
        first = uses.where(c("feature") == feature).select("user_id", c("value").alias(feature), "timestamp", "new_to_cohort")
        new = c("new_to_cohort") | (c("new_to_cohort").isNotNull() & ~c("uses_cohort"))
        rows = rows.join(first, ["user_id", feature, "timestamp"], "left").withColumn(name, F.coalesce(new, F.lit(False))).drop("new_to_cohort")
    return rows.select("event_id", "uses_cohort", "new_resource", "new_ip")
