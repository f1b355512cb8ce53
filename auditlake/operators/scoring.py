"""Risk scoring: five explainable dimensions, a capped total, a band and signals.

Everything is a projection over one enriched row plus its habitual-time flag,
so scoring adds no shuffle of its own and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import scoring as S
from auditlake.policy import DEFAULT_POLICY, DIMENSIONS, Policy

SCORE_COLUMNS = DIMENSIONS + ("risk_score", "severity", "anomaly_signals")


def time_class_usage(events: DataFrame) -> DataFrame:
    """(user_id, tc, n, latest): each user's events per time class ('unknown' for null), and the last of them."""
    tc = F.coalesce(F.col("time_classification"), F.lit("unknown"))
    return events.groupBy("user_id", tc.alias("tc")).agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("latest"))


def counts_by_time_class(usage: DataFrame) -> DataFrame:
    """Per user, a map from time class to its event count, from ``time_class_usage``.

    Built from clean events before enrichment, so it can ride along the one
    profile join (``enrich_events``) instead of needing a
    second join of the event table. Only users with a profile ever match it.
    """
    return (usage.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("tc", "n"))).alias("_tc_counts")))


def user_time_counts(history_events: DataFrame) -> DataFrame:
    return counts_by_time_class(time_class_usage(history_events))


def habits_from_counts(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Turn the joined ``_tc_counts`` map into ``tc_count`` and ``habitual``."""
    n = F.try_element_at(F.col("_tc_counts"), F.col("time_classification"))
    tc_count = F.when(F.col("profile_missing"), F.lit(0)).otherwise(F.coalesce(n, F.lit(0)))
    return (enriched.withColumn("tc_count", tc_count.cast("bigint"))
            .withColumn("habitual", F.col("tc_count") >= policy.habitual_min_count)
            .drop("_tc_counts"))


def score_events(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the dimension, total, band and signal columns.

    Needs the enriched columns and a boolean ``habitual`` (absent means no
    habitual discount, as for ad-hoc requests scored without a baseline).
    """
    c = F.col
    habitual = c("habitual") if "habitual" in enriched.columns else F.lit(False)
    scored = enriched.select(
        "*",
        S.dim1_time(c("time_classification"), habitual, policy).alias("dim1_time"),
        S.dim2_action_sensitivity(c("action"), c("resource_sensitivity"), c("status"), policy)
        .alias("dim2_action_sensitivity"),
        S.dim3_resource(c("resource"), c("resource_sensitivity"), c("department"),
                        c("systems_access_list"), policy).alias("dim3_resource"),
        S.dim4_stale(c("is_active"), c("days_inactive"), policy).alias("dim4_stale"),
        S.dim5_privilege(c("privilege_level"), c("time_classification"), policy).alias("dim5_privilege"),
    )
    total = S.total_score([c(d) for d in DIMENSIONS], policy)
    scored = scored.withColumn("risk_score", total).withColumn("severity", S.band(c("risk_score"), policy))
    row = {name: c(name) for name in scored.columns}
    return scored.withColumn("anomaly_signals", S.anomaly_signals(row, policy))
