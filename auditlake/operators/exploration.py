"""Exploration and data-quality profiles of the audit inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_overview(events: DataFrame, profiles: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row: sizes, time span, distinct users and resources, events per user, unmatched events."""
    c = F.col
    n_profiles = profiles.agg(F.count(F.lit(1))).scalar()
    unmatched = enriched.agg(F.count_if(c("profile_missing"))).scalar()
    agg = events.agg(
        F.count(F.lit(1)).alias("n_events"), F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"), F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("resource").alias("distinct_resources"))
    days = F.floor((F.unix_micros(c("last_event")) - F.unix_micros(c("first_event"))) / F.lit(86_400_000_000))
    return agg.select(
        "n_events", n_profiles.cast("bigint").alias("n_profiles"), "first_event", "last_event",
        days.cast("int").alias("span_days"), "distinct_users", "distinct_resources",
        F.when(c("distinct_users") > 0, F.round(c("n_events") / c("distinct_users"), 1)).alias("events_per_user"),
        unmatched.cast("bigint").alias("unmatched_events"))


def null_counts(tables: dict) -> DataFrame:
    """(table_name, column_name, null_count) for every column of each raw table."""
    out = None
    for name, df in tables.items():
        wide = df.agg(*[F.count_if(F.col(f"`{col}`").isNull()).alias(col) for col in df.columns])
        long = wide.unpivot([], wide.columns, "column_name", "null_count").select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))
        out = long if out is None else out.unionByName(long)
    return out


def approx_dataset_overview(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact event count and HyperLogLog++ distinct counts (1% relative standard deviation)."""
    return events.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_distinct_users"),
        F.approx_count_distinct("username", rsd).alias("approx_distinct_usernames"),
        F.approx_count_distinct("source_ip", rsd).alias("approx_distinct_ips"))


def access_distributions(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Event counts by time class, sensitivity, action and department; nulls dropped."""
    feats = ("time_classification", "resource_sensitivity", "action", "department")
    joined = events.select("user_id", "time_classification", "resource_sensitivity", "action").join(
        profiles.select("user_id", "department"), "user_id", "left")
    melted = joined.select(*feats).unpivot([], list(feats), "feature", "value")
    return melted.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))


def action_sensitivity_crosstab(enriched: DataFrame) -> DataFrame:
    """Actions against low, medium and high sensitivity, zero-filled."""
    s = F.col("resource_sensitivity")
    return enriched.groupBy("action").agg(
        F.count_if(s == "low").alias("low"), F.count_if(s == "medium").alias("medium"),
        F.count_if(s == "high").alias("high"))


def anomaly_preview(labelled: DataFrame, k: int = 8) -> DataFrame:
    """The first k labelled anomalies in time order (ties by event_id)."""
    return labelled.where(F.col("is_anomaly")).orderBy("timestamp", "event_id").limit(k).select(
        "event_id", "timestamp", "username", "department", "action", "resource", "resource_sensitivity",
        "time_classification", "anomaly_type", "derived_severity")
