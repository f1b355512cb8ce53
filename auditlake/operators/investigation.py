"""What analysts look into after scoring: cases of related incidents, and grants against their use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.evaluation import flag_events
from auditlake.policy import DEFAULT_POLICY, Policy

CASE_GAP_HOURS = 72
# Systems that go by the same name in grants and in the log.
CHECKABLE_SYSTEMS = ("PROD_DB", "SIEM")


def incident_cases(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per case: a user's flagged events, each at most 72 hours after the one before.

    A flagged event without a user is a case of its own. Cases are first built
    within 30-day spans and then joined across them, so that the events of a very
    busy account are spread over several tasks.
    """
    c = F.col
    seconds = CASE_GAP_HOURS * 3600
    user = F.struct(c("user_id"), F.when(c("user_id").isNull(), c("event_id")).alias("alone"))
    rows = flag_events(scored, policy=policy).select(
        user.alias("user"), F.floor(F.unix_seconds("timestamp") / (30 * 86_400)).alias("span"), "timestamp",
        F.struct(c("adjusted_risk_score").alias("score"), (-c("event_id")).alias("id")).alias("top"))
    parts = rows.groupBy("user", "span", F.session_window("timestamp", f"{seconds} seconds")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
        F.max("top").alias("top"))
    in_order = Window.partitionBy("user").orderBy("first")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = parts.withColumn("new", F.when(gap <= seconds * 1_000_000, 0).otherwise(1)).withColumn(
        "case", F.sum("new").over(in_order))
    cases = numbered.groupBy("user", "case").agg(
        F.min("first").alias("first_event"), F.max("last").alias("last_event"), F.sum("n").alias("n_incidents"),
        F.max("top").alias("top"))
    return cases.select((-c("top.id")).alias("top_event_id"), "user.user_id", "first_event", "last_event",
                        "n_incidents", c("top.score").alias("max_score"))


def review_access_grants(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Per profile and checkable system that is granted or used: the grant, its use, and what to do about it."""
    c = F.col
    used = events.where(c("resource").isin(*CHECKABLE_SYSTEMS)).groupBy("user_id", c("resource").alias("system")).agg(
        F.count(F.lit(1)).alias("n_events"), F.max("timestamp").alias("last_used"))
    systems = F.explode(F.array(*map(F.lit, CHECKABLE_SYSTEMS)))
    granted = F.coalesce(F.array_contains("systems_access_list", c("system")), F.lit(False))
    pairs = profiles.select("user_id", "systems_access_list", systems.alias("system")).select(
        "user_id", "system", granted.alias("granted"))
    finding = F.when(c("n_events").isNull(), "unused grant").when(~c("granted"), "ungranted access").otherwise("in use")
    return pairs.join(used, ["user_id", "system"], "left").where(c("granted") | c("n_events").isNotNull()).select(
        "user_id", "system", "granted", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"), "last_used",
        finding.alias("finding"))


PEER_FEATURES = {"time_classification": "time_deviation", "action": "action_deviation",
                 "resource_sensitivity": "sensitivity_deviation", "resource": "resource_deviation"}


def peer_deviation(counts: DataFrame) -> DataFrame:
    """Per user, how far the mix of times, actions, sensitivities and resources departs from that of the user's peers.

    ``counts`` has (user_id, cohort, feature, value, n) and is read twice. Peers are all others of the same cohort, with
    their events pooled. A deviation is half the sum of the differences between the shares of the user's and the peers'
    events, from 0 for the same mix to 1 for nothing in common. Since both shares add up to 1, that is also the sum of
    what the user's shares exceed the peers' by, so only values that the user has need to be looked at. Without a cohort
    or peers it is null.
    """
    c = F.col
    counts = counts.where(c("feature").isin(*PEER_FEATURES))
    pooled = counts.groupBy("cohort", "feature", "value").agg(F.sum("n").alias("n_cohort"))
    # Every event has one value of each feature, so any feature's counts add up to all events.
    own = counts.where(c("feature") == "action").groupBy("user_id", "cohort").agg(F.sum("n").alias("n_events"))
    totals = own.groupBy("cohort").agg(F.sum("n_events").alias("n_all"))
    users = own.join(totals, "cohort", "left")
    others = F.nullif(c("n_all") - c("n_events"), F.lit(0))
    excess = F.greatest(c("n") / c("n_events") - (c("n_cohort") - c("n")) / others, F.lit(0.0))
    rows = counts.join(pooled, ["cohort", "feature", "value"], "left").join(users.drop("cohort"), "user_id")
    return rows.groupBy("user_id", "n_events").agg(*(
        F.sum(F.when((c("feature") == feature) & others.isNotNull(), excess)).alias(name) for feature, name in PEER_FEATURES.items()))
