"""How scores would differ: with a part of the scoring left out, and with misspelt categories corrected."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import scoring as S
from auditlake.operators.evaluation import latest_verdicts, rates
from auditlake.operators.scoring import habits_from_counts, score_events
from auditlake.operators.suppression import apply_suppression, rule_flags
from auditlake.policy import DEFAULT_POLICY, DIMENSIONS, Policy
from auditlake.sources.profiles import AROUND


def scores_without(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """The adjusted score of a scored event with nothing omitted, and without each dimension, the habit discount and each rule."""
    rules = rule_flags(policy)
    parts = dict(zip(DIMENSIONS, (rules["d1"], rules["d2"], rules["d3"], F.col("dim4_stale"), F.col("dim5_privilege"))))
    changes = {"nothing": {}} | {name: {name: F.lit(0)} for name in DIMENSIONS} | {
        "habitual": {"dim1_time": F.when(rules["r2"], 0).otherwise(S.time_points(F.col("time_classification"), policy))},
        "R2": {"dim1_time": F.col("dim1_time")},
        "R3": {"dim3_resource": F.col("dim3_resource")},
        "R5": {"dim2_action_sensitivity": F.col("dim2_action_sensitivity")}}
    return {omitted: S.total_score(list((parts | change).values()), policy) for omitted, change in changes.items()}


def score_ablation(scored: DataFrame, analyst_labels: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per omitted part of the scoring, how well flagging and ranking then agree with the latest analyst verdicts.

    Events are counted by score and verdict first, so all that follows works on at most a hundred scores for each part.
    ``auc`` is the chance that an anomaly scores higher than a normal event, with equal scores counting half.
    """
    c = F.col
    scores = scores_without(policy)
    verdicts = latest_verdicts(analyst_labels).where(c("is_anomaly").isNotNull())
    # Only judged events get a row for each part; the scores of the others would fill the join.
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("omitted"), c(f"_{name}").alias("score")) for name in scores)))
    judged = scored.select("event_id", *(score.alias(f"_{name}") for name, score in scores.items())).join(verdicts, "event_id").select(
        "is_anomaly", each.alias("s"))
    cells = judged.groupBy("s.omitted", "s.score").agg(F.count_if("is_anomaly").alias("pos"), F.count_if(~c("is_anomaly")).alias("neg"))
    lower = Window.partitionBy("omitted").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("wins", c("pos") * (F.coalesce(F.sum("neg").over(lower), F.lit(0)) + c("neg") / 2))
    names = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, scores))).alias("omitted"))
    flagged = c("score") >= policy.flag_threshold

    def total(name, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, c(name))), F.lit(0))
    sums = names.join(cells, "omitted", "left").groupBy("omitted").agg(
        total("pos", flagged).alias("tp"), total("neg", flagged).alias("fp"), total("pos", ~flagged).alias("fn"),
        F.try_divide(F.sum("wins"), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))
    return sums.select("omitted", (c("tp") + c("fp")).alias("flagged"), "tp", "fp", "fn", *rates(), "auc")


def known_values(policy: Policy = DEFAULT_POLICY) -> dict[str, set[str]]:
    """Per column, the values that scoring tells from others."""
    owners = {d for departments in policy.resource_owners.values() for d in departments}
    return {
        "action": set(policy.action_classes),
        "resource": set(policy.resource_owners) | set(policy.grant_checked_resources),
        "resource_sensitivity": {level for points in policy.action_points.values() for level in points},
        "status": {policy.failure_status},
        "time_classification": set(policy.time_points) | set(policy.privilege_time_points),
        "department": owners | set(policy.month_end_departments),
        "privilege_level": {policy.admin_privilege, *policy.elevated_privileges},
    }


def corrected(text: Column, known: set[str]) -> Column:
    """The known value that the text equals but for the case of A to Z and white space around it, else the text itself."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    spelt = F.create_map(*(F.lit(v) for value in sorted(known) for v in (value.translate(lower), value)))
    plain = F.translate(F.regexp_replace(text, AROUND, ""), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.try_element_at(spelt, plain), text)


RESCORED_COLUMNS = ("event_id", "timestamp", "action", "resource", "resource_sensitivity", "status", "time_classification", "department",
                    "privilege_level", "systems_access_list", "days_inactive", "is_active", "tenure_months", "profile_missing", "_tc_counts")


def spelling_impact(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events whose adjusted score changes once categories and grants are spelt as scoring expects them.

    ``enriched`` carries ``_tc_counts``, each user's events by time class as logged. The counts of a class's spellings
    are added up there, so the log is read once.
    """
    c = F.col
    known = known_values(policy)
    classes = sorted(known["time_classification"])

    def adjusted(rows):
        return apply_suppression(score_events(habits_from_counts(rows, policy), policy), policy)

    def events_in(time_class):
        same = F.filter(F.map_entries("_tc_counts"), lambda e: corrected(e["key"], known["time_classification"]) == time_class)
        return F.aggregate(same, F.lit(0).cast("bigint"), lambda total, e: total + e["value"])

    given = enriched.select(F.struct(*RESCORED_COLUMNS).alias("given"), *RESCORED_COLUMNS)
    given = adjusted(given).select("given.*", c("adjusted_risk_score").alias("old_score"))
    fixed = {name: corrected(c(name), values) for name, values in known.items()}
    fixed["systems_access_list"] = F.transform("systems_access_list", lambda grant: corrected(grant, set(policy.grant_checked_resources)))
    fixed["_tc_counts"] = F.map_from_arrays(F.array(*map(F.lit, classes)), F.array(*map(events_in, classes)))
    t = policy.flag_threshold
    alert = F.when((c("new_score") >= t) & (c("old_score") < t), "raised").when((c("new_score") < t) & (c("old_score") >= t), "withdrawn")
    return adjusted(given.withColumns(fixed)).select("event_id", "old_score", c("adjusted_risk_score").alias("new_score")).where(
        "old_score != new_score").withColumn("alert", alert)
