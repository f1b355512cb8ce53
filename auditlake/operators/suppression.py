"""False-positive suppression and escalation rules.

Rules read the stored dimensions (they never rescore) and are evaluated in a
fixed order: admin at night, new hire, failed access on a non-sensitive
resource, then the re-summed score is banded, then month-end close lowers the
band and an inactive account escalates it. Signals and dimensions are left as
scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import scoring as S
from auditlake.functions.timeparse import utc_day_of_month
from auditlake.policy import (DEFAULT_POLICY, DIMENSIONS, REASON_ADMIN_NIGHT, REASON_FAILED_LOW,
                              REASON_INACTIVE, REASON_MONTH_END, REASON_NEW_HIRE, REASONS, Policy)

SUPPRESSION_COLUMNS = ("suppressed", "suppression_reason", "adjusted_risk_score", "adjusted_severity")


def rule_flags(policy: Policy = DEFAULT_POLICY) -> dict:
    """Fired-flag and adjusted-dimension expressions of each rule, keyed by name."""
    c = F.col
    r2 = (F.coalesce((c("privilege_level") == policy.admin_privilege) & (c("time_classification") == "night"),
                     F.lit(False)) & (c("dim1_time") > 0))
    tenure = F.coalesce(F.round(c("tenure_months"), 1), F.lit(policy.missing_tenure_months))
    r3 = (tenure < policy.new_hire_months) & (c("dim3_resource") > 0)
    no_bonus = F.least(S.base_action_points(c("action"), c("resource_sensitivity"), policy),
                       F.lit(policy.dimension_cap))
    r5 = (S.is_failure(c("status"), policy)
          & F.coalesce(c("resource_sensitivity").isin("low", "medium"), F.lit(False))
          & (no_bonus < c("dim2_action_sensitivity")))
    d1 = F.when(r2, F.lit(0)).otherwise(c("dim1_time"))
    d2 = F.when(r5, no_bonus).otherwise(c("dim2_action_sensitivity"))
    d3 = F.when(r3, F.lit(0)).otherwise(c("dim3_resource"))
    return {"r2": r2, "r3": r3, "r5": r5, "d1": d1, "d2": d2, "d3": d3}


def apply_suppression(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append suppressed, suppression_reason, adjusted_risk_score and adjusted_severity."""
    c = F.col
    f = rule_flags(policy)
    staged = scored.select(
        "*",
        f["r2"].alias("_r2"), f["r3"].alias("_r3"), f["r5"].alias("_r5"),
        S.total_score([f["d1"], f["d2"], f["d3"], c("dim4_stale"), c("dim5_privilege")], policy)
        .alias("adjusted_risk_score"),
    )
    band0 = S.band(c("adjusted_risk_score"), policy)
    month_end = (F.coalesce(c("department").isin(*policy.month_end_departments), F.lit(False))
                 & F.coalesce(utc_day_of_month(c("timestamp")) >= policy.month_end_first_day, F.lit(False)))
    staged = staged.withColumn("_band0", band0).withColumn("_r1", month_end & (c("_band0") != "LOW"))
    staged = staged.withColumn("_r4", S.is_inactive(c("is_active")))
    lowered = S.severity_from_rank(S.severity_rank(c("_band0")) - 1)
    severity = (F.when(c("_r4"), F.lit("CRITICAL"))
                .when(c("_r1"), lowered).otherwise(c("_band0")))
    reasons = F.array_compact(F.array(
        F.when(c("_r2"), F.lit(REASON_ADMIN_NIGHT)),
        F.when(c("_r3"), F.lit(REASON_NEW_HIRE)),
        F.when(c("_r5"), F.lit(REASON_FAILED_LOW)),
        F.when(c("_r1"), F.lit(REASON_MONTH_END)),
        F.when(c("_r4"), F.lit(REASON_INACTIVE)),
    ))
    out = staged.select(
        *[x for x in scored.columns],
        (c("_r2") | c("_r3") | c("_r5") | c("_r1")).alias("suppressed"),
        F.array_join(reasons, "; ").alias("suppression_reason"),
        c("adjusted_risk_score"),
        severity.alias("adjusted_severity"),
    )
    return out


def suppression_all_rules(suppressed: DataFrame) -> DataFrame:
    """Events per rule, counting every rule that fired (five rows, zero-filled).

    Events are first grouped by their reason text (a handful of distinct
    combinations), then each rule's count is a sum over the groups whose
    '; '-separated parts contain it -- one pass, no exploded rows.
    """
    c = F.col
    by_reason = suppressed.groupBy(c("suppression_reason").alias("r")).agg(F.count(F.lit(1)).alias("k"))
    parts = F.split(c("r"), "; ")
    wide = by_reason.agg(*[F.coalesce(F.sum(F.when(F.array_contains(parts, reason), c("k"))), F.lit(0))
                           .cast("bigint").alias(f"r{i}") for i, reason in enumerate(REASONS)])
    rows = F.explode(F.array(*[F.struct(F.lit(reason).alias("reason"), c(f"r{i}").alias("n_events"))
                               for i, reason in enumerate(REASONS)]))
    return wide.select(rows.alias("x")).select("x.reason", "x.n_events")


def suppression_by_rule(suppressed: DataFrame) -> DataFrame:
    """Suppressed events by the first reason, cut before ' (' and then before ';'."""
    first = F.substring_index(F.substring_index(F.col("suppression_reason"), " (", 1), ";", 1)
    return suppressed.where("suppressed").groupBy(first.alias("rule")).agg(F.count(F.lit(1)).alias("n_events"))


def suppression_impact(suppressed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eleven (metric, value) rows: suppressed, flagged before/after, bands before/after.

    Rows are first grouped by the five computed keys (at most 64 groups), so
    every score and band expression is evaluated once per event; the metrics
    are then sums over that tiny table.
    """
    c = F.col
    t = policy.flag_threshold
    keys = suppressed.groupBy(
        c("suppressed").alias("s"), (c("risk_score") >= t).alias("fb"), (c("adjusted_risk_score") >= t).alias("fa"),
        c("severity").alias("sb"), c("adjusted_severity").alias("sa")).agg(F.count(F.lit(1)).alias("k"))

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, c("k"))), F.lit(0)).cast("bigint")

    aggs = [total(c("s")).alias("suppressed"), total(c("fb")).alias("flagged_before"),
            total(c("fa")).alias("flagged_after")]
    for prefix, col in (("before", "sb"), ("after", "sa")):
        for sev in ("CRITICAL", "HIGH", "MEDIUM", "LOW"):
            aggs.append(total(c(col) == sev).alias(f"{prefix}_{sev}"))
    wide = keys.agg(*aggs)
    return wide.unpivot([], wide.columns, "metric", "value").select("metric", c("value").cast("bigint"))
