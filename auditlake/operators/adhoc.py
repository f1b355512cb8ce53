"""Scoring of self-contained ad-hoc requests, with defaults and without a baseline.

Each request carries its own event and actor context. Missing fields take the
policy defaults, a missing time means the given ``as_of``, and a time that does
not parse is rejected with an error. The rows then go through the same
scoring, suppression and rule narrative as the batch audit -- a projection
with no shuffle, usable on a table or a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import text as X
from auditlake.functions.timeparse import parse_event_time
from auditlake.operators.scoring import score_events
from auditlake.operators.suppression import apply_suppression
from auditlake.policy import ADHOC_DEFAULTS, DEFAULT_POLICY, Policy
from auditlake.sources.profiles import parse_grants

ADHOC_COLUMNS = ("request_id", "risk_score", "severity", "dim1_time", "dim2_action_sensitivity", "dim3_resource",
                 "dim4_stale", "dim5_privilege", "anomaly_signals", "suppression", "confidence", "narrative",
                 "recommended_actions", "narrative_source")


@dataclass
class AdhocResult:
    scored: DataFrame
    rejected: DataFrame


def adhoc_score(requests: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> AdhocResult:
    c = F.col
    rows = requests.distinct()
    filled = rows.select(
        "request_id",
        c("timestamp").alias("_ts_text"),
        *[F.coalesce(c(name).cast(_type(value)), F.lit(value).cast(_type(value))).alias(name)
          for name, value in ADHOC_DEFAULTS.items()],
    )
    parsed = filled.withColumn("timestamp", F.when(c("_ts_text").isNull(), as_of).otherwise(
        parse_event_time(c("_ts_text"))))
    rejected = parsed.where(c("timestamp").isNull()).select(
        "request_id", c("_ts_text").alias("timestamp"),
        F.concat(F.lit("unparseable timestamp: "), c("_ts_text")).alias("error"))
    ok = parsed.where(c("timestamp").isNotNull()).drop("_ts_text").withColumn(
        "systems_access_list", parse_grants(c("systems_access")))
    scored = apply_suppression(score_events(ok, policy), policy)
    acts = X.recommended_actions(c("anomaly_signals"), c("resource_sensitivity"), c("department"), c("resource"))
    out = scored.select(
        "request_id",
        c("adjusted_risk_score").alias("risk_score"),
        c("adjusted_severity").alias("severity"),
        "dim1_time", "dim2_action_sensitivity", "dim3_resource", "dim4_stale", "dim5_privilege",
        F.filter(F.split(c("anomaly_signals"), "; "), lambda s: s != "").alias("anomaly_signals"),
        F.when(c("suppression_reason") != "", c("suppression_reason")).alias("suppression"),
        X.rule_confidence(c("adjusted_risk_score")).alias("confidence"),
        X.rule_narrative(c).alias("narrative"),
        acts.alias("recommended_actions"),
        F.lit("fallback").alias("narrative_source"),
    )
    return AdhocResult(scored=out, rejected=rejected)


def _type(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "double"
    return "string"
