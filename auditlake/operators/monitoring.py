"""Operational views of the audit: narration-model health, analyst agreement, flag trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.timeparse import utc_date
from auditlake.operators.evaluation import latest_verdicts
from auditlake.operators.replies import parse_reply
from auditlake.policy import DEFAULT_POLICY, SEVERITIES, Policy


def model_reply_quality(replies: DataFrame) -> DataFrame:
    """Per narration model: calls, records narrated, usable replies, missing replies, mean latency.

    Recorded copies of a call (same record and call time) count once.
    """
    calls = replies.groupBy("event_id", "requested_at", "model").agg(
        F.min("reply").alias("reply"), F.min("latency_ms").alias("latency_ms"))
    checked = calls.select("model", "event_id", "latency_ms",
                           parse_reply(F.col("reply")).getField("parse_ok").alias("ok"))
    return checked.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_if(F.col("ok")).alias("n_usable"),
        F.count_if(F.col("latency_ms").isNull()).alias("n_without_reply"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ).withColumn("usable_rate", F.col("n_usable") / F.col("n_calls"))


def analyst_agreement(labelled: DataFrame, analyst_labels: DataFrame) -> DataFrame:
    """Per derived archetype ('NONE' for normal events): events with a verdict and how many agree."""
    verdicts = latest_verdicts(analyst_labels).where(F.col("is_anomaly").isNotNull()).withColumnRenamed(
        "is_anomaly", "verdict")
    joined = labelled.select("event_id", "is_anomaly", "anomaly_type").join(verdicts, "event_id")
    kind = F.coalesce(F.col("anomaly_type"), F.lit("NONE"))
    agree = F.col("verdict") == F.coalesce(F.col("is_anomaly"), F.lit(False))
    return joined.groupBy(kind.alias("anomaly_type")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(agree).alias("n_agree")).withColumn(
        "agreement", F.col("n_agree") / F.col("n"))


def daily_flag_trend(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged events per UTC event date and adjusted band; every date with events, zero-filled.

    Rows are grouped once per (date, band, flagged) -- a few rows per day -- and
    the zero-filled grid is built from that small table.
    """
    c = F.col
    per_day = scored.groupBy(utc_date(c("timestamp")).alias("event_date"), c("adjusted_severity").alias("sev"),
                             (c("adjusted_risk_score") >= policy.flag_threshold).alias("f")).agg(
        F.count(F.lit(1)).alias("k"))
    wide = per_day.groupBy("event_date").agg(*[
        F.coalesce(F.sum(F.when(c("f") & (c("sev") == s), c("k"))), F.lit(0)).alias(s) for s in SEVERITIES])
    return wide.unpivot(["event_date"], list(SEVERITIES), "adjusted_severity", "n_flagged").select(
        "event_date", "adjusted_severity", c("n_flagged").cast("bigint"))


def model_latency_quantiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per narration model, approximate p50, p90 and p99 reply latency (calls with a reply).

    A Greenwald-Khanna sketch per model keeps the cost constant in the number
    of calls; the rank error is at most 1/accuracy of the model's calls.
    """
    calls = replies.groupBy("event_id", "requested_at", "model").agg(F.min("latency_ms").alias("latency_ms"))
    answered = calls.where(F.col("latency_ms").isNotNull())
    q = answered.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return q.select("model", "n_replies", F.col("p")[0].alias("p50_latency_ms"),
                    F.col("p")[1].alias("p90_latency_ms"), F.col("p")[2].alias("p99_latency_ms"))
