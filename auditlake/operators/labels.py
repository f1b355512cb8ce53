"""Rule-derived ground-truth labels from five insider-threat archetypes.

One CASE chain per event; the first matching archetype wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import scoring as S
from auditlake.policy import DEFAULT_POLICY, Policy

LABEL_COLUMNS = ("is_anomaly", "anomaly_type", "derived_severity")


# Archetypes in match order: (anomaly_type, derived_severity); the code is the 1-based position.
ARCHETYPES = (
    ("OFFHOURS_SENSITIVE_EXPORT", "CRITICAL"),
    ("OFFHOURS_SENSITIVE_EXPORT", "HIGH"),
    ("CROSS_DEPARTMENT_SENSITIVE", "HIGH"),
    ("PRIVILEGED_NIGHT_ADMIN_OP", "HIGH"),
    ("STALE_ACCOUNT_SENSITIVE", "MEDIUM"),
    ("FAILED_SENSITIVE_ACCESS", "MEDIUM"),
)


def label_code(policy: Policy = DEFAULT_POLICY):
    """1-based index into ARCHETYPES of the first matching rule, 0 when none matches."""
    c = F.col
    sens = c("resource_sensitivity")
    tc = c("time_classification")

    def t(x):
        return F.coalesce(x, F.lit(False))

    sensitive = t(sens.isin(*policy.sensitive_levels))
    off_hours = t(tc.isin(*policy.off_hours))
    export = t(c("action") == "export_data")
    high = t(sens == "high")
    cross = S.is_cross_department(c("resource"), c("department"), policy)
    elevated = t(c("privilege_level").isin(*policy.elevated_privileges))
    night = t(tc == "night")
    stale = F.coalesce(c("days_inactive"), F.lit(0)) > policy.stale_label_days
    return (F.when(export & sensitive & night, 1)
            .when(export & sensitive & t(tc.isin("weekend", "unusual_hours")), 2)
            .when(cross & high, 3)
            .when(elevated & t(c("action") == "admin_operation") & night & sensitive, 4)
            .when(stale & high & (off_hours | export), 5)
            .when(S.is_failure(c("status"), policy) & high, 6)
            .otherwise(0))


def label_events(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append is_anomaly, anomaly_type and derived_severity.

    The rule chain yields one small integer per event; the three label columns
    are cheap lookups of that code, so the chain is evaluated once per event.
    """
    code = F.col("_label_code")
    kinds = F.array(*[F.lit(k) for k, _ in ARCHETYPES])
    bands = F.array(*[F.lit(b) for _, b in ARCHETYPES])
    coded = enriched.withColumn("_label_code", label_code(policy))
    return coded.select(
        *enriched.columns,
        (code > 0).alias("is_anomaly"),
        F.when(code > 0, F.element_at(kinds, code)).alias("anomaly_type"),
        F.when(code > 0, F.element_at(bands, code)).otherwise(F.lit("NONE")).alias("derived_severity"))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Anomaly count and rate, then anomaly counts by type and by severity."""
    c = F.col
    overall = labelled.agg(F.count_if(c("is_anomaly")).alias("n"), F.count(F.lit(1)).alias("total")).select(
        F.lit("all").alias("dimension"), F.lit("anomalies").alias("value"), c("n"),
        F.try_divide(c("n").cast("double"), c("total").cast("double")).alias("rate"))
    anomalies = labelled.where(c("is_anomaly"))
    parts = anomalies.select(F.explode(F.array(
        F.struct(F.lit("type").alias("dimension"), c("anomaly_type").alias("value")),
        F.struct(F.lit("severity").alias("dimension"), c("derived_severity").alias("value")))).alias("p"))
    grouped = (parts.groupBy("p.dimension", "p.value").agg(F.count(F.lit(1)).alias("n"))
               .select("dimension", "value", "n", F.lit(None).cast("double").alias("rate")))
    return overall.unionByName(grouped)
