"""The incident report: nested records of the riskiest incidents, and a Markdown rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.text import txt
from auditlake.functions.timeparse import utc_text


def incident_records(narrated: DataFrame) -> DataFrame:
    """One nested record per narrated incident (rank order kept in ``rank``)."""
    c = F.col
    return narrated.select(
        c("rank").cast("int").alias("rank"),
        c("event_id").alias("incident_id"),
        c("adjusted_risk_score").alias("risk_score"),
        c("adjusted_severity").alias("severity"),
        c("username").alias("user"),
        F.concat(txt(c("job_title")), F.lit(", "), txt(c("department"))).alias("role"),
        c("privilege_level").alias("privilege"),
        utc_text(c("timestamp")).alias("timestamp"),
        F.concat(txt(c("action")), F.lit(" on "), txt(c("resource")), F.lit(" ("), txt(c("resource_sensitivity")),
                 F.lit("), "), txt(c("status")), F.lit(", "), txt(c("time_classification"))).alias("event"),
        F.struct("dim1_time", "dim2_action_sensitivity", "dim3_resource", "dim4_stale",
                 "dim5_privilege").alias("dimension_scores"),
        F.filter(F.split(F.coalesce(c("anomaly_signals"), F.lit("")), "; "), lambda s: s != "")
        .alias("anomaly_signals"),
        c("llm_confidence").alias("confidence"),
        "narrative_source",
        c("llm_narrative").alias("narrative"),
        F.filter(F.split(F.coalesce(c("llm_recommended_actions"), F.lit("")), r" \| "), lambda s: s != "")
        .alias("recommended_actions"),
        F.when(c("suppression_reason") != "", c("suppression_reason")).alias("suppression"),
    )


def markdown_report(records: DataFrame) -> DataFrame:
    """Lines (ord, line) of a Markdown report: a header with counts by severity, then one section per incident.

    Each section is rendered on the executors with built-in string functions;
    only the final, small document is coalesced into a single file.
    """
    c = F.col
    n = records.agg(F.count(F.lit(1))).scalar()
    tallies = records.groupBy("severity").agg(F.count(F.lit(1)).alias("k")).agg(
        F.array_join(F.sort_array(F.collect_list(F.concat(c("severity"), F.lit(": "), c("k").cast("string")))),
                     ", ").alias("t")).select("t").scalar()
    header = records.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("ord"),
        F.concat(F.lit("# Insider-threat incident report\n\n"), F.lit("Incidents: "), n.cast("string"),
                 F.lit("\n\nBy severity: "), F.coalesce(tallies, F.lit("none")), F.lit("\n")).alias("line"))
    dims = c("dimension_scores")
    numbered = F.array_join(F.transform(c("recommended_actions"),
                                        lambda a, i: F.concat((i + 1).cast("string"), F.lit(". "), a)), "\n")
    signals = F.array_join(F.transform(c("anomaly_signals"), lambda s: F.concat(F.lit("- "), s)), "\n")
    section = F.concat(
        F.lit("## "), c("rank").cast("string"), F.lit(". Incident "), c("incident_id").cast("string"),
        F.lit(" - "), txt(c("severity")), F.lit(" ("), c("risk_score").cast("string"), F.lit("/100)\n\n"),
        F.lit("- User: "), txt(c("user")), F.lit(" ("), txt(c("role")), F.lit(", "), txt(c("privilege")), F.lit(")\n"),
        F.lit("- Event: "), txt(c("event")), F.lit("\n"),
        F.lit("- Time: "), txt(c("timestamp")), F.lit("\n"),
        F.lit("- Dimensions: D1="), dims["dim1_time"].cast("string"), F.lit(" D2="),
        dims["dim2_action_sensitivity"].cast("string"), F.lit(" D3="), dims["dim3_resource"].cast("string"),
        F.lit(" D4="), dims["dim4_stale"].cast("string"), F.lit(" D5="), dims["dim5_privilege"].cast("string"),
        F.lit("\n\n**Signals**\n\n"), F.when(F.size(c("anomaly_signals")) > 0, signals).otherwise(F.lit("- none")),
        F.lit("\n\n**Narrative** ("), txt(c("narrative_source")), F.lit(", confidence "),
        txt(c("confidence")), F.lit(")\n\n"), txt(c("narrative")),
        F.lit("\n\n**Recommended actions**\n\n"), numbered, F.lit("\n"),
        F.when(c("suppression").isNotNull(), F.concat(F.lit("\n> Suppression: "), c("suppression"), F.lit("\n")))
        .otherwise(F.lit("")))
    body = records.select(c("rank").cast("bigint").alias("ord"), section.alias("line"))
    return header.unionByName(body)


