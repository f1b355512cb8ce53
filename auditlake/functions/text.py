"""Text expressions for narratives, recommended actions and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.timeparse import utc_text
from auditlake.policy import (ACTION_ASK_MANAGER, ACTION_AUDIT_WINDOW, ACTION_CONFIRM_ACCOUNT,
                              ACTION_INSPECT_FAILURES, ACTION_QUARANTINE_EXPORT, ACTION_REVIEW_PRIVILEGE,
                              MAX_ACTIONS, NARRATIVE_CLOSING)


def txt(c: Column) -> Column:
    """Text of a value as inserted into a template ('None' would be misleading; nulls print 'unknown')."""
    return F.coalesce(c.cast("string"), F.lit("unknown"))


def recommended_actions(signals: Column, sensitivity: Column, department: Column, resource: Column) -> Column:
    """Up to three response actions chosen from the signal text, in a fixed order."""
    s = F.lower(F.coalesce(signals, F.lit("")))
    quarantine = s.contains("export") | (s.contains("off-hours") & F.coalesce(sensitivity == "high", F.lit(False)))
    verify = s.contains("cross-department") | s.contains("ungranted")
    verify_text = F.concat(F.lit("Verify business justification for "), txt(department),
                           F.lit(" access to "), txt(resource))
    chosen = F.array_compact(F.array(
        F.when(quarantine, F.lit(ACTION_QUARANTINE_EXPORT)),
        F.when(verify, verify_text),
        F.when(s.contains("elevated privilege"), F.lit(ACTION_REVIEW_PRIVILEGE)),
        F.when(s.contains("stale account"), F.lit(ACTION_CONFIRM_ACCOUNT)),
        F.when(s.contains("failed"), F.lit(ACTION_INSPECT_FAILURES)),
    ))
    with_default = F.when(F.size(chosen) == 0, F.array(F.lit(ACTION_ASK_MANAGER))).otherwise(chosen)
    return F.slice(F.concat(with_default, F.array(F.lit(ACTION_AUDIT_WINDOW))), 1, MAX_ACTIONS)


def rule_narrative(c) -> Column:
    """Three templated sentences: who did what and when, the score and signals, a closing."""
    signals = F.when(F.coalesce(c("anomaly_signals"), F.lit("")) == "", F.lit("no specific signals")).otherwise(
        c("anomaly_signals"))
    return F.concat(
        txt(c("username")), F.lit(" ("), txt(c("job_title")), F.lit(" in "), txt(c("department")), F.lit(", "),
        txt(c("privilege_level")), F.lit(") performed "), txt(c("action")), F.lit(" on "),
        txt(c("resource_sensitivity")), F.lit("-sensitivity "), txt(c("resource")), F.lit(" at "),
        txt(utc_text(c("timestamp"))), F.lit(" ("), txt(c("time_classification")), F.lit("). This scored "),
        txt(c("adjusted_risk_score")), F.lit("/100 on: "), signals, F.lit(". "), F.lit(NARRATIVE_CLOSING))


def rule_confidence(score: Column) -> Column:
    return F.least(F.lit(99), F.lit(50) + F.floor(score / 2)).cast("int")
