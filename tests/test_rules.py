"""Scoring, suppression and labelling rules on hand-built rows, including boundary values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from auditlake.functions.scoring import may_be_flagged
from auditlake.operators.labels import label_events
from auditlake.operators.scoring import score_events
from auditlake.operators.suppression import apply_suppression
from auditlake.policy import (REASON_ADMIN_NIGHT, REASON_FAILED_LOW, REASON_INACTIVE, REASON_MONTH_END,
                              REASON_NEW_HIRE)
from tests.rows import frame


def _by_id(df, *cols):
    return {r["event_id"]: tuple(r[c] for c in cols) for r in df.select("event_id", *cols).collect()}


def test_dimension_points(spark):
    rows = [
        {"time_classification": "night"},
        {"time_classification": "night", "habitual": True},
        {"time_classification": "weekend", "habitual": True},
        {"time_classification": "Night"},
        {"action": "export_data", "resource_sensitivity": "restricted", "status": "failure"},
        {"action": "admin_operation", "resource_sensitivity": "medium", "status": "failure"},
        {"action": "Login", "resource_sensitivity": "weird", "status": "failure"},
        {"resource": "HRIS", "department": "Finance", "resource_sensitivity": "medium"},
        {"resource": "SIEM", "department": "IT", "systems_access_list": []},
        {"resource": "HRIS", "department": "HR", "resource_sensitivity": "low"},
        {"is_active": False, "days_inactive": 3},
        {"days_inactive": 91}, {"days_inactive": 90}, {"days_inactive": 31}, {"days_inactive": 30},
        {"days_inactive": 8}, {"days_inactive": 7}, {"days_inactive": None},
        {"privilege_level": "admin", "time_classification": "unusual_hours"},
        {"privilege_level": "power-user", "time_classification": "night"},
        {"privilege_level": "Admin", "time_classification": "night"},
    ]
    got = _by_id(score_events(frame(spark, rows)), "dim1_time", "dim2_action_sensitivity", "dim3_resource",
                 "dim4_stale", "dim5_privilege")
    assert got[1][0] == 20 and got[2][0] == 10 and got[3][0] == 6 and got[4][0] == 0
    assert got[5][1] == 25 and got[6][1] == 13 and got[7][1] == 5
    assert got[8][2] == 15 and got[9][2] == 25 and got[10][2] == 0
    assert [got[i][3] for i in range(11, 19)] == [15, 12, 8, 8, 4, 4, 0, 0]
    assert got[19][4] == 8 and got[20][4] == 15 and got[21][4] == 0


def test_total_band_and_signals(spark):
    rows = [{"action": "export_data", "resource": "Customer_Vault", "department": "IT",
             "time_classification": "night", "days_inactive": None, "status": "failure",
             "privilege_level": "admin"}]
    r = score_events(frame(spark, rows)).collect()[0]
    assert (r.dim1_time, r.dim2_action_sensitivity, r.dim3_resource, r.dim4_stale, r.dim5_privilege) == (
        20, 25, 25, 0, 15)
    assert r.risk_score == 85 and r.severity == "CRITICAL"
    assert r.anomaly_signals == ("Off-hours access (night); export_data on high-sensitivity Customer_Vault failed; "
                                 "Cross-department / ungranted access to Customer_Vault by IT; "
                                 "Elevated privilege (admin) at night")


def test_band_boundaries(spark):
    from auditlake.functions.scoring import band
    df = spark.createDataFrame([(s,) for s in (39, 40, 49, 50, 59, 60, 100)], "s int")
    got = [r[0] for r in df.select(band(F.col("s"))).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]


def _suppressed(spark, rows):
    scored = score_events(frame(spark, rows))
    return {r.event_id: r for r in apply_suppression(scored).collect()}


def test_suppression_cases(spark):
    rows = [
        {"privilege_level": "admin", "time_classification": "night"},
        {"tenure_months": 1.0, "resource": "HRIS"},
        {"action": "export_data", "resource_sensitivity": "low", "status": "failure", "systems_access_list": ["PROD_DB"]},
        {"department": "Finance", "timestamp": dt.datetime(2026, 4, 29), "action": "export_data",
         "resource": "GL_System", "resource_sensitivity": "high", "privilege_level": "power-user",
         "time_classification": "night"},
        {"is_active": False},
        {"resource_sensitivity": "high"},
    ]
    got = _suppressed(spark, rows)
    assert got[1].adjusted_risk_score == 0 + got[1].dim2_action_sensitivity + got[1].dim3_resource + \
        got[1].dim4_stale + got[1].dim5_privilege
    assert got[1].suppressed and got[1].suppression_reason == REASON_ADMIN_NIGHT
    assert got[2].suppressed and got[2].suppression_reason == REASON_NEW_HIRE and got[2].adjusted_risk_score == 8
    assert got[3].suppressed and got[3].adjusted_risk_score == 5 and got[3].suppression_reason == REASON_FAILED_LOW
    assert got[4].risk_score == 55 and got[4].suppressed and got[4].adjusted_severity == "MEDIUM"
    assert got[4].suppression_reason == REASON_MONTH_END
    assert not got[5].suppressed and got[5].adjusted_severity == "CRITICAL"
    assert got[5].suppression_reason == REASON_INACTIVE
    assert not got[6].suppressed and got[6].suppression_reason == "" and got[6].adjusted_risk_score == 8


def test_suppression_edges(spark):
    rows = [
        # Month-end on the UTC day boundary: 27th 23:59:59 does not fire, 28th 00:00 does.
        {"department": "Accounting", "timestamp": dt.datetime(2026, 1, 27, 23, 59, 59), "resource": "HRIS",
         "time_classification": "night"},
        {"department": "Accounting", "timestamp": dt.datetime(2026, 1, 28, 0, 0, 0), "resource": "HRIS",
         "time_classification": "night"},
        # Month-end on a LOW event does not fire.
        {"department": "Finance", "timestamp": dt.datetime(2026, 1, 30)},
        # Month-end with an inactive account: escalation wins, both reasons listed.
        {"department": "Finance", "timestamp": dt.datetime(2026, 1, 30), "resource": "HRIS",
         "time_classification": "night", "is_active": False},
        # Rounded tenure 2.9 is a new hire, 3.0 is not; null tenure counts as long-serving.
        {"tenure_months": 2.94, "resource": "HRIS"}, {"tenure_months": 2.96, "resource": "HRIS"},
        {"tenure_months": None, "resource": "HRIS"},
        # Admin at night with a habitual discount still loses dimension 1; dimension 5 stays.
        {"privilege_level": "admin", "time_classification": "night", "habitual": True},
        # Several rules together.
        {"privilege_level": "admin", "time_classification": "night", "tenure_months": 0.5, "resource": "HRIS",
         "status": "failure", "resource_sensitivity": "medium"},
    ]
    got = _suppressed(spark, rows)
    assert not got[1].suppressed
    assert got[2].suppressed and got[2].suppression_reason == REASON_MONTH_END
    assert not got[3].suppressed and got[3].adjusted_severity == "LOW"
    assert got[4].adjusted_severity == "CRITICAL"
    assert got[4].suppression_reason == f"{REASON_MONTH_END}; {REASON_INACTIVE}"
    assert got[5].suppressed and not got[6].suppressed and not got[7].suppressed
    assert got[8].suppressed and got[8].adjusted_risk_score == got[8].risk_score - got[8].dim1_time
    assert got[9].suppression_reason == "; ".join([REASON_ADMIN_NIGHT, REASON_NEW_HIRE, REASON_FAILED_LOW])
    for r in got.values():
        assert r.adjusted_risk_score <= r.risk_score


def test_golden_incidents(spark):
    """Sample incidents: given their dimensions, the adjusted score, band and confidence follow."""
    from auditlake.functions.text import rule_confidence
    golden = [  # (department, day of month, dims, score, severity, confidence)
        ("Executive", 21, (10, 20, 25, 8, 15), 78, "CRITICAL", 89),
        ("Finance", 28, (10, 18, 25, 4, 15), 72, "HIGH", 86),
        ("Finance", 27, (20, 8, 25, 4, 15), 72, "CRITICAL", 86),
        ("Finance", 29, (10, 13, 25, 4, 15), 67, "HIGH", 83),
        ("Finance", 7, (4, 20, 25, 8, 8), 65, "CRITICAL", 82),
    ]
    rows = []
    for dept, day, dims, *_ in golden:
        rows.append((dept, dt.datetime(2025, 3, day, 12), *dims))
    df = spark.createDataFrame(rows, "department string, timestamp timestamp, dim1_time int, "
                                     "dim2_action_sensitivity int, dim3_resource int, dim4_stale int, "
                                     "dim5_privilege int")
    df = df.select("*", F.lit("power-user").alias("privilege_level"), F.lit("night").alias("time_classification"),
                   F.lit(24.0).alias("tenure_months"), F.lit("success").alias("status"),
                   F.lit("high").alias("resource_sensitivity"), F.lit("api_call").alias("action"),
                   F.lit(True).alias("is_active"))
    out = apply_suppression(df).select("adjusted_risk_score", "adjusted_severity",
                                       rule_confidence(F.col("adjusted_risk_score")).alias("c")).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [(g[3], g[4], g[5]) for g in golden]


def test_labels_first_match(spark):
    rows = [
        {"action": "export_data", "resource_sensitivity": "medium", "time_classification": "night"},
        {"action": "export_data", "resource_sensitivity": "high", "time_classification": "weekend"},
        {"action": "export_data", "resource_sensitivity": "restricted", "time_classification": "night"},
        {"resource": "HRIS", "department": "Sales", "resource_sensitivity": "high"},
        {"privilege_level": "admin", "action": "admin_operation", "time_classification": "night",
         "resource_sensitivity": "medium"},
        {"days_inactive": 46, "resource_sensitivity": "high", "time_classification": "weekend"},
        {"days_inactive": 45, "resource_sensitivity": "high", "time_classification": "weekend"},
        {"status": "failure", "resource_sensitivity": "high"},
        {"status": "Failure", "resource_sensitivity": "high"},
    ]
    got = _by_id(label_events(frame(spark, rows)), "is_anomaly", "anomaly_type", "derived_severity")
    assert got[1] == (True, "OFFHOURS_SENSITIVE_EXPORT", "CRITICAL")
    assert got[2] == (True, "OFFHOURS_SENSITIVE_EXPORT", "HIGH")
    assert got[3] == (False, None, "NONE")
    assert got[4] == (True, "CROSS_DEPARTMENT_SENSITIVE", "HIGH")
    assert got[5] == (True, "PRIVILEGED_NIGHT_ADMIN_OP", "HIGH")
    assert got[6] == (True, "STALE_ACCOUNT_SENSITIVE", "MEDIUM")
    assert got[7] == (False, None, "NONE")
    assert got[8] == (True, "FAILED_SENSITIVE_ACCESS", "MEDIUM")
    assert got[9] == (False, None, "NONE")


def test_events_left_out_before_scoring_can_never_be_flagged(spark):
    events = [{"action": a, "resource_sensitivity": s, "status": st, "time_classification": t}
              for a in ("login", "export_data", "admin_operation", None) for s in ("low", "medium", "high", "restricted", None)
              for st in ("failure", "success") for t in ("business_hours", "night", "weekend", "unusual_hours", None)]
    worst = {"department": "Catering", "systems_access_list": [], "privilege_level": "power-user", "days_inactive": 400}
    rows = frame(spark, [e | worst | {"is_active": active} for e in events for active in (True, False)])
    scored = apply_suppression(score_events(rows)).select("adjusted_risk_score", may_be_flagged().alias("may")).collect()
    assert {r.may for r in scored if r.adjusted_risk_score >= 40} == {True}
    assert sum(not r.may for r in scored) > len(scored) / 4
