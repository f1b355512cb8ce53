"""Slow exfiltration, ablation, spelling and review ranking against plain-Python versions."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from auditlake.operators.exfiltration import slow_exfiltration
from auditlake.operators.review_ranking import rank_for_review, review_features
from auditlake.operators.what_if import score_ablation
from auditlake.plans import jobs
from auditlake.plans.audit import AuditChain
from tests.conftest import data_root

MONTH = timedelta(days=30)


def _fullest_windows(exports):
    """(user, time, resource) rows to each user's window with the most exports."""
    by_user = defaultdict(list)
    for user, at, resource in exports:
        by_user[user].append((at, resource))
    found = {}
    for user, rows in by_user.items():
        times = sorted(at for at, _ in rows)
        start = max(times, key=lambda t: bisect_right(times, t + MONTH) - bisect_left(times, t))  # the first of equal ones
        inside = [(at, r) for at, r in rows if start <= at <= start + MONTH]
        found[user] = (start, max(at for at, _ in inside), len(inside), len({r for _, r in inside} - {None}))
    return found


def test_windows_of_exports_include_both_limits(spark):
    """Made-up exports: windows that end exactly after 30 days, equal times, ties, and times off the day's start."""
    start = datetime(2025, 3, 1, 23, 59, 59, 999_999)
    rows = [("edge", start, "a"), ("edge", start + MONTH, "b"), ("edge", start + MONTH + timedelta(microseconds=1), "b"),
            ("same", start, None), ("same", start, "a"), ("same", start, "a"), ("once", start, None)]
    rows += [("busy", start + timedelta(hours=k * k % 4001), f"r{k % 5}") for k in range(600)]
    exports = spark.createDataFrame(rows, "user_id string, timestamp timestamp, resource string").select(
        "user_id", F.unix_micros("timestamp").alias("at"), "resource")
    assert {r[0]: tuple(r)[1:] for r in slow_exfiltration(exports).collect()} == _fullest_windows(rows)
    assert slow_exfiltration(exports.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_slow_exfiltration_in_the_log(spark, name):
    folder = os.path.join(data_root(), name)
    scores = {r.event_id: r.adjusted_risk_score for r in jobs.score_and_suppress(spark, folder).collect()}
    events = jobs.ingest_access_logs(spark, folder).collect()
    counted = [(e.user_id, e.timestamp, e.resource) for e in events if scores[e.event_id] < 40 and e.action == "export_data"
               and e.resource_sensitivity in ("medium", "high", "restricted") and e.user_id is not None]
    got = {r.user_id: tuple(r)[1:] for r in jobs.slow_exfiltration(spark, folder).collect()}
    assert got == _fullest_windows(counted) and got


def _omit(row, omitted):
    """The adjusted score of a scored row without one part of the scoring."""
    points = {"night": 20, "weekend": 12, "unusual_hours": 8}.get(row.time_classification, 0)
    d1, d2, d3, d4, d5 = row.dim1_time, row.dim2_action_sensitivity, row.dim3_resource, row.dim4_stale, row.dim5_privilege
    if omitted == "habitual":
        d1 = points
    if omitted != "R2" and row.privilege_level == "admin" and row.time_classification == "night":
        d1 = 0
    if omitted != "R3" and row.tenure_months is not None and row.tenure_months < 3:
        d3 = 0
    if omitted != "R5" and row.status == "failure" and row.resource_sensitivity in ("low", "medium"):
        d2 -= 5  # no such access has so many points that the cap hides a part of the bonus
    parts = {"dim1_time": d1, "dim2_action_sensitivity": d2, "dim3_resource": d3, "dim4_stale": d4, "dim5_privilege": d5}
    return min(100, sum(value for name, value in parts.items() if name != omitted))


def test_ablation_multiplies_judged_events_only(spark, capsys):
    folder = os.path.join(data_root(), "sf0.001")
    labels = spark.read.parquet(os.path.join(folder, "analyst_labels.parquet"))
    score_ablation(jobs.chain(spark, folder).scored, labels).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.index("Generate explode(array(") < plan.index("Join Inner")  # the plan lists the last step first


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ablation_equals_brute_force(spark, name):
    folder = os.path.join(data_root(), name)
    latest = {}
    for r in spark.read.parquet(os.path.join(folder, "analyst_labels.parquet")).collect():
        if r.event_id not in latest or r.labeled_at > latest[r.event_id][0]:
            latest[r.event_id] = (r.labeled_at, r.is_anomaly)
    rows = [(r, latest[r.event_id][1]) for r in jobs.chain(spark, folder).scored.collect() if latest.get(r.event_id, (0, None))[1] is not None]
    got = {r.omitted: r for r in jobs.score_ablation(spark, folder).collect()}
    assert len(got) == 10
    for omitted, found in got.items():
        scores = [(_omit(row, omitted), verdict) for row, verdict in rows]
        bad, good = [s for s, v in scores if v], sorted(s for s, v in scores if not v)
        tp, fp = sum(s >= 40 for s in bad), sum(s >= 40 for s in good)
        wins = sum(bisect_left(good, s) + bisect_right(good, s) for s in bad) / 2
        assert (found.flagged, found.tp, found.fp, found.fn) == (tp + fp, tp, fp, len(bad) - tp)
        assert found.auc == pytest.approx(wins / len(bad) / len(good))


def test_ablation_without_verdicts_has_all_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    labels = spark.read.parquet(os.path.join(folder, "analyst_labels.parquet")).limit(0)
    rows = score_ablation(jobs.chain(spark, folder).scored, labels).collect()
    assert len(rows) == 10 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0.0, 0.0, 0.0, None)}


def _respelt(df, known):
    """The table with each misspelt category or grant replaced, worked out row by row."""
    def fix(text, values):
        spelt = {v.lower(): v for v in values}
        return None if text is None else "|".join(spelt.get(t.strip().lower(), t) for t in re.split(r"\|", text))
    rows = [tuple(fix(v, known[c]) if c in known else v for c, v in zip(df.columns, row)) for row in df.collect()]
    return df.sparkSession.createDataFrame(rows, df.schema)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_spelling_impact_equals_an_audit_of_corrected_tables(spark, name):
    folder = os.path.join(data_root(), name)
    a = jobs.fresh_chain(spark, folder)
    log = _respelt(a.raw_log, {
        "action": ["export_data", "admin_operation"], "status": ["failure"], "time_classification": ["night", "weekend", "unusual_hours"],
        "resource_sensitivity": ["low", "medium", "high", "restricted"],
        "resource": ["HRIS", "GL_System", "Customer_Vault", "Admin_Console", "SIEM", "Data_Lake", "Email_Archive", "PROD_DB"]})
    profiles = _respelt(a.raw_profiles, {
        "privilege_level": ["admin", "power-user"], "systems_access": ["PROD_DB", "SIEM"],
        "department": ["HR", "Finance", "Sales", "Support", "Marketing", "IT", "Security", "Engineering", "Legal", "Compliance"]})
    old, new = ({r.event_id: r.adjusted_risk_score for r in chain.suppressed.select("event_id", "adjusted_risk_score").collect()}
                for chain in (a, AuditChain(log, profiles)))
    want = {e: (s, new[e], "raised" if s < 40 <= new[e] else "withdrawn" if new[e] < 40 <= s else None) for e, s in old.items() if s != new[e]}
    assert {r.event_id: tuple(r)[1:] for r in jobs.spelling_impact(spark, folder).collect()} == want and want


def _auc(pairs):
    bad, good = [p for p, v in pairs if v], sorted(p for p, v in pairs if not v)
    return sum(bisect_left(good, p) + bisect_right(good, p) for p in bad) / 2 / len(bad) / len(good)


def test_learned_ranking_beats_the_score(spark):
    folder = os.path.join(data_root(), "sf0.1")
    features = jobs._written(spark, review_features(jobs.chain(spark, folder).suppressed), jobs.new_run_folder(spark, "ranking"), "features")
    labels = spark.read.parquet(os.path.join(folder, "analyst_labels.parquet"))
    cut = F.lit("2025-11-30").cast("timestamp")
    got = rank_for_review(features, labels, cut)
    assert got.where("p_anomaly is null or p_anomaly < 0 or p_anomaly > 1").isEmpty()
    assert got.count() == features.where(F.col("timestamp") >= cut).count()
    verdicts = labels.groupBy("event_id").agg(F.max_by("is_anomaly", "labeled_at").alias("v")).where("v is not null")
    judged = got.join(features.select("event_id", "adjusted_risk_score"), "event_id").join(verdicts, "event_id").collect()
    learned, plain = (_auc([(r[name], r.v) for r in judged]) for name in ("p_anomaly", "adjusted_risk_score"))
    assert learned >= plain + 0.03, (learned, plain)
    assert abs(sum(r.p_anomaly for r in judged) - sum(r.v for r in judged)) / len(judged) < 0.05


def test_ranking_without_verdicts_gives_one_probability(spark):
    features = review_features(jobs.chain(spark, os.path.join(data_root(), "sf0.001")).suppressed)
    labels = spark.createDataFrame([], "event_id long, is_anomaly boolean, labeled_at timestamp")
    got = rank_for_review(features, labels, F.lit("2026-01-01").cast("timestamp"))
    assert {r.p_anomaly for r in got.collect()} == {0.5}
