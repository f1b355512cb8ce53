"""Jobs that depend on what was known when, compared with full runs and plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from auditlake.operators.surroundings import incident_surroundings
from auditlake.operators.upkeep import SCORED, apply_arrivals
from auditlake.plans import jobs
from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table
from tests.compare import diff, spark_rows
from tests.conftest import data_root
from tests.rows import frame


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.001")


def test_updated_scores_equal_a_full_run(spark, scratch, data):
    store = os.path.join(scratch, "store")
    cut = datetime(2025, 9, 1)
    report = {r.event_id: r for r in jobs.update_scored_events(spark, data, cut, store).collect()}
    stored = spark.read.parquet(os.path.join(store, "scored")).select(*SCORED)
    full = jobs.chain(spark, data).suppressed.select(*SCORED)
    assert not diff(spark_rows(stored), spark_rows(full))

    # What a run over the early rows alone had scored, with the profiles as they are now.
    raw, profiles = read_table(spark, data, "access_log"), jobs.chain(spark, data).profiles
    alone = os.path.join(scratch, "alone")
    assert apply_arrivals(alone, raw.where(F.col("received_at") < F.lit(cut)), profiles, 0).where("change != 'new'").isEmpty()
    old = {r.event_id: tuple(r) for r in spark.read.parquet(os.path.join(alone, "scored")).select(*SCORED).collect()}
    new = {r.event_id: tuple(r) for r in full.collect()}
    at = SCORED.index("adjusted_risk_score")
    want = {}
    for k, row in new.items():
        if row != old.get(k):
            before, after = old[k][at] if k in old else None, row[at]
            alert = "raised" if after >= 40 > (before or 0) else "withdrawn" if (before or 0) >= 40 > after else None
            want[k] = ("restated" if k in old else "new", before, after, alert)
    assert {k: tuple(r)[1:] for k, r in report.items()} == want
    assert {r.change for r in report.values()} == {"new", "restated"}

    # The stored table is rewritten in place, without a second copy of it.
    runs = os.path.join(checkpoint_root(spark), "auditlake-runs")
    updates = [os.listdir(os.path.join(runs, name)) for name in os.listdir(runs) if name.startswith("arrivals-")]
    assert updates and all(set(tables) == {"fresh", "habits", "changes"} for tables in updates)

    again = apply_arrivals(store, raw.where(F.col("received_at") >= F.lit(cut)), profiles, 1)  # as after an interruption
    assert {r.event_id for r in again.collect()} == set(report)
    assert apply_arrivals(store, raw, profiles, 2).isEmpty()
    assert not diff(spark_rows(spark.read.parquet(os.path.join(store, "scored")).select(*SCORED)), spark_rows(full))


def test_backtest_months_equal_scoring_against_history(spark, data):
    got = {(r.month, r.truth): r for r in jobs.rolling_backtest(spark, data).collect()}
    labels = {r.event_id: r.is_anomaly for r in jobs.label_events(spark, data).collect()}
    times = {r.event_id: r.timestamp for r in jobs.chain(spark, data).events.select("event_id", "timestamp").collect()}
    verdicts = {}
    for r in sorted(read_table(spark, data, "analyst_labels").collect(), key=lambda r: r.labeled_at):
        verdicts[r.event_id] = r.is_anomaly
    assert len(got) == 2 * len({(t.year, t.month) for t in times.values()})
    for month in (date(2025, 3, 1), date(2025, 11, 1)):
        start = datetime(month.year, month.month, 1)
        scored = jobs.score_against_history(spark, data, start).select("event_id", "adjusted_risk_score").collect()
        rows = [(r.event_id, r.adjusted_risk_score >= 40) for r in scored if times[r.event_id].month == month.month and times[r.event_id].year == 2025]
        for truth, label in (("derived", labels), ("analyst", verdicts)):
            cells = [(flag, label[k]) for k, flag in rows if label.get(k) is not None]
            r = got[month, truth]
            tp, fp, fn = (cells.count(x) for x in ((True, True), (True, False), (False, True)))
            assert (r.n, r.flagged, r.tp, r.fp, r.fn) == (len(cells), tp + fp, tp, fp, fn)
            assert r.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0)


def test_surroundings_equal_brute_force(spark):
    start, rows = datetime(2025, 5, 1), []
    for k in range(600):  # made-up events, many at one instant or exactly 72 hours apart
        rows.append({"timestamp": start + timedelta(hours=(k * 37) % 500 // 12 * 12), "user_id": ("a", "b", None)[k % 5 % 3],
                     "resource": (None, "SIEM", "BI_Tool", f"r{k % 7}")[k % 4], "status": ("failure", "Failure", "success")[k % 3],
                     "action": ("login", "export_data")[k % 2]})
    scored = frame(spark, rows).withColumn("adjusted_risk_score", F.when(F.col("event_id") % 4 == 0, 40).otherwise(39))
    found = incident_surroundings(scored)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1  # rows are sorted and held once
    got = {r.event_id: tuple(r)[1:] for r in found.collect()}
    by_user = defaultdict(list)
    for k, r in enumerate(rows, 1):
        by_user[r["user_id"]].append((k, r))
    want = {}
    for k, r in enumerate(rows, 1):
        if k % 4 == 0:
            near = [(j, o) for j, o in by_user[r["user_id"]] if j != k and r["user_id"] and abs(o["timestamp"] - r["timestamp"]) <= timedelta(hours=72)]
            want[k] = (len(near), sum(o["status"] == "failure" for _, o in near), sum(o["action"] == "export_data" for _, o in near),
                       sum(j % 4 == 0 for j, _ in near), len({o["resource"] for _, o in near} - {None}))
    assert got == want and any(n for n, *_ in want.values())
