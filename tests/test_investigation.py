"""Cases, access reviews, calibration, per-call narration and known sets on small tables with expected values."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from auditlake.operators.evaluation import calibrate_scores, eval_external, evaluation_summary
from auditlake.operators.investigation import incident_cases, peer_deviation, review_access_grants
from auditlake.plans import jobs
from tests.conftest import data_root

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _scored(spark, rows):
    """Rows of (event_id, user_id, hours after the start, score)."""
    return spark.createDataFrame([(e, u, START + timedelta(hours=h), s) for e, u, h, s in rows],
                                 "event_id long, user_id string, timestamp timestamp, adjusted_risk_score int")


def test_cases_join_incidents_up_to_72_hours_apart(spark):
    rows = [(1, "a", 0, 50), (2, "a", 72, 60), (3, "a", 144, 60), (4, "a", 217, 45), (5, "a", 100, 10),
            (6, None, 0, 40), (7, None, 1, 40), (8, "b", 0, 39),
            *[(100 + k, "busy", 48 * k, 41) for k in range(40)]]  # one case over several spans of 30 days
    cases = {r.top_event_id: (r.user_id, r.n_incidents, r.max_score) for r in incident_cases(_scored(spark, rows)).collect()}
    assert cases == {2: ("a", 3, 60), 4: ("a", 1, 45), 6: (None, 1, 40), 7: (None, 1, 40), 100: ("busy", 40, 41)}
    assert incident_cases(_scored(spark, [])).collect() == []


def test_access_review_compares_grants_with_use(spark):
    profiles = spark.createDataFrame([("a", ["SIEM", "PROD_DB", "SIEM"]), ("b", ["siem"]), ("c", None)],
                                     "user_id string, systems_access_list array<string>")
    events = spark.createDataFrame([("a", "SIEM", START), ("a", "SIEM", START + timedelta(1)), ("b", "SIEM", START),
                                    ("c", "HRIS", START), ("nobody", "SIEM", START)],
                                   "user_id string, resource string, timestamp timestamp")
    found = {(r.user_id, r.system): (r.granted, r.n_events, r.finding) for r in review_access_grants(profiles, events).collect()}
    assert found == {("a", "SIEM"): (True, 2, "in use"), ("a", "PROD_DB"): (True, 0, "unused grant"),
                     ("b", "SIEM"): (False, 1, "ungranted access")}


def _verdicts(spark, rows):
    return spark.createDataFrame([(e, v, START) for e, v in rows], "event_id long, is_anomaly boolean, labeled_at timestamp")


def test_calibrated_probabilities_never_fall(spark):
    scored = _scored(spark, [(k, "a", k, s) for k, s in enumerate([10, 10, 20, 20, 20, 30, 40])])
    verdicts = _verdicts(spark, [(0, True), (1, False), (2, False), (3, False), (4, True), (5, True), (6, None), (99, True)])
    found = {r.adjusted_risk_score: (r.n, r.n_anomalies, r.probability) for r in calibrate_scores(scored, verdicts).collect()}
    assert found == {10: (2, 1, pytest.approx(0.4)), 20: (3, 1, pytest.approx(0.4)), 30: (1, 1, pytest.approx(1.0))}
    assert calibrate_scores(scored, verdicts.limit(0)).collect() == []


def test_evaluation_summary_counts_every_tier(spark):
    labelled = spark.createDataFrame(
        [(1, 80, True, "CRITICAL"), (2, 10, True, "CRITICAL"), (3, 45, False, None), (4, 5, None, None), (5, 40, True, "HIGH")],
        "event_id long, adjusted_risk_score int, is_anomaly boolean, derived_severity string")
    verdicts = _verdicts(spark, [(1, True), (3, True), (4, False), (5, None), (77, False)])
    row = evaluation_summary(labelled, verdicts).first()
    assert (row.tp, row.fp, row.fn, row.tn, row.flagged, row.n) == (2, 1, 1, 1, 3, 5)
    assert (row.critical_anomalies, row.caught, row.critical_recall) == (2, 1, 0.5)
    assert (row.ext_n, row.ext_precision, row.ext_recall, row.ext_unmatched_labels) == (3, 1.0, 1.0, 1)
    none = eval_external(labelled.limit(0), verdicts.limit(0)).first()
    assert (none.n, none.precision, none.unmatched_labels) == (0, 0.0, 0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_deviation_from_peers_equals_brute_force(spark, name):
    folder = os.path.join(data_root(), name)
    a = jobs.chain(spark, folder)
    cohorts = {r.user_id: r.privilege_level for r in a.profiles.collect()}
    features = ("time_classification", "action", "resource_sensitivity", "resource")
    events = a.enriched.where("not profile_missing").select("user_id", *features).collect()
    mixes = [defaultdict(Counter) for _ in features]
    for row in events:
        for mix, value in zip(mixes, row[1:]):
            mix[row.user_id][value] += 1
    pools = [defaultdict(Counter) for _ in features]
    for mix, pool in zip(mixes, pools):
        for user, counts in mix.items():
            pool[cohorts[user]].update(counts)
    got = {r.user_id: tuple(r)[1:] for r in jobs.peer_deviation(spark, folder).collect()}
    assert got.keys() == mixes[0].keys()
    for user, (n_events, *deviations) in got.items():
        assert n_events == mixes[0][user].total()
        for mix, pool, deviation in zip(mixes, pools, deviations):
            whole, own = pool[cohorts[user]], mix[user]
            others = whole.total() - own.total()
            if cohorts[user] is None or not others:
                assert deviation is None
            else:
                want = sum(abs(own[v] / n_events - (whole[v] - own[v]) / others) for v in whole) / 2
                assert deviation == pytest.approx(want, abs=1e-9)


def test_deviation_without_peers_is_null(spark):
    """Made-up counts: two accounts with nothing in common, one alone in its cohort and one without any."""
    rows = [(user, cohort, feature, value, 2) for user, cohort, value in (("a", "user", "x"), ("b", "user", "y"), ("c", "admin", "x"), ("d", None, "x"))
            for feature in ("time_classification", "action", "resource_sensitivity", "resource")]
    counts = spark.createDataFrame(rows, "user_id string, cohort string, feature string, value string, n long")
    got = {r.user_id: tuple(r)[1:] for r in peer_deviation(counts).collect()}
    assert got == {"a": (2, 1, 1, 1, 1), "b": (2, 1, 1, 1, 1), "c": (2, None, None, None, None), "d": (2, None, None, None, None)}
