"""Approximate estimates within their bounds, partitioned results on rerun, and the incident report."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from auditlake.plans import jobs
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "odd")


def test_approx_distinct_counts_within_bounds(spark):
    data = _folder()
    approx = jobs.approx_dataset_overview(spark, data).collect()[0]
    events = jobs.chain(spark, data).events
    exact = events.agg(F.count_distinct("user_id"), F.count_distinct("username"), F.count_distinct("source_ip"),
                       F.count(F.lit(1))).collect()[0]
    assert approx.n_events == exact[3]
    for est, true in zip((approx.approx_distinct_users, approx.approx_distinct_usernames,
                          approx.approx_distinct_ips), exact[:3]):
        assert abs(est - true) <= 0.05 * true
    per_user = {r.user_id: r.approx_n_ips for r in jobs.approx_distinct_ips_per_user(spark, data).collect()}
    enriched = jobs.chain(spark, data).enriched.where(~F.col("profile_missing"))
    truth = {r.user_id: r.n for r in enriched.groupBy("user_id").agg(F.count_distinct("source_ip").alias("n")).collect()}
    assert set(per_user) == set(truth)
    assert all(abs(per_user[u] - n) <= max(1, 0.05 * n) for u, n in truth.items())


def test_approx_deciles_rank_bound(spark):
    data = _folder()
    scores = sorted(r[0] for r in jobs.chain(spark, data).suppressed.select("adjusted_risk_score").collect())
    n = len(scores)
    for row in jobs.approx_score_quantiles(spark, data).collect():
        lo = sum(1 for s in scores if s < row.value)
        hi = sum(1 for s in scores if s <= row.value)
        # Some rank of the value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= row.q * n <= hi + 0.01 * n


def test_partitioned_results_rerun_replaces_dates(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    target = os.path.join(scratch, "by_date")
    first = {r.event_date: r.n_events for r in jobs.write_partitioned_results(spark, data, target).collect()}
    second = {r.event_date: r.n_events for r in jobs.write_partitioned_results(spark, data, target).collect()}
    assert first == second
    stored = spark.read.parquet(target)
    assert stored.count() == jobs.chain(spark, data).events.count()
    assert stored.select("event_id").distinct().count() == stored.count()


def test_incident_report_files(spark):
    data = os.path.join(data_root(), "sf0.001")
    records = jobs.incident_report_run(spark, data)
    rows = records.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 25
    scores = [r.risk_score for r in rows]
    assert scores == sorted(scores, reverse=True)
    folder = os.path.dirname(records.inputFiles()[0].replace("file:", "").rstrip("/"))
    folder = folder[:folder.rfind("/records")] if "/records" in folder else os.path.dirname(folder)
    json_files = [os.path.join(folder, "report_json", f) for f in os.listdir(os.path.join(folder, "report_json"))
                  if f.endswith(".json")]
    parsed = [json.loads(line) for f in json_files for line in open(f)]
    assert len(parsed) == len(rows) and all("suppression" in p for p in parsed)
    md_dir = os.path.join(folder, "report_md")
    text = "".join(open(os.path.join(md_dir, f)).read() for f in sorted(os.listdir(md_dir)) if f.startswith("part-"))
    assert text.startswith("# Insider-threat incident report")
    assert text.count("\n## ") == len(rows)


def test_latency_quantiles_rank_bound(spark):
    data = _folder()
    replies = spark.read.parquet(os.path.join(data, "model_replies.parquet"))
    calls = replies.dropDuplicates(["event_id", "requested_at"]).where(F.col("latency_ms").isNotNull())
    by_model = {}
    for r in calls.select("model", "latency_ms").collect():
        by_model.setdefault(r.model, []).append(r.latency_ms)
    got = jobs.model_latency_quantiles(spark, data).collect()
    assert {r.model for r in got} == set(by_model)
    for r in got:
        values = sorted(by_model[r.model])
        n = len(values)
        assert r.n_replies == n
        for q, v in ((0.5, r.p50_latency_ms), (0.9, r.p90_latency_ms), (0.99, r.p99_latency_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - max(1, 0.001 * n) <= q * n <= hi + max(1, 0.001 * n)


def test_prompts_one_per_incident(spark):
    data = _folder()
    prompts = jobs.build_prompts(spark, data)
    flagged = jobs.flag_events(spark, data)
    assert prompts.count() == flagged.count() == prompts.select("event_id").distinct().count()
    scored = {r.event_id: r for r in jobs.chain(spark, data).suppressed.select(
        "event_id", "username", "adjusted_risk_score", "resource").collect()}
    for r in prompts.limit(200).collect():
        s = scored[r.event_id]
        assert f"Account: {s.username} " in r.prompt
        assert f"Risk score: {s.adjusted_risk_score}/100" in r.prompt and s.resource in r.prompt
        assert r.prompt.rstrip().endswith('"recommended_actions": ["..."]}')


def test_exports_of_all_events_are_compressed(spark):
    a = jobs.run_score_and_suppress(spark, _folder())
    exported = spark.read.csv(os.path.join(a.folder, "scored_csv"), header=True)
    assert exported.count() == a.suppressed_written.count()
    assert all(name.endswith(".csv.gz") for name in exported.inputFiles())


def test_dates_of_a_fresh_table_come_from_the_table_alone(spark):
    dates = jobs.write_partitioned_results(spark, os.path.join(data_root(), "sf0.001"))
    assert not [f for f in dates.inputFiles() if "access_log" in f]
    assert sum(r.n_events for r in dates.collect()) == jobs.chain(spark, os.path.join(data_root(), "sf0.001")).events.count()
