"""Ad-hoc scoring defaults and rejection, the run comparison, and the model-call fallback."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditlake.operators.adhoc import adhoc_score
from auditlake.operators.compare import diff_runs
from auditlake.operators.model_calls import call_model
from auditlake.operators.narratives import narrate_by_calls, rule_narratives
from auditlake.operators.scoring import score_events
from auditlake.operators.suppression import apply_suppression
from tests.rows import frame

ADHOC_SCHEMA = ("request_id long, submitted_at timestamp, timestamp string, action string, resource string, "
                "resource_sensitivity string, status string, time_classification string, source_ip string, "
                "user_id string, username string, department string, job_title string, privilege_level string, "
                "systems_access string, days_inactive int, is_active boolean, tenure_months double")


def test_adhoc_defaults_and_rejection(spark):
    blank = [None] * 16
    rows = [(1, None, *blank), (1, None, *blank), (2, None, "not a time", *blank[1:]),
            (3, None, "2026-01-28 10:00:00", *blank[1:9], "Finance", *blank[10:])]
    df = spark.createDataFrame(rows, ADHOC_SCHEMA)
    result = adhoc_score(df, F.lit("2026-03-01 00:00:00").cast("timestamp"))
    got = {r.request_id: r for r in result.scored.collect()}
    assert set(got) == {1, 3}
    r = got[1]
    assert (r.dim1_time, r.dim2_action_sensitivity, r.dim3_resource, r.dim4_stale, r.dim5_privilege) == (
        20, 20, 25, 0, 0)
    assert r.risk_score == 65 and r.severity == "CRITICAL" and r.confidence == 82 and r.suppression is None
    assert r.narrative_source == "fallback" and len(r.recommended_actions) == 3
    assert got[3].severity == "HIGH" and got[3].suppression.startswith("Month-end")
    assert [x.request_id for x in result.rejected.collect()] == [2]


def test_diff_runs_against_brute_force(spark):
    left = spark.createDataFrame([(1, 10, "a"), (2, 20, None), (3, 30, "c"), (4, 40, "d")], "event_id long, x int, y string")
    right = spark.createDataFrame([(1, 10, "a"), (2, 21, "b"), (3, 30, None), (5, 50, "e")], "event_id long, x int, y string")
    got = {r.column_name: tuple(r)[1:] for r in diff_runs(left, right).collect()}
    assert got == {"x": (1, 2, "20", "21"), "y": (2, 2, None, "b"), "__rows__": (2, 4, None, None)}


def test_model_function_with_fallback(spark):
    flagged = apply_suppression(score_events(frame(spark, [
        {"time_classification": "night", "action": "export_data", "resource": "HRIS"},
        {"time_classification": "night", "action": "export_data", "resource": "SIEM"},
        {"time_classification": "night", "action": "export_data", "resource": "SIEM"}])))
    prompts = flagged.withColumn("prompt", F.concat(F.lit("event "), F.col("event_id").cast("string")))

    def model(incident: dict) -> str:
        # Made-up replies for the test: one usable, one truncated, and a failure for any other event.
        return {"event 1": '{"narrative": "ok", "confidence": 90}', "event 2": '{"narr'}[incident["prompt"]]

    narrated = narrate_by_calls(prompts, model)
    assert "Join" not in narrated._jdf.queryExecution().optimizedPlan().toString()  # answers stay with their incidents
    got = {r.event_id: r for r in narrated.collect()}
    assert got[1].narrative_source == "model" and got[1].llm_narrative == "ok" and got[1].llm_confidence == 90
    fallback = {r.event_id: r for r in rule_narratives(prompts).collect()}
    assert got[2].narrative_source == "fallback" and got[2].llm_narrative == fallback[2].llm_narrative
    assert {e: r.call_status for e, r in got.items()} == {1: "ok", 2: "unusable", 3: "failed"}
    assert got[1].error is None and "event 3" in got[3].error and got[3].llm_narrative == fallback[3].llm_narrative


def test_answered_calls_are_not_repeated(spark, scratch):
    asked = spark.range(100).select(F.col("id").alias("event_id")).coalesce(1)
    calls, record = os.path.join(scratch, "calls"), "file:" + os.path.join(scratch, "record")
    os.makedirs(calls)

    def model(incident: dict) -> str:
        """Answers made up for the test: 50 always fails, and 70 takes its whole task down once."""
        k = incident["event_id"]
        with open(os.path.join(calls, str(k)), "a") as log:
            log.write("x")
            if k == 70 and log.tell() == 1:
                raise KeyboardInterrupt("made up: the task ends here")
        return None if k == 50 else f"reply {k}"

    def n_calls() -> dict[int, int]:
        return {int(k): os.path.getsize(os.path.join(calls, k)) for k in os.listdir(calls)}

    with pytest.raises(Exception, match="made up"):
        call_model(asked, model, ["event_id"], record).collect()
    for more in (0, 1):  # only the failed call is made again
        got = {r.event_id: (r.reply, r.error) for r in call_model(asked, model, ["event_id"], record).collect()}
        assert got == {k: (f"reply {k}", None) if k != 50 else (None, "the model gave no reply") for k in range(100)}
        counts = n_calls()
        assert counts.pop(70) == 2 and counts.pop(50) == 2 + more and set(counts.values()) == {1}

    # A task that is repeated within a run finds what its first attempt was told.
    rows = call_model(asked.withColumn("event_id", F.col("event_id") + 1000), model, ["event_id"], record)
    first, second = rows.collect(), rows.collect()
    assert sorted(first) == sorted(second) and n_calls()[1000] == n_calls()[1099] == 1
