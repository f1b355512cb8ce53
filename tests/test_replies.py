"""Parsing of narration-model replies (the reply texts are made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditlake.operators.replies import parse_reply

GOOD = '{"severity": "HIGH", "confidence": 73, "narrative": "Bulk pull \\u00e9", "recommended_actions": ["a", "b"]}'


def _parse(spark, replies):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    return [r.p for r in df.orderBy("i").select(parse_reply(F.col("reply")).alias("p")).collect()]


def test_reply_shapes(spark):
    replies = [
        GOOD,
        "```json\n" + GOOD + "\n```",
        "Here is my assessment: " + GOOD + " Hope this helps.",
        GOOD[:40],
        "",
        None,
        '{"severity": "HIGH", "confidence": "high", "narrative": "x"}',
        '{"severity": "HIGH", "confidence": 73.0, "narrative": "x"}',
        '{"severity": "HIGH", "confidence": 73}',
        '{"narrative": ""}',
        '{"narrative": "only text"}',
        '{"narrative": "x", "recommended_actions": ["a", 1]}',
        '{"narrative": "x", "severity": 3}',
        '[{"narrative": "x"}]',
    ]
    got = _parse(spark, replies)
    ok = [p.parse_ok for p in got]
    assert ok == [True, True, True, False, False, False, False, False, False, False, True, False, False, True]
    assert got[0].severity == "HIGH" and got[0].confidence == 73 and got[0].narrative == "Bulk pull é"
    assert got[0].recommended_actions == ["a", "b"]
    assert got[10].severity is None and got[10].confidence is None and got[10].recommended_actions is None
    assert all(p.narrative is None for p, good in zip(got, ok) if not good)


def _brute_force(reply):
    """Plain-Python statement of the reply rules, used as the oracle."""
    import json
    none = (False, None, None, None, None)
    if reply is None:
        return none
    i, j = reply.find("{"), reply.rfind("}")
    if i < 0 or j < i:
        return none
    try:
        d = json.loads(reply[i:j + 1])
    except ValueError:
        return none
    if not isinstance(d, dict):
        return none
    sev, conf, text, acts = d.get("severity"), d.get("confidence"), d.get("narrative"), d.get("recommended_actions")
    ok = (isinstance(text, str) and text != "" and (sev is None or isinstance(sev, str))
          and (conf is None or (isinstance(conf, int) and not isinstance(conf, bool)))
          and (acts is None or (isinstance(acts, list) and all(isinstance(a, str) for a in acts))))
    return (True, sev, conf, text, acts) if ok else none


def test_recorded_replies_match_brute_force(spark):
    import os

    from auditlake.operators.replies import parse_replies
    from tests.conftest import data_root

    for name in ("sf0.001", "odd"):
        replies = spark.read.parquet(os.path.join(data_root(), name, "model_replies.parquet"))
        raw = {(r.event_id, r.requested_at): r.reply for r in replies.collect()}
        for r in parse_replies(replies).collect():
            acts = list(r.recommended_actions) if r.recommended_actions is not None else None
            got = (r.parse_ok, r.severity, r.confidence, r.narrative, acts)
            assert got == _brute_force(raw[(r.event_id, r.requested_at)]), (r.event_id, r.requested_at)
