"""Incident narratives: rule-based text, model replies with fallback, ranked lists.

The narration model is represented by its recorded replies (or any function
applied with ``narrate_by_calls``); every row whose reply is missing or
unusable falls back to the deterministic rule narrative, per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import text as X
from auditlake.functions.timeparse import utc_text
from auditlake.operators.event_ids import dense_positions
from auditlake.operators.evaluation import flag_events
from auditlake.operators.model_calls import call_model
from auditlake.operators.replies import parse_reply
from auditlake.policy import DEFAULT_POLICY, Policy

NARRATIVE_COLUMNS = ("llm_severity", "llm_confidence", "llm_narrative", "llm_recommended_actions",
                     "narrative_source")


def with_recommended_actions(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumn("recommended_actions", X.recommended_actions(
        c("anomaly_signals"), c("resource_sensitivity"), c("department"), c("resource")))


def rule_narratives(incidents: DataFrame) -> DataFrame:
    """Append the fallback llm_* columns to scored, enriched incident rows."""
    c = F.col
    acts = X.recommended_actions(c("anomaly_signals"), c("resource_sensitivity"), c("department"), c("resource"))
    return incidents.select(
        "*",
        F.coalesce(c("adjusted_severity"), c("severity")).alias("llm_severity"),
        X.rule_confidence(c("adjusted_risk_score")).alias("llm_confidence"),
        X.rule_narrative(c).alias("llm_narrative"),
        F.array_join(acts, " | ").alias("llm_recommended_actions"),
        F.lit("fallback").alias("narrative_source"),
    )


def _merge_reply(df: DataFrame) -> DataFrame:
    """Use the parsed reply in column ``_r`` when usable, else the rule narrative."""
    c = F.col
    fb = rule_narratives(df)
    use = F.coalesce(c("_r.parse_ok"), F.lit(False))
    return fb.select(
        *[x for x in df.columns if x != "_r"],
        F.when(use, c("_r.severity")).otherwise(c("llm_severity")).alias("llm_severity"),
        F.when(use, c("_r.confidence")).otherwise(c("llm_confidence")).alias("llm_confidence"),
        F.when(use, c("_r.narrative")).otherwise(c("llm_narrative")).alias("llm_narrative"),
        F.when(use, F.array_join(c("_r.recommended_actions"), " | ")).otherwise(c("llm_recommended_actions"))
        .alias("llm_recommended_actions"),
        F.when(use, F.lit("model")).otherwise(c("narrative_source")).alias("narrative_source"),
    )


def narrate_with_replies(incidents: DataFrame, replies: DataFrame) -> DataFrame:
    """Narrate incidents from recorded model replies (latest call per event), falling back per row.

    Incidents are read once. Replies are parsed before the join, as calls are made for incidents and hardly any
    reply belongs to another event.
    """
    latest = replies.groupBy("event_id").agg(F.max_by(F.struct("requested_at", "reply"), "requested_at")["reply"].alias("reply"))
    return _merge_reply(incidents.join(latest.select("event_id", parse_reply(F.col("reply")).alias("_r")), "event_id", "left"))


def narrate_by_calls(incidents: DataFrame, call: Callable[[dict], str], inputs: Sequence[str] = ("event_id", "prompt"),
                     record: str | None = None) -> DataFrame:
    """Narrate by calling a model once per incident; ``call`` is given the columns ``inputs`` and returns a reply text.

    A call that raises or returns nothing costs only its own incident: that row
    falls back to the rule narrative, has ``call_status`` 'failed' and keeps the
    ``error``. With a ``record`` (see ``call_model``), answered calls are never
    repeated. Without one, write the result before using it twice, since each
    recomputation repeats the calls.
    """
    answered = call_model(incidents, call, inputs, record)
    status = F.when(F.col("error").isNotNull(), "failed").when(F.col("_r.parse_ok"), "ok").otherwise("unusable")
    return _merge_reply(answered.withColumn("_r", parse_reply(F.col("reply"))).withColumn("call_status", status).drop("reply"))


def narrate_flagged(scored: DataFrame, replies: DataFrame | None, limit: int | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged events ranked by adjusted score desc then event_id, narrated, top ``limit`` if given.

    The limit is applied before narration (a top-k), so only the kept rows are
    narrated. Without a limit the rank comes from distributed dense positions of
    ids and scores alone, not a single-partition window; ``scored`` is then read
    twice and best comes from a written table.
    """
    c = F.col
    order = [c("adjusted_risk_score").desc(), c("event_id").asc()]
    flagged = flag_events(scored, policy=policy)
    if limit is not None:
        from pyspark.sql import Window
        top = flagged.orderBy(*order).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        ranks = dense_positions(flagged.select("event_id", "adjusted_risk_score"), order, "rank")
        ranked = flagged.join(ranks.select("event_id", (c("rank") + 1).alias("rank")), "event_id")
    narrated = narrate_with_replies(ranked, replies) if replies is not None else rule_narratives(ranked)
    return narrated


def prompt() -> Column:
    """The model prompt of an incident from the account, the event, the address note, score and signals.

    Needs enriched, scored rows plus ``ip_known``.
    """
    c = F.col
    grants = F.array_join(c("systems_access_list"), ", ")
    ip_note = F.when(c("ip_known"), F.lit("seen before in this user's history")).otherwise(
        F.lit("not seen before in this user's history"))
    return F.concat(
        F.lit("You are a security analyst reviewing one data-access event for insider risk.\n"),
        F.lit("Account: "), X.txt(c("username")), F.lit(" ("), X.txt(c("user_id")), F.lit("), "),
        X.txt(c("job_title")), F.lit(" in "), X.txt(c("department")), F.lit(", privilege "),
        X.txt(c("privilege_level")), F.lit(", days inactive "), X.txt(c("days_inactive")),
        F.lit(", active "), X.txt(c("is_active")), F.lit(", tenure months "), X.txt(c("tenure_months")),
        F.lit(", grants ["), grants, F.lit("].\n"),
        F.lit("Event: "), X.txt(c("action")), F.lit(" on "), X.txt(c("resource")), F.lit(" ("),
        X.txt(c("resource_sensitivity")), F.lit(" sensitivity), status "), X.txt(c("status")),
        F.lit(", at "), X.txt(utc_text(c("timestamp"))), F.lit(" ("), X.txt(c("time_classification")),
        F.lit("), from "), X.txt(c("source_ip")), F.lit(", an address "), ip_note, F.lit(".\n"),
        F.lit("Risk score: "), X.txt(c("adjusted_risk_score")), F.lit("/100. Signals: "),
        X.txt(c("anomaly_signals")), F.lit(".\n"),
        F.lit('Reply with JSON only: {"severity": "LOW|MEDIUM|HIGH|CRITICAL", "confidence": 0-100, '
              '"narrative": "...", "recommended_actions": ["..."]}'))


def build_prompts(incidents: DataFrame) -> DataFrame:
    """One model prompt per incident."""
    return incidents.select("event_id", prompt().alias("prompt"))


def report_tallies(narrated: DataFrame) -> DataFrame:
    """Narrated incidents counted by adjusted severity and by narrative source."""
    parts = narrated.select(F.explode(F.array(
        F.struct(F.lit("severity").alias("dimension"), F.col("adjusted_severity").alias("value")),
        F.struct(F.lit("narrative_source").alias("dimension"), F.col("narrative_source").alias("value")),
    )).alias("p")).select("p.*")
    return parts.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"))
