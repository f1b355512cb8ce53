"""Parsing of narration-model replies.

Replies are free text: JSON, often fenced or wrapped in prose, sometimes
truncated or mistyped. The candidate object is cut from the first '{' to the
last '}', parsed as a VARIANT, and each field's JSON type is checked with
``schema_of_variant`` -- all built-in expressions, no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_FIELDS = ("severity", "confidence", "narrative", "recommended_actions")


def reply_candidate(reply: Column) -> Column:
    """Text from the first '{' to the last '}' inclusive; null if either is missing."""
    first = F.instr(reply, "{")
    last = F.length(reply) - F.instr(F.reverse(reply), "}") + 1
    ok = (first > 0) & (F.instr(reply, "}") > 0) & (last >= first)
    return F.when(ok, F.substring(reply, first, last - first + 1))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def parse_reply(reply: Column) -> Column:
    """Struct (parse_ok, severity, confidence, narrative, recommended_actions) of one reply."""
    # The parser stops after the first value, so the candidate is read as the first of exactly two;
    # the second is a hash of the candidate, which can't occur in it.
    candidate = reply_candidate(reply)
    both = F.try_parse_json(F.concat(F.lit("["), candidate, F.lit(',"'), F.md5(candidate), F.lit('"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == F.md5(candidate)) & F.variant_get(both, "$[2]", "variant").isNull()
    v = F.when(whole, F.variant_get(both, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def absent(name):
        t = _field_type(v, name)
        return t.isNull() | (t == "VOID")

    narrative = F.try_variant_get(v, "$.narrative", "string")
    actions = F.try_variant_get(v, "$.recommended_actions", "array<string>")
    actions_type = _field_type(v, "recommended_actions")
    actions_ok = absent("recommended_actions") | (
        ((actions_type == "ARRAY<STRING>") | (actions_type == "ARRAY<VOID>"))
        & ~F.coalesce(F.exists(actions, lambda x: x.isNull()), F.lit(False)))
    ok = (is_object
          & F.coalesce(_field_type(v, "narrative") == "STRING", F.lit(False))
          & F.coalesce(F.length(narrative) > 0, F.lit(False))
          & (absent("severity") | F.coalesce(_field_type(v, "severity") == "STRING", F.lit(False)))
          & (absent("confidence") | (F.coalesce(_field_type(v, "confidence") == "BIGINT", F.lit(False))
                                      & F.try_variant_get(v, "$.confidence", "int").isNotNull()))
          & F.coalesce(actions_ok, F.lit(False)))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("parse_ok"),
        F.when(ok, F.try_variant_get(v, "$.severity", "string")).alias("severity"),
        F.when(ok, F.try_variant_get(v, "$.confidence", "int")).alias("confidence"),
        F.when(ok, narrative).alias("narrative"),
        F.when(ok, actions).alias("recommended_actions"),
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """One parsed row per (event_id, requested_at); recorded copies collapse to one."""
    one = replies.groupBy("event_id", "requested_at").agg(F.min("reply").alias("reply"))
    return one.select("event_id", "requested_at", parse_reply(F.col("reply")).alias("p")).select(
        "event_id", "requested_at", "p.*")
