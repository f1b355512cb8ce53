"""What else a user did around each flagged incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.evaluation import flag_events
from auditlake.policy import DEFAULT_POLICY, Policy

COUNTS = ("n_events", "n_failures", "n_exports", "n_flagged")


def incident_surroundings(scored: DataFrame, hours: int = 72, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per flagged event, the same user's other events at most ``hours`` before or after it, both limits included.

    ``scored`` comes from a written table and has null where the log has no user or resource; an event without a user
    has no surroundings. Time is cut into spans as long as the search reaches, so that an incident needs all of its own
    span, the end of the one before and the beginning of the next. Running counts within one user's span give those
    parts. So a busy account's events are neither paired with each other nor brought together in one task.
    """
    c = F.col
    reach = hours * 3_600_000_000
    events = scored.where(c("user_id").isNotNull()).select(
        "event_id", "user_id", "resource", F.unix_micros("timestamp").alias("at"), F.lit(1).alias("n_events"),
        F.coalesce(c("status") == "failure", F.lit(False)).cast("int").alias("n_failures"),
        F.coalesce(c("action") == "export_data", F.lit(False)).cast("int").alias("n_exports"),
        (c("adjusted_risk_score") >= policy.flag_threshold).cast("int").alias("n_flagged")).withColumn("span", F.floor(c("at") / reach))
    incidents = events.where("n_flagged = 1")
    # A mark asks for the events after a time in the span before, for all of its own span, or for those up to a time in the next.
    marks = incidents.select("event_id", "user_id", "resource", F.explode(F.array(*[
        F.struct((c("span") + k).alias("span"), (c("at") + k * reach).alias("at"), F.lit(k).alias("side")) for k in (-1, 0, 1)])).alias("mark"))
    marks = marks.select("event_id", "user_id", "resource", "mark.*")

    # At one instant, marks of the span before come first and those of the next span last, so that both limits count.
    # Whole spans are summed in the same order, as a task would otherwise hold its rows sorted twice.
    in_order = Window.partitionBy("user_id", "span").orderBy("at", F.coalesce("side", F.lit(0)))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_span = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = events.drop("resource").unionByName(marks.drop("resource"), allowMissingColumns=True)

    def part(name):
        here, whole = (F.coalesce(F.sum(name).over(w), F.lit(0)) for w in (so_far, own_span))
        return F.when(c("side") == -1, whole - here).when(c("side") == 0, whole).otherwise(here).alias(name)
    counted = rows.select("event_id", "side", *map(part, COUNTS)).where(c("side").isNotNull())
    counted = counted.groupBy("event_id").agg(*(F.sum(name).alias(name) for name in COUNTS))

    held = events.where(c("resource").isNotNull()).groupBy("user_id", "span", c("resource").alias("other")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    itself = F.coalesce(c("other") == c("resource"), F.lit(False)).cast("int")
    near = F.when(c("side") == -1, c("last") >= c("at")).when(c("side") == 0, c("n") > itself).otherwise(c("first") <= c("at"))
    resources = marks.join(held, ["user_id", "span"]).where(near).groupBy("event_id").agg(F.count_distinct("other").alias("n_resources"))

    own = {"n_events": F.lit(1), "n_failures": c("i.n_failures"), "n_exports": c("i.n_exports"), "n_flagged": F.lit(1)}
    found = incidents.alias("i").join(counted.alias("s"), "event_id").select("event_id", *((c(f"s.{k}") - v).alias(k) for k, v in own.items()))
    return flag_events(scored, policy=policy).select("event_id").join(found, "event_id", "left").join(resources, "event_id", "left").select(
        "event_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in (*COUNTS, "n_resources")))
