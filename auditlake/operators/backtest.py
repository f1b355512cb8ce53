"""How flagging would have worked, had each month been scored with what was known at its start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.timeparse import utc_date
from auditlake.operators.enrich import enrich_events
from auditlake.operators.evaluation import latest_verdicts, rates
from auditlake.operators.labels import label_events
from auditlake.operators.scoring import habits_from_counts, score_events
from auditlake.operators.suppression import apply_suppression
from auditlake.policy import DEFAULT_POLICY, Policy


def _month(timestamp: Column) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def history_by_month(events: DataFrame) -> DataFrame:
    """Per user, a map from month and time class to the user's events of that class before that month.

    Only months in which the user has such events have an entry. The running sums are taken over monthly counts, so
    neither the months nor the history multiply the events.
    """
    tc = F.coalesce(F.col("time_classification"), F.lit("unknown"))
    monthly = events.where(F.col("user_id").isNotNull()).groupBy("user_id", tc.alias("tc"), _month(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("user_id", "tc").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    entries = monthly.select("user_id", F.struct(F.struct("month", "tc"), F.coalesce(before, F.lit(0))).alias("entry"))
    return entries.groupBy("user_id").agg(F.map_from_entries(F.collect_list("entry")).alias("_history"))


def rolling_backtest(events: DataFrame, users: DataFrame, analyst_labels: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per month and kind of truth, the quality of flagging with the habits known when the month began.

    ``users`` has the profiles and their ``_history`` from ``history_by_month``. With the truth 'derived', all events of
    a month count, with 'analyst' those with a verdict.
    """
    c = F.col
    enriched = enrich_events(events, users).withColumn("month", _month(c("timestamp")))
    known = F.try_element_at("_history", F.struct("month", c("time_classification").alias("tc")))
    enriched = habits_from_counts(enriched.withColumn("_tc_counts", F.create_map("time_classification", F.coalesce(known, F.lit(0)))).drop("_history"), policy)
    labelled = label_events(apply_suppression(score_events(enriched, policy), policy), policy)
    verdicts = latest_verdicts(analyst_labels).withColumnRenamed("is_anomaly", "verdict")
    judged = labelled.select("event_id", "month", (c("adjusted_risk_score") >= policy.flag_threshold).alias("p"),
                             F.coalesce("is_anomaly", F.lit(False)).alias("derived")).join(verdicts, "event_id", "left")
    cells = judged.groupBy("month", "p", "derived", "verdict").agg(F.count(F.lit(1)).alias("k"))
    truths = F.explode(F.array(F.struct(F.lit("derived").alias("truth"), c("derived").alias("y")), F.struct(F.lit("analyst").alias("truth"), c("verdict").alias("y"))))
    cells = cells.select("month", "p", "k", truths.alias("t")).select("month", "p", "k", "t.*")

    def count(condition):
        return F.coalesce(F.sum(F.when(condition, c("k"))), F.lit(0)).cast("bigint")
    p, y, seen = c("p"), c("y"), c("y").isNotNull()
    sums = cells.groupBy("month", "truth").agg(count(seen).alias("n"), count(seen & p).alias("flagged"), count(p & y).alias("tp"),
                                               count(p & ~y).alias("fp"), count(~p & y).alias("fn"))
    return sums.select("month", "truth", "n", "flagged", "tp", "fp", "fn", *rates())
