"""A stored table of scored events that is kept up to date as records arrive, without scoring the whole log again.

New events can make a time class habitual for their user, which lowers the scores of that user's older events. Nothing
else reaches back. So an update scores the new events and the older ones whose user and time class have just become
habitual, and rewrites only the parts of the table in which those lie.

The store has three tables, each partitioned by the number of the batch that brought the events: ``scored``, with a
further level of parts by user, ``usage`` (events per user and time class) and ``events``. A batch starts from what
earlier batches left there and writes ``events`` last. If it is interrupted, it can be applied again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.enrich import enrich_events
from auditlake.operators.scoring import SCORE_COLUMNS, score_events, time_class_usage
from auditlake.operators.suppression import SUPPRESSION_COLUMNS, apply_suppression
from auditlake.policy import DEFAULT_POLICY, Policy
from auditlake.session import new_run_folder
from auditlake.sources.access_log import ingest_access_log
from auditlake.sources.sinks import write_parquet

SCORED = ("event_id", *SCORE_COLUMNS, *SUPPRESSION_COLUMNS)
PARTS = 64


def _scores(events: DataFrame, profiles: DataFrame, habitual: str, policy: Policy) -> DataFrame:
    """(event_id, batch_id, part, scores): the scored columns of events as a struct, with the habits in a boolean column."""
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")  # of the user as logged; enrichment fills in missing ones
    enriched = enrich_events(events.withColumns({"habitual": F.col(habitual), "part": part}), profiles)
    return apply_suppression(score_events(enriched, policy), policy).select("event_id", "batch_id", "part", F.struct(*SCORED).alias("scores"))


def _together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each part together, so that it has few files."""
    return rows.hint("rebalance", "batch_id", "part")


def _replace(rows: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``rows`` has, and no others. Rows may come from the table itself: it changes once all are written."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "part").parquet(path)


def apply_arrivals(store: str, raw_log: DataFrame, profiles: DataFrame, batch_id: int, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bring the table under ``store`` up to date with newly received log rows, and return what changed.

    Batches are numbered from 0, which fills an empty store. The result has (event_id, change, old_score, new_score,
    alert): ``change`` is 'new' or 'restated', ``alert`` 'raised', 'withdrawn' or null. Copies of stored events are not
    new, so the same rows in a later batch change nothing. ``profiles`` must be those of the earlier batches.
    """
    spark, c = raw_log.sparkSession, F.col
    scored, usage, stored_events = (os.path.join(store, name) for name in ("scored", "usage", "events"))
    work = new_run_folder(spark, "arrivals")
    tc = F.coalesce("time_classification", F.lit("unknown"))
    fresh = ingest_access_log(raw_log).events
    if batch_id:
        older = spark.read.parquet(stored_events).where(c("batch_id") < batch_id)
        fresh = fresh.join(older.select("event_id"), "event_id", "left_anti")
    fresh = spark.read.parquet(write_parquet(fresh, os.path.join(work, "fresh")))
    new_usage = time_class_usage(fresh).select("user_id", "tc", "n")
    counts = new_usage.select("*", F.lit(0).alias("old"))
    if batch_id:
        known = spark.read.parquet(usage).where(c("batch_id") < batch_id)
        counts = counts.unionByName(known.select("user_id", "tc", "n", c("n").alias("old")))
    counts = counts.groupBy("user_id", "tc").agg(F.sum("n").alias("n"), F.sum("old").alias("old"))
    counts = counts.join(profiles.select("user_id"), "user_id", "left_semi").where(c("n") >= policy.habitual_min_count)
    habits = spark.read.parquet(write_parquet(counts, os.path.join(work, "habits"))).withColumn("time", c("tc"))

    now = fresh.withColumn("time", tc).join(habits.select("user_id", "time", F.lit(True).alias("is_habit")), ["user_id", "time"], "left")
    now = now.withColumns({"is_habit": F.coalesce("is_habit", F.lit(False)), "batch_id": F.lit(batch_id)}).drop("time")
    changes = _scores(now, profiles, "is_habit", policy).select(
        "*", F.lit("new").alias("change"), F.lit(None).cast("int").alias("old_score"))
    if batch_id:
        became = habits.where((c("old") > 0) & (c("old") < policy.habitual_min_count))
        touched = older.withColumn("time", tc).join(became, ["user_id", "time"], "left_semi").drop("time")
        both = touched.withColumns({"yes": F.lit(True), "no": F.lit(False)})
        before = _scores(both, profiles, "no", policy).select("event_id", c("scores").alias("old"))
        restated = _scores(both, profiles, "yes", policy).join(before, "event_id").where(c("scores") != c("old"))
        changes = changes.unionByName(restated.select(
            "event_id", "scores", "batch_id", "part", F.lit("restated").alias("change"), c("old.adjusted_risk_score").alias("old_score")))
    changes = spark.read.parquet(write_parquet(changes, os.path.join(work, "changes")))

    rows = _together(changes.select("scores.*", "batch_id", "part"))
    if batch_id:
        restated = changes.where("change = 'restated'")
        # The other rows of the parts to be rewritten. Each file holds rows of one part, so they aren't shuffled again.
        kept = spark.read.parquet(scored).where(c("batch_id") < batch_id).join(
            F.broadcast(restated.select("batch_id", "part").distinct()), ["batch_id", "part"], "left_semi")  # PARTS rows a batch at most
        rows = rows.unionByName(kept.join(restated.select("event_id"), "event_id", "left_anti"))
    _replace(rows, scored)
    write_parquet(new_usage, os.path.join(usage, f"batch_id={batch_id}"))
    write_parquet(fresh, os.path.join(stored_events, f"batch_id={batch_id}"))
    was, flagged = F.coalesce(c("old_score") >= policy.flag_threshold, F.lit(False)), c("new_score") >= policy.flag_threshold
    alert = F.when(flagged & ~was, "raised").when(was & ~flagged, "withdrawn")
    return changes.withColumn("new_score", c("scores.adjusted_risk_score")).select(
        "event_id", "change", "old_score", "new_score", alert.alias("alert"))
