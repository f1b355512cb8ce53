"""Detection-quality metrics: flagging against derived labels and analyst verdicts.

Labels are columns on the scored rows (or joined by ``event_id``), so each tier
is one conditional aggregate with no per-row Python.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.policy import DEFAULT_POLICY, Policy


def flag_events(scored: DataFrame, threshold: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events whose adjusted score (raw score if there is none) reaches the threshold."""
    t = policy.flag_threshold if threshold is None else threshold
    score = "adjusted_risk_score" if "adjusted_risk_score" in scored.columns else "risk_score"
    return scored.where(F.col(score) >= t)


def flagged(policy: Policy = DEFAULT_POLICY, threshold: int | None = None):
    t = policy.flag_threshold if threshold is None else threshold
    return F.col("adjusted_risk_score") >= t


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _sum_where(condition) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("k"))), F.lit(0)).cast("bigint")


def _confusion_sums() -> list[Column]:
    """Confusion counts over groups of ``k`` events with the flag ``p`` and the label ``y``; without a flag none counts."""
    p, y = F.col("p"), F.col("y")
    sums = {"tp": p & y, "fp": p & ~y, "fn": ~p & y, "tn": ~p & ~y, "flagged": p, "n": p.isNotNull()}
    return [_sum_where(condition).alias(name) for name, condition in sums.items()]


def rates() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [_ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
            _ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def confusion(df: DataFrame, label: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """tp, fp, fn, tn, flagged, n, precision, recall, f1 of flagging vs a boolean label.

    Events are grouped by (flagged, label) first -- four groups -- so the score
    and label expressions run once per event before the tiny final sums.
    """
    cells = df.groupBy(flagged(policy).alias("p"), F.coalesce(F.col(label), F.lit(False)).alias("y")).agg(
        F.count(F.lit(1)).alias("k"))
    return cells.agg(*_confusion_sums()).select("*", *rates())


def severity_cells(labelled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(derived_severity, flagged, k): labelled events grouped once by label band and flag."""
    return labelled.groupBy(F.col("derived_severity").alias("d"), flagged(policy).alias("p")).agg(
        F.count(F.lit(1)).alias("k"))


def eval_derived(labelled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return confusion(labelled, "is_anomaly", policy)


def eval_critical_recall(labelled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    c = F.col
    cells = severity_cells(labelled, policy).where(c("d") == "CRITICAL")
    agg = cells.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("critical_anomalies"),
                    F.coalesce(F.sum(F.when(c("p"), c("k"))), F.lit(0)).cast("bigint").alias("caught"))
    return agg.select("critical_anomalies", "caught",
                      F.try_divide(c("caught").cast("double"), c("critical_anomalies").cast("double")).alias("recall"))


def eval_per_severity(labelled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """n, caught and recall for CRITICAL, HIGH and MEDIUM labels (always three rows)."""
    c = F.col
    cells = severity_cells(labelled, policy)
    aggs = []
    for sev in ("CRITICAL", "HIGH", "MEDIUM"):
        aggs += [F.coalesce(F.sum(F.when(c("d") == sev, c("k"))), F.lit(0)).cast("bigint").alias(f"n_{sev}"),
                 F.coalesce(F.sum(F.when((c("d") == sev) & c("p"), c("k"))), F.lit(0)).cast("bigint")
                 .alias(f"c_{sev}")]
    wide = cells.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(sev).alias("severity"), c(f"n_{sev}").alias("n"), c(f"c_{sev}").alias("caught"))
        for sev in ("CRITICAL", "HIGH", "MEDIUM")]))
    return (wide.select(rows.alias("r")).select("r.*")
            .select("severity", "n", "caught",
                    F.try_divide(c("caught").cast("double"), c("n").cast("double")).alias("recall")))


def latest_verdicts(analyst_labels: DataFrame) -> DataFrame:
    """Per event_id the verdict with the latest labeled_at (copies share that instant).

    ``max_by`` over a struct is a plain hash aggregate with map-side partial
    aggregation, so a record judged many times costs no sort.
    """
    return (analyst_labels.groupBy("event_id")
            .agg(F.max_by(F.struct("labeled_at", "is_anomaly"), "labeled_at").alias("v"))
            .select("event_id", F.col("v.is_anomaly").alias("is_anomaly")))


def eval_external(scored: DataFrame, analyst_labels: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confusion against the latest analyst verdicts, plus verdicts for unknown records."""
    verdicts = latest_verdicts(analyst_labels).where(F.col("is_anomaly").isNotNull())
    judged = verdicts.join(scored.select("event_id", flagged(policy).alias("p")), "event_id", "left")
    cells = judged.groupBy("p", F.col("is_anomaly").alias("y")).agg(F.count(F.lit(1)).alias("k"))
    return cells.agg(*_confusion_sums(), _sum_where(F.col("p").isNull()).alias("unmatched_labels")).select(
        "tp", "fp", "fn", "tn", "flagged", "n", *rates(), "unmatched_labels")


def calibrate_scores(scored: DataFrame, analyst_labels: DataFrame) -> DataFrame:
    """Per adjusted score: judged events, anomalies among them, and the probability of one, which never falls as scores rise."""
    verdicts = latest_verdicts(analyst_labels).where(F.col("is_anomaly").isNotNull())
    per_score = scored.select("event_id", "adjusted_risk_score").join(verdicts, "event_id").groupBy("adjusted_risk_score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("n_anomalies"))
    points = per_score.select("*", F.col("adjusted_risk_score").cast("double").alias("score"),
                              (F.col("n_anomalies") / F.col("n")).alias("rate"), F.col("n").cast("double").alias("weight"))
    if points.isEmpty():
        return per_score.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="probability").fit(points)
    return model.transform(points).select("adjusted_risk_score", "n", "n_anomalies", "probability")


def evaluation_summary(labelled: DataFrame, analyst_labels: DataFrame | None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All tiers in one row, with targets_met on tier 2; external columns null without labels."""
    c = F.col
    cells = labelled.groupBy(flagged(policy).alias("p"), F.coalesce(c("is_anomaly"), F.lit(False)).alias("y"),
                             (c("derived_severity") == "CRITICAL").alias("critical")).agg(F.count(F.lit(1)).alias("k"))
    sums = cells.agg(*_confusion_sums(), _sum_where(c("critical")).alias("critical_anomalies"),
                     _sum_where(c("critical") & c("p")).alias("caught"))
    out = sums.select("tp", "fp", "fn", "tn", "flagged", "n", *rates(), "critical_anomalies", "caught").select(
        "*", F.try_divide(c("caught").cast("double"), c("critical_anomalies").cast("double")).alias("critical_recall"),
        ((c("precision") >= policy.target_precision) & (c("recall") >= policy.target_recall)
         & (c("f1") >= policy.target_f1)).alias("targets_met"))
    if analyst_labels is None:
        ext = [F.lit(None).cast("bigint").alias("ext_n"), F.lit(None).cast("double").alias("ext_precision"),
               F.lit(None).cast("double").alias("ext_recall"), F.lit(None).cast("double").alias("ext_f1"),
               F.lit(None).cast("bigint").alias("ext_unmatched_labels")]
        return out.select("*", *ext)
    ext = eval_external(labelled, analyst_labels, policy).select(
        F.struct("n", "precision", "recall", "f1", "unmatched_labels").alias("e")).scalar()
    return out.select("*", ext.alias("e")).select(
        *out.columns, c("e.n").alias("ext_n"), c("e.precision").alias("ext_precision"),
        c("e.recall").alias("ext_recall"), c("e.f1").alias("ext_f1"),
        c("e.unmatched_labels").alias("ext_unmatched_labels"))


def threshold_sweep(labelled: DataFrame, policy: Policy = DEFAULT_POLICY, max_score: int = 100) -> DataFrame:
    """Metrics at every threshold 0..max_score and the selected operating point.

    Events are first reduced to counts per score (at most 101 rows); the
    counts at or above each threshold are then a running sum over that tiny
    table, so no event-level window or pairwise join is needed.
    """
    c = F.col
    spark = labelled.sparkSession
    y = F.coalesce(c("is_anomaly"), F.lit(False))
    score = F.least(F.greatest(c("adjusted_risk_score"), F.lit(0)), F.lit(max_score))
    per_score = labelled.groupBy(score.cast("int").alias("threshold")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    grid = spark.range(0, max_score + 1).select(c("id").cast("int").alias("threshold"))
    filled = grid.join(per_score, "threshold", "left").select(
        "threshold", F.coalesce(c("pos"), F.lit(0)).alias("pos"), F.coalesce(c("neg"), F.lit(0)).alias("neg"))
    above = Window.orderBy(c("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(c("threshold").desc()).rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing)
    m = filled.select(
        "threshold",
        F.sum("pos").over(above).cast("bigint").alias("tp"),
        F.sum("neg").over(above).cast("bigint").alias("fp"),
        (F.sum("pos").over(everything) - F.sum("pos").over(above)).cast("bigint").alias("fn"))
    m = m.select("threshold", "tp", "fp", "fn",
                 _ratio(c("tp"), c("tp") + c("fp")).alias("precision"),
                 _ratio(c("tp"), c("tp") + c("fn")).alias("recall"),
                 _ratio(2 * c("tp"), 2 * c("tp") + c("fp") + c("fn")).alias("f1"))
    ok = (c("precision") >= policy.target_precision) & (c("recall") >= policy.target_recall)
    w = Window.orderBy(F.when(ok, 0).otherwise(1), c("f1").desc(), c("threshold").asc())
    return (m.withColumn("_pick", F.row_number().over(w))
            .withColumn("selected", ok & (c("_pick") == 1)).drop("_pick").orderBy("threshold"))


def score_summary(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count, min, interpolated quartiles (truncated), max, raw bands and flags of risk_score.

    ``percentile`` is exact; over an integer score it keeps one counter per
    distinct value (at most 101), so it stays cheap at any row count.
    """
    c = F.col
    s = c("risk_score")
    agg = scored.agg(
        F.count(s).alias("n"), F.min(s).alias("min"),
        F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max(s).alias("max"),
        F.count_if(c("severity") == "CRITICAL").alias("n_critical"),
        F.count_if(c("severity") == "HIGH").alias("n_high"),
        F.count_if(c("severity") == "MEDIUM").alias("n_medium"),
        F.count_if(c("severity") == "LOW").alias("n_low"),
        F.count_if(s >= policy.flag_threshold).alias("n_flagged"))
    return agg.select(
        "n", c("min").cast("int").alias("min"),
        *[F.when(c("n") > 0, c("q")[i].cast("int")).alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        c("max").cast("int").alias("max"), "n_critical", "n_high", "n_medium", "n_low", "n_flagged")


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of the adjusted score by Greenwald-Khanna sketch (relative error 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = scored.agg(F.percentile_approx("adjusted_risk_score", qs, accuracy).alias("v"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v"))).alias("z")
                      ).select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("int").alias("value"))


def score_by_label(labelled: DataFrame, bin_width: int = 4, last_bin: int = 80) -> DataFrame:
    """Per label: zero-filled fixed-width histogram of adjusted scores, and the mean score."""
    c = F.col
    spark = labelled.sparkSession
    s = c("adjusted_risk_score")
    lab = F.coalesce(c("is_anomaly"), F.lit(False))
    top = last_bin + bin_width
    binned = F.when((s >= 0) & (s <= top), F.least(F.floor(s / bin_width) * bin_width, F.lit(last_bin)))
    counts = labelled.groupBy(lab.alias("is_anomaly"), binned.cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n"))
    means = labelled.groupBy(lab.alias("is_anomaly")).agg(F.avg(s).alias("mean_score"))
    grid = spark.createDataFrame([(lab_value, b) for lab_value in (True, False)
                                  for b in range(0, last_bin + 1, bin_width)], "is_anomaly boolean, bin_start int")
    return (grid.join(counts, ["is_anomaly", "bin_start"], "left")
            .join(means, "is_anomaly", "left")
            .select("is_anomaly", "bin_start", F.coalesce(c("n"), F.lit(0)).cast("bigint").alias("n"), "mean_score"))
