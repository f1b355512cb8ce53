"""The order in which analysts review new events, learned from their past verdicts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.evaluation import latest_verdicts
from auditlake.policy import DIMENSIONS

CATEGORIES = ("action", "resource", "resource_sensitivity", "status", "time_classification", "department", "privilege_level")
FEATURE_BUCKETS = 1024


def review_features(scored: DataFrame) -> DataFrame:
    """What the probability of an anomaly is learned from: an event's categories, two pairs of them, and its risk points."""
    c = F.col
    return scored.select("event_id", "timestamp", *CATEGORIES, *DIMENSIONS, "adjusted_risk_score",
                         F.concat_ws("|", c("action"), c("resource_sensitivity")).alias("action_on"),
                         F.concat_ws("|", c("action"), c("time_classification")).alias("action_at"))


def rank_for_review(features: DataFrame, analyst_labels: DataFrame, cut: Column) -> DataFrame:
    """Per event at or after ``cut``, the probability that analysts will call it an anomaly.

    ``features`` comes from ``review_features`` and is read twice. Only verdicts given before the cut are learned from;
    the latest of them counts. If they are all alike or there are none, every event gets their smoothed share of
    anomalies. Categories are hashed, so that new ones need no new model.
    """
    c = F.col
    new = features.where(c("timestamp") >= cut)
    known = latest_verdicts(analyst_labels.where(c("labeled_at") < cut)).where(c("is_anomaly").isNotNull())
    judged = features.join(known, "event_id").withColumn("label", c("is_anomaly").cast("double"))
    n, n_anomalies = judged.agg(F.count(F.lit(1)), F.count_if("is_anomaly")).first()
    if n_anomalies in (0, n):
        return new.select("event_id", F.lit((n_anomalies + 1) / (n + 2)).alias("p_anomaly"))
    inputs = [name for name in features.columns if name not in ("event_id", "timestamp")]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=FEATURE_BUCKETS)
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=0.001)]).fit(judged)
    return model.transform(new).select("event_id", vector_to_array("probability")[1].alias("p_anomaly"))
