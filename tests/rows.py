"""Builders of small hand-made audit rows for rule tests (all values are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("resource_sensitivity", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("time_classification", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("privilege_level", T.StringType()),
    T.StructField("systems_access_list", T.ArrayType(T.StringType())),
    T.StructField("days_inactive", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("tenure_months", T.DoubleType()),
    T.StructField("profile_missing", T.BooleanType()),
    T.StructField("habitual", T.BooleanType()),
])

BASE = {
    "event_id": 1, "timestamp": dt.datetime(2026, 4, 15, 10, 0, 0), "user_id": "U1", "username": "user.one",
    "action": "login", "resource": "PROD_DB", "resource_sensitivity": "high", "status": "success",
    "source_ip": "10.0.0.1", "time_classification": "business_hours", "department": "Engineering",
    "job_title": "Engineer", "privilege_level": "user", "systems_access_list": ["PROD_DB"], "days_inactive": 0,
    "is_active": True, "tenure_months": 24.0, "profile_missing": False, "habitual": False,
}


def frame(spark, rows):
    """DataFrame of BASE rows with per-row overrides; event ids default to 1..n."""
    records = []
    for i, over in enumerate(rows, start=1):
        r = dict(BASE, event_id=i)
        r.update(over)
        records.append(tuple(r[f.name] for f in ENRICHED_SCHEMA.fields))
    return spark.createDataFrame(records, ENRICHED_SCHEMA)
