"""Enrichment: every clean event joined to its account profile.

The join is a left equi-join on ``user_id``. The profile side is a dimension
table: when its written size is under the broadcast threshold the planner
broadcasts it, otherwise a sort-merge join runs and adaptive execution splits
skewed partitions (a single service account can hold a large share of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.sources.access_log import CLEAN_EVENT_COLUMNS

ENRICHED_COLUMNS = CLEAN_EVENT_COLUMNS + (
    "email", "department", "job_title", "privilege_level", "systems_access",
    "systems_access_list", "last_login", "days_inactive", "is_active", "hire_date",
    "tenure_months", "profile_missing",
)


def enrich_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join events to profiles, mark unmatched events and fill missing text with 'unknown'.

    Other columns of ``profiles``, such as time-class counts, are kept. Join them
    beforehand and write the result: adaptive execution splits a very busy account
    only if both sides of this join come straight from a shuffle.
    """
    right = profiles.drop("username").withColumn("_matched", F.lit(True))
    joined = events.join(right, "user_id", "left")
    missing = F.col("_matched").isNull()
    out = joined.withColumn("profile_missing", missing).drop("_matched")
    out = out.withColumn("systems_access_list",
                         F.coalesce(F.col("systems_access_list"), F.array().cast("array<string>")))
    out = out.withColumn("is_active", F.when(F.col("profile_missing"), F.lit(True)).otherwise(F.col("is_active")))
    string_cols = [f.name for f in out.schema.fields if isinstance(f.dataType, T.StringType)]
    out = out.fillna("unknown", subset=string_cols)
    ordered = [c for c in ENRICHED_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def enriched_view(enriched: DataFrame) -> DataFrame:
    """Only the published enriched columns (drops helper columns)."""
    return enriched.select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns])
