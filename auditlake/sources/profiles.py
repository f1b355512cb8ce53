"""Ingest of the identity/HR profile export.

Produces one clean profile per account: parsed dates, the grant list, a
boolean activity flag and tenure in months as of a reference instant. Ids
whose repeated rows disagree are rejected whole to a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.timeparse import next_utc_midnight, parse_date_utc, whole_days_between
from auditlake.policy import PROFILE_COLUMNS
from auditlake.sources.tables import require_columns

PROFILE_OUTPUT_COLUMNS = (
    "user_id", "username", "email", "department", "job_title", "privilege_level",
    "systems_access", "systems_access_list", "last_login", "days_inactive",
    "is_active", "hire_date", "tenure_months",
)

# White space of any kind at either end of a text.
AROUND = r"(?U)^\s+|\s+$"


@dataclass
class IngestedProfiles:
    profiles: DataFrame
    quarantine: DataFrame


def parse_grants(text: Column) -> Column:
    """Pipe-separated grants as an array: tokens stripped, empties dropped, order kept."""
    tokens = F.split(F.coalesce(text, F.lit("")), r"\|")
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, AROUND, ""))
    return F.filter(stripped, lambda t: t != "")


def parse_is_active(text: Column) -> Column:
    """False exactly when the text, without white space around it and case-folded, is 'false'."""
    return ~F.coalesce(F.lower(F.regexp_replace(text.cast("string"), AROUND, "")) == "false", F.lit(False))


def tenure_months(hire_date: Column, as_of: Column) -> Column:
    return F.round(whole_days_between(hire_date, as_of) / F.lit(30.0), 1)


def default_as_of(events: DataFrame) -> Column:
    """Midnight UTC after the latest event time, as a scalar subquery."""
    return events.agg(next_utc_midnight(F.max("timestamp"))).scalar()


def ingest_profiles(raw: DataFrame, as_of: Column) -> IngestedProfiles:
    """Validate and normalise the export; ``as_of`` is a timestamp expression."""
    require_columns(raw, PROFILE_COLUMNS, "user_profiles")
    if "email" not in raw.columns:
        raw = raw.withColumn("email", F.lit(None).cast("string"))
    cols = [c for c in raw.columns if c != "user_id"]
    packed = F.struct(*[F.col(c) for c in cols])
    # Identical repeats collapse to one row; ids whose rows differ have lo != hi.
    grouped = raw.groupBy("user_id").agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    agreed = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    conflicting = grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("user_id")
    clean = agreed.select("user_id", *[F.col(f"_lo.{c}").alias(c) for c in cols])
    hire = parse_date_utc(F.col("hire_date").cast("string"))
    profiles = clean.select(
        "user_id", "username", "email", "department", "job_title", "privilege_level",
        "systems_access",
        parse_grants(F.col("systems_access")).alias("systems_access_list"),
        parse_date_utc(F.col("last_login").cast("string")).alias("last_login"),
        F.col("days_inactive").try_cast("int").alias("days_inactive"),
        parse_is_active(F.col("is_active")).alias("is_active"),
        hire.alias("hire_date"),
        tenure_months(hire, as_of).alias("tenure_months"),
        *[c for c in cols if c not in PROFILE_OUTPUT_COLUMNS],
    )
    quarantine = (raw.join(conflicting, "user_id", "left_semi")
                  .withColumn("reason", F.lit("conflicting rows for user_id")))
    return IngestedProfiles(profiles=profiles, quarantine=quarantine)
