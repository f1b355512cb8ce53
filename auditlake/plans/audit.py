"""The batch audit chain: ingest, enrich, baseline, score, suppress and label.

``AuditChain`` builds every intermediate table lazily from the two raw inputs
and memoises each DataFrame, so one run reuses the same plan objects; nothing
is collected. ``write_users`` writes only the small table of users that the
events are joined to; a report that reads the events once needs no more.
``materialize`` also writes the clean inputs and reads them back, for runs
that use them several times.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.scoring import may_be_flagged
from auditlake.functions.timeparse import next_utc_midnight
from auditlake.operators.enrich import enrich_events, enriched_view
from auditlake.operators.evaluation import flag_events
from auditlake.operators.labels import label_events
from auditlake.operators.scoring import (counts_by_time_class, habits_from_counts, score_events, time_class_usage,
                                         user_time_counts)
from auditlake.operators.suppression import apply_suppression
from auditlake.policy import DEFAULT_POLICY, Policy
from auditlake.session import new_run_folder
from auditlake.sources.access_log import IngestedLog, ingest_access_log, repeated_id_bits
from auditlake.sources.profiles import IngestedProfiles, default_as_of, ingest_profiles
from auditlake.sources.sinks import write_parquet


class AuditChain:
    """Lazily built tables of one audit over a raw access log and profile export."""

    def __init__(self, raw_log: DataFrame, raw_profiles: DataFrame, as_of: Column | None = None,
                 policy: Policy = DEFAULT_POLICY):
        self.raw_log = raw_log
        self.raw_profiles = raw_profiles
        self._as_of = as_of
        self.policy = policy
        self._repeated_ids = None
        self._events_override = None
        self._profiles_override = None
        self.users = None

    # ------------------------------------------------------------------ ingest
    @cached_property
    def ingested_log(self) -> IngestedLog:
        return ingest_access_log(self.raw_log, self._repeated_ids)

    def write_repeated_ids(self, folder: str) -> AuditChain:
        """Write which ids the log has more than once, so that they aren't counted again each time the log is read."""
        spark = self.raw_log.sparkSession
        self._repeated_ids = spark.read.parquet(write_parquet(repeated_id_bits(self.raw_log), os.path.join(folder, "repeated_ids")))
        self.__dict__.pop("ingested_log", None)
        return self

    @property
    def events(self) -> DataFrame:
        return self._events_override if self._events_override is not None else self.ingested_log.events

    @cached_property
    def as_of(self) -> Column:
        return self._as_of if self._as_of is not None else default_as_of(self.events)

    @cached_property
    def ingested_profiles(self) -> IngestedProfiles:
        return ingest_profiles(self.raw_profiles, self.as_of)

    @property
    def profiles(self) -> DataFrame:
        return self._profiles_override if self._profiles_override is not None else self.ingested_profiles.profiles

    def write_users(self, folder: str) -> AuditChain:
        """Write the users that the events are joined to: profiles with the time classes of all their events.

        One pass over the log gives the counts and the last event time, on which the profiles' tenure depends.
        """
        spark = self.raw_log.sparkSession
        usage = spark.read.parquet(write_parquet(time_class_usage(self.events), os.path.join(folder, "usage")))
        as_of = self._as_of if self._as_of is not None else usage.agg(next_utc_midnight(F.max("latest"))).scalar()
        users = ingest_profiles(self.raw_profiles, as_of).profiles.join(counts_by_time_class(usage), "user_id", "left")
        self.users = spark.read.parquet(write_parquet(users, os.path.join(folder, "users")))
        self._profiles_override = self.users.drop("_tc_counts")
        return self

    def materialize(self, folder: str) -> AuditChain:
        """Write clean events, profiles and both quarantines; later tables read the written copies.

        Events are written first and read back, so the default ``as_of`` of the
        profile ingest is a cheap aggregate over the written table instead of
        a second de-duplication of the raw log.
        """
        spark = self.raw_log.sparkSession
        write_parquet(self.ingested_log.events, os.path.join(folder, "events"))
        write_parquet(self.ingested_log.quarantine, os.path.join(folder, "events_quarantine"))
        self._events_override = spark.read.parquet(os.path.join(folder, "events"))
        for name in ("as_of", "ingested_profiles"):
            self.__dict__.pop(name, None)
        write_parquet(self.ingested_profiles.profiles, os.path.join(folder, "profiles"))
        write_parquet(self.ingested_profiles.quarantine, os.path.join(folder, "profiles_quarantine"))
        self._profiles_override = spark.read.parquet(os.path.join(folder, "profiles"))
        for name in ("enriched_with_habits", "scored", "suppressed", "labelled"):
            self.__dict__.pop(name, None)
        return self

    def write_audit(self, folder: str) -> DataFrame:
        """Write the scored, suppressed and labelled events once and return the written table.

        Every later output of a run (CSV exports, metrics, narratives, roll-ups)
        reads this table instead of recomputing the chain.
        """
        spark = self.raw_log.sparkSession
        path = os.path.join(folder, "audit")
        write_parquet(self.labelled.drop("_tc_counts"), path)
        self.audit_written = spark.read.parquet(path)
        return self.audit_written

    def write_all(self, folder: str) -> DataFrame:
        """Materialize the inputs under ``folder/inputs`` and write the audit table under ``folder``."""
        self.materialize(os.path.join(folder, "inputs"))
        return self.write_audit(folder)

    # ------------------------------------------------------------------ enrich + habits
    def enriched_against(self, history_events: DataFrame | None = None) -> DataFrame:
        """Enriched events carrying tc_count/habitual from ``history_events`` (default: all events).

        Once the inputs are written, so is the table of users that the events are
        joined to: adaptive execution splits a very busy account only in a join
        whose both sides come straight from a shuffle.
        """
        if history_events is None and self.users is not None:
            return habits_from_counts(enrich_events(self.events, self.users), self.policy)
        counts = user_time_counts(self.events if history_events is None else history_events)
        users = self.profiles.join(counts, "user_id", "left")
        if self._profiles_override is not None:
            spark = self.raw_log.sparkSession
            users = spark.read.parquet(write_parquet(users, new_run_folder(spark, "users")))
        enriched = enrich_events(self.events, users)
        return habits_from_counts(enriched, self.policy)

    @cached_property
    def enriched_with_habits(self) -> DataFrame:
        return self.enriched_against(None)

    @property
    def enriched(self) -> DataFrame:
        return enriched_view(self.enriched_with_habits)

    # ------------------------------------------------------------------ score
    @cached_property
    def scored(self) -> DataFrame:
        return score_events(self.enriched_with_habits, self.policy)

    @cached_property
    def suppressed(self) -> DataFrame:
        return apply_suppression(self.scored, self.policy)

    @cached_property
    def flagged(self) -> DataFrame:
        """The flagged rows of ``suppressed``. Events that no profile could bring to the threshold aren't joined to users."""
        events = self.events.where(may_be_flagged(self.policy))
        enriched = habits_from_counts(enrich_events(events, self.users), self.policy)
        return flag_events(apply_suppression(score_events(enriched, self.policy), self.policy), policy=self.policy)

    @cached_property
    def labelled(self) -> DataFrame:
        """Scored, suppressed rows with the derived label columns."""
        return label_events(self.suppressed, self.policy)

    @property
    def suppressed_as_logged(self) -> DataFrame:
        """The same with null where the log names no user or resource, for reports that compare those."""
        logged = self.events.withColumn("_logged", F.struct("user_id", "resource"))
        enriched = habits_from_counts(enrich_events(logged, self.users), self.policy)
        scored = apply_suppression(score_events(enriched, self.policy), self.policy)
        return scored.withColumns({name: F.col(f"_logged.{name}") for name in ("user_id", "resource")}).drop("_logged")
