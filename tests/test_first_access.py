"""First-time access against a plain-Python replay of the log."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from auditlake.operators.first_access import first_time_access
from auditlake.plans import jobs
from tests.conftest import data_root


def _replay(events, cohorts):
    """Go through the events in time order and remember who used what; those of one instant don't see each other."""
    seen, counts, want, waiting = set(), {}, {}, []
    for event_id, user, at, resource, ip in sorted(events, key=lambda e: e[2]):
        if user not in cohorts:
            continue
        if waiting and waiting[0][0] != at:
            for _, u, values in waiting:
                counts[u] = counts.get(u, 0) + 1
                seen.update((who, k, v) for who in (("user", u), ("cohort", cohorts[u])) for k, v in enumerate(values))
            waiting = []
        values = (resource or "unknown", ip or "unknown")
        cohort = cohorts[user]
        wide = cohort == "admin" or counts.get(user, 0) < 5
        whose = [("user", user)] + ([("cohort", cohort)] if wide and cohort is not None else [])
        want[event_id] = (wide, *(not any((who, k, v) in seen for who in whose) for k, v in enumerate(values)))
        waiting.append((at, user, values))
    return want


def test_equals_replay_of_made_up_log(spark, scratch):
    cohorts = {"a": "user", "b": "user", "c": "admin", "d": "admin", "e": None, "f": None, "idle": "user"}
    start = datetime(2025, 5, 1)
    events = [(k, ("a", "b", "c", "d", "e", "f", "stranger", None)[k * 7 % 8 if k % 3 else 0], start + timedelta(hours=k * 31 % 200 // 3),
               (None, "SIEM", "unknown", f"r{k % 11}")[k % 4], (f"10.0.0.{k % 23}", None)[k % 9 == 0]) for k in range(400)]
    log = spark.createDataFrame(events, "event_id long, user_id string, timestamp timestamp, resource string, source_ip string")
    profiles = spark.createDataFrame(list(cohorts.items()), "user_id string, privilege_level string")
    found = first_time_access(log, profiles, scratch + "/made-up")
    assert not [f for f in found.inputFiles() if "/users/" in f]  # events have met their users already
    got = {r.event_id: tuple(r)[1:] for r in found.collect()}
    assert got == _replay(events, cohorts)
    assert {flags[1:] for flags in got.values()} == {(True, True), (True, False), (False, True), (False, False)}
    assert first_time_access(log.limit(0), profiles, scratch + "/empty").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_replay_of_the_log(spark, name):
    folder = os.path.join(data_root(), name)
    a = jobs.clean_chain(spark, folder)
    cohorts = {r.user_id: r.privilege_level for r in a.profiles.collect()}
    events = [tuple(r) for r in a.events.select("event_id", "user_id", "timestamp", "resource", "source_ip").collect()]
    got = {r.event_id: tuple(r)[1:] for r in jobs.first_time_access(spark, folder).collect()}
    assert got == _replay(events, cohorts)
