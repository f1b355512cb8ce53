"""Sizes of known sets are worked out without a written copy of the log."""

from __future__ import annotations

import os
from datetime import datetime

from auditlake.plans import jobs
from auditlake.policy import ACCESS_LOG_COLUMNS, PROFILE_COLUMNS
from auditlake.session import checkpoint_root


def _run_folders(spark) -> set[str]:
    root = os.path.join(checkpoint_root(spark).removeprefix("file:"), "auditlake-runs")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_known_sets_are_counted_without_copying_the_log(spark, scratch):
    # Made-up accounts: an admin, who knows what all admins use, and a user with enough events to be judged alone.
    events = [("root", "10.0.0.1"), ("other", "10.0.0.2")] + [("busy", f"10.0.1.{k % 3}") for k in range(6)]
    log = [{**dict.fromkeys(ACCESS_LOG_COLUMNS, "x"), "event_id": k, "timestamp": f"2025-05-01T0{k}:00:00Z", "user_id": user,
            "source_ip": ip, "received_at": datetime(2025, 5, 2)} for k, (user, ip) in enumerate(events)]
    users = [{**dict.fromkeys(PROFILE_COLUMNS, "x"), "user_id": user, "privilege_level": level, "hire_date": "2024-01-01", "last_login": "2025-04-30"}
             for user, level in (("root", "admin"), ("other", "admin"), ("busy", "user"))]
    spark.createDataFrame(log).write.parquet(f"{scratch}/access_log.parquet")
    spark.createDataFrame(users).write.parquet(f"{scratch}/user_profiles.parquet")
    before = _run_folders(spark)
    got = {r.user_id: (r.uses_cohort, r.n_known_ips, r.n_known_resources) for r in jobs.known_set_sizes(spark, scratch).collect()}
    assert got == {"root": (True, 2, 1), "other": (True, 2, 1), "busy": (False, 3, 1)}
    assert {name.rsplit("-", 1)[0] for name in _run_folders(spark) - before} == {"users"}
