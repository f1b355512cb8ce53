"""Ingest of the raw log and profile export on hand-built rows (all values are invented)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlake.sources.access_log import ingest_access_log, mark_repeated_ids
from auditlake.sources.profiles import ingest_profiles
from auditlake.sources.tables import MissingColumnsError

LOG_SCHEMA = ("event_id long, timestamp string, user_id string, username string, action string, resource string, "
              "resource_sensitivity string, status string, source_ip string, time_classification string, "
              "received_at timestamp")


def _log_row(event_id, ts, received, user="U1"):
    return (event_id, ts, user, "u", "login", "HRIS", "low", "success", "10.0.0.1", "night", received)


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "x")], "event_id long, timestamp string")
    with pytest.raises(MissingColumnsError) as err:
        ingest_access_log(df)
    assert err.value.missing == ["user_id", "username", "action", "resource", "resource_sensitivity", "status",
                                 "source_ip", "time_classification"]


def test_timestamp_forms_and_quarantine(spark):
    r0 = dt.datetime(2025, 5, 1)
    rows = [
        _log_row(1, "2025-06-05 17:19:41", r0),
        _log_row(2, "2025-06-05T17:19:41.5", r0),
        _log_row(3, "2025-06-05T17:19:41.123456Z", r0),
        _log_row(4, "2025-06-05 17:19:41+00:00", r0),
        _log_row(5, "2025-02-30 10:00:00", r0),
        _log_row(6, "2025-06-05 24:00:00", r0),
        _log_row(7, "N/A", r0),
        _log_row(8, "", r0),
        _log_row(9, None, r0),
        _log_row(10, "2025-06-05 17:19:41.1234567", r0),
        _log_row(11, "2025-06-05 17:19:41-05:00", r0),
    ]
    out = ingest_access_log(spark.createDataFrame(rows, LOG_SCHEMA))
    micros = {r.event_id: r.us for r in out.events.select("event_id", F.unix_micros("timestamp").alias("us")).collect()}
    base = int(dt.datetime(2025, 6, 5, 17, 19, 41, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == {1: base, 2: base + 500_000, 3: base + 123_456, 4: base}
    reasons = {r.event_id: r.reason for r in out.quarantine.collect()}
    assert set(reasons) == {5, 6, 7, 8, 9, 10, 11}
    assert reasons[9] == "timestamp is null" and reasons[8] == "timestamp is empty"


def test_first_arrival_wins_and_order_does_not_matter(spark):
    rows = [
        _log_row(1, "2025-06-05 10:00:00", dt.datetime(2025, 6, 6)),
        _log_row(1, "2025-06-05 10:00:00", dt.datetime(2025, 6, 5, 10, 1)),
        _log_row(1, "2025-06-05 10:00:00", dt.datetime(2025, 6, 5, 10, 1)),
        _log_row(2, "bad", dt.datetime(2025, 6, 5)),
        _log_row(2, "2025-06-05 11:00:00", dt.datetime(2025, 6, 7)),
    ]
    for ordering in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordering, LOG_SCHEMA).repartition(3)
        got = {r.event_id: r.received_at for r in ingest_access_log(df).events.collect()}
        assert got == {1: dt.datetime(2025, 6, 5, 10, 1), 2: dt.datetime(2025, 6, 7)}


PROFILE_SCHEMA = ("user_id string, username string, email string, department string, job_title string, "
                  "privilege_level string, systems_access string, last_login string, days_inactive int, "
                  "is_active string, hire_date string")


def test_profiles(spark):
    rows = [
        ("U1", "a", None, "IT", "Eng", "admin", " PROD_DB || siem |SIEM| ", "2026-02-01", 5, " False ", "2025-12-03"),
        ("U1", "a", None, "IT", "Eng", "admin", " PROD_DB || siem |SIEM| ", "2026-02-01", 5, " False ", "2025-12-03"),
        ("U2", "b", None, "HR", "Eng", "user", None, None, None, None, "2026-03-05"),
        ("U3", "c", None, "HR", "Eng", "user", "  ", "bad", 1, "TRUE", None),
        ("U4", "d", None, "HR", "Eng", "user", "AD", "2026-01-01", 1, "true", "2020-01-01"),
        ("U4", "d", None, "Sales", "Eng", "user", "AD", "2026-01-01", 1, "true", "2020-01-01"),
    ]
    as_of = F.lit("2026-03-01 00:00:00").cast("timestamp")
    out = ingest_profiles(spark.createDataFrame(rows, PROFILE_SCHEMA), as_of)
    got = {r.user_id: r for r in out.profiles.collect()}
    assert set(got) == {"U1", "U2", "U3"}
    assert got["U1"].systems_access_list == ["PROD_DB", "siem", "SIEM"]
    assert got["U1"].is_active is False and got["U2"].is_active is True and got["U3"].is_active is True
    assert got["U2"].systems_access_list == [] and got["U3"].systems_access_list == []
    assert got["U1"].tenure_months == 2.9  # 88 days
    assert got["U2"].tenure_months == -0.1  # hired after the reference date
    assert got["U3"].tenure_months is None and got["U3"].last_login is None
    assert {r.user_id for r in out.quarantine.collect()} == {"U4"}


def test_only_repeated_records_are_set_apart(spark):
    """Records that came once are neither sorted nor shuffled, whether their times are usable or not."""
    early, late = dt.datetime(2025, 6, 5), dt.datetime(2025, 6, 6)
    once = [_log_row(i, "2025-06-05 10:00:00" if i % 10 else "bad", early) for i in range(1000)]
    copies = [_log_row(2000, "bad", early, "U2"), _log_row(2000, "2025-06-05 11:00:00", late, "U4"),
              _log_row(2000, "2025-06-05 11:00:00", late, "U3"), _log_row(None, "2025-06-05 12:00:00", late), _log_row(None, "bad", early)]
    log = spark.createDataFrame(once + copies, LOG_SCHEMA)
    marked = mark_repeated_ids(log).where("_repeated").select("event_id").collect()
    assert sorted(str(r.event_id) for r in marked) == ["2000"] * 3 + ["None"] * 2
    events = {r.event_id: r.user_id for r in ingest_access_log(log).events.collect()}
    assert events == {i: "U1" for i in range(1000) if i % 10} | {2000: "U3", None: "U1"}
