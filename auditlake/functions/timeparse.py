"""Time parsing and UTC rendering that do not depend on the session time zone.

Event times arrive as text. Only ISO-like texts are accepted, and they are
parsed with an explicit ``Z`` so the instant is the same whatever
``spark.sql.session.timeZone`` is. Rendering goes through a UTC wall-clock
``TIMESTAMP_NTZ`` for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts: date, space or 'T', time, 1-6 fraction digits, 'Z' or '+00:00'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$"
# Accepted calendar-date texts.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Timestamp for an accepted event-time text, else null (bad dates included)."""
    bare = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    iso_utc = F.concat(F.regexp_replace(bare, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(iso_utc))


def parse_date_utc(text: Column) -> Column:
    """UTC midnight of a 'YYYY-MM-DD' text, else null."""
    iso_utc = F.concat(text, F.lit("T00:00:00Z"))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(iso_utc))


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    It is counted from the epoch, because local time is ambiguous when clocks are set back.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wallclock(ts))


def utc_day_of_month(ts: Column) -> Column:
    return F.dayofmonth(utc_wallclock(ts))


def next_utc_midnight(ts: Column) -> Column:
    """Midnight UTC of the day after the instant."""
    return F.timestamp_seconds((F.unix_date(utc_date(ts)) + 1) * F.lit(86_400))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down (negative when end is earlier)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS+00:00', with '.ffffff' before the offset when micros are non-zero."""
    wall = utc_wallclock(ts)
    seconds = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(seconds, fraction, F.lit("+00:00"))
