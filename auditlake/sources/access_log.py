"""Ingest of the raw access log.

The collector's log is dirty: event times come in several ISO shapes or as
junk, records are re-sent and sometimes written twice. Ingest keeps every
usable record once (its earliest arrival), sends rows with unusable times to a
quarantine with a reason, and passes every other value through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.timeparse import parse_event_time
from auditlake.policy import ACCESS_LOG_COLUMNS
from auditlake.sources.tables import require_columns

CLEAN_EVENT_COLUMNS = ACCESS_LOG_COLUMNS + ("received_at",)
ID_WORDS = 2 ** 18  # of 64 bits each; with two million repeated ids, one in eight other records counts as repeated


@dataclass
class IngestedLog:
    events: DataFrame
    quarantine: DataFrame


def _quarantine_reason(raw_ts):
    return (F.when(raw_ts.isNull(), F.lit("timestamp is null"))
            .when(F.trim(raw_ts) == "", F.lit("timestamp is empty"))
            .otherwise(F.lit("timestamp is not a valid UTC date-time")))


def parse_access_log(raw: DataFrame) -> DataFrame:
    """Check the columns and add the parsed event time as ``_event_time`` (null when unusable)."""
    require_columns(raw, ACCESS_LOG_COLUMNS, "access_log")
    return raw.withColumn("_event_time", parse_event_time(F.col("timestamp").cast("string")))


def _place_of_id() -> tuple[Column, Column]:
    """The word, and the bit in it, that stand for an event_id."""
    place = F.pmod(F.xxhash64("event_id"), F.lit(64 * ID_WORDS))
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def repeated_id_bits(raw: DataFrame) -> DataFrame:
    """(_word, _bits): a table of bits of a fixed size at most, in which every id found more than once is marked.

    Only the ids are counted and shuffled.
    """
    word, bit = _place_of_id()
    ids = raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return ids.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))


def mark_repeated_ids(raw: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """The log with ``_repeated``: true for every record that has copies, and by chance for a few others.

    ``marks`` is what ``repeated_id_bits`` gives for this log, for callers that keep it. It can be broadcast however many
    ids are repeated.
    """
    word, bit = _place_of_id()
    marks = repeated_id_bits(raw) if marks is None else marks
    marked = raw.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    is_set = F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(F.lit(1).cast("bigint")) == 1
    return marked.withColumn("_repeated", F.coalesce(is_set, F.lit(False))).drop("_word", "_bits")


def keep_first_arrival(raw: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """One row per event_id: the usable copy with the earliest received_at.

    Most records arrive once. They pass as they are, neither sorted nor shuffled, and a report then reads only the
    columns that it needs. Among copies, a ``row_number`` over ``event_id`` ordered by arrival, then by every other
    value, picks one; the order is total, so the choice does not depend on input order or split. Because only the first
    row per id is kept, Spark inserts a partial ``WindowGroupLimit`` before the shuffle: every map partition forwards at
    most one copy of an id, so even a storm of re-sends of a single record is cut down before it reaches one task.
    """
    marked = mark_repeated_ids(raw, marks)
    value_cols = [c for c in raw.columns if c not in ("event_id", "timestamp")]
    columns = ["event_id", F.col("_event_time").alias("timestamp"), *value_cols]
    single = parse_access_log(marked.where(~F.col("_repeated")))
    copies = parse_access_log(marked.where("_repeated"))
    order_cols = (["received_at"] if "received_at" in value_cols else []) + \
        [c for c in value_cols if c != "received_at"] + ["_event_time"]
    # Unusable copies come last and are dropped afterwards; dropped before, the times of all records would be parsed here too.
    w = Window.partitionBy("event_id").orderBy(F.col("_event_time").isNull(), *[F.col(c).asc_nulls_first() for c in order_cols])
    first = copies.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1)
    return single.select(*columns).unionByName(first.select(*columns)).where(F.col("timestamp").isNotNull())


def ingest_access_log(raw: DataFrame, marks: DataFrame | None = None) -> IngestedLog:
    """Validate, parse, de-duplicate and quarantine the raw log (lazy); for ``marks`` see ``mark_repeated_ids``."""
    parsed = parse_access_log(raw)
    events = keep_first_arrival(raw, marks)
    base = [c for c in CLEAN_EVENT_COLUMNS if c in events.columns]
    extras = [c for c in events.columns if c not in base]
    events = events.select(*base, *extras)
    quarantine = (parsed.where(F.col("_event_time").isNull())
                  .withColumn("reason", _quarantine_reason(F.col("timestamp").cast("string")))
                  .drop("_event_time"))
    return IngestedLog(events=events, quarantine=quarantine)
