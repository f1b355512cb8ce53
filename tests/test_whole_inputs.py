"""Reports and streams see all rows of the log, however it is stored; replies and times in unusual cases."""

import os

from pyspark.sql import functions as F

from auditlake.functions.timeparse import utc_text
from auditlake.operators.replies import parse_reply
from auditlake.plans import jobs
from tests.conftest import data_root


def test_log_in_parts_and_later_rows(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    log = spark.read.parquet(f"{source}/access_log.parquet")
    spark.read.parquet(f"{source}/user_profiles.parquet").write.parquet(f"{scratch}/user_profiles.parquet")
    log.repartition(3).write.parquet(f"{scratch}/access_log.parquet")
    n = jobs.ingest_access_logs(spark, scratch).count()
    assert jobs.stream_ingest_access_logs(spark, scratch).count() == n == jobs.stream_ingest_access_logs(spark, source).count()
    assert jobs.severity_distribution(spark, scratch).agg(F.sum("n")).first()[0] == n
    log.withColumn("event_id", -1 - F.col("event_id")).write.mode("append").parquet(f"{scratch}/access_log.parquet")
    assert jobs.severity_distribution(spark, scratch).agg(F.sum("n")).first()[0] == 2 * n


def test_replies_with_more_than_one_value(spark):
    # Made-up replies.
    texts = ['{"narrative":"x"}', 'So: {"narrative":"x"} and {"b":1}', '{"narrative":"x"}, {"b":1}', '{"narrative":"x"} ,"end"] }',
             '{"narrative":"x","confidence":99999999999}', '{"narrative":"x","confidence":9}']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, reply string")
    got = {r.k: r.ok for r in rows.select("k", parse_reply(F.col("reply")).getField("parse_ok").alias("ok")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}


def test_utc_text_in_the_hour_that_repeats(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in spark.range(1762061400, 1762070400, 3600).select(utc_text(F.timestamp_seconds("id"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-11-02 05:30:00+00:00", "2025-11-02 06:30:00+00:00", "2025-11-02 07:30:00+00:00"]
