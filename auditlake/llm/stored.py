"""Intermediate tables in the shared work folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlake.session import new_run_folder

# Whether the shuffle files of a query go when it ends; otherwise they stay until the driver collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and what was
    computed once isn't computed again for each use. What was shuffled for the table is dropped at once, so that it
    doesn't lie beside what later steps shuffle.
    """
    spark = df.sparkSession
    folder, before = new_run_folder(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
