"""Writers for audit results: Parquet, CSV with flattened lists, JSON, Markdown, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def flatten_for_csv(df: DataFrame, separator: str = "|") -> DataFrame:
    """CSV cannot hold arrays or maps: join arrays as text and render maps as JSON."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), separator).alias(f.name))
        elif isinstance(f.dataType, (T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> str:
    """CSV files with a header line. Exports of all events are best compressed, with ``gzip`` for one."""
    flatten_for_csv(df).write.mode(mode).option("header", True).csv(path, compression=compression)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON Lines with null fields kept and ISO-8601 UTC timestamps."""
    (df.write.mode(mode).option("ignoreNullFields", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path


def write_text_lines(lines: DataFrame, order_col: str, text_col: str, path: str) -> str:
    """Write an ordered, small text document (for example a report) as one file."""
    lines.orderBy(order_col).select(text_col).coalesce(1).write.mode("overwrite").text(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> str:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are.

    Rows are brought together by partition first, so that each has few files; large ones are split over several tasks.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path, compression="zstd"))
    return path
