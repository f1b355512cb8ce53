"""Prepare a corpus of documents for training: clean, de-duplicate, decontaminate and tokenize.

Each stage takes the documents that the one before kept, as (spark, docs, sf_dir), and the tables it needs beside them
from the folder ``sf_dir``. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import bpe
from auditlake.llm.contamination import contamination
from auditlake.llm.exact_duplicates import exact_duplicates
from auditlake.llm.near_duplicates import near_duplicates
from auditlake.llm.stored import stored
from auditlake.llm.toxicity import judge
from auditlake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as judged by a model learned from the labelled ones."""
    toxic = stored(judge(docs, read_table(spark, sf_dir, "labels")).where("toxic").select("doc_id"), "toxic-ids")
    return _without(docs, toxic)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return _without(docs, exact_duplicates(docs).where(~F.col("kept")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingles of five words are to 80 % the same."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words or a whole shorter item with the benchmark."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("hit") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, file), file)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result of each is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
