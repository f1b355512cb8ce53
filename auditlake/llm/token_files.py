"""Token ids of a corpus as flat binary files for training, and their reader.

A folder holds, for each part N of the corpus in ascending doc_id order:

- ``part-N.tokens``: the ids of all its documents, as unsigned 16-bit integers, or 32-bit ones if the vocabulary is
  larger than 65,536, little-endian, with nothing between documents;
- ``part-N.offsets``: where each document begins in that file, in tokens, and the end of the last, as 64-bit integers;
- ``part-N.ids``: the documents' ids as 64-bit integers;

and ``bases``, a Parquet table with the number of documents and tokens in each part and in all parts before it. A
document's place in the whole corpus is its part's base plus its offset. Files can be memory-mapped as they are.
"""

from __future__ import annotations

import itertools
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.bpe import encode_texts, read_definition
from auditlake.llm.byte_words import parts

BASES = "part int, first_doc long, docs long, first_token long, tokens long, width int"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and its path there; local files are memory-mapped when read."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if folder.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), folder
    return fs.FileSystem.from_uri(folder)


def _width(definition: str) -> int:
    """Bytes per token id."""
    known = json.loads(definition)
    highest = max([*known["model"]["vocab"].values(), *(x["id"] for x in known["added_tokens"])])
    return 2 if highest < 1 << 16 else 4


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, write the files to a new ``folder`` and return its bases.

    ``docs`` has an integer ``doc_id``, distinct by row, and ``text``; other columns don't matter. Null and empty texts
    have the end id alone. The folder must be on storage that all executors share. A task that runs again writes the
    same file anew and puts it in place in one step.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    width = _width(definition.value)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        part, sizes, ids = TaskContext.get().partitionId(), [], []
        store.create_dir(path, recursive=True)
        own = f"{path}/writing-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as out:
            for batch in parts(batches):
                tokens, starts = encode_texts(batch.column(1), definition.value)
                out.write(np.insert(tokens, starts[1:], end_id).astype(f"<u{width}").tobytes())
                sizes.append(np.diff(starts) + 1)
                ids.append(np.asarray(batch.column(0)))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))]).astype("<i8")
        store.move(own, f"{path}/part-{part}.tokens")
        for name, values in (("offsets", offsets), ("ids", np.concatenate([np.zeros(0, np.int64), *ids]).astype("<i8"))):
            with store.open_output_stream(f"{own}-{name}") as out:
                out.write(values.tobytes())
            store.move(f"{own}-{name}", f"{path}/part-{part}.{name}")
        yield pa.RecordBatch.from_pylist([{"part": part, "docs": len(offsets) - 1, "tokens": int(offsets[-1])}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    counts = sorted(ordered.mapInArrow(write, "part long, docs long, tokens long").collect())  # a row for each part
    first_doc = itertools.accumulate((c.docs for c in counts), initial=0)
    first_token = itertools.accumulate((c.tokens for c in counts), initial=0)
    rows = [(c.part, d, c.docs, t, c.tokens, width) for c, d, t in zip(counts, first_doc, first_token, strict=False)]
    spark.createDataFrame(rows, BASES).coalesce(1).write.parquet(f"{folder}/bases")
    return spark.read.schema(BASES).parquet(f"{folder}/bases")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens): every document of a folder, with its place in the corpus.

    ``tokens`` holds the ids as unsigned 32-bit integers, little-endian, whatever the files' own width.
    """
    bases = spark.read.schema(BASES).parquet(f"{folder}/bases")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)

        def flat(part: int, name: str, kind: str) -> np.ndarray:
            with store.open_input_file(f"{path}/part-{part}.{name}") as file:
                return np.frombuffer(file.read_buffer(), kind)
        for base in (row for batch in batches for row in batch.to_pylist()):
            tokens = flat(base["part"], "tokens", f"<u{base['width']}")
            offsets, ids = flat(base["part"], "offsets", "<i8"), flat(base["part"], "ids", "<i8")
            for low in range(0, len(ids), 1000):
                at = offsets[low: low + 1001]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[low: low + 1000]), pa.array(at[:-1] + base["first_token"]), pa.array(np.diff(at)),
                    pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in itertools.pairwise(at)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "tokens"])
    spread = bases.repartition(max(1, bases.count()))  # a task for each part
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


def corpus_token_files(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files to the shared work folder, and return each one's place and checksum in them.

    The tokenizer is by default the one with word ends in the folder that TOKENIZER_DIR names; id 1 ends a document.
    """
    from auditlake.session import new_run_folder
    from auditlake.sources.tables import read_table
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), file, folder, end_id=1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
