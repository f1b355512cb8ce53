"""Groups of identical texts, found by an exchange of compressed fingerprints.

Comparing every text with every other through one shuffle would move the whole
corpus. Here only suspects move:

1. Each input partition sorts the distinct 64-bit fingerprints of its texts and
   sends each owner, who looks after one range of fingerprints, its part of them
   as Golomb-coded differences: about the logarithm of the mean gap, in bits.
2. An owner answers each packet with a bitmap that marks the fingerprints which
   another partition sent too or which the sender itself had more than once.
3. The marked texts are suspects. They alone are shuffled with their text and
   grouped by its bytes, so equal fingerprints of different texts do no harm.
   Copies are counted before the shuffle; a text that makes up a third of all
   rows arrives as one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.stored import stored

OWNED_ROWS = 4_000_000  # an owner holds its fingerprints in memory, at about a hundred bytes each
PACKET = "sender int, owner int, size int, shift int, quotients binary, remainders binary, repeated binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct 64-bit numbers as (shift, unary quotients, binary remainders) of their differences.

    The divisor is the power of two below the mean difference, given as its exponent.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    bits = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)[None, :]) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(size: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:size]
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(shift)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8))[: size * shift].reshape(size, shift)
    for k in range(shift):
        gaps |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)


def _packets(fingerprints: DataFrame, owners: int) -> DataFrame:
    """One row per partition and owner with the partition's fingerprints in the owner's range."""
    width = (1 << 64) // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.unique(np.asarray(b.column(0)).view(np.uint64), return_counts=True) for b in batches if b.num_rows]
        if not seen:
            return
        values, where = np.unique(np.concatenate([v for v, _ in seen]), return_inverse=True)
        repeated = np.bincount(where, weights=np.concatenate([n for _, n in seen])) > 1
        owner = (values // np.uint64(width)).astype(np.int64)
        sender, rows = TaskContext.get().partitionId(), []
        for a, b in zip(heads := np.flatnonzero(np.diff(owner, prepend=-1)), [*heads[1:], len(values)], strict=True):
            coded = golomb_encode(values[a:b] - np.uint64(int(owner[a]) * width))
            rows.append((sender, int(owner[a]), int(b - a), *coded, np.packbits(repeated[a:b]).tobytes()))
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)
    return fingerprints.mapInArrow(run, PACKET)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 4 + [pa.binary()] * 3
    names = [part.split()[0] for part in PACKET.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _answer(packets: pa.Table) -> pa.Table:
    """For each packet to one owner, a bitmap of the fingerprints that occur more than once in the corpus."""
    rows = packets.to_pylist()
    lists = [golomb_decode(r["size"], r["shift"], r["quotients"], r["remainders"]) for r in rows]
    values, where, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    here = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[: r["size"]] for r in rows]).astype(bool)
    often = counts > 1
    often[where[here]] = True
    marks = np.split(often[where], np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"sender": packets["sender"], "owner": packets["owner"],
                     "marks": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())})


def _marked(packets: DataFrame, owners: int) -> DataFrame:
    """The fingerprints that the bitmaps mark, read off by the partitions that sent them."""
    width = (1 << 64) // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                marks = np.unpackbits(np.frombuffer(r["marks"], np.uint8))[: r["size"]].astype(bool)
                if marks.any():
                    values = golomb_decode(r["size"], r["shift"], r["quotients"], r["remainders"])[marks]
                    values += np.uint64(r["owner"] * width)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["fingerprint"])
    return packets.mapInArrow(run, "fingerprint long")


def suspects(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint): the 64-bit values that occur more than once in a table of one long column, each once.

    There are at least as many owners as shuffle partitions, and more of them for more rows.
    """
    owners = max(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), fingerprints.count() // OWNED_ROWS + 1)
    packets = stored(_packets(fingerprints, owners), "packets")
    answers = packets.groupBy("owner").applyInArrow(_answer, "sender int, owner int, marks binary")
    return _marked(packets.join(answers, ["sender", "owner"]), owners).distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): which document stands for each group of identical texts.

    ``docs`` has an integer ``doc_id``, distinct by row, and ``text``; other columns don't matter. Texts are equal if
    all their bytes are; a null text counts as an empty one. The largest doc_id of a group stays, and keep_id names it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    found = stored(suspects(marked.select("fingerprint")), "suspects")
    groups = marked.join(found, "fingerprint", "left_semi").groupBy("fingerprint", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def corpus_exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Identical texts among all documents."""
    from auditlake.sources.tables import read_table
    return exact_duplicates(read_table(spark, data_dir, "documents"))
