"""Draw the documents that look most like a target text collection, by importance weights.

Runs of one to three words are hashed to buckets. How much more often a bucket occurs in the target than in the corpus
gives its gain, and a document's weight is the sum of its features' gains, looked up in one array. Random noise with a
Gumbel distribution makes "the highest scores" a weighted draw without replacement.

The highest scores are found by parallel sorting with regular sampling: each partition sorts its rows and offers
regularly spaced ones as samples, the samples give splitters, and the splitters cut every sorted run into segments.
Segments of one range are brought together and merged there, and the sizes of all ranges before it turn places into
exact ranks. Only ranges that hold drawn documents are moved.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.byte_words import ALPHANUMERIC, parts, text_bytes
from auditlake.llm.stored import stored

BUCKETS = 10_000
LONGEST_RUN = 3
# Samples that the driver sorts, and rows that one range should hold at most.
MOST_SAMPLES, RANGE_ROWS = 500_000, 1_000_000
# Words handled at a time, and the longest word whose code is worked out together with others.
_WORDS, _SHORT = 1 << 18, 64


def _byte_steps() -> np.ndarray:
    """The CRC-32 register after one byte, by the value of its lowest byte; the polynomial is that of zlib."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


_STEP = _byte_steps()


def _after_table(table: np.ndarray, registers: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Each register's four bytes looked up in ``table`` (from row ``at`` on) and put together."""
    base, out = np.asarray(at, np.int64) * 1024, np.zeros(len(registers), np.uint32)
    for k in range(4):
        out ^= table[base + (256 * k) + ((registers >> np.uint32(8 * k)) & np.uint32(255))]
    return out


def _zero_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What registers become after 0 to 127 zero bytes, and after 128, 256, 512 and so on."""
    rows = [np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(128):
        rows.append(_STEP[rows[-1] & np.uint32(255)] ^ (rows[-1] >> np.uint32(8)))
    doubled = [rows.pop()]
    while len(doubled) < 30:
        doubled.append(_after_table(doubled[-1], doubled[-1]))
    return np.concatenate(rows), doubled


_ZEROS, _MANY_ZEROS = _zero_tables()


def _after_zeros(registers: np.ndarray, n: np.ndarray) -> np.ndarray:
    """CRC-32 registers after ``n`` more zero bytes each."""
    out, rest, k = _after_table(_ZEROS, registers, n & 127), n >> 7, 0
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        out[odd] = _after_table(_MANY_ZEROS[k], out[odd])
        rest, k = rest >> 1, k + 1
    return out


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, where each word begins and ends in them, and the index of each text's first word."""
    data, starts = text_bytes(texts)
    inside = ALPHANUMERIC[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new_text[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new_text[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return lower[data], begins, ends, np.searchsorted(begins, starts)


def _word_codes(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 register after each word, begun at 0."""
    codes, left = np.zeros(len(begins), np.uint32), np.flatnonzero(lengths <= _SHORT)
    for k in range(_SHORT):
        left = left[lengths[left] > k]
        if not len(left):
            break
        now = codes[left]
        codes[left] = _STEP[(now ^ data[begins[left] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    for k in np.flatnonzero(lengths > _SHORT):
        codes[k] = ~zlib.crc32(data[begins[k]: begins[k] + lengths[k]], 0xFFFFFFFF) & 0xFFFFFFFF
    return codes


def feature_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays that together list every feature of the texts: the text's index and the feature's bucket.

    The CRC-32 of a run of words comes from those of its words: appending bytes moves the register as zero bytes would,
    and adds the code of the bytes alone. So no run is ever put together as a text.
    """
    data, begins, ends, first = _words(texts)
    for low in range(0, len(begins), _WORDS):
        some = slice(low, low + _WORDS + LONGEST_RUN - 1)
        lengths = ends[some] - begins[some]
        codes = _word_codes(data, begins[some], lengths)
        after_space = _after_zeros(np.full(len(codes), _STEP[0x20]), lengths) ^ codes
        text = np.searchsorted(first, np.arange(low, low + len(codes)), side="right") - 1
        register = _after_zeros(np.full(len(codes), 0xFFFFFFFF, np.uint32), lengths) ^ codes
        for k in range(LONGEST_RUN):
            n = min(_WORDS, len(codes) - k)
            if n <= 0:
                break
            if k:
                register = _after_zeros(register[:n], lengths[k: k + n] + 1) ^ after_space[k: k + n]
            whole = text[:n] == text[k: k + n]
            yield text[:n][whole], (~register[:n][whole]) % np.uint32(BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a table's only column, ``text``, fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in parts(batches, column=0):
            for _, buckets in feature_buckets(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its smoothed share in the target over that in the corpus."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sum of gains over all features of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            n = batch.num_rows
            features, weight, n_words = np.zeros(n, np.int64), np.zeros(n), None
            for text, buckets in feature_buckets(batch.column(1)):
                features += np.bincount(text, minlength=n)
                weight += np.bincount(text, weights=gain[buckets], minlength=n)
            n_words = np.where(features < 3, (features + 1) // 2, features // 3 + 1)  # 1, 3, 6, 9, ... features
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, features, weight.astype(np.int64)))],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """A thousand times a Gumbel-distributed number, fixed by the seed and the document's id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """The rows of one partition, highest score first, ties by id."""
    held = list(batches)
    return pa.Table.from_batches(held).sort_by([("score", "descending"), ("doc_id", "ascending")]) if held else None


def _ranges(rows: DataFrame, n: int) -> DataFrame:
    """Adds ``range``: the number of splitters before a row in descending order of score, ties by id."""
    spark = rows.sparkSession
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // RANGE_ROWS)
    each = max(2, min(wanted, MOST_SAMPLES // max(1, rows.rdd.getNumPartitions())))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _sorted_run(batches)
        if run is not None and run.num_rows:
            at = np.unique((np.arange(each) + 0.5) * run.num_rows / each).astype(np.int64)
            stands = pa.array(np.full(len(at), run.num_rows / len(at)))
            yield from pa.table({"score": run["score"].take(at), "doc_id": run["doc_id"].take(at), "stands": pa.chunked_array([stands])}).to_batches()

    samples = sorted((-s.score, s.doc_id, s.stands) for s in rows.mapInArrow(sample, "score long, doc_id long, stands double").collect())
    reached = np.cumsum([s[2] for s in samples])
    chosen = np.unique(np.searchsorted(reached, np.arange(1, wanted) * n / wanted)) if samples else []
    splitters = [samples[k][:2] for k in chosen if k < len(samples)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _sorted_run(batches)
        if run is None:
            return
        descending, ids = -np.asarray(run["score"]), np.asarray(run["doc_id"])
        low = np.searchsorted(descending, [s[0] for s in splitters], side="left")
        high = np.searchsorted(descending, [s[0] for s in splitters], side="right")
        cuts = np.array([a + np.searchsorted(ids[a:b], s[1], side="right") for a, b, s in zip(low, high, splitters, strict=True)], np.int64)
        place = np.searchsorted(cuts, np.arange(run.num_rows), side="right")
        yield from run.append_column("range", pa.array(place)).to_batches()
    return rows.mapInArrow(cut, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, range long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank): how much each document is like the target, and its rank if drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down; the highest score has rank
    1, ties go to the smaller doc_id, and other documents have no rank. Null and empty texts have no features and weight
    0. A row without doc_id has no score and is never drawn. Rows that repeat an id and its score are ranked one after the
    other. Extra columns don't matter.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weigh(docs, gain).withColumn("score", F.col("weight") + _noise(seed)), "scores")
    open_to_draw = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    candidates = scored.where(open_to_draw)
    n = candidates.count()
    drawn = percent * n // 100
    ranged = stored(_ranges(candidates, n), "ranges")
    sizes, before, rows = sorted(ranged.groupBy("range").count().collect()), 0, []  # no more rows than ranges
    for at, size in sizes:
        if before < drawn:
            rows.append((at, before))
        before += size
    starts = scored.sparkSession.createDataFrame(rows, "range long, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id")) + F.col("before")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    first = ranged.join(F.broadcast(starts), "range").select(*columns, place.cast("long").alias("place"))
    first = first.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    last = rows[-1][0] if rows else -1
    others = ranged.where(F.col("range") > last).select(*columns).union(scored.where(~open_to_draw).select(*columns))
    return first.union(others.withColumn("rank", F.lit(None).cast("long")))


def corpus_resampling(spark, data_dir: str) -> DataFrame:
    """Draw 5 % of all documents, those most like the benchmark's texts."""
    from auditlake.sources.tables import read_table
    found = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
