"""Passages that an earlier document already has, found by sorting suffixes.

Every place in a text begins a suffix, of which the first SPAN bytes matter here. Sorting all of them as they are would
move fifty times the corpus, so neighbouring suffixes travel together. Each suffix has a leading token: the smallest
hash of TOKEN consecutive bytes among its first SPAN. Neighbours mostly share it, and equal suffixes always do. A run of
neighbours with one leading token is sent once, as its bytes.

1. Splitters sampled from the corpus divide the leading tokens into ranges of about equal size, and each range of runs
   goes to one bucket. A token so frequent that it would fill much of a bucket has its suffixes dealt out singly, by
   their bytes.
2. Runs that occur several times in one piece of the input are sent for the smallest doc_id only; the other documents
   have a repeated passage there for certain. So a passage that a third of all documents share stays small.
3. A bucket sorts the suffixes of each token by multikey quicksort, eight bytes at a time; only ties go on to the next
   eight. Suffixes equal in all SPAN bytes end side by side, and all but those of the smallest doc_id are repeated.

Equal suffixes never lie on two sides of a boundary, as ranges divide tokens and not the suffixes of one token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.byte_words import mix, parts, text_bytes
from auditlake.llm.stored import stored

SPAN, TOKEN = 50, 16
# Text that is searched for runs at once, and text whose runs one bucket gets; a task needs some ten times as much memory.
PIECE_BYTES = BUCKET_BYTES = 8 << 20
# Text whose tokens are sampled for the splitters.
SAMPLE_BYTES = 32 << 20
_BLOCK, _SUFFIXES = 1 << 20, 1 << 18
# Runs whose bytes are looked at together.
_RUNS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; the last seven places have none."""
    out = np.empty(len(data) - 7, np.uint64)
    for k in range(8):
        n = len(out[k::8])
        out[k::8] = np.frombuffer(data, "<u8", count=n, offset=k)
    return out


def leading_tokens(data: np.ndarray) -> np.ndarray:
    """The leading token of the suffix at each place, ignoring where texts end; the last SPAN - 1 places have 0."""
    out, width = np.zeros(len(data), np.uint32), SPAN - TOKEN + 1
    for low in range(0, len(data) - SPAN + 1, _BLOCK):
        eight = _eight_bytes(np.ascontiguousarray(data[low: low + _BLOCK + SPAN - 1]))
        least = (mix(mix(eight[:-8] + _ODD) ^ (eight[8:] * _ODD)) >> np.uint64(32)).astype(np.uint32)
        have = 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        out[low: low + len(least)] = least
    return out


def _runs(data: np.ndarray, starts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of suffixes begins, how many it has (SPAN at most) and its token; common tokens' runs have one."""
    tokens, n = leading_tokens(data), len(data)
    whole = np.ones(n + 1, bool)  # whether a suffix has SPAN bytes
    whole[n] = False
    for back in range(1, SPAN):
        at = starts[1:] - back
        whole[at[at >= starts[:-1]]] = False
    new = np.ones(n + 1, bool)
    new[1:-1] = tokens[1:] != tokens[:-1]
    new[starts] = True
    begins = np.flatnonzero(whole[:-1] & (new[:-1] | ~np.concatenate([[False], whole[:-2]])))
    ends = np.flatnonzero(whole[:-1] & (new[1:] | ~whole[1:])) + 1
    most = np.where(np.isin(tokens[begins], common), 1, SPAN)
    pieces = -(-(ends - begins) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    most, ends = np.repeat(most, pieces), np.repeat(ends, pieces)
    begins = np.repeat(begins, pieces) + nth * most
    return begins, np.minimum(most, ends - begins), tokens[begins]


def _spans(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Places in documents, joined where they touch or overlap."""
    order = np.lexsort((begins, docs))
    docs, begins, ends = docs[order], begins[order], ends[order]
    first = np.ones(len(docs), bool)
    first[1:] = (docs[1:] != docs[:-1]) | (begins[1:] > ends[:-1])
    last = np.append(first[1:], True)[: len(docs)]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (docs[first], begins[first], ends[last])], ["doc_id", "start", "stop"])


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packets: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packets)


def _first_copies(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run's bytes, and whether a smaller doc_id has the same run.

    A run has no more than 2 * SPAN - 1 bytes, so its first and its last suffix hold all of them.
    """
    def numbers(at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), -(-SPAN // 8) * 8), np.uint8)
        out[:, :SPAN] = data[at[:, None] + np.arange(SPAN)]
        return out.view(np.uint64)
    hashes = sizes.astype(np.uint64)
    for low in range(0, len(begins), _RUNS):
        some = slice(low, low + _RUNS)
        for column in (*numbers(begins[some]).T, *numbers(begins[some] + sizes[some] - 1).T):
            hashes[some] = mix((hashes[some] ^ column) * _ODD)
    order = np.lexsort((docs, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(order))))
    later = np.flatnonzero((docs > docs[first]) & (sizes == sizes[first]))
    repeated = np.zeros(len(begins), bool)
    for low in range(0, len(later), _RUNS):  # equal hashes are not yet equal bytes
        own = later[low: low + _RUNS]
        ends = [(begins[own] + k, begins[first[own]] + k) for k in (0, sizes[own] - 1)]
        repeated[own] = np.all([(numbers(a) == numbers(b)).all(axis=1) for a, b in ends], axis=0)
    return hashes, repeated


def _sent(texts: DataFrame, splitters: np.ndarray, common: np.ndarray, buckets: int) -> DataFrame:
    """(bucket, packet): runs for each bucket, and, in buckets below 0, places already known to be repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, most=PIECE_BYTES):
            data, starts = text_bytes(batch.column(1))
            begins, sizes, tokens = _runs(data, starts, common)
            if not len(begins):
                continue
            text = np.searchsorted(starts, begins, side="right") - 1
            docs, places = np.asarray(batch.column(0))[text], begins - starts[text]
            hashes, repeated = _first_copies(data, begins, sizes, docs)
            known = _spans(docs[repeated], places[repeated], (places + sizes)[repeated] + SPAN - 1)
            rows = [(-1 - TaskContext.get().partitionId(), _packed(known))] if known.num_rows else []
            bucket = np.searchsorted(splitters, tokens, side="right")
            if len(common):
                bucket = np.where(np.isin(tokens, common), (hashes % np.uint64(buckets)).astype(np.int64), bucket)
            order = np.flatnonzero(~repeated)
            order = order[np.lexsort((tokens[order], bucket[order]))]
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if not len(own):
                    continue
                ends = np.cumsum(sizes[own] + SPAN - 1)
                at = np.arange(ends[-1]) + np.repeat(begins[own] - np.concatenate([[0], ends[:-1]]), sizes[own] + SPAN - 1)
                content = pa.Array.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(data[at])])
                packet = pa.RecordBatch.from_arrays([pa.array(tokens[own]), pa.array(docs[own]), pa.array(places[own]), content],
                                                    ["token", "doc_id", "place", "content"])
                rows.append((int(bucket[own[0]]), _packed(packet)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "packet"])
    return texts.mapInArrow(run, "bucket int, packet binary")


def _repeated_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which suffixes of a group equal one of a smaller doc_id in their first SPAN bytes, by multikey quicksort."""
    left, first = np.arange(len(at)), docs
    for depth in (*range(0, SPAN - 8, 8), SPAN - 8):
        key = data[(at[left] + depth)[:, None] + np.arange(8)].view(np.uint64)[:, 0]
        order = np.lexsort((key, group))
        left, key, group = left[order], key[order], group[order]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        heads = np.flatnonzero(new)
        least, most = np.minimum.reduceat(docs[left], heads), np.maximum.reduceat(docs[left], heads)
        sizes = np.diff(np.append(heads, len(left)))
        tied = np.repeat(least < most, sizes)  # what one document has alone needs no further look
        left, group, first = left[tied], np.repeat(np.arange(len(heads)), sizes)[tied], np.repeat(least, sizes)[tied]
        if not len(left):
            break
    return left[docs[left] > first]


def _searched(rows: pa.Table) -> pa.Table:
    """The repeated places among the runs of one bucket."""
    found = _unpacked(rows["packet"])
    if rows["bucket"][0].as_py() < 0:
        return found
    found = found.sort_by("token").combine_chunks()
    tokens, docs, places = (np.asarray(found[name]) for name in ("token", "doc_id", "place"))
    content = found["content"].chunk(0)
    ends = np.frombuffer(content.buffers()[1], np.int64)[content.offset: content.offset + len(content) + 1]
    data, sizes = np.frombuffer(content.buffers()[2], np.uint8), np.diff(ends) - SPAN + 1
    heads = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    shared = np.minimum.reduceat(docs, heads) < np.maximum.reduceat(docs, heads)
    runs = np.diff(np.append(heads, len(tokens)))
    kept = np.flatnonzero(np.repeat(shared, runs))
    group = np.repeat(np.arange(len(heads)), runs)[kept]
    out, upto = [], np.cumsum(sizes[kept])
    low = 0
    while low < len(kept):  # some whole groups at a time
        high = np.searchsorted(upto, (upto[low - 1] if low else 0) + _SUFFIXES, side="right")
        high = np.searchsorted(group, group[min(high, len(kept) - 1)], side="right") if high < len(kept) else len(kept)
        own = kept[low:high]
        which = np.repeat(np.arange(low, high), sizes[own])
        nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
        gone = _repeated_suffixes(data, ends[kept[which]] + nth, group[which], docs[kept[which]])
        begins = places[kept[which[gone]]] + nth[gone]
        out.append(_spans(docs[kept[which[gone]]], begins, begins + SPAN))
        low = high
    return pa.Table.from_batches(out, schema=_spans(*[np.zeros(0, np.int64)] * 3).schema)


def _splitters(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Tokens that divide the runs into buckets of about equal size, tokens too common for one bucket, and the buckets."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    nothing = np.zeros(0, np.uint32)
    if not total:
        return nothing, nothing, 1
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            tokens = _runs(*text_bytes(batch.column(1)), nothing)[2]
            yield pa.RecordBatch.from_arrays([pa.array([tokens.tobytes()], pa.binary())], ["tokens"])
    share = min(1.0, SAMPLE_BYTES / total)
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.sort(np.concatenate([nothing, *(np.frombuffer(r.tokens, np.uint32) for r in some.mapInArrow(run, "tokens binary").collect())]))
    values, counts = np.unique(sample, return_counts=True)
    common = values[counts > max(20, len(sample) / buckets / 4)]
    sample = sample[~np.isin(sample, common)]
    return sample[np.arange(1, buckets) * len(sample) // buckets] if len(sample) else nothing, common, buckets


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): the bytes of each text that lie in a string of SPAN bytes found in a smaller doc_id too.

    Places of one document may touch or overlap.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    splitters, common, buckets = _splitters(texts)
    sent = _sent(texts, splitters, common, buckets).repartition(buckets, "bucket")
    return sent.groupBy("bucket").applyInArrow(_searched, "doc_id long, start long, stop long")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text as UTF-8 bytes without what an earlier document already has.

    A byte goes if it lies in a string of SPAN bytes that also begins somewhere in a document with a smaller doc_id; what
    counts is the input, not what is left of it. ``spans`` lists the removed places as (start, stop), counted from 0 and
    joined where they touch. ``kept`` holds the remaining bytes, which may cut a character in two. ``docs`` has an integer
    ``doc_id``, distinct by row, and ``text``; other columns don't matter. Null texts count as empty ones. Rows without
    doc_id stay whole, and other rows aren't compared with them.
    """
    found, one = repeated_spans(docs), Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(one.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("nth", F.sum("new").over(one))
    joined = joined.groupBy("doc_id", "nth").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = joined.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    spans = stored(spans, "spans")  # with its size known, texts needn't be shuffled to meet a small table

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("raw")).join(spans, "doc_id", "left")
    size = F.octet_length("raw").cast("long")
    cuts = F.concat(F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("stop"))), "spans")

    def until_next(cut, nth):
        length = F.coalesce(F.get(F.col("spans"), nth)["start"], size) - cut["stop"]
        return F.substring("raw", (cut["stop"] + 1).cast("int"), length.cast("int")).cast("string")
    kept = F.when(F.col("spans").isNull(), F.col("raw")).otherwise(F.array_join(F.transform(cuts, until_next), "").cast("binary"))
    return rows.select("doc_id", size.alias("n_bytes"), F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>")).alias("spans"), kept.alias("kept"))


def corpus_repeated_spans(spark, data_dir: str) -> DataFrame:
    """What every document has left without the passages of earlier ones."""
    from auditlake.sources.tables import read_table
    found = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
