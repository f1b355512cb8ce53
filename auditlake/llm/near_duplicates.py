"""Groups of texts that share most of their word shingles.

Each text is a set of shingles: runs of a few consecutive words, A-Z folded to
lower case. Two texts are linked if their sets' Jaccard similarity reaches a
threshold, and linked texts form components.

1. A circulant MinHash sketches each set. One permutation places a shingle on
   a ring; a second one assigns a value to each place. Coordinate k of the
   signature is the least value found k places further than the shingles, so
   two permutations give all coordinates, and those of one shingle lie side by
   side in memory.
2. Texts with equal sets become one class; only its smallest id goes on.
3. Texts that agree on a band of coordinates share a bucket. Every text in a
   bucket is compared on full sets with the bucket's smallest id, which joins
   nearly all that belong together, in a number of comparisons proportional to
   the texts.
4. Where a bucket still holds several components, the texts outside its largest
   component are compared with all others that share one of their rarest
   shingles, in blocks of bounded size. No link between texts that share a
   bucket is lost, and none is accepted unverified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.byte_words import NOT_SPACE, hashed_words, mix, parts, runs
from auditlake.llm.components import components
from auditlake.llm.stored import stored

# 32 bands of 5 coordinates: texts of similarity 0.8 share no band in 3 of a million cases.
BANDS, BAND_ROWS = 32, 5
RING_BITS = 20
# Bytes of shingle sets that one comparison of blocks holds on either side.
BLOCK_BYTES = 8 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin (with their number)."""
    words, first = hashed_words(texts, NOT_SPACE)
    hashes, at = runs(words, first, size)
    owner = np.searchsorted(first, at, side="right") - 1
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):  # fewer words than a shingle: the whole sequence is one
        whole = np.array([mix(np.add.reduce(words[first[i]: first[i + 1]] * np.arange(3, 3 + 2 * counts[i], 2, dtype=np.uint64), keepdims=True))[0]
                          for i in short], np.uint64) + np.uint64(1)
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[starts]


def _ring() -> np.ndarray:
    """The second permutation, with its beginning repeated at its end, as one window per place."""
    values = np.random.default_rng(20).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([values, values[: BANDS * BAND_ROWS]]), BANDS * BAND_ROWS)


def signatures(hashes: np.ndarray, starts: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of each set, one row per set."""
    out = np.full((len(starts) - 1, ring.shape[1]), np.iinfo(np.uint32).max, np.uint32)
    place = (mix(hashes) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    for low in range(0, len(hashes), 8192):
        high = min(low + 8192, len(hashes))
        sets = np.arange(np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high, side="left"))
        sets = sets[starts[sets + 1] > starts[sets]]
        least = np.minimum.reduceat(ring[place[low:high]], np.maximum(starts[sets] - low, 0), axis=0)
        out[sets] = np.minimum(out[sets], least)
    return out


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row::BAND_ROWS])
    return keys.view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): size, two checksums and band keys of each shingle set.

    ``docs`` has the columns doc_id and text, in this order. Texts without words have no bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = _ring()
        for batch in parts(batches):
            hashes, starts = shingle_sets(batch.column(1), shingle_words)
            counts = np.diff(starts)
            some = counts > 0
            sums = np.zeros((2, len(counts)), np.uint64)
            if some.any():
                sums[0, some] = np.add.reduceat(mix(hashes), starts[:-1][some])
                sums[1, some] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5DEADBEEF)), starts[:-1][some])
            keys = _band_keys(signatures(hashes, starts, ring)[some])
            ends = np.concatenate([[0], np.cumsum(some) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(counts.astype(np.int64)), pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)), pa.ListArray.from_arrays(ends, keys.ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles): each text's sorted shingle hashes as 64-bit numbers in one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hashes, starts = shingle_sets(batch.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(
                [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())], ["doc_id", "shingles"])
    return docs.mapInArrow(run, "doc_id long, shingles binary")


def _similar(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    """Of (node, low, one, two), with two shingle sets, the pairs of ids whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                keep.append(_similar(int(np.count_nonzero(both[1:] == both[:-1])), len(a), len(b), percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return pairs.mapInArrow(run, "node long, low long")


def _rarest(codes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, owners): of each set, so many of its rarest shingles that similar enough sets have one of them in common.

    Sets of ``percent`` percent similarity share at least that part of each one's shingles. So if one set's rarest
    shingles, one more than it may lack in the other, were all missing there, too few would be left.
    """
    by_count = np.argsort(np.bincount(codes), kind="stable")
    rank = np.empty(len(by_count), np.int64)
    rank[by_count] = np.arange(len(by_count))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.sort(owner * len(rank) + rank[codes])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    some = place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)
    return order[some] % len(rank), owner[some]


def _block_links(percent: int):
    """Compares the outsiders of a block with its texts and returns the pairs of components linked.

    Only texts that share one of their rarest shingles are compared, so that texts written on one template, which share
    many common ones, cost little.
    """
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        outside = np.asarray(block["outside"])
        label = np.asarray(block["label"])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        rare, owner = _rarest(codes, sizes, percent)
        rare_starts = np.searchsorted(owner, np.arange(len(sets) + 1))
        inner = ~outside[owner]
        order = np.argsort(rare[inner], kind="stable")
        held, holder = rare[inner][order], owner[inner][order]
        found, own = set(), np.zeros(len(names), bool)
        for i in np.flatnonzero(outside):
            mine = rare[rare_starts[i]: rare_starts[i + 1]]
            low, high = np.searchsorted(held, mine), np.searchsorted(held, mine, side="right")
            near = np.unique(np.concatenate([holder[a:b] for a, b in zip(low, high, strict=True)]))
            near = near[label[near] != label[i]]
            if not len(near):
                continue
            ends = np.cumsum(sizes[near])
            theirs = codes[np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])]
            own[codes[starts[i]: starts[i + 1]]] = True
            common = np.add.reduceat(own[theirs], ends - sizes[near], dtype=np.int64)
            own[codes[starts[i]: starts[i + 1]]] = False
            near = near[_similar(common, sizes[i], sizes[near], percent)]
            found.update((int(label[i]), int(x)) for x in np.unique(label[near]))
        return pa.table({"node": pa.array([a for a, _ in found], pa.int64()), "low": pa.array([b for _, b in found], pa.int64())})
    return run


def _rest(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between different components of one bucket that comparing with the smallest id hasn't shown."""
    found = members.join(labels, members.doc_id == labels.node, "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("label"), "bytes")
    per = found.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    per = per.groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("labels"),
        F.sum("bytes").alias("bytes"), F.max(F.struct("n", "label", "bytes")).getField("bytes").alias("most"))
    per = per.where("labels > 1 and n > 2").select(
        "bucket", "largest", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"),
        F.ceil((F.col("bytes") - F.col("most")) / BLOCK_BYTES).cast("int").alias("parts"))
    open_ = stored(found.join(per, "bucket"), "open-buckets")
    number = F.xxhash64("doc_id")
    # Every text stands once in its block for each part of the outsiders; every outsider once in its part for each block.
    inner = open_.select("bucket", "doc_id", "label", F.pmod(number, "blocks").cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("outside"))
    outer = open_.where("label != largest").select(
        "bucket", "doc_id", "label", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(number, "parts").cast("int").alias("part"), F.lit(True).alias("outside"))
    blocks = inner.union(outer).join(sets, "doc_id").select("bucket", "block", "part", "label", "outside", "shingles")
    return blocks.groupBy("bucket", "block", "part").applyInArrow(_block_links(percent), "node long, low long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the component of near copies that each document belongs to.

    ``docs`` has an integer ``doc_id``, distinct by row, and ``text``; other columns don't matter.
    component_id is the smallest doc_id that the document reaches over links of at least ``percent`` percent
    similarity, and kept tells whether that is the document itself. A text with fewer words than a shingle has its
    whole word sequence as its only one. Null, empty and blank texts have no shingles and stay alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch(texts, shingle_words), "sketches")
    key = ["set_a", "set_b", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id")), "classes")
    single = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = single.select("doc_id", F.explode("bands").alias("bucket"), (8 * F.col("n_shingles")).alias("bytes"))
    shared = keyed.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keyed.join(shared, "bucket"), "buckets")
    sets = stored(_sets(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), shingle_words), "shingles")
    pairs = members.where("doc_id != leader").select("doc_id", "leader").distinct()
    pairs = pairs.join(sets.withColumnRenamed("shingles", "one"), "doc_id").join(
        sets.toDF("leader", "two"), "leader").select("doc_id", "leader", "one", "two")
    labels = components(_verified(pairs, percent))
    merged = components(_rest(members.drop("leader"), sets, labels, percent))
    labels = classes.join(labels, classes.first_id == labels.node, "left").select(
        *key, F.coalesce("component", "first_id").alias("label"))
    labels = labels.join(merged, labels.label == merged.node, "left").select(
        *key, F.coalesce("component", "label").alias("component_id"))
    return sketches.select("doc_id", *key).join(labels, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def corpus_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near copies among all documents, over shingles of two words."""
    from auditlake.sources.tables import read_table
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
