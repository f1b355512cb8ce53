"""Passages of benchmark items inside documents, found by winnowed fingerprints.

Every run of ``WINDOW`` words that a document shares with an item is found. An
item with fewer words is matched as a whole.

Of the hashes of all runs of five words, winnowing keeps the smallest in each
six neighbouring ones. Whatever shares ten words shares six such neighbours,
hence the smallest, hence a fingerprint. Items and documents are joined on their
fingerprints, and each hit is extended to the windows around it, which are then
compared word by word.

The benchmark is a stated set of queries, small beside the corpus. It is
broadcast in blocks of bounded size and the documents are read once for each
block, so no text of the corpus is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.byte_words import ALPHANUMERIC, hashed_words, mix, parts, runs

WINDOW, GRAM = 10, 5
# Text of benchmark items that one broadcast holds.
BLOCK_BYTES = 16 << 20


def winnow(grams: np.ndarray, at: np.ndarray, neighbours: int) -> np.ndarray:
    """Indices of the smallest hash, the last of equals, in each run of neighbouring grams; at: their word positions."""
    n = len(grams) - neighbours + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(n)
    for k in range(1, neighbours):
        other = np.arange(k, n + k)
        best = np.where(grams[other] <= grams[best], other, best)
    return np.unique(best[at[neighbours - 1:] - at[:n] == neighbours - 1])  # grams of one text only


def _alike(words: np.ndarray, at: np.ndarray, size: int, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of windows that puts equal ones of one owner side by side, and whether each differs from the one before."""
    order = np.lexsort((owner, hashes))
    own, new = at[order], np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    for k in range(size):  # equal hashes are not yet equal words
        new[1:] |= words[own[1:] + k] != words[own[:-1] + k]
    return order, new


class _Items:
    """Windows and fingerprints of one block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, first = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.words, counts = words, np.diff(first)
        owner = np.repeat(np.arange(len(ids)), counts)
        hashes, at = runs(words, first, WINDOW)
        self.windows = {WINDOW: self._table(hashes, at, owner[at], WINDOW)}
        for size in {int(n) for n in counts if 0 < n < WINDOW}:
            at = first[:-1][counts == size]
            hashes = runs(np.concatenate([words[a: a + size] for a in at]), np.arange(len(at) + 1) * size, size)[0]
            self.windows[size] = self._table(hashes, at, owner[at], size)
        grams, at = runs(words, first, GRAM)
        keep = winnow(grams, at, WINDOW - GRAM + 1)
        self.marks = np.unique(grams[keep])
        self.ids = ids

    def _table(self, hashes: np.ndarray, at: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """The different windows of each item, by their hashes."""
        order, new = _alike(self.words, at, size, hashes, owner)
        return hashes[order[new]], at[order[new]], owner[order[new]]

    def hits(self, words: np.ndarray, hashes: np.ndarray, at: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows are that an item has too, and (text, item) for each text and item that share one.

        A window that a text or an item repeats is looked up once.
        """
        order, new = _alike(words, at, size, hashes, text)
        once = order[new]
        table, place, owner = self.windows[size]
        low = np.searchsorted(table, hashes[once])
        n = np.searchsorted(table, hashes[once], side="right") - low
        mine = np.repeat(np.arange(len(once)), n)
        theirs = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        same = np.ones(len(mine), bool)
        for k in range(size):
            same &= words[at[once[mine]] + k] == self.words[place[theirs] + k]
        found = np.zeros(len(once), bool)
        found[mine[same]] = True
        return at[order[found[np.cumsum(new) - 1]]], np.stack([text[once[mine[same]]], owner[theirs[same]]])


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items in blocks that take no more than BLOCK_BYTES, unless a single text does."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield ids, texts


def _found(docs: DataFrame, ids: list, texts: list, id_type: str) -> DataFrame:
    """(doc_id, n_words, hit, items) for every document and one block: positions of hit words, and ids of items."""
    block = docs.sparkSession.sparkContext.broadcast((ids, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*block.value)
        names = pa.array(items.ids)
        for batch in parts(batches):
            words, first = hashed_words(batch.column(1), ALPHANUMERIC)
            places, owners = [], []
            grams, at = runs(words, first, GRAM)
            keep = winnow(grams, at, WINDOW - GRAM + 1)
            seeds = at[keep][np.isin(grams[keep], items.marks)]
            text = np.searchsorted(first, seeds, side="right") - 1
            for size in items.windows:
                if size == WINDOW:  # extend each shared fingerprint to the windows around it
                    around = seeds[:, None] - np.arange(WINDOW - GRAM + 1)
                    inside = (around >= first[text][:, None]) & (around + WINDOW <= first[text + 1][:, None])
                    begins = np.unique(around[inside])
                    hashes = np.zeros(len(begins), np.uint64)
                    if len(begins):
                        hashes = runs(words[(begins[:, None] + np.arange(WINDOW)).ravel()], np.arange(len(begins) + 1) * WINDOW, WINDOW)[0]
                else:
                    hashes, begins = runs(words, first, size)
                where, pairs = items.hits(words, hashes, begins, np.searchsorted(first, begins, side="right") - 1, size)
                places.append(np.unique(where[:, None] + np.arange(size)))
                owners.append(np.unique(pairs, axis=1))
            hit = np.unique(np.concatenate(places)).astype(np.int64) if places else np.zeros(0, np.int64)
            own = np.unique(np.concatenate(owners, axis=1), axis=1) if owners else np.zeros((2, 0), np.int64)
            doc = np.searchsorted(first, hit, side="right") - 1
            rows = np.arange(batch.num_rows + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(first)),
                pa.ListArray.from_arrays(np.searchsorted(doc, rows).astype(np.int32), hit - first[doc]),
                pa.ListArray.from_arrays(np.searchsorted(own[0], rows).astype(np.int32), names.take(pa.array(own[1])))],
                ["doc_id", "n_words", "hit", "items"])
    return docs.mapInArrow(run, f"doc_id long, n_words long, hit array<long>, items array<{id_type}>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, hit, items): for every document, the positions of words inside passages of benchmark items,
    and the ids of these items, both ascending.

    ``docs`` has an integer ``doc_id``, distinct by row, and ``text``; ``benchmark`` has ``item_id`` and ``text``;
    other columns don't matter. Words are runs of letters and digits, A-Z folded, with everything outside ASCII counted
    as letters. Null and wordless texts hit nothing and are never hit. An item repeated under one id counts once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_found(texts, ids, items, dict(benchmark.dtypes)["item_id"]) for ids, items in _blocks(benchmark)]
    if len(found) == 1:
        return found[0].withColumn("items", F.array_sort(F.array_distinct("items")))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)  # one entry per block
    return every.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), merged("hit"), merged("items"))


def corpus_contamination(spark, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in how many items' passages."""
    from auditlake.sources.tables import read_table
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))
