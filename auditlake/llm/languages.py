"""The language of a text, decided by filters that know which languages use an n-gram.

Training counts the runs of four bytes in the words of all labelled texts. What
makes up at least one in 20,000 runs of a language goes into the language's
Bloom filter. All filters have the same size and hash functions and are stored
bit-sliced: at each place, 64 languages have a bit each in one integer, and there
are as many integers as the languages need. The bitwise AND of an n-gram's places
thus gives all languages that contain it at once.

A text's n-grams are looked up, and the languages' bits are counted. As a filter
also accepts a known share of strange n-grams, each count is corrected for it.
The language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.byte_words import mix, parts, text_bytes

# Least share of a language's n-grams that brings one into its filter; so a filter holds 20,000 at most.
LEAST_SHARE = 1 / 20_000
# Places of the filters, and places per n-gram: 20,000 n-grams fill under a twelfth, for 1 false hit in 2,000.
PLACES, HASHES = 1 << 19, 3
# Languages that share the integers of one row of places.
WORD = 64


def _letters_only(text: Column) -> Column:
    """The words of a text in lower case, with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes inside one text, each as a number, and the texts that they are from."""
    data, starts = text_bytes(texts)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    grams = np.zeros(len(data) - 3, np.uint32)
    for k in range(4):
        grams = (grams << np.uint32(8)) | data[k: len(data) - 3 + k]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = owner[:-3] == owner[3:]
    return grams[inside], owner[:-3][inside]


def _places(grams: np.ndarray) -> np.ndarray:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return np.stack([(h >> np.uint64(20 * k)) % np.uint64(PLACES) for k in range(HASHES)]).astype(np.int64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each n-gram occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            grams, owner = _grams(batch.column(1))
            langs = batch.column(0).dictionary_encode()
            both = np.asarray(langs.indices)[owner].astype(np.uint64) << np.uint64(32) | grams
            found, n = np.unique(both, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
                pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])
    texts = labelled.where("lang is not null and text is not null").select("lang", _letters_only(F.col("text")).alias("text"))
    return texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of all rows with ``lang`` and ``text``, and the places of their filters, a row for each 64 languages.

    All languages are learned; a filter is given no more than 20,000 n-grams.
    """
    from auditlake.llm.stored import stored
    counts = stored(count_grams(labelled), "n-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    often = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("all")).select("lang", "gram")
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    places = np.zeros((-(-len(langs) // WORD), PLACES), np.uint64)
    for row, filters in enumerate(places):  # the n-grams of 64 languages at a time fit into the driver's memory
        some = langs[row * WORD: (row + 1) * WORD]
        found = often.where(F.col("lang").isin(some)).toPandas()
        for bit, lang in enumerate(some):
            grams = found["gram"][found["lang"] == lang].to_numpy().astype(np.uint32)
            filters[np.unique(_places(grams))] |= np.uint64(1 << bit)
    return langs, places


def predict(docs: DataFrame, langs: list[str], places: np.ndarray) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the rows by their column ``text``.

    score is the share of the text's n-grams that the language knows, corrected for false hits, from 0 to 1; with equal
    shares the first language in alphabetical order wins. Texts that are null or have no letter, and all texts if no
    language was learned, are given ``und`` and 0. The whole text counts.
    """
    filters = docs.sparkSession.sparkContext.broadcast(places)
    bits = [np.arange(min(WORD, len(langs) - first), dtype=np.uint64) for first in range(0, len(langs), WORD)]
    false = np.array([np.mean(row >> bit & np.uint64(1)) ** HASHES for row, own in zip(places, bits, strict=True) for bit in own])

    @F.arrow_udf("lang string, score double")
    def decide(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in parts([pa.RecordBatch.from_arrays([texts], ["text"])], 0):
            grams, owner = _grams(batch.column(0))
            at, hits = _places(grams), []
            n = np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)
            for row, own in zip(filters.value, bits, strict=True):
                masks = np.bitwise_and.reduce(row[at], axis=0)
                hits += [np.bincount(owner, masks >> bit & np.uint64(1), batch.num_rows) for bit in own]
            share = np.clip((np.stack(hits) / n - false[:, None]) / (1 - false[:, None]), 0, 1)
            best = share.argmax(axis=0)
            names += [langs[k] for k in best]
            scores.append(share[best, np.arange(batch.num_rows)])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    if not langs:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumns({"_known": known, "_found": decide(F.coalesce(_letters_only(F.col("text")), F.lit("")))})
    return found.withColumns({"lang_pred": F.when(F.col("_known"), F.col("_found.lang")).otherwise("und"),
                              "score": F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0)}).drop("_known", "_found")


def corpus_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest are held out."""
    from auditlake.sources.tables import read_table
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    langs, places = train(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), langs, places).select("doc_id", "held_out", "lang_pred", "score")
