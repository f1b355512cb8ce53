"""Importance resampling compared with a plain statement of it on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from auditlake.llm import resampling

WORDS = ["ka", "Lo", "é", "x1", "mir" * 5, "日本", "b" * 70, "c" * 300, "do", "re"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[a:a + k]).encode()) % 10_000 for k in (1, 2, 3) for a in range(len(words) - k + 1)]


def texts(seed, n):
    rng = random.Random(seed)
    return [rng.choice([" ", ", ", "--"]).join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 3, 19, 20, 40]))) for _ in range(n)]


def test_feature_buckets_are_those_of_the_joined_words(monkeypatch):
    monkeypatch.setattr(resampling, "_WORDS", 7)  # so that runs of words cross from one piece into the next
    some = [None, "", "...", *texts(3, 40)]
    got = [[] for _ in some]
    for text, buckets in resampling.feature_buckets(pa.array(some)):
        for t, b in zip(text.tolist(), buckets.tolist(), strict=True):
            got[t].append(b)
    assert [sorted(x) for x in got] == [sorted(features(t)[1]) for t in some]


def test_resampling_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda seed: F.floor(F.crc32(F.concat(F.lit(seed), F.col("doc_id"))) % 3))  # many ties
    docs, target = [*texts(1, 700), None, ""], [*texts(2, 5), None]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(docs)], "doc_id long, text string, range int").repartition(7)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: r for r in resampling.resample(frame, items, percent=30).collect()}
    s, t = (np.bincount([b for x in group for b in features(x)[1]], minlength=10_000).tolist() for group in (docs, target))
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t, strict=True)]
    want = {k: sum(gain[b] for b in features(x)[1]) for k, x in enumerate(docs)}
    score = {k: w + zlib.crc32(f"42{k}".encode()) % 3 for k, w in want.items()}
    order = sorted((k for k, x in enumerate(docs) if features(x)[0] >= 20), key=lambda k: (-score[k], k))
    ranks = {k: place for place, k in enumerate(order[: 30 * len(order) // 100], 1)}
    assert {k: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for k, r in found.items()} == {
        k: (features(x)[0], len(features(x)[1]), want[k], score[k], ranks.get(k)) for k, x in enumerate(docs)}


def test_noise_and_odd_tables(spark):
    rows = spark.createDataFrame([(5, " ".join(["a"] * 20)), (None, " ".join(["a"] * 20)), (7, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in resampling.resample(rows, rows.limit(0), percent=100).collect()}
    h = int(hashlib.sha256(b"42:5").hexdigest()[:8], 16)
    assert got[5].score == got[5].weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    assert (got[5]["rank"], got[None].score, got[None]["rank"], got[7].n_features, got[7].weight) == (1, None, None, 0, 0)
    assert resampling.resample(rows.limit(0), rows).count() == 0
