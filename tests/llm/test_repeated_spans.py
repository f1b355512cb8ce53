"""Removal of repeated passages compared with a plain search on small made-up texts."""

import random

import numpy as np
import pytest

from auditlake.llm import repeated_spans

WORDS = ["ka", "lo", "é", "日本", "mir", "x1", " ", "\n", "--"]


def brute_force(texts, span=50):
    """The kept bytes and the removed places of each text, in the order of the texts."""
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        own = [raw[k: k + span] for k in range(len(raw) - span + 1)]
        gone = np.zeros(len(raw) + 2, bool)
        for k, s in enumerate(own):
            if s in seen:
                gone[k + 1: k + span + 1] = True
        seen.update(own)
        edges = np.flatnonzero(np.diff(gone.astype(int)) != 0).reshape(-1, 2)
        out.append((bytes(b for b, g in zip(raw, gone[1:], strict=False) if not g), [tuple(e) for e in edges.tolist()]))
    return out


def texts():
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))
    line, passage, out = "The same line stands in many of these made-up texts, always.", prose(60), [None, "", "short", "a" * 49]
    for _ in range(150):
        parts = [prose(rng.randrange(40)), rng.choice([line, passage, passage[7:90], "=" * rng.randrange(200), "ab" * 60]), prose(rng.randrange(40))]
        out.append("".join(rng.sample(parts, 3)))
    return out + [out[9], out[10], out[9] + out[10], prose(9000), out[9]]


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 5000])
def test_repeated_spans_match_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", bucket_bytes)
    some = texts()
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(some)], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in repeated_spans.remove_repeated_spans(frame).collect()}
    assert got == dict(enumerate(brute_force(some)))
    assert sum(len(spans) for _, spans in got.values()) > 100


def test_common_tokens_are_dealt_out_singly(spark, monkeypatch):
    some = texts()
    tokens = repeated_spans.leading_tokens(np.frombuffer("".join(t or "" for t in some).encode(), np.uint8))
    values, counts = np.unique(tokens, return_counts=True)
    common = values[np.argsort(-counts)[:50]]
    monkeypatch.setattr(repeated_spans, "_splitters", lambda _: (np.array([1 << 26], np.uint32), common, 2))
    frame = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
    frame = repeated_spans.remove_repeated_spans(frame)
    assert {r.doc_id: bytes(r.kept) for r in frame.collect()} == {k: kept for k, (kept, _) in enumerate(brute_force(some))}


def test_odd_rows(spark):
    rows = [(None, "z" * 80), (3, "z" * 80), (None, None), (1, "y" * 50), (4, "y" * 50)]
    got = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in got) == [(0, 0, 0), (0, 80, 80), (1, 50, 50), (3, 80, 80), (4, 50, 0)]
    assert repeated_spans.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
