"""The minimum cut of a page and the search for links inside a bucket, against all possibilities."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm.main_text import minimum_cut
from auditlake.llm.near_duplicates import _block_links, near_duplicates


def test_no_labelling_is_cheaper_than_the_cut():
    pick = Random(3)
    for _ in range(150):
        n = pick.randint(1, 9)
        scores = [pick.uniform(-4, 4) for _ in range(n)]
        edges = [(k - 1, k, pick.choice([2.0, 0.2])) for k in range(1, n)] + [(a, a + 3, 1.0) for a in range(n - 3) if pick.random() < 0.5]

        def cost(keep):
            return sum(abs(x) for x, k in zip(scores, keep) if k != (x > 0)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, product((False, True), repeat=n))))


def test_links_within_a_block_equal_all_pairs():
    """Shingles of texts made up on one template, some with hardly any of their own."""
    make = np.random.default_rng(4)
    template = make.integers(0, 1 << 60, 50, np.uint64)
    sets = [np.unique(np.concatenate([template[: make.integers(1, 51)], make.integers(0, 1 << 60, make.integers(0, 20), np.uint64)])) for _ in range(120)]
    outside = make.random(120) < 0.4
    block = pa.table({"label": pa.array(range(120), pa.int64()), "outside": pa.array(outside), "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})
    want = set()
    for a, b in combinations(range(120), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            want.update((x, y) for x, y in ((a, b), (b, a)) if outside[x] and not outside[y])
    got = _block_links(80)(block).to_pydict()
    assert set(zip(got["node"], got["low"])) == want and want


def test_texts_on_one_template_are_told_apart(spark):
    """Made-up notices that share 60 % of their words, each of them sent twice with one word changed."""
    common = " ".join(f"common{k}" for k in range(60))
    rows = [(2 * k + twice, f"{common} " + " ".join(f"own{k}x{j}" for j in range(39)) + f" end{twice}") for k in range(200) for twice in (0, 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(400)}
