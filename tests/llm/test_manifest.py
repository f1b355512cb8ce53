"""Manifests compared with a plain statement of the tree on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from auditlake.llm.manifest import manifest, row_digest


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests and the (left, right) siblings on the way up from each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            low = place // 16 * 16
            paths[k].append(("".join(nodes[low:place]), "".join(nodes[place + 1:low + 16])))
            at[k] = place // 16
        nodes = [h(*nodes[low:low + 16]) for low in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_the_plain_tree(spark, levels):
    sizes = {None: 17, "": 1, "a": 300, "b": 16, "é": 2} | {f"s{k:02}": 1 for k in range(20)}
    rows = [(1000 * g + 7 * k, source, None if k == 3 else f"Text {k}", "x") for g, (source, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string, node string")
    now = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest(docs, row_digest(F.col("doc_id"), F.col("text")), row_digest(F.col("doc_id"), now), F.col("source"), levels)
    got = {r.doc_id: r for r in found.collect()}

    def leaf(doc_id, text):
        return h(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, text)])
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: [(r[0], r[2]) for r in rows if r[1] == s] for s in groups}
    trees = {s: tree([leaf(*r) for r in own[s]]) for s in groups}
    root, crown = tree([trees[s][0] for s in groups])
    assert len(got) == len(rows)
    for s, above in zip(groups, crown, strict=True):
        for (doc_id, text), path in zip(own[s], trees[s][1], strict=True):
            r, changed = got[doc_id], doc_id % 5 == 0 and text is not None
            assert (r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) == (leaf(doc_id, text), trees[s][0], root, path + above)
            assert r.verified == (r.folded_root == root) == (not changed)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    row = manifest(docs, row_digest(F.col("text")), row_digest(F.col("text")), F.lit(None)).first()
    assert row.root == row.leaf == h("1:a") and row.proof == [] and row.verified
    assert manifest(docs.limit(0), row_digest(F.col("text")), row_digest(F.col("text")), F.lit(None)).count() == 0
