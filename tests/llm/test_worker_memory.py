"""Workers that wait for their next task hold no memory that Arrow has freed."""

from __future__ import annotations

import pyarrow as pa

from auditlake.llm.byte_words import parts


def test_freed_memory_goes_back_after_the_last_part(monkeypatch):
    done = []

    class Pool:
        def release_unused(self):
            done.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text": ["made up", None, "for the test"]})
    for part in parts(iter([batch, batch]), most=8):
        done.append(part.num_rows)
    assert done[-1] == "released" and sum(done[:-1]) == 6
