"""Words of whole text columns as 64-bit hashes, computed on the UTF-8 bytes.

Tasks that compare word sequences need every word of every text, but seldom
the words themselves. These helpers read an Arrow text column's own buffer,
fold A-Z to a-z, find the words by a byte table and hash them, all in numpy.
Work goes in pieces of bounded size, so a very long text needs memory for its
word hashes and not for a multiple of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _letters() -> np.ndarray:
    """Bytes of letters and digits: 0-9, A-Z, a-z and everything outside ASCII."""
    b = np.arange(256)
    return ((b >= 0x30) & (b <= 0x39)) | ((b >= 0x41) & (b <= 0x5A)) | ((b >= 0x61) & (b <= 0x7A)) | (b >= 0x80)


def _visible() -> np.ndarray:
    """Bytes that are not ASCII white space."""
    b = np.arange(256)
    return ~((b == 0x20) | ((b >= 0x09) & (b <= 0x0D)))


ALPHANUMERIC, NOT_SPACE = _letters(), _visible()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]
_UP, _DOWN = _powers(_STEP, PIECE), _powers(_STEP_BACK, PIECE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end of the last); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]: starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def parts(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts, in ``column``, take some MB together; a longer text stands alone.

    After the last one, memory that Arrow has freed goes back to the system, as Spark keeps idle workers for later tasks.
    """
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
    pa.default_memory_pool().release_unused()


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in turn, and the index of each text's first word (with the number of all words)."""
    data, starts = text_bytes(texts)
    in_word = word_bytes[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    begins[heads] = in_word[heads]
    begins = np.flatnonzero(begins)
    first = np.searchsorted(begins, starts)
    value = np.where(word_bytes, _VALUE, np.uint64(0))
    hashes, at = np.zeros(len(begins), np.uint64), 0
    while at < len(begins):
        low = begins[at]
        upto = max(at + 1, int(np.searchsorted(begins, low + PIECE)) - 1)
        high = begins[upto] if upto < len(begins) else len(data)
        if upto == len(begins) - 1 and len(data) - low <= PIECE:
            upto, high = len(begins), len(data)
        n = int(high - low)
        up = _UP if n <= PIECE else _powers(_STEP, n)
        own = begins[at:upto] - low
        down = _DOWN[own] if n <= PIECE else _powers(_STEP_BACK, int(own[-1]) + 1)[own]
        hashes[at:upto] = np.add.reduceat(value[data[low:high]] * up[:n], own) * down
        at = upto
    return mix(hashes), first


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words inside one text, and the index of the run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _STEP + hashes[k: n + k]
    inside = np.ones(n, bool)
    for back in range(1, size):  # runs that begin less than size words before a text's end
        ends = first[1:] - back
        ends = ends[(ends >= first[:-1]) & (ends < n)]
        inside[ends] = False
    at = np.flatnonzero(inside)
    return mix(out[at] + np.uint64(size)), at
