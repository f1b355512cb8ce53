"""Byte-pair encoding of whole texts, and decoding, exactly as the tokenizers library does them.

Most texts consist of short stretches that a tokenizer never merges across: a
space before a visible character always begins a new one, and so does a comma or
another common mark after a letter. A worker encodes each distinct stretch once
and remembers its ids, up to a bound.

A long text is taken apart so that its parts are encoded in parallel tasks. It
may hold unsplit text: one stretch without any place where the tokenizer splits
it, such as a long run of letters. That is halved until the pieces are short,
and the encoded pieces are concatenated in a tree: around each join a window of
tokens is encoded again, twice as large each time, until its first and last
tokens are those that both sides already had. Neighbouring tokens that were
encoded together are always compatible, so the result is the encoding of the
whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditlake.llm.byte_words import parts, text_bytes

# Characters of text, or bytes of unsplit text, that one task encodes in one piece.
PIECE = 1 << 15
# Bytes of distinct stretches whose ids a worker remembers before it begins anew.
MOST_KNOWN = 16 << 20


@functools.lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition; tasks receive the text, so that only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _begins_stretch() -> np.ndarray:
    """Bytes that begin a visible character: ASCII without controls and the space, and most others.

    Some white space outside ASCII begins with one of four bytes, which are left out.
    """
    b = np.arange(256)
    return (b > 0x20) & (b != 0x7F) & ~np.isin(b, [0xC2, 0xE1, 0xE2, 0xE3])


_VISIBLE = _begins_stretch()
_LETTER, _MARK = (np.isin(np.arange(256), list(some)) for some in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b",.;:!?"))


class _Stretches:
    """The token ids of the stretches that a worker has met, so that a word is encoded once and not in every batch."""

    def __init__(self, definition: str):
        self._tokenizer = _tokenizer(definition)
        # A special token whose string can stand between stretches: the tokenizer encodes what is on either side alone.
        self._between = next(((x.content, i) for i, x in self._tokenizer.get_added_tokens_decoder().items()
                              if x.special and not (x.lstrip or x.rstrip or x.single_word or x.normalized)), None)
        # A word's tokens can be told from those of its neighbours: either its last one or its first one is marked.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marked[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith("Ġ"))]] = True
        self._marks_end = bool(suffix)
        self._forget()

    def _forget(self) -> None:
        self._strings = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, strings: pa.Array) -> np.ndarray:
        """The number of each distinct string; that of number k has the ids from ``ends[k]`` up to ``ends[k + 1]``."""
        if self._strings.nbytes > MOST_KNOWN:
            self._forget()
        new = strings.filter(pc.invert(pc.is_in(strings, value_set=self._strings)))
        words = pc.match_substring_regex(new, r"^ \p{L}+$")
        self._learn(new.filter(words), self._encode_words)
        new = new.filter(pc.invert(words))
        if self._between:
            alone = pc.match_substring(new, self._between[0][0])
            self._learn(new.filter(pc.invert(alone)), self._encode_joined)
            new = new.filter(alone)
        self._learn(new, self._encode_each)
        return np.asarray(pc.index_in(strings, value_set=self._strings)).astype(np.int64)

    def _learn(self, new: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        coded = [encode(new.slice(low, 4096).to_pylist()) for low in range(0, len(new), 4096)]
        self._strings = pa.concat_arrays([self._strings, new])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([np.zeros(0, np.int64), *(n for _, n in coded)])))

    def _encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(x.ids, np.int32) for x in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_words(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words with a space before them, as one text; one by one if the marks don't say which tokens are whose."""
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(strings)], add_special_tokens=False)[0].ids, np.int32)
        marks = np.flatnonzero(self._marked[ids])
        if len(marks) != len(strings):
            return self._encode_each(strings)
        return ids, np.diff(marks, prepend=-1) if self._marks_end else np.diff(marks, append=len(ids))

    def _encode_joined(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text, number = self._between
        joined = [text.join([*strings[low: low + 256], ""]) for low in range(0, len(strings), 256)]
        ids, _ = self._encode_each(joined)
        ends = np.flatnonzero(ids == number)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


_stretches = functools.lru_cache(maxsize=4)(_Stretches)


def encode_texts(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in a row, and where each text's begin (with their number); null is empty."""
    data, starts = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    begins[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    begins[starts] = True
    cut = np.flatnonzero(begins[:-1])
    if not len(cut):
        return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
    strings = pa.LargeStringArray.from_buffers(len(cut), pa.py_buffer(np.append(cut, len(data)).astype(np.int64)), pa.py_buffer(data))
    coded = strings.dictionary_encode()
    known = _stretches(definition)
    which = known.find(coded.dictionary)[np.asarray(coded.indices)]
    n = np.diff(known.ends)[which]
    ends = np.cumsum(n)
    source = np.arange(n.sum()) + np.repeat(known.ends[which] - (ends - n), n)
    return known.ids[source], np.append(0, ends)[np.searchsorted(cut, starts)]


def pieces(text: str, definition: str, size: int = PIECE) -> Iterator[tuple[str, bool, bool]]:
    """A long text as (piece, unsplit, joined) in order.

    An ordinary piece is text that ends where the tokenizer splits. An unsplit piece is in the tokenizer's own
    alphabet, and joined tells that it goes on with what the last piece began.
    """
    place = re.compile(r" (?=[!-~])")
    at = 0
    while at < len(text):
        found = place.search(text, at + size) if at + size < len(text) else None
        end = found.start() if found else len(text)
        if end - at <= 2 * size:
            yield text[at:end], False, False
        else:
            yield from _unsplit(text[at:end], definition, size)
        at = end


def _unsplit(text: str, definition: str, size: int) -> Iterator[tuple[str, bool, bool]]:
    tokenizer = _tokenizer(definition)
    special = sorted((x.content for x in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    for part in re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]:
        if part in special:
            yield part, False, False
        elif part:
            if tokenizer.normalizer:
                part = tokenizer.normalizer.normalize_str(part)
            for stretch, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part):
                for k, piece in enumerate(_halved(stretch, size)):
                    yield piece, True, k > 0


def _halved(text: str, size: int) -> Iterator[str]:
    if len(text) <= size:
        yield text
    else:
        yield from _halved(text[: len(text) // 2], size)
        yield from _halved(text[len(text) // 2:], size)


def concatenate(left: list[int], right: list[int], definition: str) -> list[int]:
    """The encoding of two neighbouring pieces of unsplit text from the encodings of both."""
    tokenizer = _tokenizer(definition)
    size = 4
    while True:
        a, b = left[-size:], right[:size]
        again = [x.id for x in tokenizer.model.tokenize("".join(map(tokenizer.id_to_token, a + b)))]
        if (len(a) == len(left) or again[0] == a[0]) and (len(b) == len(right) or again[-1] == b[-1]):
            return left[: len(left) - len(a)] + again + right[len(b):]
        size *= 2


def _apart(lists: pa.Array) -> list[np.ndarray]:
    """The lists of a column one by one, without making a Python object of each number; null is empty."""
    ends = np.cumsum(np.asarray(pc.fill_null(lists.value_lengths(), 0)))
    return np.split(np.asarray(lists.flatten()), ends[:-1]) if len(lists) else []


def _tree(runs: list[list[int]], definition: str) -> list[int]:
    while len(runs) > 1:
        pairs = [concatenate(a, b, definition) for a, b in zip(runs[::2], runs[1::2], strict=False)]
        runs = pairs + runs[len(pairs) * 2:]
    return runs[0]


def _encode_long(docs: DataFrame, definition, size: int) -> DataFrame:
    """The ids of long texts: cut into pieces, encoded in parallel, and put together for each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = [(doc_id, k, *x) for k, x in enumerate(pieces(text, definition.value, size))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["doc_id", "place", "piece", "unsplit", "joined"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            ids = [[t.id for t in tokenizer.model.tokenize(piece)] if unsplit else encode_texts(pa.array([piece]), definition.value)[0]
                   for piece, unsplit in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in (0, 1, 4)), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "place", "joined", "ids"])

    def together(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        runs: list[list[np.ndarray]] = []
        for joined, ids in zip(rows["joined"].to_pylist(), _apart(rows["ids"].combine_chunks()), strict=True):
            if joined:
                runs[-1].append(ids)
            else:
                runs.append([ids])
        ids = np.concatenate([run[0] if len(run) == 1 else np.array(_tree([x.tolist() for x in run], definition.value), np.int32)
                              for run in runs])
        return pa.table({"doc_id": rows["doc_id"][:1], "ids": pa.array([ids], pa.list_(pa.int32()))})

    cut_up = docs.mapInArrow(cut, "doc_id long, place long, piece string, unsplit boolean, joined boolean")
    # With a number of its own, adaptive execution doesn't merge the few small pieces into one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cut_up.repartition(tasks, "doc_id", "place").mapInArrow(encode, "doc_id long, place long, joined boolean, ids array<int>")
    return spread.groupBy("doc_id").applyInArrow(together, "doc_id long, ids array<int>")


def encode(docs: DataFrame, tokenizer_file: str, piece: int = PIECE) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, without added special tokens.

    ``docs`` has an integer ``doc_id``, distinct by row, and ``text``; other columns don't matter. Null counts as empty
    and gives no ids. A special token's string inside a text becomes that token.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, starts = encode_texts(batch.column(1), definition.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts.astype(np.int32), ids)], ["doc_id", "ids"])

    long = F.coalesce(F.length("text") > 2 * piece, F.lit(False))
    short = texts.where(~long).mapInArrow(run, "doc_id long, ids array<int>")
    return short.union(_encode_long(texts.where(long), definition, piece))


def decode(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``decoded``, the text of the token ids in ``ids``, special tokens included."""
    definition = coded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition.value)
        texts = pa.array([tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in _apart(ids)], pa.string())
        pa.default_memory_pool().release_unused()  # Spark keeps idle workers for later tasks
        return texts
    return coded.withColumn("decoded", text_of("ids"))


def corpus_round_trip(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to.

    The tokenizer is by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    from auditlake.sources.tables import read_table
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode(encode(read_table(spark, data_dir, "documents"), file), file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
