"""Packing documents into training sequences of fixed length by best-fit decreasing.

Each document is tokenised and closed with an end id. A document longer than a
sequence is first cut into full sequences. What remains is taken from long to
short, and each piece goes into the open sequence with the least room that
still holds it, found in a segment tree over the remaining room.

A task packs the documents it reads, ``POOL_TOKENS`` at a time, so nothing is
shuffled and memory does not grow with the table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.textbytes import LOWER, byte_set, run_hashes, runs, slices, utf8

LENGTH = 2048
END_ID = 1
POOL_TOKENS = 4 << 20

_BLANK = byte_set((9, 10), (13, 13), (32, 32))
_STOP = byte_set((0x2C, 0x2C), (0x2E, 0x2E))
_ALNUM = byte_set((0x30, 0x39), (0x61, 0x7A))


class WordEncoder:
    """Token ids of texts, with each distinct word tokenised once.

    It serves tokenizers that drop white space and lower the case, so that the
    ids of a text are the ids of its words in a row; others are refused. Words
    are cut at white space, and before a comma or full stop that follows a
    letter or digit. The ids of up to ``KEPT`` words are remembered.
    """

    KEPT = 1 << 20

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if self._ids("A b.c, d") != [i for word in ("a", "b", ".c", ",", "d") for i in self._ids(word)]:
            raise ValueError("the tokenizer keeps white space or letter case, so texts can't be encoded word by word")
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = special[-1] if special else None
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known, self.begin, self.count = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        if self.mark is None or any(self.mark in word for word in words):
            each = [self._ids(word) for word in words]
            return np.array([i for ids in each for i in ids], dtype=np.uint32), np.array([len(ids) for ids in each], dtype=np.int64)
        ids = np.array(self._ids(self.mark.join(words)), dtype=np.uint32)
        marks = np.flatnonzero(ids == self.tokenizer.token_to_id(self.mark))
        ends = np.append(marks, len(ids))
        return np.delete(ids, marks), np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = [self._encode_words(words[i : i + 500]) for i in range(0, len(words), 500)]
        count = np.concatenate([counts for _, counts in parts])
        begin = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate([self.pool, *(ids for ids, _ in parts)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.count = np.insert(self.known, at, hashes), np.insert(self.begin, at, begin), np.insert(self.count, at, count)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text among them."""
        data, offsets = utf8(texts)
        data = LOWER[data]
        starts, ends = runs(data, offsets, ~_BLANK)
        stops = np.flatnonzero(_STOP[data[1:]] & _ALNUM[data[:-1]]) + 1
        stops = stops[~np.isin(stops, starts, assume_unique=True)]
        starts, ends = np.sort(np.concatenate([starts, stops])), np.sort(np.concatenate([ends, stops]))
        distinct, first, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.KEPT:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
        where = np.searchsorted(self.known, distinct)[word]
        count = self.count[where]
        sums = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(self.begin[where] - sums[:-1], count) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(starts, offsets)]


class OpenSequences:
    """Sequences with room left, found by the least room that suffices.

    A segment tree has one leaf per amount of room; a node is true while some
    sequence below it is open.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int, some: bool) -> None:
        node = room + self.leaves
        self.any[node] = some
        while node > 1:
            node //= 2
            some = self.any[2 * node] or self.any[2 * node + 1]
            if self.any[node] == some:
                return
            self.any[node] = some

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.open[room].append(sequence)
            if len(self.open[room]) == 1:
                self._mark(room, True)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``size``, and its room."""
        node = size + self.leaves
        while not self.any[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return sequence, room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place pieces of at most ``length`` into sequences; returns each one's sequence and offset, and the number of sequences."""
    sequence, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    made, rooms = 0, OpenSequences(length)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take(size)
        if found is None:
            found = made, length
            made += 1
        sequence[i], offset[i] = found[0], length - found[1]
        rooms.put(found[0], found[1] - size)
    return sequence, offset, made


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer definition on the driver, by
    default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``doc_tokens`` (tokens of the document with the end
    id), ``sequence_id``, ``offset`` in that sequence and ``ids``, the token ids
    as little-endian unsigned 32-bit integers. An empty or NULL text is one
    piece that holds the end id.
    """
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def packed(doc_ids: list[pa.Array], tokens: list[np.ndarray], sizes: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        ids, size = np.concatenate(tokens), np.concatenate(sizes)
        pieces = -(-size // length)
        document = np.repeat(np.arange(len(size)), pieces)
        start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
        held = np.minimum(length, size[document] - start)
        sequence, offset, made = best_fit(held, length)
        bounds = np.concatenate([[0], np.cumsum(held)]).astype(np.int32) * 4
        binary = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        columns = {"doc_id": pa.concat_arrays(doc_ids).take(pa.array(document)), "start": start, "length": held, "doc_tokens": size[document], "sequence_id": first + sequence, "offset": offset, "ids": binary}
        return pa.record_batch(columns), first + made

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        doc_ids, tokens, sizes, waiting, first = [], [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                ids, offsets = encoder.encode(part.column("text"))
                doc_ids.append(part.column("doc_id"))
                tokens.append(np.insert(ids, offsets[1:], np.uint32(end_id)))
                sizes.append(np.diff(offsets) + 1)
                waiting += len(tokens[-1])
                if waiting >= pool_tokens:
                    rows, first = packed(doc_ids, tokens, sizes, first)
                    yield rows
                    doc_ids, tokens, sizes, waiting = [], [], [], 0
        if doc_ids:
            yield packed(doc_ids, tokens, sizes, first)[0]

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, _SCHEMA)


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
