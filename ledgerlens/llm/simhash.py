"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the
hashes of the text's word shingles. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Equal fingerprints are merged first, so copies cost one row. Of
``max_bits + 2`` bands of bits, two linked fingerprints share at least two, so
each fingerprint goes once to every pair of bands and linked ones meet there.
A task sorts the fingerprints it gets by Gray rank, which puts similar ones
side by side, and builds a tree over them: a node keeps the bits that all
fingerprints below it share. Two nodes are compared by the shared bits in which
they differ, and dropped with everything below them when that exceeds
``max_bits``. A task returns one link per fingerprint to the smallest of its
group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at once, so that a very long text takes little memory.
_AT_ONCE = 1 << 14
# Children of a tree node, and node pairs compared at once.
_FAN = 8
_PAIRS = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Letters A-Z count as lower case and words end at ASCII white space. A text
    of fewer words than a shingle is one shingle; repeats count each time.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _AT_ONCE):
        part = words[start : start + _AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def text_key() -> Column:
    """Tells rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (BIGINT) of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "fingerprint": pa.array(made, pa.int64())})

    texts = documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
    return texts.mapInArrow(of, "doc_id long, text_key long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j`` of codes (in Gray order) that differ in at most ``max_bits`` bits, in portions."""
    levels = [(codes, ~codes)]
    while len(levels[-1][0]) > _FAN:
        starts = np.arange(0, len(levels[-1][0]), _FAN)
        levels.append(tuple(np.bitwise_and.reduceat(bits, starts) for bits in levels[-1]))
    top = np.arange(len(levels[-1][0]))
    left, right = np.meshgrid(top, top, indexing="ij")
    work = [(len(levels) - 1, left.ravel(), right.ravel())]
    while work:
        level, left, right = work.pop()
        ones, zeros = levels[level]
        apart = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right]))
        near = (apart <= max_bits) & ((left < right) if level == 0 else (left <= right))
        left, right = left[near], right[near]
        if level == 0:
            yield left, right
            continue
        child = np.arange(_FAN)
        n = len(levels[level - 1][0])
        for start in range(0, len(left), _PAIRS):
            below = np.broadcast_arrays(left[start : start + _PAIRS, None, None] * _FAN + child[:, None], right[start : start + _PAIRS, None, None] * _FAN + child)
            i, j = (side.ravel() for side in below)
            there = (i < n) & (j < n)
            work.append((level - 1, i[there], j[there]))


def _groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the index of the first code it is linked to, directly or through others."""
    group = np.arange(len(codes))
    pairs = [np.stack(found) for found in close_pairs(codes, max_bits) if len(found[0])]
    left, right = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
    while True:
        least = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``codes`` has one row per distinct ``fingerprint`` with its ``node``. The
    edges connect all linked nodes, each by one edge per place where it met others.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    bands = [F.shiftrightunsigned("fingerprint", int(low)).bitwiseAND(F.lit((1 << int(high - low)) - 1)) for low, high in zip(edges, edges[1:], strict=False)]
    places = [F.xxhash64(F.lit(i), F.lit(j), bands[i], bands[j]) for i, j in combinations(range(len(bands)), 2)]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        rows = pa.Table.from_batches(rows)
        place, code, node = (column.to_numpy() for column in rows.columns)
        _, where, size = np.unique(place, return_inverse=True, return_counts=True)
        shared = size[where] > 1
        code, at = np.unique(code[shared].view(np.uint64), return_index=True)
        node = node[shared][at]
        order = np.argsort(gray_rank(code))
        code, node = code[order], node[order]
        first = _groups(code, max_bits)
        linked = first != np.arange(len(code))
        yield pa.record_batch({"a": node[linked], "b": node[first[linked]]})

    met = codes.select(F.explode(F.array(*places)).alias("place"), "fingerprint", "node").repartition("place")
    return met.mapInArrow(meet, "a long, b long")


def _groups_of(made: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and the ``first`` row of its group: the one with the smallest ``doc_id``, rows without one last."""
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    codes = made.groupBy("fingerprint").agg(F.min(row).alias("first"))
    roots = components(links(codes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    rooted = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    return rooted.select("fingerprint", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").select("fingerprint", "first")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` as 16
    hexadecimal digits and ``component_id``, the smallest ``doc_id`` of its
    group (NULL if no row of the group has one). Empty and NULL texts have
    fingerprint zero and are linked like any other.
    """
    made = stored(fingerprints(documents, shingle_words), "fingerprints")
    groups = _groups_of(made, max_bits).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return made.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns.

    It is the one with the smallest ``doc_id``; a row without an id stays only
    where its whole group has none. Different texts under one id are judged apart.
    """
    made = stored(fingerprints(documents, shingle_words), "fingerprints")
    kept = _groups_of(made, max_bits).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(kept["kept_id"]) & (text_key() == kept["kept_key"])
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
