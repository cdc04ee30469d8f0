"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found with a geometric near-neighbour access tree. A node
holds a few split points; every other entry belongs to the nearest of them. For
each pair of a split point and a child, the node keeps the smallest and the
largest distance between that point and the entries of the child. When a query's
distance to the point lies outside that range by more than the best distance so
far, the whole child is dropped. Ranges are widened against rounding and a child
is dropped only when it is strictly farther, so equal distances are compared as
integers and the lower entry wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import integers, matrix, whole_vectors
from ledgerlens.operators.joins import null_safe_join
from ledgerlens.session import stored

DIMENSIONS = 64
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2

# Split points of a tree node.
_SPLITS = 6
# Share by which distances may be off.
_ROUNDING = 1e-9
_FAR = np.iinfo(np.int64).max


@dataclass
class Node:
    """Split points (as entry numbers), distance ranges by split point and child, and the children."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[Node | None]


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node | None:
    """A tree over ``members`` (all by default) of the integer ``entries``."""
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    # Each split point is the entry farthest from those chosen before.
    splits = [0]
    nearest = _squares(entries[members], entries[members[:1]])[:, 0]
    while len(splits) < min(_SPLITS, len(members)):
        nearest[splits] = -1
        splits.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(entries[members], entries[members[splits[-1:]]])[:, 0])
    rest = np.delete(members, splits)
    splits = members[splits]
    squares = _squares(entries[rest], entries[splits])
    child = squares.argmin(axis=1)
    distances = np.sqrt(squares)
    ranges = [(distances[child == j].min(axis=0, initial=np.inf), distances[child == j].max(axis=0, initial=0)) for j in range(len(splits))]
    low, high = (np.stack(ends, axis=1) for ends in zip(*ranges, strict=True))
    return Node(splits, low * (1 - _ROUNDING), high * (1 + _ROUNDING), [build_tree(entries, rest[child == j]) for j in range(len(splits))])


def nearest_entries(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lowest on a tie, and its squared distance."""
    # Squared distance and entry number in one integer, so that the smallest settles ties too.
    best = np.full(len(points), _FAR)
    work = [(tree, np.arange(len(points)))]
    while work:
        node, rows = work.pop()
        squares = _squares(points[rows], entries[node.splits])
        best[rows] = np.minimum(best[rows], (squares * len(entries) + node.splits).min(axis=1))
        distance = np.sqrt(squares)
        reach = np.sqrt(best[rows] // len(entries)) * (1 + _ROUNDING) + distance.max(axis=1) * _ROUNDING
        for j, child in enumerate(node.children):
            if child:
                near = ((distance - node.high[:, j] <= reach[:, None]) & (node.low[:, j] - distance <= reach[:, None])).all(axis=1)
                if near.any():
                    work.append((child, rows[near]))
    return best % len(entries), best // len(entries)


def _coded(rows: np.ndarray, codebooks: np.ndarray, trees: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances by vector and part."""
    found = [nearest_entries(tree, entries, rows[:, part]) for part, (tree, entries) in enumerate(zip(trees, codebooks, strict=True))]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([square for _, square in found], axis=1)


def _improved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    trees = [build_tree(entries) for entries in codebooks]
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = integers(matrix(batch.column("embedding"), parts * width), scale).reshape(-1, parts, width)
            code, _ = _coded(rows, codebooks, trees)
            np.add.at(sums, (np.arange(parts), code), np.concatenate([rows, np.ones_like(rows[:, :, :1])], axis=2))
        used = np.flatnonzero(sums[:, :, -1])
        yield pa.record_batch({"entry": used, "sums": pa.array(list(sums.reshape(-1, width + 1)[used]), pa.list_(pa.int64()))})

    added = vectors.select("embedding").mapInArrow(add, "entry long, sums array<long>")
    totals = added.groupBy("entry").agg(*[F.sum(F.col("sums")[place].cast("decimal(38,0)")).alias(f"sum{place}") for place in range(width + 1)])
    better = codebooks.copy().reshape(-1, width)
    for entry, *sums, count in totals.collect():
        better[entry] = [int(total) // int(count) for total in sums]
    return better.reshape(codebooks.shape)


def compress(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Code each vector by its nearest codebook entries, one for each of ``parts`` equal parts.

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ``vec_id`` (equal ids ordered by vector, rows without one last; all vectors
    if there are fewer) and are improved ``rounds`` times; an entry that no part
    is nearest to stays. Vectors of another length than ``dimensions``, or with
    a component that is NULL or not finite, are left out.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part),
    ``error`` (squared distance between the vector and what its code stands
    for), ``label_error`` (its sum over the rows with the same ``label``, those
    without one together) and ``codebooks_sha256``.
    """
    if entries > 256:
        raise ValueError("a part's code is one byte, so a codebook has at most 256 entries")
    vectors = whole_vectors(embeddings, "label", dimensions=dimensions)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return vectors.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    codebooks = integers(np.array([row.embedding for row in first], dtype=np.float64), scale).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks, scale)
    trees = [build_tree(entries) for entries in codebooks]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = integers(matrix(batch.column("embedding"), dimensions), scale).reshape(batch.num_rows, parts, -1)
            entry, square = _coded(rows, codebooks, trees)
            texts = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": pa.array(texts, pa.string()), "error": square.sum(axis=1)})

    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    coded = stored(vectors.mapInArrow(code, schema), "vector-codes")
    # One row per label: small enough to broadcast as a rule, and split by Spark where one label is very common.
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return null_safe_join(coded, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
