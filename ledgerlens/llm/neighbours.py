"""Near-duplicate vectors by cosine, found with an inverted multi-index.

The two halves of a vector have a codebook each; the pair of their nearest
entries names the cell of a grid in which the vector lives. A vector also visits
the cells nearest to it, in order of the summed distance of both halves, and is
compared with the vectors living there. How many cells it visits is measured:
enough for the wanted share of the links that some vectors have to all others.

Many vectors that lie close together would fill one cell. A sample shows such
crowds; the vectors within half the linking angle of a crowd's centre are all
linked to each other by the triangle inequality, so they are counted and not
compared. Any other vector that could be linked to one of them visits the crowd
as if it were a cell. Cells that are still large are cut into blocks, and blocks
are compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix
from ledgerlens.operators.components import components
from ledgerlens.session import stored

DIMENSIONS = 64
MIN_COSINE = 0.9
TARGET_RECALL = 0.99

# Vectors that codebooks and crowds are learned from, and vectors whose links are measured.
SAMPLE_ROWS = 8_192
MEASURED_ROWS = 1_024
# Vectors meant for one cell, and the most that one task compares with as many others.
CELL_ROWS = 1_000
BLOCK_ROWS = 4_096
# Entries of a codebook at most, which bounds the number of cells.
_MOST_ENTRIES = 1_024
# Vectors of the sample that make a crowd.
_CROWD = 24
# Cells visited at least, for links rarer than the measured ones.
_LEAST_VISITS = 2
# Vectors compared with a block at once.
_AT_ONCE = 512
_LEFT, _RIGHT, _VISITOR = range(3)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _count_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Index:
    """Codebooks of both halves and the centres of crowds. Crowd ``c`` is cell ``-1 - c``."""

    codebooks: tuple[np.ndarray, np.ndarray]
    centres: np.ndarray
    min_cosine: float
    visits: int = _LEAST_VISITS
    # Blocks of large cells, of those living there and of those visiting, and each crowd's rows and first node.
    blocks: dict[int, tuple[int, int]] = field(default_factory=dict)
    crowds: dict[int, tuple[int, int]] = field(default_factory=dict)

    def half_distances(self, unit: np.ndarray) -> list[np.ndarray]:
        return [(book**2).sum(axis=1) - 2 * half @ book.T for half, book in zip(np.hsplit(unit, 2), self.codebooks, strict=True)]

    def nearest_cells(self, unit: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest grid cells of each vector, nearest first.

        In this order the t-th cell joins the a-th nearest entry of one half and
        the b-th of the other with ``a * b <= t``, so no other pair is looked at.
        """
        entries = len(self.codebooks[0])
        visits = min(visits, entries**2)
        distances = self.half_distances(unit)
        orders = [half.argsort(axis=1, kind="stable")[:, :visits] for half in distances]
        a, b = (place - 1 for place in np.mgrid[1 : min(visits, entries) + 1, 1 : min(visits, entries) + 1].reshape(2, -1))
        a, b = (place[(a + 1) * (b + 1) <= visits] for place in (a, b))
        first, second = (np.take_along_axis(half, order, axis=1) for half, order in zip(distances, orders, strict=True))
        nearest = (first[:, a] + second[:, b]).argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(orders[0][:, a] * entries + orders[1][:, b], nearest, axis=1)

    def homes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell in which each vector lives, and its cosine to each crowd's centre."""
        home = self.nearest_cells(unit, 1)[:, 0]
        cosines = unit @ self.centres.T
        if len(self.centres):
            crowd = cosines.argmax(axis=1)
            inside = cosines.max(axis=1) > np.cos(np.arccos(self.min_cosine) / 2) + 1e-9
            home = np.where(inside, -1 - crowd, home)
        return home, cosines

    def places(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home cell of each vector, and the pairs of vector and cell that it visits, home left out.

        A vector visits each crowd that may hold one linked to it. Those of a
        crowd visit no grid cell, since whatever is linked to them visits them.
        """
        home, cosines = self.homes(unit)
        cells = self.nearest_cells(unit, self.visits)
        rows, columns = np.nonzero((home[:, None] >= 0) & (cells != home[:, None]))
        near, crowd = np.nonzero(cosines > np.cos(np.arccos(self.min_cosine) * 1.5) - 1e-9)
        other = home[near] != -1 - crowd
        return home, np.concatenate([rows, near[other]]), np.concatenate([cells[rows, columns], -1 - crowd[other]])


def _learn(sample: np.ndarray, rows: int, cell_rows: int, min_cosine: float) -> Index:
    """Codebooks and crowds of a bounded sample of the ``rows`` vectors."""
    # The first vector of the sample that each one is linked to.
    leader = np.concatenate([(sample[start : start + _AT_ONCE] @ sample.T >= min_cosine - 1e-9).argmax(axis=1) for start in range(0, len(sample), _AT_ONCE)])
    leaders, sizes = np.unique(leader, return_counts=True)
    centres = [sample[leader == crowd].mean(axis=0) for crowd in leaders[sizes >= _CROWD]]
    # Codebooks are learned from unlike vectors, or crowds would be cut into many cells.
    unlike = sample[leader == np.arange(len(sample))]
    entries = int(min(max(1, round((rows / cell_rows) ** 0.5)), _MOST_ENTRIES, len(unlike)))
    codebooks = []
    for half in np.hsplit(unlike, 2):
        book = half[:entries].copy()
        for _ in range(8):
            nearest = ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
            for entry in np.unique(nearest):
                book[entry] = half[nearest == entry].mean(axis=0)
        codebooks.append(book)
    return Index(tuple(codebooks), _unit(np.array(centres)) if centres else np.zeros((0, sample.shape[1])), min_cosine)


def _visits_needed(classes: DataFrame, index: Index, measured: np.ndarray, nodes: np.ndarray, recall: float) -> int:
    """Cells to visit so that the ``measured`` vectors meet the wanted share of all vectors linked to them."""
    crowded = index.homes(measured)[0] < 0
    measured, nodes = measured[~crowded], nodes[~crowded]
    first, second = index.half_distances(measured)
    ordered = np.sort(second, axis=1)

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(matrix(batch.column("embedding"), measured.shape[1]))
            home, _ = index.homes(unit)
            query, row = np.nonzero((measured @ unit.T >= index.min_cosine) & (nodes[:, None] != batch.column("node").to_numpy()) & (home >= 0))
            pairs, links = np.unique(np.stack([query, home[row]]), axis=1, return_counts=True)
            nearer = [np.searchsorted(ordered[q], first[q, cell // first.shape[1]] + second[q, cell % first.shape[1]] - first[q] - 1e-12).sum() for q, cell in pairs.T]
            yield pa.record_batch({"rank": pa.array(nearer, pa.int64()), "links": links})

    found = classes.select("node", "embedding").mapInArrow(ranks, "rank long, links long")
    rank = found.agg(F.percentile("rank", F.lit(recall), F.col("links"))).first()[0]
    return max(_LEAST_VISITS, int(np.ceil(rank or 0)) + 1)


def _size_up(classes: DataFrame, index: Index, block_rows: int) -> None:
    """Note each crowd's size and first node, and into how many blocks large cells are cut."""

    def living(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visitor, visited = index.places(_unit(matrix(batch.column("embedding"), index.centres.shape[1])))
            row = pa.array(np.concatenate([np.arange(len(home)), visitor]))
            at_home = np.arange(len(row)) < len(home)
            yield pa.record_batch({"cell": np.concatenate([home, visited]), "at_home": at_home, "node": batch.column("node").take(row), "copies": batch.column("copies").take(row)})

    placed = classes.select("node", "copies", "embedding").mapInArrow(living, "cell long, at_home boolean, node long, copies long")
    sizes = placed.groupBy("cell").agg(
        F.count_if("at_home").alias("living"),
        F.count_if(~F.col("at_home")).alias("visiting"),
        F.sum(F.when(F.col("at_home"), F.col("copies"))).alias("copies"),
        F.min(F.when(F.col("at_home"), F.col("node"))).alias("first"),
    )
    # At most one row for each cell, whose number the codebooks bound.
    for cell, at_home, visiting, copies, first in sizes.where((F.col("cell") < 0) | (F.greatest("living", "visiting") > block_rows)).collect():
        if cell < 0:
            index.crowds[cell] = (copies, first)
        if max(at_home, visiting) > block_rows:
            index.blocks[cell] = (max(1, -(-at_home // block_rows)), max(1, -(-visiting // block_rows)))


def _sent(classes: DataFrame, index: Index) -> DataFrame:
    """Each vector once for every task that compares it: ``cell``, ``left`` and ``right`` block, and the ``role`` it has there.

    A block of those living in a cell is the left one of its tasks. It meets the
    blocks after it, and every block of visitors.
    """
    fields = "cell long, left int, right int, role int, node long, copies long, home long, visited array<long>"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            home, visitor, visited = index.places(_unit(matrix(batch.column("embedding"), index.centres.shape[1])))
            row = np.concatenate([np.arange(len(node)), visitor])
            cell = np.concatenate([home, visited])
            living, visiting = np.array([index.blocks.get(c, (1, 1)) for c in cell.tolist()], dtype=np.int64).reshape(-1, 2).T
            at_home = np.arange(len(row)) < len(node)
            own = node[row] % np.where(at_home, living, visiting)
            # Those of a crowd are linked to each other anyway and meet only visitors.
            apart = at_home & (cell >= 0)
            times = np.where(at_home, np.where(apart, np.maximum(living, visiting), visiting), living)
            again = np.where(apart, own, 0)
            each = np.concatenate([np.repeat(np.arange(len(row)), times), np.repeat(np.arange(len(row)), again)])
            other = np.concatenate([_count_up(times), _count_up(again)])
            role = np.where(np.arange(len(each)) >= times.sum(), _RIGHT, np.where(at_home[each], _LEFT, _VISITOR))
            order = np.argsort(visitor, kind="stable")
            ends = np.searchsorted(visitor[order], np.arange(len(node) + 1)).astype(np.int32)
            taken = pa.array(row[each])
            yield pa.record_batch(
                {
                    "cell": cell[each],
                    "left": np.where(role == _LEFT, own[each], other).astype(np.int32),
                    "right": np.where(role == _LEFT, other, own[each]).astype(np.int32),
                    "role": role.astype(np.int32),
                    "node": node[row[each]],
                    "copies": batch.column("copies").take(taken),
                    "home": home[row[each]],
                    "visited": pa.ListArray.from_arrays(ends, visited[order]).take(taken),
                    "embedding": batch.column("embedding").take(taken),
                }
            )

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.select("node", "copies", "embedding").mapInArrow(send, f"{fields}, embedding {kind}")


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked places; a group is named by its smallest place."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _compare(rows: pa.Table, index: Index) -> pa.Table:
    """Links between the vectors of one block and those it meets: for each vector their number and one ``root`` of its group."""
    role, node, copies, home = (rows.column(name).to_numpy() for name in ("role", "node", "copies", "home"))
    cell, same_block = rows.column("cell")[0].as_py(), rows.column("left")[0] == rows.column("right")[0]
    unit = _unit(matrix(rows.column("embedding").combine_chunks(), index.centres.shape[1]))
    visited = rows.column("visited").combine_chunks()
    lengths = visited.value_lengths().to_numpy()
    visits = np.full((len(node), lengths.max(initial=0)), np.iinfo(np.int64).min)
    visits[np.repeat(np.arange(len(node)), lengths), _count_up(lengths)] = visited.flatten().to_numpy()
    left = np.flatnonzero(role == _LEFT)
    met = np.flatnonzero((role != _LEFT) | (same_block & (cell >= 0)))
    links = np.zeros(len(node), dtype=np.int64)
    group = np.arange(len(node))
    if cell < 0 and rows.column("right")[0].as_py() == 0:
        # The first node of a crowd stands for it; it may live in another block.
        links[left] = index.crowds[cell][0] - copies[left]
        group[left] = left.min(initial=len(node))
    for start in range(0, len(met), _AT_ONCE):
        part = met[start : start + _AT_ONCE]
        a, b = np.nonzero(unit[part] @ unit[left].T >= index.min_cosine)
        a, b = part[a], left[b]
        once = (role[a] != _LEFT) | (a > b)
        # Two vectors that visit each other's cells meet twice; the smaller cell counts.
        twice = np.flatnonzero((role[a] == _VISITOR) & (home[a] < cell))
        once[twice] = (visits[b[twice]] != home[a[twice], None]).all(axis=1)
        a, b = a[once], b[once]
        links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
        group = _joined(group, a, b)
    linked = np.flatnonzero((links > 0) | (group != np.arange(len(node))))
    root = node[group[linked]]
    out = {"node": node[linked], "links": links[linked], "root": root}
    if cell < 0 and len(left):
        out = {name: np.append(values, extra) for (name, values), extra in zip(out.items(), (node[left[0]], 0, index.crowds[cell][1]), strict=True)}
    return pa.table(out)


def near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    dimensions: int = DIMENSIONS,
    *,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group those linked directly or through others.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest ``vec_id`` of its
    group) and ``kept``, true where both are equal. Every link is a true one,
    and about ``target_recall`` of all links are found; equal vectors are always
    linked. Vectors that are NULL, zero, of another length than ``dimensions``
    or hold a NULL, a NaN or an infinity are linked to nothing. Rows without an
    id count as links, but name a group only if it has no other rows.
    """
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", key.alias("key"))
    equal = rows.where("key IS NOT NULL").groupBy("key", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(equal.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    sample = classes.orderBy("key").limit(sample_rows).select("node", "embedding").toArrow()
    if not sample.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    unit, nodes = _unit(matrix(sample.column("embedding").combine_chunks(), dimensions)), sample.column("node").to_numpy()
    index = _learn(unit, classes.count(), cell_rows, min_cosine)
    index.visits = _visits_needed(classes, index, unit[:MEASURED_ROWS], nodes[:MEASURED_ROWS], target_recall)
    _size_up(classes, index, block_rows)

    met = _sent(classes, index).groupBy("cell", "left", "right").applyInArrow(lambda rows: _compare(rows, index), "node long, links long, root long")
    found = stored(met, "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = classes.select("key", "node", "first_id", "copies").join(links, "node", "left").join(roots, "node", "left").where("copies > 1 OR links > 0")
    linked = linked.select("key", F.coalesce("root", "node").alias("root"), "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = stored(linked, "linked-vectors")
    named = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("key", "n_links", "component_id", F.lit(True).alias("found"))
    component = F.when(F.col("found"), F.col("component_id")).otherwise(F.col("vec_id"))
    result = rows.select("vec_id", "key").join(named, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
