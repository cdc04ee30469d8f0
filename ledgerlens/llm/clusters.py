"""K-means over integer vectors, exact whatever the order of the rows.

Components become integers once, and each block of vectors is stored as a
dictionary: the integer values that occur in each dimension, and for every
component its place among them. In a round, the squared difference between each
of those values and each centroid is tabulated, and the distance of a vector is
the sum of one table entry per dimension. Centroids are means rounded down, made
from exact sums, so every run gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import integers, matrix, whole_vectors
from ledgerlens.session import stored

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10

# Vectors in one stored block.
_BLOCK = 4096


def _blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors in blocks: ``ids``, the ``value`` entries that occur with how many belong to each dimension, and each component's entry."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                columns = [np.unique(column, return_inverse=True) for column in integers(matrix(part.column("embedding"), dimensions), scale).T]
                sizes = [len(values) for values, _ in columns]
                entries = np.stack([place for _, place in columns], axis=1) + np.cumsum([0, *sizes[:-1]])
                row = {"ids": part.column("vec_id").to_pylist(), "sizes": sizes, "value": np.concatenate([values for values, _ in columns]), "entries": entries.ravel().astype(np.int32)}
                yield pa.record_batch({name: pa.array([values]) if name != "ids" else pa.array([values], pa.list_(pa.int64())) for name, values in row.items()})

    return vectors.select("vec_id", "embedding").mapInArrow(encode, "ids array<long>, sizes array<long>, value array<long>, entries array<int>")


def _nearest(block: dict[str, np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on a tie, and its squared distance."""
    dimension = np.repeat(np.arange(len(block["sizes"])), block["sizes"])
    table = (block["value"][:, None] - centroids.T[dimension]) ** 2
    entries = block["entries"].reshape(-1, len(block["sizes"]))
    distances = np.zeros((len(entries), len(centroids)), dtype=np.int64)
    for place in entries.T:
        distances += table[place]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.column("ids")[row].values, {name: batch.column(name)[row].values.to_numpy() for name in ("sizes", "value", "entries")}


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each centroid with vectors: their sum by dimension, then their number and the sum of their distances."""
    width = centroids.shape[1] + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width), dtype=np.int64)
        for _, block in _read(batches):
            cluster, distance = _nearest(block, centroids)
            rows = block["value"][block["entries"].reshape(-1, width - 2)]
            np.add.at(sums, cluster, np.column_stack([rows, np.ones_like(distance), distance]))
        cluster, place = np.indices(sums.shape)
        yield pa.record_batch({"cluster": cluster.ravel(), "place": place.ravel(), "amount": sums.ravel()})

    amounts = blocks.mapInArrow(add, "cluster long, place long, amount long").groupBy("cluster", "place").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"))
    totals = {number: [0] * width for number in range(len(centroids))}
    for row in amounts.collect():
        totals[row.cluster][row.place] = int(row.amount)
    return {number: sums for number, sums in totals.items() if sums[-2]}


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """Group vectors around ``clusters`` centroids by squared Euclidean distance of their integer components.

    Vectors with another number of components than ``dimensions``, or with one
    that is NULL or not finite, are left out. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``; equal ids are ordered
    by their vector and rows without an id come last. With fewer vectors than ``clusters``, each
    starts a centroid; without any, the result is empty. A centroid that no
    vector is nearest to stays where it is.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), the sums of the
    distances in the vector's cluster and overall (``cluster_inertia``,
    ``inertia``), and ``centroid_sha256`` of the centroid's components.
    """
    vectors = whole_vectors(embeddings, dimensions=dimensions)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(lot.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    if not first:
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    centroids = integers(np.array([row.embedding for row in first], dtype=np.float64), scale)
    blocks = stored(_blocks(vectors, dimensions, scale), "vector-blocks")
    for _ in range(rounds):
        for number, sums in _totals(blocks, centroids).items():
            centroids[number] = [total // sums[-2] for total in sums[:-2]]
    inertia = {number: sums[-1] for number, sums in _totals(blocks, centroids).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _read(batches):
            number, distance = _nearest(block, centroids)
            yield pa.record_batch({"vec_id": ids, "cluster": number.astype(np.int32), "distance": distance})

    def by_cluster(values: list) -> F.Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long").select(
        "*",
        by_cluster([inertia.get(number, 0) for number in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests).alias("centroid_sha256"),
    )
