"""Each vector operator against a plain version of the same rule, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import clusters, codes, neighbours

# ``cluster``, ``code`` and ``node`` are names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code string, node string"


def _crowded(seed: int) -> np.ndarray:
    """Random vectors, some near copies of a few of them, and one large group of near copies."""
    rng = np.random.default_rng(seed)
    loose = rng.normal(size=(260, 64))
    loose[200:240] = loose[:40] + rng.normal(scale=0.25, size=(40, 64))
    return np.concatenate([loose, loose[250] + rng.normal(scale=0.1, size=(140, 64))]).astype(np.float32)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    vectors = _crowded(1)
    good = [(i, vector.tolist(), i % 3 or None) for i, vector in enumerate(vectors)]
    again = [(900, good[5][1], 1), (5, good[6][1], 1), (None, good[7][1], 2), (None, good[7][1], None), (901, good[390][1], 2)]
    ones = [1.0] * 63
    odd = [(902, None, 1), (903, [*ones, None], 1), (904, [*ones, float("nan")], 2), (905, [*ones, float("-inf")], None), (906, ones, 1), (907, [], 1)]
    return good + again + odd


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "own", "own", "own") for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _whole(rows):
    return [row for row in rows if row[1] and len(row[1]) == 64 and all(x is not None and np.isfinite(x) for x in row[1])]


def _by_id(row):
    return (row[0] is None, row[0] or 0, row[1])


def _same(found, expected):
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_clusters_match_plain_rounds(vectors, rows, empty):
    kept = _whole(rows)
    points = np.floor(1024 * np.array([row[1] for row in kept], dtype=np.float64)).astype(np.int64)
    lot = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))
    centroids = [points[i].tolist() for i in lot[:8]]

    def nearest():
        return [min((sum((int(x) - c) ** 2 for x, c in zip(point, centroid, strict=True)), k) for k, centroid in enumerate(centroids)) for point in points]

    for _ in range(10):
        own = [k for _, k in nearest()]
        for k in set(own):
            members = points[[k == other for other in own]]
            centroids[k] = [int(total) // len(members) for total in members.sum(axis=0)]
    final = nearest()
    inertia = [sum(distance for distance, other in final if other == k) for k in range(8)]
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    _same(clusters.cluster(vectors).collect(), [(row[0], k, distance, inertia[k], sum(inertia), digests[k]) for row, (distance, k) in zip(kept, final, strict=True)])
    assert clusters.cluster(empty).count() == 0 and clusters.cluster(empty).schema.names == clusters.cluster(vectors).schema.names


def test_a_few_or_huge_vectors_are_clustered(spark):
    """Fewer vectors than clusters each start one; huge components count as the largest integer."""
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [-3e38] * 64), (3, [0.5] * 64)], "vec_id long, embedding array<float>")
    found = {row.vec_id: (row.cluster, row.distance) for row in clusters.cluster(few).collect()}
    assert found[1] == found[3] and found[1][0] != found[2][0] and {distance for _, distance in found.values()} == {0}


def test_codes_match_plain_search(vectors, rows, empty):
    kept = sorted(_whole(rows), key=_by_id)
    points = np.floor(256 * np.array([row[1] for row in kept], dtype=np.float64)).astype(np.int64).reshape(-1, 16, 4)
    books = points[:64].transpose(1, 0, 2).copy()

    def coded():
        squares = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)

    for _ in range(2):
        code, _ = coded()
        for part in range(16):
            for entry in set(code[:, part]):
                members = points[code[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    code, error = coded()
    by_label: dict = {}
    for row, lost in zip(kept, error, strict=True):
        by_label[row[2]] = by_label.get(row[2], 0) + int(lost)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    _same(codes.compress(vectors).collect(), [(row[0], bytes(own.astype(np.uint8)).hex(), int(lost), by_label[row[2]], digest) for row, own, lost in zip(kept, code, error, strict=True)])
    assert codes.compress(empty).count() == 0 and codes.compress(empty).schema.names == codes.compress(vectors).schema.names


@pytest.mark.parametrize("spread", [2, 40, 3000])
def test_access_tree_finds_the_lowest_of_the_nearest_entries(spread):
    """Also with many equal entries and equal distances."""
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (64, 4))
    entries[40:] = entries[rng.integers(0, 40, 24)]
    points = np.concatenate([rng.integers(-2 * spread, 2 * spread, (2000, 4)), entries])
    squares = ((points[:, None] - entries) ** 2).sum(axis=2)
    entry, square = codes.nearest_entries(codes.build_tree(entries), entries, points)
    assert (entry == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def _plain_links(rows, min_cosine=0.9):
    whole = {i for i, row in enumerate(rows) if row in _whole(rows) and any(row[1])}
    units = {i: np.array(rows[i][1], dtype=np.float64) / np.linalg.norm(np.array(rows[i][1], dtype=np.float64)) for i in whole}
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i in whole:
        for j in whole:
            if i < j and units[i] @ units[j] >= min_cosine:
                links[i] += 1
                links[j] += 1
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return [(row[0], links[i], least[group[i]], row[0] == least[group[i]]) for i, row in enumerate(rows)]


def test_near_vectors_match_all_pairs(spark, rows, empty):
    """One cell holds every vector of a small table, so no link is missed. Zero vectors are linked to nothing."""
    rows = [*rows, (908, [0.0] * 64, 1), (909, [0.0] * 64, 1)]
    vectors = spark.createDataFrame([(*row, "own", "own", "own") for row in rows], SCHEMA)
    _same(neighbours.near_duplicates(vectors).collect(), _plain_links(rows))
    assert neighbours.near_duplicates(empty).count() == 0


def test_most_near_vectors_are_found_through_many_cells(spark, vectors, rows):
    """With small cells and blocks: no false link, and nearly every true one."""
    expected = {row[0]: row for row in _plain_links(rows) if row[0] != 5}
    found = {row.vec_id: tuple(row) for row in neighbours.near_duplicates(vectors, cell_rows=20, block_rows=16).collect() if row.vec_id != 5}
    assert found.keys() == expected.keys()
    assert all(found[i][1] <= expected[i][1] for i in expected if i is not None)
    assert sum(row[1] for row in found.values()) >= 0.95 * sum(row[1] for row in expected.values())
