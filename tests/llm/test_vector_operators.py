"""Vector codes, clusters and neighbour search against plain computations, with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import curve_search, on_tables, pivot_clusters, vector_codes
from ratecast.llm.storage import read_table

ROWS = "vec_id long, embedding array<double>, label int, codes string, cluster string, score string, point string"  # the last clash with result names
LENGTH = 64


def vectors(count, seed=5):
    """Vectors around a few centres, some of them equal."""
    random = np.random.default_rng(seed)
    found = random.normal(size=(6, LENGTH))[random.integers(0, 6, count)] * 0.2 + random.normal(size=(count, LENGTH)) * 0.05
    found[count // 2:count // 2 + 20] = found[0]
    return found


@pytest.fixture(scope="module")
def plain():
    return vectors(700)


@pytest.fixture(scope="module")
def folder(spark, plain, tmp_path_factory):
    """A data folder whose embeddings hold ``plain`` as ids 1, 2, ... and rows that take no part."""
    odd = [None, [None] * LENGTH, [float("nan")] * LENGTH, [float("inf")] + [0.0] * (LENGTH - 1)]
    rows = [(k + 1, v.tolist(), None if k % 9 == 0 else k % 4) for k, v in enumerate(plain)]
    rows += [(10_000 + 100 * k, v, 1) for k, v in enumerate(odd)]
    where = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], ROWS).repartition(5).write.parquet(f"{where}/embeddings.parquet")
    return where


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ROWS)


def nearest(points, centres):
    """Index of the nearest centre, the lower one of a tie, and the squared distance."""
    gaps = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
    return gaps.argmin(axis=1), gaps.min(axis=1)


def plain_means(points, centres, rounds):
    centres = centres.copy()
    for _ in range(rounds):
        own, _ = nearest(points, centres)
        for c in set(own.tolist()):
            centres[c] = points[own == c].sum(axis=0) // int((own == c).sum())
    return centres


def checksum(numbers):
    return hashlib.sha256(",".join(str(n) for n in numbers.ravel().tolist()).encode()).hexdigest()


def test_codes_match_plain_codebooks(spark, folder, plain):
    points = np.floor(plain * 1024).astype(np.int64).reshape(len(plain), 4, -1)
    books = np.stack([plain_means(points[:, p], points[:256, p], 4) for p in range(4)])
    found = [nearest(points[:, p], books[p]) for p in range(4)]
    lost = sum(f[1] for f in found)
    labels = [None if k % 9 == 0 else k % 4 for k in range(len(plain))]
    want = {k + 1: ("".join(f"{f[0][k]:02x}" for f in found), lost[k], sum(e for e, other in zip(lost, labels) if other == labels[k])) for k in range(len(plain))}
    rows = on_tables.embedding_codes(spark, folder).collect()
    assert len(rows) == len(want) and {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == want
    assert {r.codebooks_sha256 for r in rows} == {checksum(books)}


def test_walking_neighbour_lists_finds_the_nearest_entry_and_the_lower_of_equal_ones():
    random = np.random.default_rng(1)
    book = random.integers(-3, 4, size=(40, 3))  # a small grid, so ties and equal entries abound
    points = random.integers(-5, 6, size=(500, 3))
    found = vector_codes.nearest_entries(points, book, *vector_codes.neighbour_lists(book))
    assert [f.tolist() for f in found] == [f.tolist() for f in nearest(points, book)]


def test_clusters_match_plain_means(spark, folder, plain):
    points = np.floor(plain * 256).astype(np.int64)
    first = sorted(range(len(plain)), key=lambda k: hashlib.sha256(f"2:{k + 1}".encode()).hexdigest())[:40]
    centroids = plain_means(points, points[first], 5)
    own, distance = nearest(points, centroids)
    rows = on_tables.embedding_clusters(spark, folder).collect()
    want = {k + 1: (own[k], distance[k], distance[own == own[k]].sum(), distance.sum(), checksum(centroids[own[k]])) for k in range(len(plain))}
    assert len(rows) == len(want)
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in rows} == want


def test_pivot_bounds_never_pass_over_the_nearest_centroid():
    random = np.random.default_rng(2)
    centroids, points = random.integers(-4, 5, size=(30, 4)), random.integers(-6, 7, size=(600, 4))
    pivots = pivot_clusters.spread_out(centroids, 5)
    found = pivot_clusters.nearest_centroids(points, pivot_clusters.to_pivots(points, pivots), centroids, pivots)
    assert [f.tolist() for f in found] == [f.tolist() for f in nearest(points, centroids)]


def plain_neighbours(plain, query, k):
    score = np.sqrt(((plain - plain[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((np.arange(len(plain)), score)) if i != query][:k]
    return [(i + 1, score[i]) for i in order]


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_neighbours_match_all_distances(spark, folder, plain):
    found = by_query(on_tables.embedding_neighbours(spark, folder).collect())
    assert found == {q: plain_neighbours(plain, q - 1, 10) for q in range(100, 701, 100)}


def test_small_blocks_and_queries_in_a_crowd_of_equal_vectors(spark, folder, plain):
    rows = read_table(spark, folder, "embeddings")
    asked = F.col("vec_id").between(345, 375)
    found = by_query(curve_search.nearest_neighbours(rows, asked, k=5, curves=3, block=50).collect())
    assert found == {q: plain_neighbours(plain, q - 1, 5) for q in range(345, 376)}
    rough = by_query(curve_search.nearest_neighbours(rows, asked, k=5, curves=3, block=50, check=False).collect())
    caught = [len({v for v, _ in found[q]} & {v for v, _ in rough[q]}) / 5 for q in found]
    assert sum(caught) / len(caught) >= 0.9  # vectors with structure: the curves alone find most


def test_hilbert_curve_visits_neighbouring_cells_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_few_repeated_and_missing_rows(spark, empty):
    one, two, zero = [1.0] * 64, [2.0] * 64, [0.0] * 64
    rows = spark.createDataFrame([(k, v, None, *"xxxx") for k, v in [(100, one), (100, one), (7, two), (None, two), (200, zero), (8, [1.0])]], ROWS)
    assert by_query(curve_search.nearest_neighbours(rows, F.col("vec_id") % 100 == 0).collect()) == {100: [(7, 8.0)]}
    codes, books = vector_codes.compress_vectors(rows)
    assert codes.count() == 5 and books.shape == (4, 5, 16) and codes.agg(F.sum("error")).first()[0] == 0
    members, centroids = pivot_clusters.cluster_vectors(rows)
    assert members.count() == 5 and len(centroids) == 5 and members.agg(F.sum("distance")).first()[0] == 0
    for nothing in (vector_codes.compress_vectors(empty)[0], pivot_clusters.cluster_vectors(empty)[0], curve_search.nearest_neighbours(empty, F.lit(True))):
        assert nothing.collect() == []
