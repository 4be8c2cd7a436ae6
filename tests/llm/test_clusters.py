"""Centroid clustering against a brute-force version on vectors made up for the tests."""

from hashlib import sha256

import numpy as np

from movielake.llm import clusters


def brute_force(ids, vectors, k, rounds):
    hashes = [sha256(f"3:{i}".encode()).hexdigest() for i in ids]
    centroids = vectors[sorted(range(len(ids)), key=lambda i: (hashes[i], vectors[i].tolist()))[:k]].copy()
    for number in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        chosen = distances.argmin(1)
        if number < rounds:
            for i in set(chosen.tolist()):
                mine = vectors[chosen == i]
                centroids[i] = mine.sum(0) // len(mine)
    return chosen, distances.min(1), centroids


def compare(spark, ids, rows, k=5, rounds=4, size=6):
    """The operator's result and the brute force's, for vectors of whole numbers in sixteenths."""
    data = spark.createDataFrame([(int(i), (r / 16).tolist(), 0) for i, r in zip(ids, rows, strict=True)], "vec_id long, embedding array<float>, cluster int").repartition(4)
    found, centroids = clusters.cluster(data, k, rounds, size, 16, "3:")
    chosen, distances, expected = brute_force(ids, rows, k, rounds)
    assert sorted(map(tuple, found.collect())) == sorted(zip(map(int, ids), chosen.tolist(), distances.tolist(), strict=True))
    assert centroids.tolist() == expected.tolist()


def test_grouped_vectors_with_many_copies(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-400, 400, (7, 6))[rng.integers(0, 7, 3000)] + rng.integers(-9, 10, (3000, 6))
    rows[::3] = rows[0]  # a third of all rows is one vector
    compare(spark, rng.permutation(3000), rows)


def test_ties_repeated_ids_and_few_rows(spark):
    rng = np.random.default_rng(2)
    compare(spark, rng.permutation(500), rng.integers(-1, 2, (500, 6)), k=8)
    compare(spark, np.array([4, 4, 9]), np.array([[1] * 6, [2] * 6, [-3] * 6]))
    compare(spark, np.array([4]), np.array([[-1] * 6]))


def test_boxes_leave_few_centroids_in_grouped_data():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-500, 500, (8, 16))
    low = centroids[rng.integers(0, 8, 50)] - 20
    points = rng.integers(low, low + 41, (1000, 50, 16))
    possible = clusters.candidates(low, low + 40, centroids)
    nearest = ((points[:, :, None] - centroids) ** 2).sum(3).argmin(2)
    assert possible[np.arange(50), nearest].all()
    assert possible.mean() < 0.2


def test_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = clusters.curve_places(points, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_unusable_vectors_take_no_part(spark):
    good = [1.0, 2.0]
    rows = [(1, good), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0, float("-inf")]), (None, good), (8, [*good, 3.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, _ = clusters.cluster(data, 8, 2, 2, 1024, "3:")
    assert sorted(found.collect(), key=str) == [(1, 0, 0), (None, 0, 0)]
    empty, centroids = clusters.cluster(data.filter("false"), 8, 2, 2, 1024, "3:")
    assert empty.count() == 0 and len(centroids) == 0
