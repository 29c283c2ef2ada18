"""Clusters are compared with a plain k-means in Python integers (vectors made up here)."""

import hashlib
import math
import random

from touchline.llm.centroids import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(vectors, clusters, rounds, scale, seed):
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for point in points.values():
            members[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = {i: nearest(point) for i, point in points.items()}
    inertias = [sum(d for d, k in placed.values() if k == cluster) for cluster in range(len(centroids))]
    return {i: (k, d, inertias[k], sum(inertias), centroids[k]) for i, (d, k) in placed.items()}


def found(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return {row[0]: tuple(row)[1:] for row in cluster_vectors(vectors, dimensions=4, **options).collect()}


def test_clusters_equal_plain_integer_k_means(spark):
    draw = random.Random(5)
    vectors = {i: [draw.randrange(-40, 40) / 16 for _ in range(4)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # copies, and ties between centroids
    options = {"clusters": 5, "rounds": 3, "scale": 8, "seed": "a"}
    rows = [(i, v, "x") for i, v in vectors.items()]
    assert found(spark, rows, **options) == plain_clusters(vectors, **options)


def test_unusable_vectors_give_no_row(spark):
    usable = {1: [0.5, 0.0, -0.25, 1.0], 2: [3.0, 0.0, 0.0, -2.0]}
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]
    rows = [(i, v, None) for i, v in [*usable.items(), *enumerate(odd, 10)]]
    options = {"clusters": 16, "rounds": 2, "scale": 64, "seed": "1"}
    assert found(spark, rows, **options) == plain_clusters(usable, **options)
    assert found(spark, rows[2:]) == {} and found(spark, []) == {}


def test_huge_components_and_missing_ids_are_clustered(spark):
    rows = [(None, [3e38] * 4, None), (None, [-3e38] * 4, None), (3, [0.0] * 4, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert cluster_vectors(vectors, clusters=1, dimensions=4).count() == 3
