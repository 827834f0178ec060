"""Clusters of vectors against a plain version of the same rounds.  All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from chartscope.llm import centroid_clusters
from chartscope.llm.centroid_clusters import Grid, exact_distances, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], width: int, scale: int = 64, clusters: int = 16, rounds: int = 3) -> dict[int, tuple]:
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows
               if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:clusters]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        found = {i: min((away(v, c), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}
        if step < rounds:
            for k in range(len(centroids)):
                own = [vectors[i] for i, (_, cluster) in found.items() if cluster == k]
                if own:
                    centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    inertia = [sum(d for d, cluster in found.values() if cluster == k) for k in range(len(centroids))]
    return {i: (k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in found.items()}


@pytest.mark.parametrize("width, n", [(64, 400), (5, 300), (4, 9)])
def test_clusters_match_the_plain_rounds(spark, width, n):
    rng = np.random.default_rng(width)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((n, width)) + rng.integers(0, 3, (n, 1)))]
    rows += [(1000 + i, rows[0][1]) for i in range(100 if n > 99 else 1)]  # equal vectors
    rows += [(2000, None), (2001, []), (2002, [1.0] * (width + 1)), (2003, [None] + [1.0] * (width - 1)),
             (2004, [float("nan")] * width), (2005, [float("-inf")] + [0.0] * (width - 1)), (2006, [0.0] * width)]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    got = centroid_clusters.cluster_vectors(df, width)
    assert {row.vec_id: tuple(row)[1:] for row in got.collect()} == plain_clusters(rows, width)
    assert centroid_clusters.cluster_vectors(df.limit(0), width).count() == 0


def test_extreme_components_stay_within_bounds(spark):
    rows = [(i, [1e300 * (-1) ** i, 0.5], "x") for i in range(40)] + [(None, [0.0, 0.0], "x")]
    got = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert len(got) == 41 and all(0 <= row.distance < 1 << 62 for row in got)


def test_clear_vectors_are_not_opened():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (16, 64))
    vectors = np.repeat(centroids, 50, 0) + rng.integers(-20, 20, (800, 64))
    edges = np.quantile(vectors, np.linspace(0, 1, 17), axis=0).T.astype(np.int64)
    edges[:, -1] += 1
    grid = Grid(edges)
    cluster, opened = nearest(grid.cells(vectors), vectors, grid.tables(centroids), centroids)
    assert (cluster == exact_distances(vectors, centroids).argmin(1)).all() and len(opened) < 80


def test_all_embeddings(spark, sf001):
    rows = [tuple(row) for row in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = centroid_clusters.embedding_clusters(spark, sf001).collect()
    assert {row.vec_id: tuple(row)[1:] for row in got} == plain_clusters(rows, 64)
