"""Clusters of vectors around centroids, found through a VA-file.

Every vector is also kept as an approximation: the number of its cell in each dimension, four
bits wide, two dimensions to a byte.  Tables with one entry for each such byte and centroid add
up to the least and the greatest distance that a vector may have from the centroid.  The full
vector is opened only where these intervals overlap, or where it changes a centroid's sum.  All
arithmetic is on integers, so the result doesn't depend on the grid or on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.corpus import read_table, ship_package, stored

CELLS = 16
LARGEST = 1 << 27  # components are held within this bound, so that a distance fits 64 bits


def whole_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


class Grid:
    """Cells of every dimension, from ``edges`` (dimension, CELLS + 1): the first value of each
    cell, and the first beyond the last."""

    def __init__(self, edges: np.ndarray):
        self.edges = edges

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Two dimensions to a byte; an odd last one stands alone."""
        found = np.zeros((len(vectors), len(self.edges) + len(self.edges) % 2), np.uint8)
        for d, edges in enumerate(self.edges):
            found[:, d] = np.searchsorted(edges[1:-1], vectors[:, d], "right")
        return found[:, ::2] * CELLS + found[:, 1::2]

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by pair of dimensions, pair of cells and centroid."""
        first, last = self.edges[:, :-1, None], self.edges[:, 1:, None] - 1
        at = centroids.T[:, None]
        near = np.maximum(np.maximum(first - at, at - last), 0) ** 2
        far = np.maximum(np.abs(first - at), np.abs(last - at)) ** 2
        pairs = []
        for table in (near, far):
            if len(table) % 2:
                table = np.concatenate([table, np.zeros_like(table[:1])])
            pairs.append((table[::2, :, None] + table[1::2, None]).reshape(len(table) // 2, CELLS ** 2, -1))
        return pairs[0], pairs[1]


def exact_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], 1)


def nearest(cells: np.ndarray, vectors: Iterator | np.ndarray, tables: tuple[np.ndarray, np.ndarray],
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of several, the first), and which vectors were opened
    to find it.  ``vectors`` is only indexed by the rows to open."""
    least, most = (sum(table[pair][cells[:, pair]] for pair in range(len(table))) for table in tables)
    rivals = least <= most.min(1, keepdims=True)
    cluster = rivals.argmax(1)
    opened = np.flatnonzero(rivals.sum(1) > 1)
    if len(opened):
        cluster[opened] = exact_distances(vectors[opened], centroids).argmin(1)
    return cluster, opened


class PackedVectors:
    """Full vectors as they are stored; only the rows that are asked for are unpacked."""

    def __init__(self, column: pa.Array):
        self.column = column

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        packed = b"".join(self.column.take(pa.array(rows)).to_pylist())
        return np.frombuffer(packed, "<i4").reshape(len(rows), -1).astype(np.int64)


def _column_sums(rows: DataFrame) -> dict[int, tuple]:
    """Sum, weighted mean, minimum and maximum at each position of ``values``, over all tasks."""
    found = (rows.select("weight", F.posexplode("values").alias("at", "value")).groupBy("at")
             .agg(F.sum(F.col("value").cast("decimal(38,0)")), F.sum(F.col("value") * F.col("weight")) / F.sum("weight"),
                  F.min("value"), F.max("value")))
    return {row[0]: tuple(row)[1:] for row in found.collect()}


def fit_grid(vectors: DataFrame, width: int, scale: int) -> Grid:
    """Cells that hold about equally many vectors: quantiles of all batches, averaged, between the
    least and the greatest value of each dimension."""

    def quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.quantile(whole_vectors(batch["embedding"], scale), np.linspace(0, 1, CELLS + 1), axis=0).T
            n = seen + batch.num_rows
            mean = new if points is None else points + (new - points) * (batch.num_rows / n)
            if points is not None:
                mean[:, 0] = np.minimum(points[:, 0], new[:, 0])
                mean[:, -1] = np.maximum(points[:, -1], new[:, -1])
            points, seen = mean, n
        if seen:
            yield pa.RecordBatch.from_pydict({"weight": [float(seen)], "values": [points.ravel()]})

    found = _column_sums(vectors.select("embedding").mapInArrow(quantiles, "weight double, values array<double>"))
    edges = np.ceil([found[i][1] for i in range(len(found))]).astype(np.int64).reshape(width, CELLS + 1)
    edges[:, 0] = [found[d * (CELLS + 1)][2] for d in range(width)]
    edges[:, -1] = [found[d * (CELLS + 1) + CELLS][3] + 1 for d in range(width)]
    return Grid(edges)


def cluster_vectors(vectors: DataFrame, width: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3,
                    seed: int = 1) -> DataFrame:
    """Per usable vector (vec_id, embedding): vec_id, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256.

    Vectors of another width, or with a missing or non-finite component, are left out; components
    become floor(scale * x), held within 2**27.  The first centroids are the vectors with the
    smallest SHA-256 of seed and id.  In each round every vector goes to its nearest centroid (of
    several, the first), and each centroid that has vectors moves to the floor of their mean.  Rows
    that repeat an id are vectors of their own; rows without an id never start a centroid unless
    there are too few others.  Inertias beyond 64 bits are null.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        (F.size("embedding") == width)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = whole_vectors(pa.array([row.embedding for row in first]), scale)
    grid = fit_grid(usable, width, scale)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = whole_vectors(batch["embedding"], scale)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cells": [c.tobytes() for c in grid.cells(full)],
                                              "vector": [v.tobytes() for v in full.astype("<i4")]})

    file = stored(usable.mapInArrow(approximate, "vec_id long, cells binary, vector binary"), "vector-cells")
    unpacked = lambda batch: np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)

    def moves(before: np.ndarray | None, after: np.ndarray) -> DataFrame:
        """What every cluster's count and sum gain between two sets of centroids, by task."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gain = np.zeros((len(after), width + 1), np.int64)
            new_tables, old_tables = grid.tables(after), grid.tables(after if before is None else before)
            for batch in batches:
                cells, full = unpacked(batch), PackedVectors(batch["vector"])
                new, _ = nearest(cells, full, new_tables, after)
                old = np.full(len(new), -1) if before is None else nearest(cells, full, old_tables, before)[0]
                moved = np.flatnonzero(new != old)
                if len(moved):
                    rows = np.insert(full[moved], 0, 1, axis=1)
                    np.add.at(gain, new[moved], rows)
                    if before is not None:
                        np.subtract.at(gain, old[moved], rows)
            yield pa.RecordBatch.from_pydict({"weight": [1.0], "values": [gain.ravel()]})

        return file.select("cells", "vector").mapInArrow(count, "weight double, values array<long>")

    totals, before = [0] * (len(centroids) * (width + 1)), None
    for _ in range(rounds):
        for at, found in _column_sums(moves(before, centroids)).items():
            totals[at] += int(found[0])
        before, centroids = centroids, centroids.copy()
        for k in range(len(centroids)):
            n, *sums = totals[k * (width + 1):(k + 1) * (width + 1)]
            if n:
                centroids[k] = [total // n for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = grid.tables(centroids)
        for batch in batches:
            full = PackedVectors(batch["vector"])
            cluster, _ = nearest(unpacked(batch), full, tables, centroids)
            away = ((full[np.arange(len(cluster))] - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": cluster.astype(np.int32), "distance": away})

    assigned = stored(file.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    # What holds for a whole cluster is one literal for each centroid.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    short = lambda total: F.lit(int(total) if total < 1 << 63 else None).cast("long")
    each = lambda values: F.element_at(F.array(*values), F.col("cluster") + 1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select("vec_id", "cluster", "distance",
                           each(short(inertia.get(k, 0)) for k in range(len(centroids))).alias("cluster_inertia"),
                           short(sum(inertia.values())).alias("inertia"), each(map(F.lit, names)).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
