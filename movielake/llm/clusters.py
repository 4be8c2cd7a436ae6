"""Clusters whole-number vectors around centroids, with zone maps over blocks of neighbouring vectors.

Vectors are sorted along a Hilbert curve and cut into blocks, each with the
least and greatest value of every component.  In each round these boxes tell
which centroids can be nearest to a vector of the block; only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.session import fresh_folder

#: Vectors in a block, and dimensions of the curve.
BLOCK_ROWS, CURVE_DIMENSIONS = 100, 7


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and values: each component times ``scale``, rounded down; vectors of another size or with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter((F.size("embedding") == size) & finite).select("vec_id", values.alias("values"))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of ``seed`` and vec_id, or all if fewer; one row each."""
    hashed = vectors.withColumn("hash", F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
    return np.array([row["values"] for row in hashed.orderBy("hash", "values").limit(k).collect()], np.int64)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers as rows."""
    return column.flatten().to_numpy().reshape(-1, size)


def curve_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of points whose coordinates are whole numbers of ``bits`` bits.

    From the highest bit on, each coordinate's bit says how the axes of the
    finer levels are mirrored or swapped; what remains is a Gray code.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    places = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flips:
            places = places << 1 | axis >> bit & 1
    return places


def blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Writes the vectors in the order of the curve: block, vec_id, values, and in a block's first row its box (low, high).

    The curve runs through the directions in which the first centroids differ
    most.  Equal vectors can spread over several partitions, in order of vec_id.
    """
    size = centroids.shape[1]
    middle = centroids.mean(0)
    directions = np.linalg.svd(centroids - middle, full_matrices=False)[2][:CURVE_DIMENSIONS]
    reach = 2 * np.abs((centroids - middle) @ directions.T).max() or 1.0
    bits = min(16, 63 // len(directions))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (matrix(batch["values"], size) - middle) @ directions.T
            grid = np.clip((along / reach + 1) / 2, 0, 1) * ((1 << bits) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(curve_places(grid, bits)), *batch.columns], ["place", *batch.schema.names])

    def boxed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            values = matrix(batch["values"], size)
            cuts = np.arange(0, len(values), BLOCK_ROWS)
            numbers = number + np.arange(len(values)) // BLOCK_ROWS
            number += len(cuts)
            boxes = []
            for edge in (np.minimum, np.maximum):
                rows: list[np.ndarray | None] = [None] * len(values)
                for cut, box in zip(cuts, edge.reduceat(values, cuts), strict=True):
                    rows[cut] = box
                boxes.append(pa.array(rows, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), batch["part"], batch["vec_id"], batch["values"], *boxes], ["block", "part", "vec_id", "values", "low", "high"])

    folder = fresh_folder(vectors.sparkSession, "blocks")
    ordered = vectors.mapInArrow(placed, "place long, vec_id long, values array<long>").repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    cut = ordered.select("vec_id", "values", F.spark_partition_id().cast("long").alias("part")).mapInArrow(boxed, "block long, part long, vec_id long, values array<long>, low array<long>, high array<long>")
    cut.withColumn("block", F.shiftleft("part", 40) + F.col("block")).drop("part").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to a point of each box.

    A centroid is out if the one nearest to the box's middle is nearer at every
    point of the box: the difference of their squared distances is greatest at
    a corner, which is found for each component by itself.
    """
    near = centroids[((((low + high) // 2)[:, None] - centroids) ** 2).sum(2).argmin(1)]
    slope = 2 * (centroids - near[:, None])
    most = np.maximum(low[:, None] * slope, high[:, None] * slope).sum(2)
    return most + (near**2).sum(1)[:, None] - (centroids**2).sum(1) >= 0


def nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the nearest centroid of every vector, the first of equally near ones, and its squared distance."""
    size = centroids.shape[1]
    last, carried = -1, None
    for batch in batches:
        values, block = matrix(batch["values"], size), batch["block"].to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        boxed = batch["low"].is_valid().to_numpy(zero_copy_only=False)[starts]
        # A block whose first row is in another split of the file has no box here: all centroids are compared.
        possible = np.ones((len(starts), len(centroids)), bool)
        possible[boxed] = candidates(matrix(batch["low"], size), matrix(batch["high"], size), centroids)
        if block[0] == last:
            possible[0] = carried
        last, carried = block[-1], possible[-1]
        possible = np.repeat(possible, np.diff(starts, append=len(block)), axis=0)
        distances = np.full(possible.shape, np.iinfo(np.int64).max)
        for i, centroid in enumerate(centroids):
            rows = np.flatnonzero(possible[:, i])
            distances[rows, i] = ((values[rows] - centroid) ** 2).sum(1)
        chosen = distances.argmin(1)
        yield batch, chosen, distances[np.arange(len(chosen)), chosen]


def moved(boxed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch, chosen, _ in nearest(batches, centroids):
            values = matrix(batch["values"], size)
            for i in np.unique(chosen):
                total[i] += values[chosen == i].sum(0)
            count += np.bincount(chosen, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = boxed.mapInArrow(sums, "cluster long, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")).filter("n > 0").collect()
    after = centroids.copy()
    for row in rows:
        after[row["cluster"]] = np.array(row["total"]) // row["n"]
    return after


def cluster(vectors: DataFrame, k: int, rounds: int, size: int, scale: int, seed: str) -> tuple[DataFrame, np.ndarray]:
    """Assigns every vector to the nearest of ``k`` centroids, after ``rounds`` rounds of moving these to the mean of their vectors.

    Works on whole numbers, so the result is the same however the rows are
    spread: components are multiplied by ``scale`` and rounded down.  Vectors
    that haven't ``size`` components, or have a null or non-finite one, take no
    part.  Scaled components must stay below 2^27, so that distances are exact.
    Repeated rows count each; fewer than ``k`` vectors give fewer centroids.

    Returns vec_id, cluster and distance (squared) of each vector, and the
    centroids.
    """
    spark = vectors.sparkSession
    kept = whole_numbers(vectors, size, scale)
    centroids = first_centroids(kept, k, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], schema), centroids
    boxed = blocks(kept, centroids)
    for _ in range(rounds):
        centroids = moved(boxed, centroids)
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chosen, distances in nearest(batches, final):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(chosen.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return boxed.mapInArrow(assign, schema), final
