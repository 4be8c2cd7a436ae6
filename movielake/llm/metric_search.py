"""Exact search for the vectors of highest inner product, by best-first search in M-trees.

The trees' top level spans the cluster: every vector belongs to the region of its
nearest routing vector, and a region's vectors fill one tree or more.  A query first
searches the region that promises most, and then only those that can still hold
a better match than the ones found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from movielake.session import fresh_folder

#: Vectors in one tree, queries in one block, entries in one page of a tree.
TREE_ROWS, BLOCK_ROWS, PAGE_ROWS = 16_384, 2_048, 128
#: Regions at most, since every task holds their routing vectors; larger regions have more trees.
MAX_REGIONS = 4_096
#: Pairs of a vector and a region that a task looks at together.
STEP_PAIRS = 1 << 16


class Page(NamedTuple):
    """Entries around one routing vector.  A leaf's entries are vectors, those of an inner page are pages."""

    rows: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    pages: list[Page]


def build(vectors: np.ndarray, rows: np.ndarray, center: np.ndarray, page_rows: int = PAGE_ROWS) -> Page:
    """An M-tree over ``vectors[rows]``; entries store their distance to ``center``, the page's routing vector."""
    own = vectors[rows]
    if len(rows) <= page_rows:
        return Page(rows, own, np.linalg.norm(own - center, axis=1), np.zeros(len(rows)), [])
    pivots = own[np.linspace(0, len(rows) - 1, min(page_rows, -(-len(rows) * 2 // page_rows))).astype(int)]
    squares = (pivots**2).sum(1)
    nearest = np.argmin(squares - 2 * own @ pivots.T, axis=1)
    groups = [np.flatnonzero(nearest == i) for i in range(len(pivots))]
    if max(map(len, groups)) == len(rows):  # equal vectors: any cut will do
        groups = np.array_split(np.arange(len(rows)), len(pivots))
    used = [(pivot, group) for pivot, group in zip(pivots, groups, strict=True) if len(group)]
    centers = np.array([pivot for pivot, _ in used])
    radii = np.array([np.linalg.norm(own[group] - pivot, axis=1).max() for pivot, group in used])
    pages = [build(vectors, rows[group], pivot, page_rows) for pivot, group in used]
    return Page(np.arange(len(used)), centers, np.linalg.norm(centers - center, axis=1), radii, pages)


def search(root: Page, center: np.ndarray, query: np.ndarray, own_id: int, ids: np.ndarray, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
    """The k best (score, -id) of ``least`` or more for one query, best first.

    An inner product differs from that of the routing vector by at most the
    query's length times their distance.  So pages are opened by their highest
    possible score, and entries whose stored distance rules them out are never
    compared with the query.
    """
    length = float(np.linalg.norm(query))
    best: list[tuple[int, int]] = []
    slack = 1e-6 + 1e-9 * length * (float(np.abs(center).sum()) + float((root.to_parent + root.radii).max(initial=0)))
    heap: list[tuple[float, int, Page, float]] = [(-np.inf, 0, root, float(query @ center))]
    opened = 0
    while heap and -heap[0][0] >= least:
        _, _, page, at_center = heappop(heap)
        possible = at_center + length * (page.to_parent + page.radii) + slack >= least
        scores = page.vectors[possible] @ query
        if page.pages:
            highest = scores + length * page.radii[possible] + slack
            for row, score, most in zip(page.rows[possible].tolist(), scores.tolist(), highest.tolist(), strict=True):
                if most >= least:
                    opened += 1
                    heappush(heap, (-most, opened, page.pages[row], score))
            continue
        found = ids[page.rows[possible]]
        good = (scores >= least) & (found != own_id)
        if good.any():
            best = sorted([*best, *zip(scores[good].tolist(), (-found[good]).tolist(), strict=True)], reverse=True)[:k]
            least = max(least, best[-1][0]) if len(best) == k else least
    return best


def whole_numbers(column: str, scale: int) -> F.Column:
    """floor(scale * x) of each component as double, or null if the vector is null or has a null or non-finite one."""
    usable = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows, filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled


class Regions(NamedTuple):
    """The top level: routing vectors, covering radii, and the number of trees in each region."""

    centers: np.ndarray
    radii: np.ndarray
    trees: np.ndarray


def in_steps(batches: Iterator[pa.RecordBatch], regions: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, STEP_PAIRS // regions)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            # A slice's lists would still begin where they did in the batch.
            yield batch.take(pa.array(np.arange(at, min(at + rows, batch.num_rows))))


def placed(vectors: DataFrame, centers: np.ndarray) -> DataFrame:
    """The vectors with the region of the nearest routing vector, their distance to it, and ``turn``, by which a region's vectors are dealt to its trees."""
    squares = (centers**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in in_steps(batches, len(centers)):
            points = matrix(batch["v"], centers.shape[1])
            region = np.argmin(squares - 2 * points @ centers.T, axis=1)
            distance = np.linalg.norm(points - centers[region], axis=1)
            turn = np.arange(seen, seen + len(region))
            seen += len(region)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region), pa.array(distance), pa.array(turn)], [*batch.schema.names, "region", "distance", "turn"])

    return vectors.mapInArrow(run, "vec_id long, v array<double>, is_query boolean, region long, distance double, turn long")


def homes(asked: DataFrame, regions: Regions) -> DataFrame:
    """vec_id, v and home, the region whose routing vector scores highest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, len(regions.centers)):
            scores = matrix(batch["v"], regions.centers.shape[1]) @ regions.centers.T
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(np.argmax(scores, axis=1))], ["vec_id", "v", "home"])

    return asked.select("vec_id", "v").mapInArrow(run, "vec_id long, v array<double>, home long")


def promising(asked: DataFrame, regions: Regions) -> DataFrame:
    """The queries with each region that can hold a score of ``least`` or more, and its number of trees."""
    names = ["vec_id", "v", "home", "block", "least"]
    far = np.abs(regions.centers).sum(1) + regions.radii

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, len(regions.centers)):
            queries = matrix(batch["v"], regions.centers.shape[1])
            lengths = np.linalg.norm(queries, axis=1)[:, None]
            highest = queries @ regions.centers.T + lengths * regions.radii + 1e-6 + 1e-9 * lengths * far
            row, region = np.nonzero((highest >= batch["least"].to_numpy()[:, None]) & (regions.trees > 0))
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(row)) for c in names), pa.array(region), pa.array(regions.trees[region])], [*names, "region", "trees"])

    return asked.select(*names).mapInArrow(run, "vec_id long, v array<double>, home long, block long, least double, region long, trees long")


def searched(asked: DataFrame, there: DataFrame, width: int, k: int) -> DataFrame:
    """query_id, vec_id and score of the best matches for each query in the tree it is sent to.

    Queries come in blocks of one home region, which mostly go to the same
    trees; a tree's vectors are copied only for blocks that search it.
    """

    def meet(asking: pa.Table, found: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(asking) and len(found):
            ids, points = found["vec_id"].to_numpy(), matrix(found["v"].combine_chunks(), width)
            center = points.mean(0)
            tree = build(points, np.arange(len(ids)), center)
            queries = matrix(asking["v"].combine_chunks(), width)
            for query_id, least, query in zip(asking["vec_id"].to_pylist(), asking["least"].to_pylist(), queries, strict=True):
                rows += [(query_id, -other, int(score)) for score, other in search(tree, center, query, query_id, ids, k, least)]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    tree, meeting = ["region", "tree"], ["region", "tree", "home", "block"]
    # New names for the same columns, so that Spark can tell the two sides apart.
    blocks = asked.select(*(F.col(c).alias(c) for c in meeting)).distinct()
    copies = there.join(blocks, tree).select(*(F.col(c).alias(c) for c in meeting), "vec_id", "v")
    asking = asked.select(*meeting, "vec_id", "v", "least")
    return asking.groupBy(*meeting).cogroup(copies.groupBy(*meeting)).applyInArrow(meet, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256, tree_rows: int = TREE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, over whole numbers floor(scale * x).

    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a
    query never finds its own id.  Trees hold about ``tree_rows`` vectors, and
    about ``block_rows`` queries search one together.  The more the vectors form
    groups, the fewer trees a query has to search; the result is the same.

    Null vectors, those with a null or non-finite component and those without an
    id take no part.  Repeated rows are one query, but candidates each; of different
    vectors under one id the greatest (by component) is the query.  Shorter vectors count as filled up with zeros.  Fewer candidates than ``k``
    give fewer rows, an empty table none.  Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession

    def written(rows: DataFrame, purpose: str) -> DataFrame:
        folder = fresh_folder(spark, purpose)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    usable = vectors.select("vec_id", whole_numbers("embedding", scale).alias("v"), is_query.alias("is_query")).filter("vec_id is not null and v is not null")
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    chosen = usable.orderBy(F.xxhash64("vec_id", "v"), "v").limit(min(MAX_REGIONS, -(-n // tree_rows))).select("v").collect()
    centers = np.zeros((max(1, len(chosen)), width))
    for center, row in zip(centers, chosen):
        center[: len(row.v)] = row.v
    centers = np.unique(centers, axis=0)
    there = written(placed(usable, centers), "placed-vectors")
    regions = Regions(centers, np.zeros(len(centers)), np.zeros(len(centers), np.int64))
    # One row for each region.
    for row in there.groupBy("region").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        regions.radii[row.region], regions.trees[row.region] = row.radius, -(-row.n // tree_rows)
    counts = spark.createDataFrame(list(enumerate(regions.trees.tolist())), "region long, trees long")
    there = there.join(F.broadcast(counts), "region").withColumn("tree", F.col("turn") % F.col("trees"))

    asked = homes(there.filter("is_query").groupBy("vec_id").agg(F.max("v").alias("v")), regions)
    blocks = asked.groupBy("home").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    asked = asked.join(F.broadcast(blocks), "home").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    # Each block begins in one tree of its home region.
    asked = written(asked.join(F.broadcast(counts.withColumnRenamed("region", "home")), "home").withColumn("first_tree", F.col("block") % F.greatest("trees", F.lit(1))), "queries")
    begun = asked.select("vec_id", "v", "home", "block", F.lit(float("-inf")).alias("least"), F.col("home").alias("region"), F.col("first_tree").alias("tree"))
    first = written(searched(begun, there, width, k), "first-matches")
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
    aware = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    onward = promising(aware, regions).withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1).cast("array<long>")))
    onward = onward.filter((F.col("region") != F.col("home")) | (F.col("tree") != F.col("block") % F.col("trees")))
    found = first.union(searched(onward, there, width, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
