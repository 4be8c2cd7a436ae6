"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.session import fresh_folder


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest id of its component, for every id in the links (a, b); self-links count as none.

    Each round points larger neighbours, then smaller ones, at the smallest
    neighbour, which at least halves long chains.  Minima are taken before rows
    are shuffled, and a node with many links is joined in several tasks, so no
    task holds a neighbourhood.  Each round is a written table.
    """
    spark = links.sparkSession

    def written(rows: DataFrame) -> tuple[DataFrame, tuple]:
        folder = fresh_folder(spark, "links")
        rows.distinct().write.parquet(folder)
        table = spark.read.parquet(folder)
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while state != before:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large, _ = written(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        before, (now, state) = state, written(small.union(least.select("a", "least")))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
