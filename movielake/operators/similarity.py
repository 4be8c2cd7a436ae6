"""Near-duplicate detection over word sets with MinHash and banding.

Each set gets ``bands * rows`` MinHash values (the smallest seeded hash of
its words); two sets land in a common bucket when all ``rows`` values of
some band agree, which happens with probability ``1 - (1 - J^rows)^bands``
for Jaccard similarity J.  Candidates from shared buckets are verified with
the exact Jaccard similarity, so every reported pair meets the threshold;
with the defaults (12 bands of 4) a pair at J = 0.8 is found with
probability 0.998, and pairs below J = 0.5 rarely become candidates.
Work grows with the number of distinct word sets times ``bands``, plus the
candidates; copies of one set are matched once and expanded to id pairs by
joins, so they cost only their output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.session import shared_folder


def minhash_signature(words: Column, size: int) -> Column:
    seeds = F.sequence(F.lit(1), F.lit(size))
    return F.transform(seeds, lambda s: F.array_min(F.transform(words, lambda w: F.xxhash64(w, s))))


def band_buckets(signature: Column, bands: int, rows: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice(signature, b * rows + 1, rows)),
    )


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 4) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of ``(id, words)`` rows with Jaccard similarity at least ``threshold``.

    Identical word sets are hashed once and matched as one set, then expanded
    back to ids by joins, so many copies of one title cost output rows, not
    candidate comparisons.  Sets whose sizes alone rule the threshold out are
    no candidates.

    All joins sort both sides: every side grows with the sets, and Spark, which
    guesses the size of buckets and candidates from the files, would send them whole
    through the driver.
    """
    keyed = sets.select("id", F.array_sort("words").alias("words"))
    # Each distinct word set gets an id; the checkpoint keeps the ids fixed if
    # a later stage is recomputed after a lost executor.
    shared_folder(sets.sparkSession)
    distinct_sets = (
        keyed.select("words").distinct().withColumn("set_key", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    signed = distinct_sets.select("set_key", "words", minhash_signature(F.col("words"), bands * rows).alias("sig"))
    buckets = signed.select(
        "set_key", F.size("words").alias("size"), F.posexplode(band_buckets(F.col("sig"), bands, rows)).alias("band", "bucket")
    )
    a, b = buckets.alias("a"), buckets.hint("merge").alias("b")
    # Different sets of one size differ in a word on either side at least.
    apart = (F.col("a.size") == F.col("b.size")).cast("int")
    most = (F.least("a.size", "b.size") - apart) / (F.greatest("a.size", "b.size") + apart)
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where((F.col("a.set_key") < F.col("b.set_key")) & (most >= F.lit(threshold)))
        .select(F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b"))
        .distinct()
    )
    wa, wb = distinct_sets.hint("merge").alias("wa"), distinct_sets.hint("merge").alias("wb")
    similar_sets = (
        candidates.join(wa, F.col("key_a") == F.col("wa.set_key"))
        .join(wb, F.col("key_b") == F.col("wb.set_key"))
        .select("key_a", "key_b", jaccard(F.col("wa.words"), F.col("wb.words")).alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold))
    )
    members = keyed.join(distinct_sets.hint("merge"), "words").select("id", "set_key")
    ma, mb = members.hint("merge").alias("ma"), members.hint("merge").alias("mb")
    across = (
        similar_sets.join(ma, F.col("key_a") == F.col("ma.set_key"))
        .join(mb, F.col("key_b") == F.col("mb.set_key"))
        .select(F.col("ma.id").alias("x"), F.col("mb.id").alias("y"), "jaccard")
    )
    across = across.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    )
    within = (
        ma.join(mb, (F.col("ma.set_key") == F.col("mb.set_key")) & (F.col("ma.id") < F.col("mb.id")))
        .select(F.col("ma.id").alias("id_a"), F.col("mb.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
