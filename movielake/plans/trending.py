"""Per day, the titles that gained the most votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.operators.ranking import top_k_per_group
from movielake.sources.dumps import typed


def trending_titles(gains: DataFrame, basics_raw: DataFrame, n: int = 10) -> DataFrame:
    """Rank titles by vote gain within each day (ties by id) and keep the first ``n``."""
    ranked = top_k_per_group(
        gains.where(F.col("gain").isNotNull()), ["day"], [F.desc("gain"), F.asc("tconst")], n
    )
    titles = typed(basics_raw, "title_basics", ["tconst", "primaryTitle"])
    named = ranked.join(titles, "tconst", "left")
    return named.select(
        "day", F.col("rank").cast("int").alias("rank"), "tconst", "gain", F.col("primaryTitle").alias("primary_title")
    )
