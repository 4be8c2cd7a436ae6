"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``, planned so either side may be skewed.

    Adaptive execution can split a skewed key on either side of an inner
    join, but only on the left side of a left outer join.  The left join is
    therefore the inner join plus the left rows whose key has no match, found
    with an anti join against the right side's distinct keys (deduplicated in
    each task first, so a hot key sends one row per task).  Unmatched rows get
    nulls for the right side's columns, as a left join gives them.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_match_key")).where(F.col("_match_key").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_match_key"], "left_anti")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(unmatched.select(*left.columns, *fill))
