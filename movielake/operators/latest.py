"""Latest or best row per key, chosen by an ordering, without a window sort.

The choice is a ``max`` over a struct whose leading fields are the ordering,
so Spark combines candidates in each task before the shuffle: a key holding
a large share of the rows sends one candidate per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order``.

    ``order`` is compared field by field; negate a field to prefer smaller
    values.  Ties on the whole order fall to the greatest payload, which keeps
    the choice deterministic.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
