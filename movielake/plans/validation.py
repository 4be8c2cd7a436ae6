"""Validation of the raw dumps: missing and malformed values, copies and key conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.dump import is_malformed, is_missing
from movielake.schemas import DUMP_COLUMNS, DUMP_KEYS
from movielake.sources.dumps import raw_columns


def validation_report(raw: DataFrame, table: str) -> DataFrame:
    """Per column of one dump: rows, missing values, malformed values and repeated rows.

    ``repeated`` is the number of rows that copy an earlier row, the same for
    every column of the table.
    """
    columns = DUMP_COLUMNS[table]
    rows = raw_columns(raw, table)
    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(is_missing(c).cast("long")).alias(f"m_{c}") for c, _ in columns],
        *[F.sum(is_malformed(c, k).cast("long")).alias(f"x_{c}") for c, k in columns],
    )
    distinct_rows = rows.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m_{c}").alias("missing"),
                F.col(f"x_{c}").alias("malformed"),
            )
            for c, _ in columns
        ]
    )
    joined = totals.withColumn("_k", F.lit(1)).join(distinct_rows.withColumn("_k", F.lit(1)), "_k")
    exploded = joined.select(
        F.lit(table).alias("table_name"),
        F.explode(cells).alias("cell"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
    )
    return exploded.select(
        "table_name",
        "cell.column_name",
        "rows",
        F.coalesce("cell.missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("cell.malformed", F.lit(0)).cast("long").alias("malformed"),
        "repeated",
    )


def validation_reports(raws: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [validation_report(raws[t], t) for t in DUMP_COLUMNS])


def key_conflicts(raw: DataFrame, table: str) -> DataFrame:
    """Keys held by two or more distinct rows of a dump, compared as raw text."""
    keys = DUMP_KEYS[table]
    rows = raw_columns(raw, table).distinct()
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[F.col(k) for k in keys]).alias("key_value"),
        F.col("versions").cast("long").alias("versions"),
    )


def key_conflicts_all(raws: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_conflicts(raws[t], t) for t in DUMP_COLUMNS])
