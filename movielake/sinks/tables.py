"""Write lake tables as Parquet and read them back with their declared schema.

Partitioned tables are rebalanced on their partition columns before the
write, so each partition directory gets few, large files; adaptive execution
splits a partition that holds a large share of the rows into several tasks
instead of sending it all to one.  Reading back applies the declared schema,
so partition values keep their declared types (the region ``NA`` stays text,
a null birth year stays null) and columns return in their declared order.

Each replacement of a table goes into a version folder of its own, which counts
from the moment Spark marks it complete.  Readers take the newest complete
version, so they see the old table until then, also when a write stops half way.
Older versions stay for those still reading them, until they are cleared away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.schemas import LAKE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """A table's version folders, oldest first, and whether each is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop.Path(path)):
        return []
    names = sorted(s.getPath().getName() for s in files.listStatus(hadoop.Path(path)))
    folders = [f"{path}/{name}" for name in names if name.startswith("version-")]
    return [(folder, files.exists(hadoop.Path(f"{folder}/_SUCCESS"))) for folder in folders]


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of a table's newest complete version; a plain Parquet folder is its own."""
    complete = [folder for folder, done in _versions(spark, path) if done]
    return complete[-1] if complete else path


def arranged(df: DataFrame, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrameWriter:
    """A writer of few, large files, each partition or key kept together unless it is very large."""
    partition_by = partition_by or []
    clustering = partition_by or sort_by or []
    out = df.hint("rebalance", *clustering) if clustering else df.hint("rebalance")
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.option("compression", "zstd")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``replace_partitions_only`` only the partitions present in ``df``
    are replaced, in the current version, and the others stay (dynamic partition
    overwrite): each changes when the whole write is committed.
    ``sort_by`` clusters rows by those columns: rows of one key go to the same
    task (a very large key is split) and each file is sorted by them.
    """
    writer = arranged(df, partition_by, sort_by).mode("overwrite")
    versions = _versions(df.sparkSession, path)
    if replace_partitions_only and any(done for _, done in versions):
        writer.option("partitionOverwriteMode", "dynamic").parquet(current_version(df.sparkSession, path))
    else:
        # A dynamic overwrite would not mark the new folder complete.
        writer.option("partitionOverwriteMode", "static").parquet(f"{path}/version-{len(versions) + 1:08d}-{uuid.uuid4().hex[:8]}")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(current_version(spark, path)).select(*[F.col(f.name) for f in schema.fields])


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    replace_partitions_only: bool = False,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> str:
    """Write one of the lake tables under ``root``; returns its path."""
    schema, keys = LAKE_TABLES[name]
    path = table_path(root, name)
    ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    write_parquet(
        ordered,
        path,
        partition_by if partition_by is not None else keys,
        replace_partitions_only=replace_partitions_only,
        sort_by=sort_by,
    )
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema, _ = LAKE_TABLES[name]
    return read_parquet_table(spark, table_path(root, name), schema)
