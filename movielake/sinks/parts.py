"""Several tables that change together, each made of parts that are replaced one by one.

Every write goes to a new folder, ``<table>/load=<id>``, that nobody reads yet.
A list of all tables' parts, itself written as a small table, then makes the new
ones count, for all tables at once.  A reader holds on to one list, so it sees
all tables as they were at one moment; a run that stops before its list is
written changes nothing.  One run writes at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.schemas import columns
from movielake.sinks.tables import arranged, current_version, read_parquet_table, write_parquet

PARTS_SCHEMA = columns("table_name string, part string, path string")

#: Path of each part, by table and name of the part.
Parts = dict[tuple[str, str], str]


def place_of(part: str) -> dict[str, str]:
    """The partition values in the name of a part, such as ``region=US/start_year=2021``."""
    return {key: unquote(value) for key, _, value in (level.partition("=") for level in part.split("/"))}


class PartedTables:
    """``tables`` gives each table's schema and the columns whose values make its parts; other tables have parts with names given by the writer."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[T.StructType, list[str]]]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables

    def parts(self) -> Parts:
        """The parts that count now: one for each partition and load, few enough for the driver."""
        path = f"{self.root}/parts"
        if current_version(self.spark, path) == path:
            return {}
        return {(row["table_name"], row["part"]): row["path"] for row in read_parquet_table(self.spark, path, PARTS_SCHEMA).collect()}

    def commit(self, parts: Parts) -> None:
        """Makes ``parts`` the ones that count, for all tables at once."""
        rows = [(table, part, path) for (table, part), path in sorted(parts.items())]
        write_parquet(self.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1), f"{self.root}/parts")

    def read(self, name: str, parts: Parts | None = None) -> DataFrame:
        """A table as ``parts`` hold it, or as it is now."""
        schema, _ = self.tables[name]
        paths = [f"{self.root}/{name}/{path}" for (table, _), path in (self.parts() if parts is None else parts).items() if table == name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        files = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return files.select(*[F.col(f.name) for f in schema.fields])

    def write(self, df: DataFrame, name: str, part: str = "all", by: list[str] | None = None, sort_by: list[str] | None = None) -> Parts:
        """Writes rows of a table and returns their parts, which don't count yet.

        ``by`` are the columns to partition a part by that has a name.
        """
        schema, keys = self.tables[name]
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.save(arranged(ordered, keys or by, sort_by), name, part)

    def save(self, writer: DataFrameWriter, name: str, part: str) -> Parts:
        """Runs a writer of a table's rows on a new folder and returns their parts."""
        keys = self.tables[name][1]
        load = f"load={uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{name}/{load}"
        writer.parquet(folder)
        if not keys:
            return {(name, part): load}
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        levels = [status.getPath() for status in files.globStatus(hadoop.Path(folder + "/*=*" * len(keys)))]
        names = [str(path.toUri().getPath()).rsplit("/", len(keys))[1:] for path in levels]
        return {(name, "/".join(level)): f"{load}/{'/'.join(level)}" for level in names}

    def changes(self, before: Parts, after: Parts) -> DataFrame:
        """Per table: its rows after, and how many of them were added and removed since ``before``.

        Equal rows count each time.  Only parts that differ are compared.
        """
        counts = []
        for name in self.tables:
            gone = self.read(name, {key: path for key, path in before.items() if after.get(key) != path})
            new = self.read(name, {key: path for key, path in after.items() if before.get(key) != path})
            signed = new.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))
            balance = signed.groupBy(*new.columns).agg(F.sum("sign").alias("n"))
            added, removed = (F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("n"), -F.col("n")))
            total = self.read(name, after).agg(F.count("*").alias("rows"))
            counts.append(balance.agg(added.alias("added"), removed.alias("removed")).select(F.lit(name).alias("table_name"), total.scalar().alias("rows"), "added", "removed"))
        found = counts[0]
        for other in counts[1:]:
            found = found.unionByName(other)
        return found
