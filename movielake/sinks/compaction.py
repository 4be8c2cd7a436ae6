"""Merge the small data files that many refreshes leave behind, without changing a row.

Files are counted in each folder that holds rows of one partition.  Where more than
one is small, the parts concerned are written again to new folders.  These count
once the caller commits them, so readers keep the old files until then, and a run
that stops earlier changes nothing.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.sinks.parts import PartedTables, Parts, place_of

#: A file is small if it has less than this share of the size wanted.
SMALL = 0.5

#: How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def folders(tables: PartedTables, name: str, parts: Parts, file_size: int) -> list[T.Row]:
    """``folder, files, bytes, small`` for each folder of a table's data files; only their sizes are read."""
    paths = [f"{tables.root}/{name}/{path}" for (table, _), path in parts.items() if table == name]
    if not paths:
        return []
    reader = tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    folder = F.regexp_extract("path", "/(load=[^/]+(/.*)?)/[^/]+$", 1)
    small = F.count_if(F.col("length") < SMALL * file_size)
    counts = reader.load(paths).groupBy(folder.alias("folder")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), small.alias("small"))
    return counts.collect()  # a row for each partition at most


def count_files(tables: PartedTables, name: str, parts: Parts) -> int:
    return sum(row["files"] for row in folders(tables, name, parts, 0))


def _in_files(df: DataFrame, by: list[str], sort_by: list[str], wanted: dict[str, int]) -> DataFrameWriter:
    """A writer of the ``wanted`` number of files for each place."""
    total = sum(wanted.values())
    if not by:
        spread = df.repartitionByRange(total, *sort_by).sortWithinPartitions(*sort_by) if sort_by else df.repartition(total)
        return spread.write.option("compression", "zstd")
    rows = [(*place_of(place).values(), number) for place, number in wanted.items()]
    keys = [f"place_{i}" for i in range(len(by))]
    places = df.sparkSession.createDataFrame(rows, ", ".join(f"{key} string" for key in keys) + ", wanted int")
    here = [F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE)) == F.col(key) for column, key in zip(by, keys, strict=True)]
    file = F.pmod(F.xxhash64(*df.columns), F.col("wanted")).alias("file")
    spread = df.join(F.broadcast(places), here).select(*df.columns, file).repartition(total, *by, "file")
    return spread.drop("file").write.option("compression", "zstd").partitionBy(*by)


def compacted(
    tables: PartedTables,
    name: str,
    parts: Parts,
    file_size: int,
    merge_parts: bool = False,
    by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> Parts:
    """All parts, those of table ``name`` with at most one small file for each partition.

    With ``merge_parts`` the table's named parts are one partition and may be
    joined; otherwise each part stays by itself.  ``by`` and ``sort_by`` are the
    columns that the named parts are partitioned and sorted by.
    """
    keys = tables.tables[name][1]
    while True:
        part_at = {path: part for (table, part), path in parts.items() if table == name}
        depth = 1 + len(keys)
        found = []
        for row in folders(tables, name, parts, file_size):
            part = part_at["/".join(row["folder"].split("/")[:depth])]
            found.append((part, part if keys else row["folder"].partition("/")[2], row))
        small = Counter()
        for part, place, row in found:
            small["" if merge_parts else part, place] += row["small"]
        due = sorted({part for part, place, row in found if row["small"] and small["" if merge_parts else part, place] > 1})
        if not due:
            return parts
        for group in [due] if keys or merge_parts else [[part] for part in due]:
            files, size, crowded = Counter(), Counter(), Counter()
            for part, place, row in found:
                if part in group:
                    files[place] += row["files"]
                    size[place] += row["bytes"]
                    crowded[place] += row["small"]
            # Always fewer files than before where there were too many, so this comes to an end.
            wanted = {place: max(1, min(size[place] // file_size, files[place] - (crowded[place] > 1))) for place in files}
            old = {(name, part): parts[name, part] for part in group}
            writer = _in_files(tables.read(name, old), keys or by or [], sort_by or [], wanted)
            parts = {key: path for key, path in parts.items() if key not in old} | tables.save(writer, name, group[0])
