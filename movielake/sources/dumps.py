"""Readers for the five title and people dumps.

A dump arrives either as gzipped tab-separated text with a header row, or as a
landed table whose columns are all text.  Both are read as text and bound by
header name, then typed with the rules in :mod:`movielake.functions.dump`.
Quoting is switched off for the text form: a title starting with an unclosed
``"`` keeps the quote and never swallows the tabs after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.functions.dump import is_malformed, typed_column
from movielake.schemas import DUMP_COLUMNS


def read_tsv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read tab-separated text with a header: one file, a glob or a folder of shards.

    Without ``infer_types`` every column is text (the typing rules apply
    later).  With it the reader guesses types from the data, as a quick look
    at an unknown dump would, treating ``\\N`` as null.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer_types:
        reader = reader.option("inferSchema", True).option("nullValue", "\\N")
    else:
        reader = reader.option("inferSchema", False).option("nullValue", None).option("emptyValue", "")
    return reader.option("mode", "PERMISSIVE").csv(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump landed as a columnar table of text columns."""
    return spark.read.parquet(path)


def raw_columns(raw: DataFrame, table: str) -> DataFrame:
    """The dump's declared columns by name, as text; missing columns are an error."""
    names = [c for c, _ in DUMP_COLUMNS[table]]
    absent = [c for c in names if c not in raw.columns]
    if absent:
        raise ValueError(f"{table}: header lacks columns {absent}")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in names])


def typed(raw: DataFrame, table: str, columns: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct rows of a dump, typed by its declared schema.

    Exact repeated rows count once.  With ``columns`` only those are kept; the
    caller passes a set that contains the dump's key, whose equal values mark
    copies, so the distinct rows are the same as over all columns.  A caller
    whose own result is distinct anyway passes ``distinct=False`` and saves
    the shuffle.
    """
    kinds = dict(DUMP_COLUMNS[table])
    names = columns or [c for c, _ in DUMP_COLUMNS[table]]
    rows = raw_columns(raw, table).select(*names)
    if distinct:
        rows = rows.distinct()
    return rows.select(*[typed_column(c, kinds[c]) for c in names])


def malformed_counts(raw: DataFrame, table: str) -> list[Column]:
    """Aggregates counting malformed values per numeric column."""
    return [
        F.sum(is_malformed(c, k).cast("long")).alias(f"malformed_{c}")
        for c, k in DUMP_COLUMNS[table]
        if k != "text"
    ]


class Dumps:
    """The five dumps under one root, read once each.

    ``layout`` is ``"landed"`` for ``<root>/<table>.parquet`` tables of text,
    or ``"tsv"`` for ``<root>/<file>`` text dumps, where the file names default
    to the public dump names (``title.basics.tsv.gz`` and so on).
    """

    TSV_NAMES = {
        "title_basics": "title.basics.tsv.gz",
        "title_akas": "title.akas.tsv.gz",
        "title_ratings": "title.ratings.tsv.gz",
        "title_principals": "title.principals.tsv.gz",
        "name_basics": "name.basics.tsv.gz",
    }

    def __init__(self, spark: SparkSession, root: str, layout: str = "landed", paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.paths = paths or {}
        self._raw: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        if table in self.paths:
            return self.paths[table]
        if self.layout == "tsv":
            return f"{self.root}/{self.TSV_NAMES[table]}"
        return f"{self.root}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if self.layout == "tsv":
                self._raw[table] = read_tsv(self.spark, self.path(table))
            else:
                self._raw[table] = read_landed(self.spark, self.path(table))
        return self._raw[table]

    def typed(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return typed(self.raw(table), table, columns)
