"""Compaction leaves few files, all rows, and old files for those still reading them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from movielake.config import Scope
from movielake.plans.upkeep import KeptLake
from movielake.schemas import LAKE_TABLE_ORDER, columns
from movielake.session import fresh_folder
from movielake.sinks.compaction import compacted, folders
from movielake.sinks.parts import PartedTables
from movielake.sources.inputs import Inputs


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


SCHEMA = columns("id bigint, text string, place string, year int")


@pytest.mark.parametrize("file_size", [9_000, 40_000, 10_000_000])
@pytest.mark.parametrize("layout", ["keys", "by", "merged", "sorted"])
def test_few_files_and_the_same_rows(spark, layout, file_size):
    by = ["place", "year"]
    tables = PartedTables(spark, fresh_folder(spark, "compaction"), {"t": (SCHEMA, by if layout == "keys" else [])})
    # Two thirds of the rows are in one place; some have no place or year, and some are repeated.
    place = F.when(F.col("id") % 3 > 0, "a b/ü").when(F.col("id") % 5 > 0, "b")
    year = F.when(F.col("id") % 3 > 0, 2020).when(F.col("id") % 2 > 0, 2021)
    rows = spark.range(3000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"), place.alias("place"), year.alias("year"))
    rows = rows.unionAll(rows.where("id < 100")).repartition(9)
    parts = {}
    for number in range(1 if layout == "keys" else 3):
        piece = rows if layout == "keys" else rows.where(F.col("id") % 3 == number)
        writer = piece.write.partitionBy(*by) if layout in ("keys", "by") else piece.write
        parts |= tables.save(writer, "t", f"load-{number}")
    options = {"by": {"by": by}, "merged": {"merge_parts": True}, "sorted": {"sort_by": ["id"]}}.get(layout, {})
    after = compacted(tables, "t", parts, file_size, **options)
    assert same(tables.read("t", after), rows) and same(tables.read("t", parts), rows)
    smalls = [[row["small"] for row in folders(tables, "t", kept, file_size)] for kept in (parts, after)]
    crowded, left = (max([sum(small)] if layout == "merged" else small) > 1 for small in smalls)
    assert not left
    counts = [sum(row["files"] for row in folders(tables, "t", kept, file_size)) for kept in (parts, after)]
    assert counts[1] < counts[0] if crowded else after == parts
    assert compacted(tables, "t", after, file_size, **options) == after


def test_a_compacted_lake_is_refreshed_like_any_other(spark, sf01, monkeypatch):
    inputs, scope = Inputs(spark, sf01), Scope(year=2021, region="US")
    plain, kept = (KeptLake(inputs, fresh_folder(spark, "lake"), live_ratings=True) for _ in range(2))
    days = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (4, 6, 7)]
    plain.add_year(scope)
    kept.add_year(scope, until=days[0])
    kept.refresh(days[0], days[1])
    before = kept.tables.parts()
    with monkeypatch.context() as stopping:
        stopping.setattr(kept.tables, "commit", lambda parts: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            kept.compact()
    assert kept.tables.parts() == before
    kept.compact()
    compact = kept.tables.parts()
    assert {(r.added, r.removed) for r in kept.tables.changes(before, compact).collect()} == {(0, 0)}
    kept.compact()
    assert kept.tables.parts() == compact != before
    kept.refresh(days[1], days[2])
    kept.refresh(days[2])
    for name in LAKE_TABLE_ORDER:
        assert same(kept.read(name), plain.read(name)), name
