"""A lake kept up to date ends with the rows of one built from all inputs at once."""

import datetime as dt

import pytest
from movielake.config import Scope
from movielake.plans import lake, upkeep
from movielake.schemas import LAKE_TABLE_ORDER
from movielake.session import fresh_folder
from movielake.sources.inputs import Inputs

YEARS = [Scope(year=2020, region="US"), Scope(year=2021, region="US")]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def own_builds(spark, sf01):
    """Each year built by itself."""
    roots = [fresh_folder(spark, "own") for _ in YEARS]
    for root, scope in zip(roots, YEARS, strict=True):
        lake.build_lake(Inputs(spark, sf01), root, scope)
    return roots


def test_refreshes_end_like_one_build(spark, sf01):
    inputs = Inputs(spark, sf01)
    whole = upkeep.KeptLake(inputs, fresh_folder(spark, "lake"), live_ratings=True)
    whole.add_year(YEARS[1])
    kept = upkeep.KeptLake(inputs, fresh_folder(spark, "lake"), live_ratings=True)
    days = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7)]
    kept.add_year(YEARS[1], until=days[0])
    first = kept.tables.parts()
    kept.refresh(*days)
    kept.refresh(since=days[1])
    for name in LAKE_TABLE_ORDER:
        assert same(kept.read(name), whole.read(name)), name
    last = kept.tables.parts()
    kept.refresh(since=days[1])
    again = {r.table_name: (r.added, r.removed) for r in kept.tables.changes(last, kept.tables.parts()).collect()}
    assert set(again.values()) == {(0, 0)}
    # What a reader holds on to stays readable, and the report adds up.
    for row in kept.tables.changes(first, last).collect():
        old, new = kept.tables.read(row.table_name, first), kept.tables.read(row.table_name, last)
        assert (row.rows, row.added, row.removed) == (new.count(), new.exceptAll(old).count(), old.exceptAll(new).count())
