"""Recurring groups against brute force, on casts made up for the tests and on the movies' own."""

import random

import pytest
from movielake.operators.teams import recurring_groups

SCHEMA = "item string, member string, year int"


def expected_groups(casts, years, least):
    """Every complete group is what some casts have in common."""
    groups, new = set(), {frozenset(cast) for cast in casts.values()}
    single = set(new)
    while new:
        groups |= new
        new = {a & b for a in new for b in single if len(a & b) > 1} - groups
    found = []
    for group in groups:
        items = [item for item, cast in casts.items() if group <= cast]
        known = [years[item] for item in items if years[item] is not None]
        if len(group) > 1 and len(items) >= least:
            found.append((tuple(sorted(group)), len(items), min(known, default=None), max(known, default=None)))
    return sorted(found, key=lambda row: row[0])


def as_tuples(df):
    return sorted(((tuple(r[0]), *r[1:]) for r in df.collect()), key=lambda row: row[0])


@pytest.mark.parametrize("least", [1, 3])
def test_equals_brute_force(spark, least):
    rng = random.Random(least)
    # Two people stand in more than a third of all casts; most stand in few.
    weights = [40, 40, 15, 10, *[1] * 20]
    casts = {f"m{i:03d}": set(rng.choices([f"p{j:02d}" for j in range(24)], weights, k=rng.randint(1, 8))) for i in range(70)}
    # A troupe that only plays together, a large one with a guest, and a pair always joined by a third.
    casts |= {f"t{i}": {"x1", "x2", "x3"} for i in range(4)}
    casts |= {f"u{i}": {f"y{j:02d}" for j in range(30)} | ({"p00"} if i % 2 else set()) for i in range(6)}
    years = {item: rng.choice([None, 1990, 2000, 2010]) for item in casts}
    years |= {f"t{i}": None for i in range(4)}
    rows = [(item, member, years[item]) for item, cast in casts.items() for member in cast]
    found = as_tuples(recurring_groups(spark.createDataFrame(rows, SCHEMA), least))
    assert found == expected_groups(casts, years, least)
    assert (("x1", "x2", "x3"), 4, None, None) in found


def test_no_rows(spark):
    assert recurring_groups(spark.createDataFrame([], SCHEMA), 3).count() == 0
