"""Top overlaps against brute force on sets made up for the tests, with members that many sets share."""

import random
from collections import Counter

import pytest

from movielake.operators.overlap import top_overlaps


@pytest.mark.parametrize("direct", [1, 5, 1000])
def test_equals_brute_force(spark, direct):
    rng = random.Random(4)
    # A few members stand in a third of all sets and more, often together; most stand in few.
    weights = [40, 40, 30, 20, 10, 5, *[1] * 60]
    sets = {f"s{i:03d}": set(rng.choices([f"m{j}" for j in range(66)], weights, k=rng.randint(1, 7))) for i in range(150)}
    sets |= {f"t{i:03d}": {"m0", "m1", "m2"} for i in range(30)}
    rows = [(item, member) for item, members in sets.items() for member in members]
    found = top_overlaps(spark.createDataFrame(rows, "item string, member string"), 4, direct).collect()
    expected = []
    for item, members in sets.items():
        shared = Counter({other: len(members & theirs) for other, theirs in sets.items() if other != item and members & theirs})
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:4]
        expected += [(item, rank, other, n) for rank, (other, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_rows(spark):
    assert top_overlaps(spark.createDataFrame([], "item string, member string"), 3).count() == 0
