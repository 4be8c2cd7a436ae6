"""For every set, the other sets that share the most members with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.operators.ranking import top_k_per_group
from movielake.session import shared_folder


def _met(left: DataFrame, right: DataFrame, key: str, own: int) -> DataFrame:
    """Pairs of different items that have ``key`` in common, with how many common members both hold."""
    other = right.select(key, F.col("item").alias("other"), F.col("common").alias("other_common"))
    both = F.size(F.array_intersect("common", "other_common"))
    return left.join(other, key).where("item <> other").select("item", "other", F.lit(own).alias("own"), both.alias("both"))


def _numbered(values: DataFrame, name: str, order: list[str]) -> DataFrame:
    """``name, number`` of each row, with numbers that rise in the given order."""
    return values.orderBy(*order).select(name, F.monotonically_increasing_id().alias("number"), *[c for c in values.columns if c != name]).checkpoint()


def top_overlaps(members: DataFrame, k: int, direct: int = 50) -> DataFrame:
    """The ``k`` items that share the most members with each item: item, rank, other, shared.

    ``members`` has distinct pairs (item, member) without nulls.  Ties go to the
    smaller item; items that share no member with another give no row.

    A member of at most ``direct`` items links these to each other.  Pairs made
    by members of more items than that would grow with the square of their
    number, so such common members are not expanded.  Instead: if a group of
    common members is held by many items, only the first ``k + 1`` of these can
    rank by sharing exactly that group, since all of them share as much.  Groups
    grow by one member at a time as long as more than ``direct`` items hold
    them; a group of fewer items links these to each other again.  Work grows
    with the pairs given, and with the groups of common members that many items
    hold together.

    Items and members are numbered first, since pairs of numbers are much
    shorter to shuffle than pairs of names.  Rarer members have smaller numbers
    and come first in a group, so most groups soon have few items.
    """
    shared_folder(members.sparkSession)  # checkpoints go there
    members = members.checkpoint()
    names = _numbered(members.select("item").distinct(), "item", ["item"])
    counts = _numbered(members.groupBy("member").agg(F.count("*").alias("items")), "member", ["items", "member"])
    counts = counts.select("member", F.col("number").alias("member_number"), (F.col("items") > direct).alias("is_common"))
    marked = members.join(counts, "member").join(names, "item").select(F.col("number").alias("item"), F.col("member_number").alias("member"), "is_common").checkpoint()
    common = marked.where("is_common").groupBy("item").agg(F.sort_array(F.collect_list("member")).alias("common"))
    rare = marked.where("not is_common").join(common, "item", "left")
    rare = rare.select("item", "member", F.coalesce("common", F.array().cast("array<bigint>")).alias("common"))
    pairs = [_met(rare, rare, "member", 1)]
    groups = common.select("item", "common", F.posexplode("common").alias("at", "last")).select("item", "common", "at", F.array("last").alias("group"))
    while True:
        groups = groups.join(groups.groupBy("group").agg((F.count("*") > direct).alias("many")), "group").checkpoint()
        if groups.isEmpty():
            break
        few, many = groups.where("not many"), groups.where("many")
        first = top_k_per_group(many, ["group"], [F.col("item")], k + 1)
        pairs += [_met(few, few, "group", 0), _met(many, first, "group", 0)]
        longer = many.select("item", "common", "at", "group", F.posexplode("common").alias("next", "last")).where("next > at")
        groups = longer.select("item", "common", F.col("next").alias("at"), F.array_append("group", F.col("last")).alias("group"))
    shared = reduce(DataFrame.unionByName, pairs).groupBy("item", "other").agg((F.sum("own") + F.max("both")).alias("shared"))
    best = top_k_per_group(shared, ["item"], [F.desc("shared"), F.col("other")], k)
    own, others = names.select(F.col("number").alias("item"), F.col("item").alias("name")), names.select(F.col("number").alias("other"), F.col("item").alias("other_name"))
    return best.join(own, "item").join(others, "other").select(F.col("name").alias("item"), "rank", F.col("other_name").alias("other"), "shared")
