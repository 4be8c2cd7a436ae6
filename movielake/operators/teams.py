"""Groups of members that stand together in several sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.session import shared_folder


def _alike(links: DataFrame, least: int) -> DataFrame:
    """``member, node``: members of at least ``least`` items; those of exactly the same items share a node.

    Items are compared by their number and 128 bits of hashes, so no member's
    items are gathered in one place.
    """
    marks = [F.bit_xor(F.xxhash64("item")), F.bit_xor(F.xxhash64(F.lit("second"), F.col("item")))]
    items = links.groupBy("member").agg(F.count("*").alias("n"), marks[0].alias("a"), marks[1].alias("b")).where(F.col("n") >= least)
    nodes = items.groupBy("n", "a", "b").agg(F.min("member").alias("node"))
    return items.join(nodes, ["n", "a", "b"]).select("member", "node")


def _before(group: str) -> Column:
    return F.filter(group, lambda node: node < F.col("next"))


def recurring_groups(links: DataFrame, least: int) -> DataFrame:
    """``members, items, first_year, last_year``: the groups of two or more that at least ``least`` items hold.

    ``links`` has distinct rows (item, member, year) without null members, with
    one year, which may be null, for each item.  A group is complete: nobody else
    stands in all of its items.  Items may hold the group among others.

    Groups grow from one member on.  Adding a member and then all who stand in
    every item that remains gives the next complete group.  A group can be reached
    on many ways; it is kept only where the completion adds nobody who sorts before
    the member added, which is true of exactly one way.  Members of the same items
    and items of the same members are each one row.  Work grows with the groups
    there are and the items that hold them, times the members of an item; all
    members of one item must fit in a row.
    """
    shared_folder(links.sparkSession)  # checkpoints go there
    alike = _alike(links, least).checkpoint()
    sets = links.join(alike.where("member = node"), "member").groupBy("item").agg(F.sort_array(F.collect_list("node")).alias("nodes"), F.min("year").alias("first"), F.max("year").alias("last"))
    sets = sets.groupBy("nodes").agg(F.count("*").alias("items"), F.min("first").alias("first"), F.max("last").alias("last"))
    rows = sets.select(F.array().cast("array<string>").alias("group"), F.lit(None).cast("string").alias("added"), "*").checkpoint()
    found = []
    while not rows.isEmpty():
        is_next = F.filter("nodes", lambda node: (F.col("added").isNull() | (node > F.col("added"))) & ~F.array_contains("group", node))
        longer = rows.select("group", F.explode(is_next).alias("next"), "nodes", "items", "first", "last")
        totals = longer.groupBy("group", "next").agg(F.sum("items").alias("total"), F.min("first").alias("first_year"), F.max("last").alias("last_year"))
        longer = longer.join(totals.where(F.col("total") >= least), ["group", "next"]).checkpoint()
        keys = ["group", "next", "total", "first_year", "last_year"]
        in_all = longer.select(*keys, "items", F.explode("nodes").alias("node")).groupBy(*keys, "node").agg(F.sum("items").alias("items")).where("items = total")
        complete = in_all.groupBy(*keys).agg(F.sort_array(F.collect_list("node")).alias("complete"))
        complete = complete.where(_before("complete") == _before("group")).checkpoint()
        found.append(complete.select("complete", "total", "first_year", "last_year"))
        grown = longer.join(complete.select("group", "next", "complete"), ["group", "next"])
        rows = grown.select(F.col("complete").alias("group"), F.col("next").alias("added"), "nodes", "items", "first", "last").checkpoint()
    if not found:
        return links.sparkSession.createDataFrame([], "members array<string>, items bigint, first_year int, last_year int")
    groups = reduce(DataFrame.unionByName, found)
    members = groups.withColumn("node", F.explode("complete")).join(alike, "node").groupBy("complete", "total", "first_year", "last_year")
    named = members.agg(F.sort_array(F.collect_list("member")).alias("members")).where(F.size("members") > 1)
    return named.select("members", F.col("total").alias("items"), "first_year", "last_year")
