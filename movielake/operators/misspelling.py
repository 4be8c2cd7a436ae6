"""Texts that differ by one typing error, found without comparing all texts.

A typing error is a letter too many, a missing one, a wrong one, or two
neighbours swapped.  In each case the texts become equal when at most one letter
is taken out of each.  So every text is filed under itself and under what is
left without each of its letters, and only texts that meet under one of these
are looked at.  Texts under one key differ in one letter, so few distinct texts
can share it, however many there are in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_letter_less(text: str) -> Column:
    """The text itself (null place) and what is left without each letter that is no digit: left, place, letter."""
    c = F.col(text)
    whole = F.struct(c.alias("left"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("letter"))

    def without(i: Column) -> Column:
        rest = F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1))
        return F.struct(rest.alias("left"), i.alias("place"), F.substr(c, i, F.lit(1)).alias("letter"))

    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(whole), F.filter(F.transform(places, without), lambda x: ~x["letter"].rlike(r"\p{Nd}")))


def one_error_apart(asked: DataFrame, known: DataFrame, text: str, within: list[str]) -> DataFrame:
    """``within``, ``text`` and ``near``: known texts equal to an asked one or one typing error away, with equal ``within``.

    Both tables hold distinct rows.  All such pairs are found.  Wrong, missing
    and added digits don't count as typing errors: they tell parts of a series apart.
    """

    def filed(rows: DataFrame, side: str) -> DataFrame:
        keys = rows.select(*within, F.col(text).alias(side), F.explode(one_letter_less(text)).alias("key"))
        return keys.select(*within, side, F.col("key.left").alias("left"), F.col("key.place").alias(f"{side}_place"), F.col("key.letter").alias(f"{side}_letter"))

    met = filed(asked, "asked").join(filed(known, "near"), [*within, "left"])
    moved = F.abs(F.col("asked_place") - F.col("near_place"))
    added = F.col("asked_place").isNull() | F.col("near_place").isNull()
    swapped = (moved == 1) & (F.col("asked_letter") == F.col("near_letter"))
    return met.where(added | (moved == 0) | swapped).select(*within, F.col("asked").alias(text), "near").distinct()
