"""Text normalization for matching titles.

Spark has no Unicode normalization function, so NFKC and full case folding
run in a vectorized pandas UDF (one call per Arrow batch); splitting and the
rest of the work stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


@pandas_udf(T.StringType())
def nfkc_casefold(texts: pd.Series) -> pd.Series:
    """Unicode NFKC followed by full case folding (``ß`` becomes ``ss``)."""
    return texts.map(_fold, na_action="ignore")


def normalized_title(c: Column | str) -> Column:
    """A title compared loosely: folded, outer double quotes and spaces removed,
    inner white-space runs made one space."""
    folded = nfkc_casefold(F.col(c) if isinstance(c, str) else c)
    spaced = F.trim(F.regexp_replace(folded, r"\s+", " "))
    return F.trim(F.regexp_replace(spaced, r'^"+|"+$', ""))


def word_set(c: Column | str) -> Column:
    """Distinct words of a folded title: runs of letters or digits."""
    folded = nfkc_casefold(F.col(c) if isinstance(c, str) else c)
    words = F.split(folded, r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
