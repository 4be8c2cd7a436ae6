"""Parsing of text that should hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "end of text"


def with_json_value(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds ``name``, the one JSON value in ``text`` as a variant; null if it is empty, broken or more than one value.

    The parser ignores what follows a complete value.  So the text is parsed as
    the first item of a list, whose last item shows that all of it was read.
    Of a key that an object repeats, the last value counts.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    items = rows.withColumn(name, F.try_variant_get(listed, "$", "array<variant>"))
    whole = (F.size(name) == 2) & (F.try_variant_get(F.get(F.col(name), F.lit(1)), "$", "string") == END)
    return items.withColumn(name, F.when(whole, F.get(F.col(name), F.lit(0))))
