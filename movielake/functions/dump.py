"""Typing rules for the text dumps.

A field holding the null token ``\\N`` or nothing at all is missing.  Numbers
are accepted only when written plainly: an optional sign and digits for
integers (that also fit a 32-bit integer), and for ratings digits with at most
one decimal point.  Anything else in a numeric column is malformed and becomes
null.  Text is kept exactly as written, spaces and quotes included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps' null token and the empty field both mean "no value".
NULL_TOKENS = ["\\N", ""]

# Shapes of well-formed numbers: integers, and ratings with one decimal point.
# ``\z`` is the very end of the text; ``$`` would also match before a final newline.
INT_PATTERN = r"^[+-]?[0-9]+\z"
RATING_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def parse_text(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_int(c: Column | str) -> Column:
    # try_cast yields null on 32-bit overflow; the pattern rejects what a plain
    # cast would quietly accept, such as surrounding spaces.
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_rating(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(RATING_PATTERN), c.try_cast("double"))


_PARSERS = {"text": parse_text, "int": parse_int, "rating": parse_rating}


def typed_column(name: str, kind: str) -> Column:
    return _PARSERS[kind](F.col(name)).alias(name)


def is_malformed(c: Column | str, kind: str) -> Column:
    """True for a present value that its column's kind cannot hold."""
    if kind == "text":
        return F.lit(False)
    c = _col(c)
    return ~is_missing(c) & _PARSERS[kind](c).isNull()


def split_list(c: Column | str) -> Column:
    """Items of a comma-separated list, trimmed, empty items dropped."""
    items = F.transform(F.split(_col(c), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != F.lit(""))


ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII letters only; other characters stay as they are."""
    return F.translate(_col(c), ASCII_LOWER, ASCII_UPPER)


def ascii_lower(c: Column | str) -> Column:
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)
