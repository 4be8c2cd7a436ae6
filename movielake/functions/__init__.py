"""Column expressions shared by readers and builders; all run inside the JVM."""

from movielake.functions.dump import (
    is_missing,
    is_malformed,
    parse_int,
    parse_rating,
    parse_text,
    split_list,
    typed_column,
)

__all__ = [
    "is_missing",
    "is_malformed",
    "parse_int",
    "parse_rating",
    "parse_text",
    "split_list",
    "typed_column",
]
