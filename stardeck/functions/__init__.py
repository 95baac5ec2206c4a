"""Column expressions used by the jobs. All are built-in Spark expressions."""
from stardeck.functions.text import (
    FLAG_FALSE,
    FLAG_TRUE,
    NULL_TOKENS,
    parse_flag,
    split_delimited,
    unquote,
)
from stardeck.functions.time import hour_boundaries_between, parse_instant

__all__ = [
    "FLAG_FALSE",
    "FLAG_TRUE",
    "NULL_TOKENS",
    "hour_boundaries_between",
    "parse_flag",
    "parse_instant",
    "split_delimited",
    "unquote",
]
