"""Building blocks for the DuckDB statements that restate the jobs' results.

The tests run these statements over the same tables as an independent oracle.
Where a job keeps "any one" of several distinct rows of an id, it keeps the
greatest row (fields compared in order, NULL lowest), and the statements
restate that choice.
"""

from __future__ import annotations

from collections.abc import Sequence


def one_per_key(table: str, key: str, columns: Sequence[str]) -> str:
    """A subquery with one row per ``key``: the greatest of its distinct rows."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    cols = ", ".join([key, *columns])
    return (
        f"(SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS __rn "
        f"FROM {table}) WHERE __rn = 1)"
    )
