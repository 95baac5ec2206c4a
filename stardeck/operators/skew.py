"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` spreads a key of the large side over several sub-keys by a hash
of the row, and repeats the key's rows on the small side once per sub-key. The
small side must have a bounded number of rows per key (it is a lookup: one row
per id, or one row per file).

``heavy_keys`` finds which keys need that with a sketch. Given its answer, the
join repeats only the rows of those keys, and the more often the heavier a key
is; all other keys join as they are. Without it every key is treated alike.
Adaptive execution still turns the join into a broadcast when the small side
measures small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
_BIG = "__salt_big"
_SMALL = "__salt_small"

# Keys that a sketch reports and counters it keeps, and rows of a key that one task takes.
TOP_KEYS = 100
COUNTERS = 10_000
ROWS_PER_TASK = 500_000


def heavy_keys(df: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> dict[str, dict[int, int]]:
    """Per column, the keys with more than ``rows_per_task`` rows and how many tasks each needs.

    One pass over the columns with a frequent-items sketch, of which at most
    ``TOP_KEYS`` keys a column come to the driver. A heavy key that the sketch
    missed would slow the join, and not change its result.
    """
    found = df.select(*(F.expr(f"approx_top_k({c}, {TOP_KEYS}, {COUNTERS})").alias(c) for c in columns)).first()
    return {
        c: {top.item: -(-top["count"] // rows_per_task) for top in found[c] or () if top.item is not None and top["count"] > rows_per_task}
        for c in columns
    }


def _salts(key: Column, salts: int, heavy: Mapping[int, int] | None) -> Column:
    """Number of sub-keys of a key."""
    if heavy is None:
        return F.lit(salts)
    if not heavy:
        return F.lit(1)
    return F.coalesce(F.create_map(*map(F.lit, chain.from_iterable(heavy.items())))[key], F.lit(1))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    salts: int = DEFAULT_SALTS,
    heavy: Mapping[int, int] | None = None,
) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key], how)`` with salted keys.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``: every
    form that keeps the large side on the left. ``heavy`` is what
    :func:`heavy_keys` found for the key.
    """
    if salts <= 1 or heavy == {}:
        return big.join(small, big[big_key] == small[small_key], how)
    b = big.withColumn(_BIG, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), _salts(F.col(big_key), salts, heavy)))
    copies = F.sequence(F.lit(0), _salts(F.col(small_key), salts, heavy) - 1)
    s = small.withColumn(_SMALL, F.explode(copies.cast("array<bigint>")))
    cond = (b[big_key] == s[small_key]) & (b[_BIG] == s[_SMALL])
    joined = b.join(s, cond, how).drop(_BIG)
    return joined.drop(_SMALL) if how in ("inner", "left") else joined
