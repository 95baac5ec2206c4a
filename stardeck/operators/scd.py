"""Slowly changing dimensions, types 0 to 3, as DataFrame rewrites.

* Type 0 here means *reload*: replace the table with a full extract, or append it.
* Type 1 overwrites matched rows, inserts new keys and keeps the rest.
* Type 2 keeps history: a change of a tracked column closes the current row at
  the source's effective time and opens a new row, so intervals are half-open.
* Type 3 keeps the previous value of one column next to the current one.

A tracked value changes only when both sides are non-NULL and differ, unless
``null_safe`` is set. Every rewrite is one join on the key with one
projection; none collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stardeck.operators.merge import WhenMatched, WhenNotMatched, merge

OPEN_END = dt.datetime(9999, 12, 31)


def _open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def differs(a: Column, b: Column, null_safe: bool = False, ignore_case: bool = False) -> Column:
    """True when two values differ; by default a NULL on either side never differs."""
    if ignore_case:
        a, b = F.lower(a), F.lower(b)
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def any_differs(pairs: Sequence[tuple[Column, Column]], null_safe: bool = False) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b, null_safe)
    return out


def scd0_reload(table: DataFrame, extract: DataFrame, mode: str = "overwrite") -> DataFrame:
    """The table after a type 0 reload: the extract alone, or appended to the table."""
    rows = extract.select(*table.columns)
    if mode == "overwrite":
        return rows
    if mode == "append":
        return table.unionByName(rows)
    raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")


def scd1_overwrite(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 1: matched rows take every source value, new keys are inserted."""
    cols = [c for c in target.columns]
    values = {c: F.col(f"s.{c}") for c in cols}
    return merge(
        target,
        source.select(*cols),
        keys,
        matched=[WhenMatched(update={c: v for c, v in values.items() if c not in keys})],
        not_matched=[WhenNotMatched(insert=values)],
    )


def scd2_stage_changes(
    current: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Type 2 merge input: each source row keyed by ``key`` as ``merge_key``,
    plus a NULL-keyed copy of each row whose tracked values changed against
    the current target row.
    """
    cur = current.select(key, *[F.col(c).alias(f"__cur_{c}") for c in tracked])
    joined = source.join(cur, key, "left")
    changed = any_differs([(F.col(c), F.col(f"__cur_{c}")) for c in tracked], null_safe)
    merge_keys = F.when(
        changed, F.array(F.col(key), F.lit(None).cast(source.schema[key].dataType))
    ).otherwise(F.array(F.col(key)))
    return joined.select(F.explode(merge_keys).alias("merge_key"), *source.columns)


def scd2_apply(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    carried: Sequence[str],
    effective: str,
    null_safe: bool = False,
) -> DataFrame:
    """Type 2: the history after applying one source batch.

    ``history`` has ``key``, the ``carried`` columns, ``status``,
    ``start_date`` and ``end_date``. ``source`` has ``key``, ``carried`` and
    the ``effective`` time, one row per key. A changed key's current row is
    closed at the effective time and a new current row opens there; a key
    absent from the whole history is inserted; all other rows stay.
    """
    h = history.withColumn("__h", F.lit(True)).alias("h")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    joined = h.join(s, F.col(f"h.{key}") == F.col(f"s.{key}"), "full")
    in_h = F.col("h.__h").isNotNull()
    in_s = F.col("s.__s").isNotNull()
    is_current = F.coalesce(F.col("h.status"), F.lit(False))
    changed = in_h & in_s & is_current & any_differs(
        [(F.col(f"h.{c}"), F.col(f"s.{c}")) for c in tracked], null_safe
    )
    start = F.col(f"s.{effective}").cast("timestamp_ntz")
    kept = F.struct(
        F.col(f"h.{key}").alias(key),
        *[F.col(f"h.{c}").alias(c) for c in carried],
        F.when(changed, F.lit(False)).otherwise(F.col("h.status")).alias("status"),
        F.col("h.start_date").alias("start_date"),
        F.when(changed, start).otherwise(F.col("h.end_date")).alias("end_date"),
    )
    opened = F.struct(
        F.col(f"s.{key}").alias(key),
        *[F.col(f"s.{c}").alias(c) for c in carried],
        F.lit(True).alias("status"),
        start.alias("start_date"),
        _open_end().alias("end_date"),
    )
    rows = (
        F.when(changed, F.array(kept, opened))
        .when(in_h, F.array(kept))
        .otherwise(F.array(opened))
    )
    return joined.select(F.explode(rows).alias("r")).select("r.*")


def scd2_initial(source: DataFrame, key: str, carried: Sequence[str], effective: str) -> DataFrame:
    """A history holding one open row per source row."""
    return source.select(
        key,
        *carried,
        F.lit(True).alias("status"),
        F.col(effective).cast("timestamp_ntz").alias("start_date"),
        _open_end().alias("end_date"),
    )


def as_of(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Rows of a type 2 history valid at ``at``: ``start_date <= at < end_date``."""
    t = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return history.where((F.col("start_date") <= t) & (t < F.col("end_date")))


def scd3_apply(
    target: DataFrame,
    source: DataFrame,
    key: str,
    current: str,
    previous: str,
    source_value: str,
    carried: Sequence[str],
    refresh: bool = False,
    ignore_case: bool = True,
) -> DataFrame:
    """Type 3: keep the previous value of one column beside the current one.

    Guarded form (``refresh=False``): only rows whose value differs move the
    current value to ``previous`` and take the new one; other columns stay.
    Refresh form: every matched row takes the source values, and ``previous``
    moves only when the value differs. New keys are inserted with a NULL
    ``previous``.
    """
    old = F.col(f"t.{current}")
    new = F.col(f"s.{source_value}")
    change = differs(old, new, ignore_case=ignore_case)
    insert = {key: F.col(f"s.{key}"), current: new, previous: F.lit(None)}
    insert.update({c: F.col(f"s.{c}") for c in carried})
    if refresh:
        update = {current: new, previous: F.when(change, old).otherwise(F.col(f"t.{previous}"))}
        update.update({c: F.col(f"s.{c}") for c in carried})
        clauses = [WhenMatched(update=update)]
    else:
        clauses = [WhenMatched(update={current: new, previous: old}, condition=change)]
    return merge(target, source, [key], matched=clauses, not_matched=[WhenNotMatched(insert=insert)])


def scd2_from_snapshots(
    snapshots: DataFrame,
    key: str,
    tracked: str,
    carried: Sequence[str],
    effective: str,
) -> DataFrame:
    """Type 2 history from a series of full snapshots in one pass.

    ``snapshots`` holds one row per key and snapshot, stamped ``effective``.
    The result equals applying the snapshots one after another with
    :func:`scd2_apply` on the single ``tracked`` column, starting from an empty
    history: a key opens on its first snapshot; a later snapshot opens a new
    version when its tracked value and the current one are both non-NULL and
    differ. The current value is therefore the last non-NULL value seen, and
    a key that opened with a NULL value never changes.

    Window functions partitioned by the key do the work after one shuffle;
    a key has at most one row per snapshot, so no partition grows with the
    table.
    """
    by_key = Window.partitionBy(key).orderBy(effective)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col(tracked)
    marked = snapshots.select(
        key,
        *carried,
        F.col(effective).cast("timestamp_ntz").alias("start_date"),
        F.row_number().over(by_key).alias("__n"),
        F.first(value).over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__first"),
        F.last(value, ignorenulls=True).over(before).alias("__current"),
    )
    opens = (F.col("__n") == 1) | (
        F.col("__first").isNotNull() & value.isNotNull() & (value != F.col("__current"))
    )
    versions = marked.where(opens).select(key, *carried, "start_date")
    next_start = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    return versions.select(
        key,
        *carried,
        next_start.isNull().alias("status"),
        "start_date",
        F.coalesce(next_start, _open_end()).alias("end_date"),
    )
