"""MERGE as a DataFrame rewrite: a left join for the target, an anti join for new rows.

Parquet tables have no MERGE, so the next table state is computed as a frame:

* the source is written once, as it takes part in several joins;
* the target is left-joined to the source on the keys (a NULL key never
  matches, as in SQL), and each row is classified by the first clause whose
  guard holds;
* source rows that match no target row are inserted;
* one ``select`` computes every assignment from the old row, so assignments
  see the values before the merge.

Target columns are referenced as ``t.<name>`` and source columns as
``s.<name>``. The source is on the side of each join that can be broadcast, and
as its size is known from its files, a day's changes are joined to a table of
years without a shuffle of the table. A source too large for that is shuffled to
the target if the target is stored in buckets of the key (``save_bucketed``), and the
merged rows lie in the same buckets again. A target row matched by two source rows
would be duplicated, so callers pass one source row per key (see
:func:`one_row_per_key`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardeck.session import run_dir, save

_ACTION = "__merge_action"


@dataclass(frozen=True)
class WhenMatched:
    """Clause for a matched pair. ``update=None`` deletes the target row."""

    update: Mapping[str, Column] | None
    condition: Column | None = None


@dataclass(frozen=True)
class WhenNotMatched:
    """Clause inserting a source row that matched no target row."""

    insert: Mapping[str, Column]
    condition: Column | None = None


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: repeats count once and, among distinct rows of one key,
    the greatest row is kept, so the choice is deterministic.

    A single aggregation with a map-side partial step, so a key that holds a
    large share of the rows does not become a hot task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("__row")).select(
        *keys, *[F.col(f"__row.{c}").alias(c) for c in others]
    )


def _action(in_t: Column, in_s: Column, matched, not_matched) -> Column:
    """Action codes: "k" keep target, "u<i>" update by clause i, "d" delete,
    "i<j>" insert by clause j, "x" drop (unmatched source row, no clause)."""
    action = F.when(in_t & ~in_s, F.lit("k"))
    for i, clause in enumerate(matched):
        guard = in_t & in_s
        if clause.condition is not None:
            guard = guard & F.coalesce(clause.condition, F.lit(False))
        action = action.when(guard, F.lit("d" if clause.update is None else f"u{i}"))
    action = action.when(in_t & in_s, F.lit("k"))
    for j, clause in enumerate(not_matched):
        guard = ~in_t & in_s
        if clause.condition is not None:
            guard = guard & F.coalesce(clause.condition, F.lit(False))
        action = action.when(guard, F.lit(f"i{j}"))
    return action.otherwise(F.lit("x"))


def _project(
    classified: DataFrame, target: DataFrame, matched, not_matched, has_target: bool = True
) -> DataFrame:
    """One projection computing every column from the old row and the clause taken."""
    out = []
    act = F.col(_ACTION)
    for c in target.columns:
        expr = F.col(f"t.{c}") if has_target else F.lit(None).cast(target.schema[c].dataType)
        branches: list[tuple[str, Column]] = []
        for i, clause in enumerate(matched):
            if clause.update is not None and c in clause.update:
                branches.append((f"u{i}", clause.update[c]))
        for j, clause in enumerate(not_matched):
            branches.append((f"i{j}", clause.insert.get(c, F.lit(None))))
        if branches:
            w = None
            for code, value in branches:
                w = F.when(act == code, value) if w is None else w.when(act == code, value)
            expr = w.otherwise(expr)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    # Deleted and dropped rows are removed by exploding a zero- or one-element
    # array rather than by a filter above the join: the optimizer may rewrite
    # such a filter through the join keys and turn the outer join into an
    # inner one when an input carries inferred constraints (a checkpointed
    # frame does), which would lose unmatched target rows.
    keep = F.filter(F.array(F.struct(*out)), lambda _: ~act.isin("d", "x"))
    return classified.select(F.explode(keep).alias("__row")).select("__row.*")


def _key_condition(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    return cond


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    matched: Sequence[WhenMatched] = (),
    not_matched: Sequence[WhenNotMatched] = (),
) -> DataFrame:
    """The target after ``MERGE INTO target USING source ON keys``.

    Unmatched target rows and matched rows no clause takes are kept unchanged.
    """
    source = save(source, run_dir(source.sparkSession, "merge-source"))
    # A matched row has a non-NULL source key (NULL keys never match), so the
    # match is read from the key itself rather than from a marker column.
    probe = F.col(f"s.{keys[0]}").isNotNull()
    kept = target.alias("t").join(source.alias("s"), _key_condition(keys), "left").withColumn(
        _ACTION, _action(F.lit(True), probe, matched, ())
    )
    updated = _project(kept, target, matched, ())
    hit = target.select(*keys).join(source.select(*keys), list(keys), "left_semi").distinct()
    fresh = source.join(hit, list(keys), "left_anti").alias("s").withColumn(
        _ACTION, _action(F.lit(False), F.lit(True), (), not_matched)
    )
    return updated.unionByName(_project(fresh, target, (), not_matched, has_target=False))


def insert_all(source: DataFrame, columns: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """The target state when every source row is inserted into an empty table."""
    s = source.alias("s")
    return s.select(*[columns.get(c, F.lit(None)).alias(c) for c in order])
