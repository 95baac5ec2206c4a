"""Change tracking on a stored table: what appends, updates and deletes did since it began.

A tracked table carries each row's values as tracking began in ``_before``
(NULL for rows appended since) and marks deleted rows in ``_deleted`` instead of
dropping them. So every stored row is followed by itself, repeated rows too, and
the changes are read from the rows without a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardeck.operators.cdc import DELETE, INSERT
from stardeck.operators.tables import insert_rows, update_where

BEFORE = "_before"
DELETED = "_deleted"


def track(table: DataFrame) -> DataFrame:
    """Begin tracking the rows that ``table`` holds."""
    return table.withColumns({BEFORE: F.struct(*table.columns), DELETED: F.lit(False)})


def appended(tracked: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` in the form in which they are appended to a tracked table."""
    return insert_rows(tracked.limit(0), rows.withColumn(DELETED, F.lit(False)))


def update_tracked(tracked: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Update the rows that meet ``condition`` and are not deleted."""
    return update_where(tracked, condition & ~F.col(DELETED), assignments)


def delete_tracked(tracked: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows that meet ``condition``; rows whose test is NULL stay."""
    return update_where(tracked, condition, {DELETED: F.lit(True)})


def changes(tracked: DataFrame) -> DataFrame:
    """Net change rows with ``action`` and ``is_update``; an update gives its old and its new row.

    A row appended and later updated is one insert, and one appended and later
    deleted is no change.
    """
    columns = [c for c in tracked.columns if c not in (BEFORE, DELETED)]
    before, now = F.col(BEFORE), F.struct(*columns)

    def change(action: str, is_update: bool, image: Column) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(is_update).alias("is_update"), image.alias("row"))

    found = (
        F.when(before.isNull() & ~F.col(DELETED), F.array(change(INSERT, False, now)))
        .when(before.isNotNull() & F.col(DELETED), F.array(change(DELETE, False, before)))
        .when(
            before.isNotNull() & ~before.eqNullSafe(now),
            F.array(change(DELETE, True, before), change(INSERT, True, now)),
        )
    )
    return tracked.select(F.explode(found).alias("c")).select("c.action", "c.is_update", "c.row.*")
