"""Row-count audits and data-quality profiles over tables.

All results are small aggregates computed in one Spark plan per call; only
those few rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, total_rows)`` for every table; an empty table counts 0."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), F.col("total_rows").cast("bigint")
        )
        out = row if out is None else out.unionByName(row)
    return out


def id_versions(df: DataFrame, id_col: str) -> DataFrame:
    """Per id: ``rows`` (all rows) and ``versions`` (distinct rows, NULL equal to NULL).

    Two aggregations with map-side partial steps: first per distinct row, then
    per id, so neither a hot id nor many repeats concentrate in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(F.col(id_col).alias("id")).agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )


def reconcile(name: str, df: DataFrame, id_col: str) -> DataFrame:
    """Rows, distinct rows, distinct ids, single-load target rows and differing ids."""
    v = id_versions(df, id_col)
    return v.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("staging_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count("id").alias("distinct_ids"),
        F.count("id").alias("target_rows"),
        F.count(F.when(F.col("versions") > 1, F.col("id"))).alias("differing_ids"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_ids(name: str, df: DataFrame, id_col: str) -> DataFrame:
    """Ids with more than one row, with their versions and a conflict flag."""
    v = id_versions(df, id_col).where(F.col("rows") > 1)
    return v.select(
        F.lit(name).alias("table_name"),
        "id",
        "rows",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
    )


def orphan_ids(
    child_name: str, child: DataFrame, column: str, parent: DataFrame, parent_id: str
) -> DataFrame:
    """Values of ``child.column`` with no parent row, and how many child rows use them.

    The child is aggregated per value first, so the anti join only sees one
    row per value however skewed the child is.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(parent_id).alias("id")).where(F.col("id").isNotNull()).distinct()
    return per_value.join(parents, "id", "left_anti").select(
        F.lit(child_name).alias("child_table"), F.lit(column).alias("column_name"), "id", "rows"
    )


def rule_violations(
    name: str,
    df: DataFrame,
    row_id: str,
    not_null: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """One row per distinct ``(row_id, column, value)`` breaking NOT NULL or a length limit."""
    checks: list[Column] = []
    for c in not_null:
        checks.append(
            F.when(
                F.col(c).isNull(),
                F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit("NULL").alias("problem")),
            )
        )
    for c, n in max_lengths.items():
        checks.append(
            F.when(
                F.char_length(F.col(c)) > n,
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit("TOO_LONG").alias("problem")),
            )
        )
    found = df.select(
        F.col(row_id).cast("bigint").alias("row_id"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"),
    )
    return (
        found.select(F.lit(name).alias("table_name"), "row_id", "v.column_name", "v.value", "v.problem")
        .distinct()
    )
