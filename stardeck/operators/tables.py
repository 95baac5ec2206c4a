"""Table writes as DataFrame steps: insert, insert-select, update, delete, truncate, defaults.

Each step returns the table's next state; writing it is a separate, thin step
(``stardeck.session.save``) that never overwrites the files it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO table (cols) VALUES ...``: columns left out become NULL."""
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name not in rows.columns]
    aligned = rows.select(
        *[F.col(c).cast(table.schema[c].dataType).alias(c) for c in rows.columns if c in table.columns], *missing
    )
    return table.unionByName(aligned.select(*table.columns))


def insert_select(table: DataFrame, query: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``INSERT INTO table [(columns)] SELECT ...``: bind by position and cast to the table's types."""
    names = list(columns or table.columns)
    if len(query.columns) != len(names):
        raise ValueError(f"query has {len(query.columns)} columns, target list has {len(names)}")
    positioned = query.toDF(*names)
    return insert_rows(table, positioned)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column], flag: str | None = None
) -> DataFrame:
    """``UPDATE df SET c = e WHERE condition`` as one projection.

    Rows where the condition is NULL are left alone. With ``flag``, a boolean
    column of that name tells which rows were touched.
    """
    hit = F.coalesce(condition, F.lit(False))
    cols = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ]
    if flag:
        cols.append(hit.alias(flag))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM df WHERE condition``: rows whose test is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def truncate(df: DataFrame) -> DataFrame:
    """An empty table with the same schema."""
    return df.limit(0)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add omitted columns from their default expressions; supplied values stay."""
    return df.withColumns({c: e for c, e in defaults.items() if c not in df.columns})
