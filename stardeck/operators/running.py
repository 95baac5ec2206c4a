"""Running sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(rows: DataFrame, column: str, groups: Sequence[str], part: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``<column>_sum``: the sum over the group up to and including each row.

    ``part`` cuts each group into stretches that follow each other in ``order`` and
    fit one task. Each stretch is summed up by itself, and one row per stretch
    carries the sums on. Groups and parts are not NULL.
    """
    stretch = [*groups, part]
    before = rows.groupBy(*stretch).agg(F.sum(column).alias("__total"))
    carried = F.sum("__total").over(Window.partitionBy(*groups).orderBy(part)) - F.col("__total")
    own = F.sum(column).over(Window.partitionBy(*stretch).orderBy(*order))
    joined = rows.join(before.select(*stretch, carried.alias("__before")), stretch)
    return joined.withColumn(f"{column}_sum", F.col("__before") + own).drop("__before")
