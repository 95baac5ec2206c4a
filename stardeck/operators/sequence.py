"""Gap-free sequence ids that continue after the highest id already issued.

A global ``row_number`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the ordering columns and written once (so the partitioning is
fixed even if a task is retried); each partition is counted; a running sum
over those per-partition counts (one row per partition) gives each
partition's offset; and every row's id is its partition offset plus its rank
within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stardeck.session import save

_PART = "__part"


def assign_ids(
    df: DataFrame,
    order: Sequence[Column],
    folder: str,
    start_after: int | Column = 0,
    step: int = 1,
    id_col: str = "seq_id",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = ``start_after + step * n`` for the n-th row in ``order``.

    ``order`` must be a total order for a reproducible numbering; rows tied
    on it get distinct ids in an unspecified order. ``folder`` receives the
    range-partitioned rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    fixed = save(ranged, folder)
    counts = fixed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(
            "__offset"
        ),
    ).select(_PART, F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    rank = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = fixed.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (base + (F.col("__offset") + rank) * step).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)
