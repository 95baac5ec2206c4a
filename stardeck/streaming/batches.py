"""Helpers for idempotent ``foreachBatch`` sinks.

A micro-batch may be delivered again after a failure (its output was written
but the checkpoint had not yet committed it). Every sink here therefore writes
batch ``b`` to a folder named after ``b`` in overwrite mode, and anything a
batch reads from earlier batches is restricted to batch ids below ``b``. A
replay then rewrites the same folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows under ``folder``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, ddl: str, before: int | None = None) -> DataFrame:
    """All rows written under ``folder`` (optionally only batches below ``before``)."""
    df = spark.read.schema(f"{ddl}, {BATCH_COLUMN} bigint").parquet(folder)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def ensure_folder(spark: SparkSession, folder: str, ddl: str) -> None:
    """Create ``folder`` holding an empty batch, so it can be read before any batch."""
    spark.createDataFrame([], ddl).write.mode("overwrite").parquet(batch_path(folder, -1))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
