"""Stamped appends and chained hops as Structured Streaming queries.

``start_stamped_append`` appends every arriving row to a log with a sequence
id that continues across batches and restarts, and a load time. The last id
issued is kept in a ledger written per batch, next to the log; a batch reads
only ledger entries of earlier batches, so a replayed batch issues the same
ids again.

``start_hop`` copies the rows new to it from one table folder to the next with
its own checkpoint, so chained hops carry every row exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators.sequence import assign_ids
from stardeck.streaming.batches import read_batches, write_batch

LEDGER_DDL = "last_id bigint"


def land_rows(df: DataFrame, landing: str) -> None:
    """Append rows to a landing folder, one file per partition of the input."""
    df.write.mode("append").parquet(landing)


def _stamp_batch(log: str, work: str, order: Sequence[str], start_after: int, step: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loaded_at = dt.datetime.now(dt.timezone.utc)
        issued = read_batches(spark, f"{log}/ledger", LEDGER_DDL, before=batch_id)
        last = issued.agg(F.max("last_id")).first()[0]
        last = start_after if last is None else last
        numbered = assign_ids(
            batch,
            [F.col(c).asc_nulls_last() for c in order],
            f"{work}/ranged-{batch_id}-{uuid.uuid4().hex[:8]}",
            start_after=last,
            step=step,
        ).withColumn("loaded_at", F.lit(loaded_at))
        numbered = numbered.persist()
        try:
            count = numbered.count()
            write_batch(numbered, f"{log}/rows", batch_id)
            ledger = spark.createDataFrame([(last + count * step,)], LEDGER_DDL)
            write_batch(ledger, f"{log}/ledger", batch_id)
        finally:
            numbered.unpersist()

    return handle


def start_stamped_append(
    spark: SparkSession,
    landing: str,
    ddl: str,
    log: str,
    work: str,
    checkpoint: str,
    order: Sequence[str],
    start_after: int = 0,
    step: int = 1,
    max_files_per_trigger: int | None = None,
):
    """Start the stamped append with an ``availableNow`` trigger."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(_stamp_batch(log, work, order, start_after, step))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stamped_log(spark: SparkSession, log: str, ddl: str) -> DataFrame:
    """The appended log: ``seq_id``, ``loaded_at`` and the row's columns."""
    return read_batches(spark, f"{log}/rows", f"seq_id bigint, {ddl}, loaded_at timestamp").drop("batch")


def start_hop(
    spark: SparkSession,
    source: str,
    source_ddl: str,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
):
    """Copy rows new to this hop from ``source`` to ``sink`` through ``transform``."""
    return (
        transform(spark.readStream.schema(source_ddl).parquet(source))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
