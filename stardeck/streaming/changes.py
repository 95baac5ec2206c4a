"""Apply a feed of change batches to a maintained table, each batch once.

The feed is a folder of Parquet files of change rows (``action``,
``is_update``, the table's columns and ``_version``). Each micro-batch folds the
versions it holds into one change per key, and writes the table once. The apply
rules act on each key alone and ignore the old image of an update, so a version
split over several micro-batches (even with the two halves of an update apart)
gives the same result as applying it whole. Table states are written per batch
id, and a batch only reads states of earlier batch ids, so a batch delivered
again after a restart rewrites the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators import cdc
from stardeck.streaming.batches import batch_path, read_batches, write_batch

STATE_LEDGER_DDL = "written bigint"


def publish_changes(changes: DataFrame, feed: str) -> None:
    """Append change versions to the feed.

    The file source hands files over in modification-time order, so writes
    must come in version order: a write may hold several versions, but never
    one older than a version already published. A version may span several
    files and micro-batches; each batch applies its versions in order.
    """
    changes.write.mode("append").parquet(feed)


def latest_state(spark: SparkSession, states: str, ddl: str, before: int) -> DataFrame:
    """The table state written by the latest batch below ``before``."""
    ledger = read_batches(spark, f"{states}/ledger", STATE_LEDGER_DDL, before=before)
    last = ledger.agg(F.max("batch")).first()[0]
    return spark.read.schema(ddl).parquet(batch_path(f"{states}/table", last))


def write_state(table: DataFrame, states: str, batch_id: int) -> None:
    """Write the table state that a batch leaves, then note that it is whole."""
    write_batch(table, f"{states}/table", batch_id)
    write_batch(table.sparkSession.createDataFrame([(1,)], STATE_LEDGER_DDL), f"{states}/ledger", batch_id)


def seed_state(target: DataFrame, states: str) -> None:
    """Write the starting table state as batch -1."""
    write_state(target, states, -1)


def has_state(spark: SparkSession, states: str) -> bool:
    """Whether a state was ever written."""
    try:
        return not read_batches(spark, f"{states}/ledger", STATE_LEDGER_DDL).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _apply_batch(states: str, keys: Sequence[str], ddl: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        current = latest_state(batch.sparkSession, states, ddl, before=batch_id)
        write_state(cdc.apply_changes(current, cdc.fold_changes(batch, keys), keys), states, batch_id)

    return handle


def start_change_apply(
    spark: SparkSession,
    feed: str,
    feed_ddl: str,
    states: str,
    state_ddl: str,
    keys: Sequence[str],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start applying the feed with an ``availableNow`` trigger."""
    reader = spark.readStream.schema(feed_ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(feed)
        .writeStream.foreachBatch(_apply_batch(states, keys, state_ddl))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, states: str, ddl: str) -> DataFrame:
    """The latest table state."""
    return latest_state(spark, states, ddl, before=2**62)
