"""Streaming jobs over the warehouse tables, each run to completion with a restart.

Every job lands its input as files in arrival order, runs its stream with an
``availableNow`` trigger over part of the input, stops, lands the rest and
restarts from the same checkpoint. The result shows that nothing was loaded,
numbered or applied twice across the restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators.sequence import assign_ids
from stardeck.operators.tables import with_defaults
from stardeck.plans import user_history as U
from stardeck.session import prepare, read_table, run_dir, save
from stardeck.streaming import append, changes, ingest
from stardeck.streaming.arrivals import FILES_PER_BATCH
from stardeck.streaming.batches import ensure_folder, run_available

SALES_DDL = (
    "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid bigint, "
    "qtysold bigint, pricepaid decimal(8,2), commission decimal(8,2), saletime timestamp_ntz"
)
SALES_ORDER = ("salesid", "listid", "sellerid", "buyerid", "eventid", "dateid", "qtysold", "pricepaid", "commission", "saletime")
LOG_TASK = "insert_logs_task"
LOG_INSERT_DATE = dt.date(2026, 7, 1)
USER_DDL = "userid bigint, username string, city string, state string, email string"
CHANGE_DDL = f"action string, is_update boolean, {USER_DDL}, _version bigint"


def stream_ingest_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed ticket files in path order, with a restart after the first batch."""
    lines = read_table(prepare(spark), root, "ticket_lines")
    base = run_dir(spark, "ingest")
    files = save(lines.select(F.col("file_path").alias("path")).distinct(), f"{base}/files")
    # At least two batches, so that there is something left to do after the restart.
    half = max(1, -(-files.count() // 2))
    for batches in (1, None):
        ingest.ingest_files(spark, lines, files, f"{base}/staging", min(half, FILES_PER_BATCH), batches)
    return ingest.ingest_counts(spark, f"{base}/staging")


def stream_stamped_append(spark: SparkSession, root: str) -> DataFrame:
    """Append sales to a log with continuing sequence ids, restarting halfway."""
    prepare(spark)
    sales = read_table(spark, root, "sales_stg")
    base = run_dir(spark, "stamped")
    landing, log, work, checkpoint = (f"{base}/{x}" for x in ("landing", "log", "work", "checkpoint"))
    split = F.abs(F.xxhash64(*SALES_ORDER)) % 2
    ensure_folder(spark, f"{log}/rows", f"seq_id bigint, {SALES_DDL}, loaded_at timestamp")
    ensure_folder(spark, f"{log}/ledger", append.LEDGER_DDL)
    for half in (0, 1):
        append.land_rows(sales.where(split == half), landing)
        run_available(
            append.start_stamped_append(
                spark, landing, SALES_DDL, log, work, checkpoint, SALES_ORDER
            )
        )
    return append.stamped_log(spark, log, SALES_DDL).select(
        "seq_id", "loaded_at", *SALES_ORDER
    )


def task_log_rows(run_history: DataFrame, folder: str) -> DataFrame:
    """Hop 0: successful runs of the log task, numbered by scheduled time."""
    runs = run_history.where((F.col("name") == LOG_TASK) & (F.col("state") == "SUCCEEDED")).select(
        "query_id", "scheduled_time"
    )
    numbered = assign_ids(
        runs, [F.col("scheduled_time").asc(), F.col("query_id").asc()], f"{folder}/ranged", id_col="id"
    )
    return numbered.select(
        "id", F.col("scheduled_time").cast("timestamp_ntz").alias("updated_time")
    )


def logs_to_logs2(df: DataFrame) -> DataFrame:
    """Hop 1: ``it`` from the id and the date of the update time."""
    return df.select(F.col("id").alias("it"), F.to_date("updated_time").alias("create_date"))


def logs2_to_logs3(df: DataFrame) -> DataFrame:
    """Hop 2: back to ``id``, with the insert date filled from its default."""
    return with_defaults(df.select(F.col("it").alias("id"), "create_date"), {"insert_date": F.lit(LOG_INSERT_DATE)})


def stream_multi_hop(spark: SparkSession, root: str) -> DataFrame:
    """Carry task log rows through logs, logs2 and logs3 in two runs, each with rows new to it."""
    prepare(spark)
    base = run_dir(spark, "multi-hop")
    logs = save(task_log_rows(read_table(spark, root, "run_history"), f"{base}/work"), f"{base}/numbered")
    for half in (0, 1):
        append.land_rows(logs.where(F.col("id") % 2 == half), f"{base}/logs")
        run_available(
            append.start_hop(spark, f"{base}/logs", "id bigint, updated_time timestamp_ntz", logs_to_logs2, f"{base}/logs2", f"{base}/cp2")
        )
        run_available(
            append.start_hop(spark, f"{base}/logs2", "it bigint, create_date date", logs2_to_logs3, f"{base}/logs3", f"{base}/cp3")
        )
    return spark.read.schema("id bigint, create_date date, insert_date date").parquet(f"{base}/logs3")


def cdc_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream change batches into a maintained user table with a restart after three."""
    ex = U.user_extracts(spark, root)
    stamps = U.extract_stamps(ex)
    base = run_dir(spark, "cdc-stream")
    feed, states, checkpoint = f"{base}/feed", f"{base}/states", f"{base}/checkpoint"
    changes.seed_state(U.extract_state(ex, stamps[0]), states)
    batches = save(U.change_batches(ex, stamps), f"{base}/batches")
    first = 3
    changes.publish_changes(batches.where(F.col("_version") <= first), feed)
    run_available(changes.start_change_apply(spark, feed, CHANGE_DDL, states, USER_DDL, ["userid"], checkpoint))
    changes.publish_changes(batches.where(F.col("_version") > first), feed)
    run_available(changes.start_change_apply(spark, feed, CHANGE_DDL, states, USER_DDL, ["userid"], checkpoint))
    return changes.current_state(spark, states, USER_DDL)
