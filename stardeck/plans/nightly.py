"""Nightly merges into the star schema that read only staging rows new since the last one.

A store is a folder with the staging tables and the targets. Loads append to
staging under a growing number, the night's date as ``yyyymmdd``. A target's
state is written under the number of the night that merged it, which also tells up
to where its staging table has been read. So a night reads the later parts of
staging only, skips tables without any, and does nothing when it is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.functions.keys import landing_day
from stardeck.operators.star import StarTable, load_star_table
from stardeck.plans import tickets
from stardeck.plans.loading import ticket_lines
from stardeck.plans.star_schema import refresh_star_nightly
from stardeck.session import prepare, run_concurrently, run_dir
from stardeck.sources import landed
from stardeck.streaming import changes
from stardeck.streaming.batches import ensure_folder, read_batches, write_batch


def night_number(night: dt.date) -> int:
    return int(night.strftime("%Y%m%d"))


def stage_night(lines: DataFrame, store: str, night: dt.date) -> None:
    """Append the files landed by a night to the staging tables. A repeated call replaces its rows."""

    def stage(ds: landed.LandedDataset) -> None:
        write_batch(landed.load(lines, ds).loaded.select(*ds.columns), f"{store}/staging/{ds.table}", night_number(night))

    run_concurrently({ds.table: (lambda ds=ds: stage(ds)) for ds in tickets.DATASETS})


def target_ddl(spec: StarTable) -> str:
    """Columns of a target: keys are hashes, the rest as staged."""
    kinds = {f.name: f.spark_type for f in tickets.DATASET_BY_TABLE[spec.staging].fields}
    audit = {"created_date": "timestamp_ntz", "updated_date": "timestamp_ntz"}
    return ", ".join(f"{c} {kinds.get(c) or audit.get(c, 'string')}" for c in spec.output_columns)


def merged_until(spark: SparkSession, store: str, spec: StarTable) -> int | None:
    """The last night whose staging rows a target holds."""
    folder = f"{store}/targets/{spec.name}"
    if not changes.has_state(spark, folder):
        return None
    return read_batches(spark, f"{folder}/ledger", changes.STATE_LEDGER_DDL).agg(F.max("batch")).first()[0]


def target(spark: SparkSession, store: str, spec: StarTable) -> DataFrame:
    """The current state of a target."""
    return changes.current_state(spark, f"{store}/targets/{spec.name}", target_ddl(spec))


def merge_night(spark: SparkSession, store: str, night: dt.date) -> dict[str, int]:
    """Merge staging rows that are new to each target, in order; returns how many each merge read."""
    read, parents = {}, {}
    for spec in tickets.STAR_TABLES:
        until = merged_until(spark, store, spec)
        ds = tickets.DATASET_BY_TABLE[spec.staging]
        ensure_folder(spark, f"{store}/staging/{ds.table}", ds.ddl())
        staged = read_batches(spark, f"{store}/staging/{ds.table}", ds.ddl())
        fresh = staged.where((F.col("batch") > (until or 0)) & (F.col("batch") <= night_number(night))).drop("batch")
        read[spec.name] = fresh.count()
        if read[spec.name]:
            current = target(spark, store, spec) if until else None
            table = load_star_table(current, fresh, spec, night, parents)
            changes.write_state(table, f"{store}/targets/{spec.name}", night_number(night))
        if until or read[spec.name]:
            parents[spec.staging] = target(spark, store, spec).select(F.col(spec.natural_id).alias("id"))
    return read


def star_last_night(spark: SparkSession, root: str) -> DataFrame:
    """Bring a star schema that holds all earlier nights up to date with the last one.

    Per target: the staging rows the merge read, the rows it inserted and updated,
    and all rows of the target afterwards.
    """
    lines = ticket_lines(prepare(spark), root)
    store = run_dir(spark, "nightly-store")
    nights = [row[0] for row in lines.select(landing_day().alias("night")).where("night is not null").distinct().orderBy(F.desc("night")).limit(2).collect()]
    if len(nights) == 2:
        earlier = refresh_star_nightly(lines.where(landing_day() < F.lit(nights[0])), f"{store}/earlier")
        for spec in tickets.STAR_TABLES:
            changes.write_state(earlier[spec.name], f"{store}/targets/{spec.name}", night_number(nights[1]))
    read = {}
    if nights:
        stage_night(lines.where(landing_day() == F.lit(nights[0])), store, nights[0])
        read = merge_night(spark, store, nights[0])
    report = None
    for spec in tickets.STAR_TABLES:
        rows = target(spark, store, spec) if merged_until(spark, store, spec) else spark.createDataFrame([], target_ddl(spec))
        tonight = F.lit(nights[0] if nights else None).cast("timestamp_ntz")
        row = rows.agg(
            F.count_if(F.col("created_date") == tonight).alias("inserted_rows"),
            F.count_if(F.col("updated_date") == tonight).alias("updated_rows"),
            F.count(F.lit(1)).alias("target_rows"),
        ).select(F.lit(spec.name).alias("table_name"), F.lit(read.get(spec.name, 0)).cast("bigint").alias("read_rows"), "*")
        report = row if report is None else report.unionByName(row)
    return report
