"""Continuous load of landed ticket files into the seven staging tables.

Files are taken in path order, each once and whole, also across restarts. Every
batch is parsed by the rules of each dataset, including skipping whole bad
events files. One write per dataset sorts a batch's lines into the staging table
and the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.plans import tickets
from stardeck.session import run_concurrently
from stardeck.sources import landed
from stardeck.streaming.arrivals import FILES_PER_BATCH, load_arrivals
from stardeck.streaming.batches import batch_path, read_batches


def judged_ddl(ds: landed.LandedDataset) -> str:
    return f"file_path string, line_no bigint, line string, {ds.ddl()}, reason string, rejected boolean"


def lines_of(lines: DataFrame, paths: list[str]) -> DataFrame:
    """The lines of the files at ``paths``, which are sorted. The range of paths reaches the scan."""
    named = lines.sparkSession.createDataFrame([(path,) for path in paths], "file_path string")
    # A batch names a bounded number of files.
    return lines.where(F.col("file_path").between(paths[0], paths[-1])).join(F.broadcast(named), "file_path", "left_semi")


def ingest_files(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out: str, files_per_batch: int = FILES_PER_BATCH, batches: int | None = None
) -> None:
    """Load the files of ``files.path`` that are new to the staging tables under ``out``.

    ``lines`` holds ``(file_path, line_no, line)`` of all landed files. Stops after
    ``batches`` batches, if given; the next call goes on from there.
    """

    def load(paths: list[str], batch: int) -> None:
        arrived = lines_of(lines, paths)

        def load_one(ds: landed.LandedDataset) -> None:
            judged = landed.with_skipped_files(landed.parse_lines(arrived, ds), ds).withColumn("rejected", F.col("reason").isNotNull())
            judged.write.mode("overwrite").partitionBy("rejected").parquet(batch_path(f"{out}/{ds.table}", batch))

        run_concurrently({ds.name: (lambda ds=ds: load_one(ds)) for ds in tickets.DATASETS})

    load_arrivals(spark, lambda: files, load, f"{out}/arrivals", f"{out}/checkpoint", files_per_batch, batches)


def staged(spark: SparkSession, out: str, ds: landed.LandedDataset) -> DataFrame:
    """Rows the stream appended to one staging table."""
    rows = read_batches(spark, f"{out}/{ds.table}", judged_ddl(ds))
    return rows.where("not rejected").select("file_path", "line_no", *ds.columns)


def ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per dataset: rows written to its staging table and data lines rejected."""
    result = None
    for ds in tickets.DATASETS:
        counts = read_batches(spark, f"{out}/{ds.table}", judged_ddl(ds)).agg(
            F.count_if(~F.col("rejected")).alias("loaded"), F.count_if("rejected").alias("rejected")
        )
        row = counts.select(F.lit(ds.name).alias("dataset"), "*")
        result = row if result is None else result.unionByName(row)
    return result
