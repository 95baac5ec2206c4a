"""Session settings, table access and scratch locations shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings every job relies on: wall-clock results in UTC and adaptive
# execution, which coalesces small shuffles, splits skewed join partitions and
# turns joins with a small measured side into broadcasts at run time.
# Rows of ids take some twenty times the memory that they take in a Parquet file. A
# broadcast chosen by the size of the files alone is not taken back at run time, so
# a table counts by its size in memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "20.0",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the context). A local session without one gets a fresh folder of its
    own; on a cluster that is an error, as executors do not share local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="stardeck-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the work folder, unique to this run."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return a frame reading it back.

    With ``partition_by``, each value of that column gets a subfolder, so one write
    sorts the rows out and a later filter on the column reads its part only.

    Writing cuts the lineage, so a lost executor recomputes from the written
    files, and later steps never read and overwrite the same files.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer.partitionBy(partition_by).save(path)
        return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def save_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to a new folder as a catalog table whose rows lie in ``buckets`` by ``key``.

    A join on the key then reads the table as it lies and shuffles the other side
    only. The table is named after the folder, whose last part must be unique.
    """
    name = re.sub(r"\W", "_", path.rstrip("/").rpartition("/")[2])
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def run_concurrently(tasks: dict[str, Callable[[], T]], threads: int = 8) -> dict[str, T]:
    """Run independent Spark actions from a small thread pool and return their results.

    Spark schedules jobs submitted from several threads of one session side by
    side, so independent loads share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}


def register_tables(spark: SparkSession, root: str, names: list[str] | tuple[str, ...]) -> None:
    """Name each ``<root>/<name>.parquet`` as a temporary view for ``spark.sql``."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
