"""Files at a location, listed and read in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """``(path, length, modificationTime)`` of every file under ``location``.

    The binary-file source lists files without reading their content, since
    only the listing columns are selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(location).select("path", "length", "modificationTime")


def query_files(spark: SparkSession, location: str, fmt: str, **options: str) -> DataFrame:
    """Rows of the files at ``location`` read in place, with each row's file path."""
    df = spark.read.format(fmt).options(**options).load(location)
    return df.withColumn("file_path", F.col("_metadata.file_path"))
