"""Session settings for jobs whose rows hold whole documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stardeck.session import prepare

# Rows that Spark hands to Python at a time. The default of 10,000 suits rows of
# a few numbers, and would hold gigabytes of long documents.
ROWS_PER_BATCH = 1_000


def prepare_for_documents(spark: SparkSession) -> SparkSession:
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark
