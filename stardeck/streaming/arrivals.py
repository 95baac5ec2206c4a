"""Take files in the order of their paths as they arrive, each once.

Spark's file source hands files over by modification time, which says nothing
about their order. Here a stream reads a log of arrivals instead. Each entry of
the log names the next new files in path order, and the next entry is written
once the stream has loaded the one before. So the stream's offsets follow the
file paths, and its checkpoint tells which files are loaded: a restart goes on
with the entry that was not finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stardeck.streaming.batches import run_available

LOG_DDL = "path string"
FILES_PER_BATCH = 1000


def announce(files: DataFrame, log: str, at_most: int) -> bool:
    """Enter the first new files of ``files.path`` in the log; false if there are none."""
    spark = files.sparkSession
    known = spark.read.schema(LOG_DDL).parquet(log)
    fresh = files.select("path").distinct().join(known, "path", "left_anti").orderBy("path").limit(at_most).collect()
    if fresh:
        spark.createDataFrame(fresh, LOG_DDL).coalesce(1).write.mode("append").parquet(log)
    return bool(fresh)


def load_arrivals(
    spark: SparkSession,
    files: Callable[[], DataFrame],
    load: Callable[[list[str], int], None],
    log: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    batches: int | None = None,
) -> None:
    """Load all files that have arrived by now, ``files_per_batch`` at a time.

    ``files`` lists the location and is asked again after every batch. ``load``
    gets the paths of a batch in order, and the batch's number. After a failure it may get
    the same batch again, so it must write the same result for a number. Stops
    after ``batches`` batches, if given.
    """

    def handle(entry: DataFrame, number: int) -> None:
        paths = sorted(row.path for row in entry.collect())
        if paths:
            load(paths, number)

    def follow() -> None:
        entries = spark.readStream.schema(LOG_DDL).option("maxFilesPerTrigger", 1).parquet(log)
        writer = entries.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        run_available(writer.trigger(availableNow=True).start())

    # Makes the log readable before anything has arrived.
    spark.createDataFrame([], LOG_DDL).write.mode("ignore").parquet(log)
    follow()
    done = 0
    while (batches is None or done < batches) and announce(files(), log, files_per_batch):
        follow()
        done += 1
