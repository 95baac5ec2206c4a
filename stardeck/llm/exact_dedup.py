"""Exact duplicates by a tree merge of sorted digest runs.

Every partition of the documents yields a run: its different digests in order,
each with the smallest document that has it and a count. In each round, groups
of FAN_IN runs merge into the first of them, until one run holds the whole
table; that run is spread over all tasks by digest. A run lists a text once, so
a text with very many copies costs FAN_IN rows per round, not its copies.

Entries merge only if a second hash of the text agrees as well. What the last
run says about a repeated text goes back to the documents by way of the first
runs, so no join brings all copies of a text together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.session import read_table, run_dir, save

# Runs that merge into one in a round.
FAN_IN = 16

# White space that is not a single space already.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

ENTRY = ("run", "digest", "check")


def even_spaces(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def merged(runs: DataFrame, width: int) -> DataFrame:
    """Merge the runs numbered from each multiple of ``width`` up to the next into one."""
    sent = runs.withColumn("run", F.col("run") - F.col("run") % width)
    # Spark merges the sorted runs of a task entry by entry.
    sent = sent.repartition("run", "digest").sortWithinPartitions(*ENTRY)
    return sent.groupBy(*ENTRY).agg(F.min("first").alias("first"), F.sum("size").alias("size"))


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``digest``, ``keep``, ``size`` and ``kept`` of every row.

    Texts are equal if they are identical after ``even_spaces``; NULL counts as
    empty. ``digest`` is the SHA-256 of that text, ``size`` the number of rows
    with it and ``keep`` their smallest key. Exactly one row of a group is
    ``kept``: one with the smallest key, also if rows or keys are repeated. Rows
    without a key are kept only if no equal text has one. Other columns are not
    read. An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(key).alias("key"), even_spaces(F.col(text)).alias("even"))
    rows = rows.select("key", F.sha2("even", 256).alias("digest"), F.xxhash64("even").alias("check"), F.monotonically_increasing_id().alias("row"))
    # The upper bits of a row's number are those of the partition it is in.
    rows = save(rows.withColumn("run", F.shiftright("row", 33)), f"{folder}/rows")
    first = F.struct(F.col("key").isNull().alias("keyless"), "key", "row")
    runs = rows.groupBy(*ENTRY).agg(F.min(first).alias("first"), F.count("*").alias("size"))
    runs = save(runs, f"{folder}/runs")
    whole, width, last = runs, FAN_IN, runs.agg(F.max("run")).first()[0] or 0
    while True:
        whole = merged(whole, width)
        if width > last:
            break
        width *= FAN_IN
    repeated = save(whole.where("size > 1"), f"{folder}/repeated")
    told = runs.select(*ENTRY).join(repeated.drop("run"), ["digest", "check"])
    return rows.join(told, list(ENTRY), "left").select(
        F.col("key").alias(key),
        "digest",
        F.when(F.col("size").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("keep"),
        F.coalesce("size", F.lit(1)).alias("size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
    )


def text_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    prepare_for_documents(spark)
    found = equal_texts(read_table(spark, root, "documents"))
    return found.select("doc_id", F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))
