"""Labelled documents: which rows may teach a model, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.session import read_table, run_dir, save

# Labelled rows of either class that a model learns from, at any corpus size.
ROWS_PER_CLASS = 8_000


def held_out(key: Column) -> Column:
    """True for the third of all keys whose labels no model sees."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def training_texts(spark: SparkSession, root: str, label: str, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents outside the held-out third.

    Takes at most ``rows_per_class`` rows of each class, chosen by a hash of the
    key, and copies of a text once. The table is written once, as fitting reads it several times.
    """
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("order"))
    of = lambda value: labels.where(F.col("label") == value).orderBy("order", "doc_id").limit(rows_per_class)
    chosen = of(0).union(of(1)).select("doc_id", "label")
    # At most twice ``rows_per_class`` pairs of integers.
    texts = read_table(spark, root, "documents").join(F.broadcast(chosen), "doc_id")
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"), "label").distinct()
    return save(texts, run_dir(spark, f"labelled-{label}"))
