"""Prepare a document corpus for training: filter, deduplicate, clean and pack it.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns their places in training sequences. Stages
are separated by a written table, so a lost executor repeats one stage at most.

Rows with NULL or empty text are rejected as text without quality. Rows without
a ``doc_id`` go through all stages, and repeated rows become one when
near-duplicates are removed. Further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm import packing, passage_quality, secrets, simhash, toxicity
from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.labelled import training_texts
from stardeck.session import read_table, run_dir, save


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = passage_quality.fit_quality(training_texts(spark, sf_dir, "quality", passage_quality.ROWS_PER_CLASS))
    return docs.where(passage_quality.quality(F.col("text"), model) >= passage_quality.THRESHOLD)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    lexicon = toxicity.fit_lexicon(training_texts(spark, sf_dir, "toxic"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text masked."""
    found = docs.withColumn("text", secrets.redact(F.col("text"), secrets.secret_spans(F.col("text"))))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", different_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    prepare_for_documents(spark)
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
