"""Every stage of the corpus pipeline takes effect on the documents that reach it."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_filter_deduplicate_mask_and_pack(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    clean = labels.where("quality = 1 and toxic = 0").select("doc_id")
    texts = docs.where("length(text) between 1000 and 3000").join(clean, "doc_id", "left_semi").select("text").distinct()
    one, two = (row.text for row in texts.orderBy(F.xxhash64("text")).limit(2).collect())
    # Rows and a key made up for the test: a copy, two different texts under one id, and one without an id.
    key = "AKIA" + "Q7ZX2M9KD4TB8WLP"
    made = [(-5, one), (-4, one), (-3, " ".join(reversed(two.split()))), (-3, f"{' '.join(sorted(one.split()))} {key}"), (None, " ".join(sorted(two.split())))]
    added = spark.createDataFrame(made, "doc_id long, text string")
    given = docs.unionByName(added, allowMissingColumns=True)

    kept = {}
    for name, stage in corpus_pipeline.STAGES[2:]:
        before = kept[list(kept)[-1]] if kept else given
        kept[name] = stage(spark, before, sf001).persist()
    unique, masked, packed = kept.values()
    assert unique.columns == masked.columns == docs.columns
    stays = [(row.doc_id, row.text) for row in unique.where("doc_id < 0 or doc_id is null").collect()]
    assert {text for _, text in stays} >= {text for _, text in made[2:]}
    assert [doc_id for doc_id, text in stays if text == one] == [-5]
    assert unique.groupBy("text").count().where("count > 1").count() == 0
    assert masked.count() == unique.count() and masked.where(F.col("text").contains(key)).count() == 0
    assert packed.where("piece = 0").count() == masked.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_classifiers_reject_what_is_labelled_bad(spark, data_dir):
    # The largest tables, as the small ones have few toxic rows to learn from.
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    for (name, stage), label, good in zip(corpus_pipeline.STAGES[:2], ("quality", "toxic"), (1, 0)):
        # Only rows that no model learns from.
        rows = judged.where(F.col(label).isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 3 == 1))
        given = {row[0]: row[1] for row in rows.groupBy(F.col(label) == good).count().collect()}
        kept = {row[0]: row[1] for row in stage(spark, rows, folder).groupBy(F.col(label) == good).count().collect()}
        assert kept[True] > 0.95 * given[True] and kept.get(False, 0) < 0.15 * given[False], (name, given, kept)
