"""Near-duplicate operators against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from stardeck.llm import exact_dedup, simhash, vector_dedup
from stardeck.llm.components import connected_components, lowest_labels


def brute_components(close: np.ndarray) -> np.ndarray:
    return lowest_labels(np.arange(len(close)), *np.nonzero(close))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(3, 3), (None, 4), (61, 59), (61, 59)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(10, 60), 61]}
    assert dict(map(tuple, found)) == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_trees_find_every_close_pair():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64)) for _ in range(600)])
    prints = np.unique(seeds[rng.integers(0, 40, 600)] ^ flips)
    shard = np.sort(rng.integers(0, 3, len(prints)))
    found = {tuple(sorted(p)) for a, b in simhash.close_pairs(prints, shard, 3) for p in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    want = np.argwhere((apart <= 3) & (shard[:, None] == shard[None, :]))
    assert found == {(a, b) for a, b in want.tolist() if a < b}


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 300)
    rng = np.random.default_rng(3)
    flips = lambda n, most: np.array([sum(1 << int(bit) for bit in rng.choice(20, rng.integers(0, most), replace=False)) for _ in range(n)], dtype=np.uint64)
    # One wide group whose members agree on 44 bits, two narrow ones, and strangers.
    centres = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres[0] ^ flips(2500, 12), centres[1] ^ flips(60, 3), centres[2] ^ flips(60, 3), rng.integers(0, 1 << 63, 400, dtype=np.uint64)]))
    rng.shuffle(prints)
    rows = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, print long")
    got = {row.print: row.component for row in simhash.print_components(rows, 3).collect()}
    want = brute_components(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert [got[p] for p in prints.view(np.int64).tolist()] == want.tolist()


def test_documents_link_by_few_bits(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(40):
        base = list(rng.choice(words, 300))
        for _ in range(5):
            copy = base.copy()
            copy[rng.integers(300)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 1, text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    prints = np.array([got[i + 1].print for i in range(len(texts))]).view(np.uint64)
    assert prints.tolist() == [simhash.text_fingerprint(text, 3) for text in texts]
    want = brute_components(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3) + 1
    assert [got[i + 1].component for i in range(len(texts))] == want.tolist()


def test_odd_documents_have_components(odd_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    component = {row.doc_id: row.component for row in found if row.doc_id}
    assert component == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6}
    stays = simhash.one_of_each(odd_documents)
    assert stays.columns == odd_documents.columns
    # Of the two rows without a key, one has no text, like row 3.
    assert sorted(row.doc_id or 0 for row in stays.collect()) == [0, 1, 3, 6]
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_different_texts_with_one_key_all_stay(spark):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10_000, 80)) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (7, texts[4]), (5, texts[4]), (None, texts[4]), (2, texts[5])]
    stays = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted((row.text, row.doc_id or 0) for row in stays.collect()) == sorted(zip(texts, [1, 1, 0, 0, 5, 2]))


def test_vectors_of_other_lengths_link_with_nothing(spark):
    rng = np.random.default_rng(13)
    vectors = [[1.0, 2.0, 3.0]] * 3 + np.repeat(rng.normal(size=(40, 32)), 2, axis=0).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").coalesce(1)
    found = {row.vec_id: row.n_links for row in vector_dedup.similar_vectors(rows).collect()}
    assert [found[i] for i in range(3, len(vectors))] == [1] * 80 and found[0] == found[1] == found[2] == 0


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(6)
    sparse = rng.normal(size=(1500, 24))
    pairs = sparse[:300] + 0.05 * rng.normal(size=(300, 24))
    bunch = rng.normal(size=24) + 0.02 * rng.normal(size=(400, 24))
    vectors = [*np.concatenate([sparse, pairs, bunch]).tolist()]
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [], [2e200] * 24, [1e-200] * 24]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n long")
    got = {row.vec_id: row for row in vector_dedup.similar_vectors(rows).collect()}
    unit, sound = vector_dedup.unit(vector_dedup.as_rows(vectors + odd))
    close = (unit @ unit.T >= 0.9) & sound[:, None] & sound[None, :]
    np.fill_diagonal(close, False)
    assert len(got) == len(unit)
    counts = np.array([got[i].n_links for i in range(len(unit))])
    assert (counts <= close.sum(axis=1)).all() and counts.sum() >= 0.99 * close.sum()
    assert np.mean([got[i].component for i in range(len(unit))] == brute_components(close)) > 0.99
    assert vector_dedup.similar_vectors(rows.where(F.col("vec_id") < 0)).count() == 0


def test_a_forest_for_a_million_vectors_keeps_weak_links():
    rng = np.random.default_rng(10)
    forest = vector_dedup.fit_forest(vector_dedup.unit(rng.normal(size=(vector_dedup.SAMPLE_ROWS, 64)))[0], 1_000_000, 0.9)
    one, _ = vector_dedup.unit(rng.normal(size=(1500, 64)))
    aside = rng.normal(size=one.shape)
    aside, _ = vector_dedup.unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.9, 0.92, size=(len(one), 1))
    other = cosine * one + np.sqrt(1 - cosine**2) * aside
    cells = [list(map(set, forest.cells_of(rows)[1])) for rows in (one, other)]
    assert np.mean([bool(a & b) for a, b in zip(*cells)]) > 0.97


def test_single_precision_vectors_link_alike(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[150:] = vectors[:150] + np.float32(0.2) * rng.normal(size=(150, 16)).astype(np.float32)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    got = {row.vec_id: row.n_links for row in vector_dedup.similar_vectors(rows).collect()}
    unit, _ = vector_dedup.unit(vectors.astype(np.float64))
    assert [got[i] for i in range(300)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_dense_vectors_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", 700, raising=False)
    rng = np.random.default_rng(8)
    around = lambda n, degrees: np.tan(np.radians(degrees)) * vector_dedup.unit(rng.normal(size=(n, 64)))[0]
    centre = vector_dedup.unit(rng.normal(size=(1, 64)))[0]
    # Most pairs of the wide group just link; the narrow one lies inside it.
    vectors = np.concatenate([centre + around(2500, 17), centre + around(300, 8), rng.normal(size=(1200, 64))])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {row.vec_id: row for row in vector_dedup.similar_vectors(rows).collect()}
    unit, _ = vector_dedup.unit(vectors)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    assert [got[i].n_links for i in range(len(unit))] == close.sum(axis=1).tolist()
    assert [got[i].component for i in range(len(unit))] == brute_components(close).tolist()


def test_very_many_copies_of_a_vector(spark):
    rng = np.random.default_rng(9)
    different = rng.normal(size=(300, 24))
    different[1] = different[0] + 0.01
    rows = spark.createDataFrame(list(enumerate(different.tolist())), "vec_id long, embedding array<double>")
    copies = spark.range(1000, 201_000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, different[0].tolist())).alias("embedding"))
    zeros = spark.range(300, 310).select(F.col("id").alias("vec_id"), F.array_repeat(F.lit(0.0), 24).alias("embedding"))
    keyless = copies.limit(3).withColumn("vec_id", F.lit(None).cast("long"))
    found = vector_dedup.similar_vectors(rows.union(copies).union(zeros).union(keyless))
    got = {tuple(row)[:2]: row["count"] for row in found.where("vec_id < 2 or vec_id >= 1000").groupBy("component", "n_links").count().collect()}
    assert got == {(0, 200_001): 200_002}
    rest = found.where("vec_id between 2 and 999 or vec_id is null").collect()
    assert len(rest) == 311 and all(row.n_links == 0 and row.component == row.vec_id for row in rest)


def test_equal_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    shapes = ["one two", "one  two", "one\t\r\n two", " one two", "one two ", "one\u00a0two", "One two", "", None, " ", "\n\n", "\x0b\x0c"]
    rows = [(i * 37 % 1009, shapes[i % len(shapes)] if i % 3 else f"text {i // 9}") for i in range(1000)]
    table = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, size int, keep string").repartition(13)
    got = {row.doc_id: tuple(row)[1:] for row in exact_dedup.equal_texts(table).collect()}
    groups: dict[str, list[int]] = {}
    for key, text in rows:
        groups.setdefault(re.sub("[\\x20\\x09-\\x0D]+", " ", text or ""), []).append(key)
    want = {
        key: (hashlib.sha256(text.encode()).hexdigest(), min(keys), len(keys), key == min(keys))
        for text, keys in groups.items()
        for key in keys
    }
    assert got == want


def test_one_row_of_equal_texts_is_kept(odd_documents):
    found = exact_dedup.equal_texts(odd_documents)
    assert found.count() == odd_documents.count()
    groups = found.groupBy("digest").agg(F.sum(F.col("kept").cast("int")).alias("kept"), F.min("keep").alias("keep"), F.count("*").alias("n"), F.max("size").alias("size"))
    rows = groups.collect()
    assert all(row.kept == 1 and row.n == row.size for row in rows)
    assert sorted(row.keep or 0 for row in rows) == [0, 1, 3, 5, 6]
    assert exact_dedup.equal_texts(odd_documents.limit(0)).count() == 0
