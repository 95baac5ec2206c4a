"""The manifest of a dataset against a plain tree built by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from stardeck.llm.merkle_manifest import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every leaf's siblings to the left and right on its way up."""
    places, paths = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for path, place in zip(paths, places):
            start = place - place % 8
            path.append(("".join(level[start:place]), "".join(level[place + 1 : start + 8])))
        places = [place // 8 for place in places]
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """``doc_id`` to leaf, subroot, root, proof and the root that the received text leads to."""
    found, languages = {}, sorted({row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in languages:
        members = sorted((row for row in rows if row[2] == lang), key=lambda row: row[0])
        trees[lang] = (members, *tree([leaf(*row[:5]) for row in members]))
    root, upper = tree([trees[lang][1] for lang in languages])
    for lang, above in zip(languages, upper):
        members, subroot, paths = trees[lang]
        for row, path in zip(members, paths):
            folded = leaf(*row[:4], row[5])
            for left, right in path + above:
                folded = digest(left, folded, right)
            found[row[0]] = (leaf(*row[:5]), subroot, root, digest(*(a + b for a, b in path + above)), folded, folded == root)
    return found


DDL = "doc_id long, source string, lang string, n_chars long, text string, received string, position int, root string"


def test_manifest_equals_a_plain_tree(spark):
    sizes = {"en": 200, None: 9, "é": 1, "z": 8, "": 65, "de": 2, **{f"x{i}": 1 for i in range(5)}}
    rows, made = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            made += 1
            text = [None, "", "Größe: 5\n", f"Text {made}"][made % 4]
            received = text.lower() if text and made % 3 == 0 else text
            rows.append((made * 7919 % 10_007, "web" if made % 5 else None, lang, made if made % 7 else None, text, received))
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], DDL).repartition(7)
    got = {row[0]: tuple(row)[1:] for row in manifest(table, received="received").collect()}
    assert got == plain_manifest(rows)
    assert {row[-1] for row in got.values()} == {True, False}
    assert manifest(table).where("verified").count() == len(rows)


def test_small_and_odd_tables(spark, odd_documents):
    assert manifest(odd_documents.limit(0)).count() == 0
    one = [(5, None, None, None, "only", "only")]
    assert manifest(spark.createDataFrame([(*one[0], 1, "x")], DDL)).first()[1:] == plain_manifest(one)[5]
    found = manifest(odd_documents)
    assert found.count() == odd_documents.count() == found.where("verified").count()
    assert found.select("root").distinct().count() == 1
    changed = manifest(odd_documents.withColumn("copy", F.lit("changed")), received="copy")
    assert changed.where("verified").count() == 0
