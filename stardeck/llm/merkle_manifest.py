"""A manifest that proves which documents a dataset holds, as a forest of hash trees.

Each language has a tree over its documents in key order, and the roots of all
trees are the leaves of one more. A parent is the SHA-256 of its children's
digests. Conditional aggregates spread the children of a parent into one column
per slot: the columns together are what the parent hashes, and all but a
child's own column are its siblings.

The levels are written on the way up and again on the way down, when every node
takes over the siblings along its parent's way to the root. So a document can be
checked without the others, and no step gathers a language in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stardeck.session import run_dir, save

FANOUT = 8
CHILDREN = [f"child_{k}" for k in range(FANOUT)]

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def slot() -> Column:
    """A node's place among its parent's children."""
    return F.col("position") % FANOUT


def parent() -> Column:
    """Position of a node's parent in the level above."""
    return F.floor(F.col("position") / FANOUT)


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    written = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.sha2(F.concat(*(F.coalesce(w, F.lit("-")) for w in written)), 256)


def in_order(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their ``position`` from 0 in their ``tree``, and the tree's ``size``.

    Range partitions are counted and numbered one by one, however large a tree is.
    """
    ranged = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = save(ranged, folder)
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    numbered = ranged.join(counts, ["tree", "part"]).withColumn("position", F.col("before") + rank - 1)
    return numbered.drop("part", "before")


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: a row per parent with its children in columns. A tree's only node passes as it is."""
    spread = [F.max(F.when(slot() == k, F.col("digest"))).alias(name) for k, name in enumerate(CHILDREN)]
    level = nodes.groupBy("tree", parent().alias("position")).agg(*spread, F.max("size").alias("below"))
    digest = F.when(F.col("below") > 1, F.sha2(F.concat_ws("", *CHILDREN), 256)).otherwise(F.col(CHILDREN[0]))
    return level.withColumns({"digest": digest, "size": F.ceil(F.col("below") / FANOUT)})


def levels_above(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """All levels up to the roots of the trees, the lowest first."""
    found, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = save(parents(nodes), f"{folder}/{len(found) + 1}")
        found.append(nodes)
        largest = -(-largest // FANOUT)
    return found


def under(above: DataFrame, nodes: DataFrame, carried: list[str]) -> DataFrame:
    """``nodes`` with the ``carried`` columns of their parents, and their ``path`` to the root.

    A step of the path holds the siblings to the left and to the right.
    """
    left, right = (
        F.concat_ws("", *(F.when(side(k), F.col(f"above.{name}")) for k, name in enumerate(CHILDREN)))
        for side in (lambda k: slot() > k, lambda k: slot() < k)
    )
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    above = above.select("tree", F.col("position").alias("parent"), F.struct("below", *CHILDREN).alias("above"), F.col("path").alias("rest"), *carried)
    found = nodes.withColumn("parent", parent()).join(above, ["tree", "parent"])
    path = F.when(F.col("above.below") > 1, F.concat(step, "rest")).otherwise(F.col("rest"))
    return found.select(*nodes.columns, path.alias("path"), *carried)


def down(roots: DataFrame, levels: list[DataFrame], nodes: DataFrame, carried: list[str], folder: str) -> DataFrame:
    """``nodes`` with their paths, from ``roots``, which has a row per tree."""
    if not levels:
        return nodes.join(roots, "tree")
    above = levels[-1].join(roots, "tree")
    for at in range(len(levels) - 1, 0, -1):
        above = save(under(above, levels[at - 1], carried), f"{folder}/{at}")
    return under(above, nodes, carried)


def siblings(path: Column) -> Column:
    """All digests of a path, one after the other."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Each document's place in the manifest, and whether the text received still belongs there.

    ``docs`` has the columns ``FIELDS``; others are not read, except the one named by
    ``received``: the text as it came back from a copy of the dataset (without
    it, ``text`` itself). The result has ``doc_id``, its ``leaf`` digest, the
    ``subroot`` of its language, the ``root``, ``proof_sha256`` over the
    siblings on the way up, and ``folded_root``, the root that follows from the
    received text; ``verified`` tells if it is the true one.

    Any column may be NULL; a NULL language has a tree of its own, which comes
    first. Documents without a key come first in their tree, and rows with equal
    keys are ordered by digest. An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    digest = lambda text: record_digest(*(F.col(text if field == "text" else field) for field in FIELDS))
    # Never NULL, and in the order of the languages with NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), digest("text").alias("digest"), digest(received or "text").alias("received"))
    leaves = save(in_order(leaves, ["doc_id", "digest", "received"], f"{folder}/ordered"), f"{folder}/leaves")
    levels = levels_above(leaves, f"{folder}/levels")
    subroots = (levels[-1] if levels else leaves).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    subroots = save(in_order(subroots, ["of"], f"{folder}/subroots-ordered"), f"{folder}/subroots")
    upper = levels_above(subroots, f"{folder}/upper")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = (upper[-1] if upper else subroots).select("tree", F.col("digest").alias("root"), no_path.alias("path"))
    roots = down(root, upper, subroots, ["root"], f"{folder}/upper-paths")
    roots = roots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = down(roots, levels, leaves, ["subroot", "root"], f"{folder}/paths")
    found = found.withColumns({"proof_sha256": F.sha2(siblings(F.col("path")), 256), "folded_root": root_of(F.col("received"), F.col("path"))})
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
