"""SimHash near-duplicates: fingerprints of word shingles linked by few differing bits.

Equal fingerprints are folded into one first, so exact copies cost one row
however many there are. Two fingerprints that differ in at most ``distance``
bits agree on all bits of some blocks when the 64 bits are cut into
``distance + 2`` blocks: at least two blocks are free of differences. Every
pair of blocks therefore defines shards, and each close pair meets in one of
them. Inside a shard a BK-tree keys children by their Hamming distance to the
parent, and a search follows only the edges within the radius of its own
distance.

The trees are not broadcast, as their size grows with the corpus; the shuffle
brings the fingerprints of a shard together, and the trees of all shards in a
task are grown and searched side by side as arrays. A task passes on one link
per fingerprint, to the smallest member of its component, never all pairs.

A large group of near-copies puts very many fingerprints into one shard. Such a
shard is cut into parts of bounded size, each with trees of its own, and every
two parts meet in a task that searches the trees of one for the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.components import connected_components, lowest_labels
from stardeck.llm.document_batches import prepare_for_documents
from stardeck.session import read_table, run_dir, save

BITS = 64
SEED = 42

# Places in trees that are visited side by side; bounds the memory of one step.
SEARCHES = 1 << 15
# Fingerprints that are searched at a time; a shard with more is cut into parts.
PART_ROWS = 1 << 14


def text_fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's shingles of ``words`` words.

    Letters A-Z are lower-cased and words end at ASCII white space. A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([text_fingerprint(x, words) for x in texts.to_pylist()], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def block_keys(print_: Column, distance: int) -> Column:
    """Array of shard keys: the pair of blocks, and the bits that stand in them."""
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    pairs = [signed(a | b) for a, b in combinations(masks, 2)]
    return F.array(*(F.xxhash64(F.lit(i), print_.bitwiseAND(F.lit(mask))) for i, mask in enumerate(pairs)))


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def grow_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert each row into the BK-tree of its shard, in row order.

    Returns every row's parent (-1 for a root) and its distance to the parent.
    All trees grow one level at a time: the first row of a group becomes the
    node, and the others move on to the group of their distance to it.
    """
    parent = np.full(len(prints), -1, dtype=np.int64)
    edge = np.zeros(len(prints), dtype=np.int64)
    rows, group = np.arange(len(prints)), shard
    while len(rows):
        order = np.lexsort((rows, group))
        rows, group = rows[order], group[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        node = np.repeat(rows[starts], np.diff(np.r_[starts, len(rows)]))
        below = rows != node
        rows, node = rows[below], node[below]
        parent[rows], edge[rows] = node, bits_apart(prints[rows], prints[node])
        group = node * (BITS + 1) + edge[rows]
    return parent, edge


def close_pairs(prints: np.ndarray, shard: np.ndarray, distance: int, grown: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a shard that differ in at most ``distance`` bits, in blocks.

    ``shard`` is sorted. Each row searches the tree as it stood when the row
    came, so a pair is found once. With ``grown``, all rows are of one shard, and
    the rows from there on search a tree of those before.
    """
    parent, edge = grow_trees(prints[:grown], shard[:grown])
    keys = parent * (BITS + 1) + edge
    child = np.argsort(keys, kind="stable")
    keys = keys[child]
    roots = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    root = np.repeat(roots, np.diff(np.r_[roots, len(shard)]))
    waiting = [(np.arange(grown or 0, len(prints)), root[grown or 0 :])]
    while waiting:
        row, node = waiting.pop()
        row, node = row[node < row], node[node < row]
        if len(row) > SEARCHES:
            waiting += [(row[i : i + SEARCHES], node[i : i + SEARCHES]) for i in range(0, len(row), SEARCHES)]
        elif len(row):
            apart = bits_apart(prints[row], prints[node])
            near = apart <= distance
            if near.any():
                yield row[near], node[near]
            low = np.searchsorted(keys, node * (BITS + 1) + np.maximum(apart - distance, 0))
            high = np.searchsorted(keys, node * (BITS + 1) + np.minimum(apart + distance, BITS), side="right")
            count = high - low
            below = child[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            waiting.append((np.repeat(row, count), below))


def shard_links(shard: np.ndarray, prints: np.ndarray, node: np.ndarray, distance: int, grown: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One link per fingerprint that has a close one in its shard; ``grown`` as in :func:`close_pairs`."""
    labels = np.arange(len(prints))
    for left, right in close_pairs(prints.view(np.uint64), shard, distance, grown):
        labels = lowest_labels(labels, left, right)
    linked = labels != np.arange(len(prints))
    return node[linked], node[labels[linked]]


def link_prints(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect close fingerprints.

    ``classes`` has distinct ``print`` values and an integer ``node`` for each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside shards and parts, and the rows of shards in parts with their ``part``."""
        held, large, part = pa.table({name: pa.array([], pa.int64()) for name in ("shard", "print", "node")}), None, 0
        pieces = (whole.slice(i, PART_ROWS) for whole in batches for i in range(0, whole.num_rows, PART_ROWS))
        for batch in chain(pieces, [None]):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
                if held.num_rows < PART_ROWS:
                    continue
            elif not held.num_rows:
                return
            # Rows come sorted by shard. The last shard waits for the rest of its rows, unless it fills a part.
            shard, prints, node = (held[name].to_numpy() for name in ("shard", "print", "node"))
            end = int(np.searchsorted(shard, shard[-1])) if batch is not None else len(shard)
            if not end:
                large, part, end = shard[0], part + 1 if shard[0] == large else 0, len(shard)
            elif shard[0] == large:
                part += 1
            a, b = shard_links(shard[:end], prints[:end], node[:end], distance)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b), "shard": pa.nulls(len(a), pa.int64()), "part": pa.nulls(len(a), pa.int32()), "print": pa.nulls(len(a), pa.int64())})
            rows = np.flatnonzero(shard[:end] == large) if large is not None else []
            if len(rows):
                yield pa.record_batch({"a": pa.array(node[rows]), "b": pa.nulls(len(rows), pa.int64()), "shard": pa.array(shard[rows]), "part": pa.array(np.full(len(rows), part, dtype=np.int32)), "print": pa.array(prints[rows])})
            held = held.slice(end)

    def search_parts(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        grown = int(np.searchsorted(group["part"].to_numpy(), key[2].as_py()))
        a, b = shard_links(*(group[name].to_numpy() for name in ("shard", "print", "a")), distance, grown)
        return pa.table({"a": a, "b": b})

    shards = classes.select(F.explode(block_keys(F.col("print"), distance)).alias("shard"), "print", "node")
    ordered = shards.repartition("shard").sortWithinPartitions("shard", "node")
    found = save(ordered.mapInArrow(search, "a long, b long, shard long, part int, print long"), run_dir(classes.sparkSession, "print-links"))
    rows = found.where("shard is not null")
    last = rows.groupBy("shard").agg(F.max("part").alias("last")).where("last > 0")
    other = F.explode(F.expr("filter(sequence(0, last), x -> x != part)"))
    pairs = rows.join(last, "shard").select("shard", "part", "print", "a", other.alias("other"))
    pairs = pairs.withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
    across = pairs.groupBy("shard", "one", "two").applyInArrow(search_parts, "a long, b long")
    return found.where("shard is null").select("a", "b").union(across)


def print_components(prints: DataFrame, distance: int) -> DataFrame:
    """``print`` and ``component`` of every different fingerprint.

    ``prints`` has a ``node`` per row, and a component is named by its smallest one.
    """
    classes = prints.groupBy("print").agg(F.min("node").alias("node"))
    found = connected_components(link_prints(classes.where("node is not null"), distance))
    return classes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``print`` and ``component`` of every row.

    ``component`` is the smallest key that can be reached over links between
    fingerprints at most ``distance`` bits apart. NULL and empty texts have
    fingerprint zero and link like any other. Rows whose key is NULL are
    returned with the component of their fingerprint, and never name one
    unless no other row has it; repeated rows are returned as often as given.
    Other columns are not read. An empty table gives an empty result.
    """
    prints = docs.select(F.col(key).cast("long").alias("node"), fingerprint(F.col(text), words).alias("print"))
    prints = save(prints, run_dir(docs.sparkSession, "fingerprints"))
    found = prints.join(print_components(prints, distance), "print")
    return found.select(F.col("node").alias(key), "print", "component")


def one_of_each(docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay when near-duplicates go: one of each component, with its smallest key.

    Rows are told apart by a number of their own and not by the key, so different
    texts with the same key, or without one, all stay. Columns are those of
    ``docs``, in which ``__row`` and ``__print`` must not occur.
    """
    folder = run_dir(docs.sparkSession, "one-of-each")
    numbered = docs.withColumns({"__row": F.monotonically_increasing_id(), "__print": fingerprint(F.col(text), words)})
    numbered = save(numbered, f"{folder}/documents")
    components = print_components(numbered.select(F.col("__row").alias("node"), F.col("__print").alias("print")), distance)
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("__row").alias("row"))).alias("first")
    firsts = numbered.groupBy(F.col("__print").alias("print")).agg(first).join(components, "print")
    stays = firsts.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias("__row"))
    return numbered.join(stays, "__row", "left_semi").select(*docs.columns)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    prepare_for_documents(spark)
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
