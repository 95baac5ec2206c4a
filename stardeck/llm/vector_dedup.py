"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the space again and again at the median of a random
direction, and vectors close to a split go to both sides. Similar vectors share
a leaf in at least one tree with high probability, so only rows of a leaf are
compared, and each pair is verified by its cosine in double precision.

The splits are learned from a bounded sample; all rows are sent through them.
Every row carries the leaves it is in, which lets the first leaf that two rows
share count their link: nothing has to be deduplicated, and no pair is written.

Splits would cut many links where vectors lie dense, so dense regions are found
in the sample and kept out of the trees. A region's members are compared with
every vector that can link with one of them, which the angle to its centre
tells. In a tight region all members link with each other, and are counted
instead of compared. Large leaves and regions are compared in parts, each pair
of parts in a task of its own. Equal vectors are one row with a count
throughout.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from stardeck.llm.components import connected_components, lowest_labels
from stardeck.operators.skew import salted_join
from stardeck.session import prepare, read_table, run_dir, save

# Vectors that the splits are learned from. A leaf holds about LEAF_ROWS rows as
# long as the table has at most LEAF_ROWS / LEAST_SAMPLE times as many.
SAMPLE_ROWS = 20_000
LEAST_SAMPLE = 8
LEAF_ROWS = 400
TREES = 6
# Half the width, along a split's direction, within which rows go both ways, as
# a share of the distance between vectors that just link.
SPILL = 0.04

# Rows that are compared at a time, and rows of a leaf or region in one part.
BLOCK = 2048
PART_ROWS = 16_384


@dataclass
class Tree:
    """Inner node i splits at ``cuts[i]`` along ``directions[i]``; ``below`` names what follows.

    A negative entry -1 - k of ``below`` is leaf k.
    """

    directions: list[np.ndarray] = field(default_factory=list)
    cuts: list[float] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, sample: np.ndarray, spill: float, least: int, rng: np.random.Generator) -> int:
        """Split the sample until ``least`` rows remain; returns the node's number.

        ``spill`` is how far a row may be from a split to go both ways.
        """
        if len(sample) < 2 * least:
            self.leaves += 1
            return -self.leaves
        node = len(self.below)
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = sample @ direction
        cut = float(np.median(along))
        left, right = along <= cut + spill, along > cut - spill
        if left.all() or right.all():
            self.leaves += 1
            return -self.leaves
        self.directions.append(direction)
        self.cuts.append(cut)
        self.below.append([0, 0])
        self.below[node] = [self.grow(sample[side], spill, least, rng) for side in (left, right)]
        return node

    def leaves_of(self, rows: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers of all places of ``rows``."""
        found, waiting = [], [(0 if self.below else -1, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            if node < 0:
                found.append((members, np.full(len(members), -1 - node)))
                continue
            along = rows[members] @ self.directions[node]
            for side, chosen in enumerate((along <= self.cuts[node] + spill, along > self.cuts[node] - spill)):
                if chosen.any():
                    waiting.append((self.below[node][side], members[chosen]))
        return tuple(map(np.concatenate, zip(*found)))


@dataclass
class Forest:
    """Trees, and dense regions around ``centres``, of which the first ``tight`` are tight.

    A region takes rows from cosine ``inside`` to its centre, and no row below
    cosine ``reach`` links with one of them. Cells are the leaves of all trees,
    then the regions.
    """

    trees: list[Tree]
    spill: float
    centres: np.ndarray
    tight: int
    inside: np.ndarray
    reach: np.ndarray

    @property
    def leaves(self) -> int:
        return sum(tree.leaves for tree in self.trees)

    def cells_of(self, rows: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Each row's region or -1, and its cells; -1 - c stands for a visit to region cell c.

        Of two regions, the members of the later one visit the earlier one.
        """
        region, cells = np.full(len(rows), -1), [[] for _ in rows]
        if len(self.centres) and len(rows):
            cosine = rows @ self.centres.T
            own = np.where(cosine >= self.inside, cosine, -2.0)
            region = np.where(own.max(axis=1) > -2.0, own.argmax(axis=1), -1)
            earlier = np.arange(len(self.centres)) < np.where(region < 0, len(self.centres), region)[:, None]
            for row, visited in np.argwhere((cosine >= self.reach) & earlier).tolist():
                cells[row].append(-1 - self.leaves - visited)
            for row in np.flatnonzero(region >= 0).tolist():
                cells[row].append(self.leaves + int(region[row]))
        free, base = np.flatnonzero(region < 0), 0
        for tree in self.trees if len(free) else ():
            for row, leaf in zip(*(x.tolist() for x in tree.leaves_of(rows[free], self.spill))):
                cells[free[row]].append(base + leaf)
            base += tree.leaves
        return region, cells


def as_rows(vectors: list, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of an array in double precision, with zeros for those without a direction.

    Rows that are NULL, zero, or hold NULL or non-finite components have none,
    nor have rows with more or fewer than ``width`` components (if not given: as
    many as most rows have).
    """
    rows = [None if v is None or None in v else np.asarray(v, dtype=np.float64) for v in vectors]
    if width is None:
        lengths = Counter(len(v) for v in rows if v is not None and len(v))
        width = max(lengths, key=lambda n: (lengths[n], -n), default=1)
    whole = np.array([v if v is not None and len(v) == width else np.zeros(width) for v in rows]).reshape(-1, width)
    whole[~np.isfinite(whole).all(axis=1)] = 0.0
    return whole


def unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one, and which rows have a direction."""
    peak = np.abs(rows).max(axis=1, initial=0.0)
    rows = rows / np.where(peak > 0, peak, 1.0)[:, None]
    length = np.linalg.norm(rows, axis=1)
    return rows / np.where(length > 0, length, 1.0)[:, None], length > 0


def dense_regions(sample: np.ndarray, around: float, inside: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres with at least ``least`` rows of the sample within cosine ``inside``, and the rows of no region.

    A centre is the mean of the rows within cosine ``around`` of one of them;
    rows with the most such neighbours come first.
    """
    step = BLOCK // 8
    sizes = np.concatenate([(sample[i : i + step] @ sample.T >= around).sum(axis=1) for i in range(0, len(sample), step)] or [[]])
    centres, free = [], np.ones(len(sample), dtype=bool)
    for row in np.argsort(-sizes, kind="stable"):
        if sizes[row] < least:
            break
        if not free[row]:
            continue
        centre = sample[free & (sample @ sample[row] >= around)].mean(axis=0)
        centre /= np.linalg.norm(centre)
        member = free & (sample @ centre >= inside)
        if member.sum() >= least:
            centres.append(centre)
            free &= ~member
    return np.array(centres).reshape(len(centres), sample.shape[1]), sample[free]


def fit_forest(sample: np.ndarray, rows: int, similarity: float, seed: int = 7) -> Forest:
    """Trees and dense regions for a table of ``rows`` vectors like the sample."""
    rng = np.random.default_rng(seed)
    least = max(LEAST_SAMPLE, round(LEAF_ROWS * len(sample) / max(rows, 1) / 2))
    # Two vectors within half the linking angle of a centre link with each other.
    angle = math.acos(similarity)
    near = math.cos(angle / 2) + 1e-9
    tight, free = dense_regions(sample, near, near, max(LEAST_SAMPLE, least // 4))
    # What a tree would have to split again and again.
    loose, free = dense_regions(free, math.cos(1.5 * angle), similarity, 2 * least)
    radius = np.repeat([angle / 2, angle], [len(tight), len(loose)])
    inside = np.repeat([near, similarity], [len(tight), len(loose)])
    reach = np.cos(np.minimum(radius + angle, math.pi)) - 1e-9
    forest = Forest([Tree() for _ in range(TREES)], SPILL * math.sqrt(2 - 2 * similarity), np.concatenate([tight, loose]), len(tight), inside, reach)
    for tree in forest.trees:
        tree.grow(free, forest.spill, least, rng)
    return forest


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray, close: np.ndarray) -> np.ndarray:
    """``labels`` after joining rows ``a[i]`` and ``b[j]`` wherever ``close[i, j]``."""
    while True:
        apart = close & (labels[a][:, None] != labels[b])
        rows, columns = apart.any(axis=1), apart.any(axis=0)
        if not rows.any():
            return labels
        left = np.concatenate([a[rows], a[apart.argmax(axis=0)[columns]]])
        right = np.concatenate([b[apart.argmax(axis=1)[rows]], b[columns]])
        labels = lowest_labels(labels, left, right)


def counted_in(leaf: int, member: np.ndarray, a: np.ndarray, b: np.ndarray, close: np.ndarray) -> np.ndarray:
    """The links of ``close`` whose rows share no smaller leaf than this one."""
    found = np.zeros_like(close)
    i, j = np.nonzero(close)
    for part in range(0, len(i), BLOCK * 16):
        x, y = i[part : part + BLOCK * 16], j[part : part + BLOCK * 16]
        first = np.ones(len(x), dtype=bool)
        for mine in member[a[x]].T:
            first &= (mine < 0) | (mine >= leaf) | (member[b[y]] != mine[:, None]).all(axis=1)
        found[x, y] = first
    return found


def part_links(ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, sides: list[np.ndarray], similarity: float, leaf: int = -1, cells: list | None = None) -> pa.RecordBatch:
    """Links between two sides per row, and the smallest row each is connected to.

    ``ids`` ascend, and a link with a row counts as often as the row has
    ``copies``. ``sides`` are row numbers; one side alone is compared with
    itself. Rows of a leaf come with all their ``cells``.
    """
    count, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    if cells is not None:
        width = max(map(len, cells))
        member = np.array([[*c, *[-1] * (width - len(c))] for c in cells])
    left, right = sides[0], sides[-1]
    for start in range(0, len(left), BLOCK):
        for other in range(start if len(sides) == 1 else 0, len(right), BLOCK):
            a, b = left[start : start + BLOCK], right[other : other + BLOCK]
            close = rows[a] @ rows[b].T >= similarity
            if len(sides) == 1:
                close &= a[:, None] < b
            if not close.any():
                continue
            labels = joined(labels, a, b, close)
            if cells is not None:
                close = counted_in(leaf, member, a, b, close)
            count[a] += close @ copies[b]
            count[b] += copies[a] @ close
    found = (count > 0) | (labels != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(count[found]), pa.array(ids[labels[found]])], ["id", "n", "low"])


def placed(rows: DataFrame, forest: Forest, kind: str) -> DataFrame:
    """One row per vector: ``id``, ``copies``, ``packed``, its ``region`` or -1, and its ``cells``.

    Components are packed as numbers of ``kind``, that of the table, as every
    vector travels once per cell.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, BLOCK) for whole in batches for i in range(0, whole.num_rows, BLOCK)):
            vectors = as_rows(batch["vector"].to_pylist(), forest.centres.shape[1])
            directions, sound = unit(vectors)
            ids = batch["id"].to_numpy()[sound]
            region, cells = forest.cells_of(directions[sound])
            packed = pa.array([v.tobytes() for v in vectors[sound].astype(kind)], pa.binary())
            columns = [pa.array(ids), batch["copies"].filter(pa.array(sound)), packed, pa.array(region, pa.int32()), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "packed", "region", "cells"])

    return rows.mapInArrow(place, "id long, copies long, packed binary, region int, cells array<int>")


def in_parts(spread: DataFrame, forest: Forest) -> DataFrame:
    """The rows of every cell once per pair of parts (``one``, ``two``) to compare, with their own ``part``.

    Visitors have the parts after those of the members, and are not compared
    with each other; nor are the members of a tight region.
    """
    place = F.col("place")
    rows = spread.select("*", F.explode("cells").alias("place"))
    rows = rows.withColumns({"cell": F.when(place < 0, -1 - place).otherwise(place), "visits": place < 0})
    size = lambda visits: F.ceil(F.count(F.when(F.col("visits") == visits, 1)) / PART_ROWS).cast("int")
    sizes = rows.groupBy("cell").agg(size(False).alias("members"), size(True).alias("visitors"))
    at = lambda parts: F.pmod(F.xxhash64("id"), F.greatest(F.col(parts), F.lit(1))).cast("int")
    tight = F.col("cell").between(forest.leaves, forest.leaves + forest.tight - 1)
    rows = rows.join(F.broadcast(sizes), "cell").withColumns({
        "part": F.when(F.col("visits"), F.col("members") + at("visitors")).otherwise(at("members")),
        "from": F.when(tight & ~F.col("visits"), F.col("members")).otherwise(0),
        "to": F.col("members") + F.when(F.col("visits"), 0).otherwise(F.col("visitors")) - 1,
    })
    rows = rows.where("from <= to").withColumn("other", F.explode(F.sequence("from", "to")))
    return rows.select("cell", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "id", "copies", "packed", "cells")


def similar_vectors(table: DataFrame, similarity: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` and ``component`` of every row.

    Two rows link if the cosine of their vectors is at least ``similarity``.
    Rows without a direction (NULL, zero, with NULL or non-finite components, or
    of another length than most) link with nothing and are their own component. Keys are taken
    to be unique; a row without a key is returned without links. An empty table
    gives an empty result.
    """
    spark = table.sparkSession
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    different = rows.where("id is not null and vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    different = save(different, run_dir(spark, "vectors"))
    chosen = different.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector")
    sample, sound = unit(as_rows([row["vector"] for row in chosen.collect()]))
    links = spark.createDataFrame([], "id long, n long, low long")
    if sound.any():
        forest = fit_forest(sample[sound], different.count(), similarity)
        kind = "float32" if different.schema["vector"].dataType.elementType == FloatType() else "float64"
        spread = save(placed(different, forest, kind), run_dir(spark, "cells"))
        leaves = forest.leaves

        def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            cell, one, two = (k.as_py() for k in key)
            group = group.sort_by("id")
            packed = np.frombuffer(b"".join(group["packed"].to_pylist()), dtype=kind)
            vectors, _ = unit(packed.reshape(group.num_rows, -1).astype(np.float64))
            sides = [np.flatnonzero(group["part"].to_numpy() == part) for part in sorted({one, two})]
            cells = group["cells"].to_pylist() if cell < leaves else None
            return pa.Table.from_batches([part_links(group["id"].to_numpy(), group["copies"].to_numpy(), vectors, sides, similarity, cell, cells)])

        links = in_parts(spread, forest).groupBy("cell", "one", "two").applyInArrow(compare, "id long, n long, low long")
        tight = spread.where(F.col("region").between(0, forest.tight - 1))
        sizes = tight.groupBy("region").agg(F.sum("copies").alias("size"), F.min("id").alias("low"))
        counted = tight.join(F.broadcast(sizes), "region").select("id", (F.col("size") - F.col("copies")).alias("n"), "low")
        copied = spread.select("id", (F.col("copies") - 1).alias("n"), F.col("id").alias("low"))
        links = save(links.union(counted).union(copied), run_dir(spark, "links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.join(components.withColumnRenamed("node", "id"), "id", "left")
    found = save(found.select("id", "n", F.coalesce("component", "id").alias("component")), run_dir(spark, "found"))
    # Rows with an equal vector take over what was found for the first of them.
    shared = different.where("copies > 1").join(found, "id").select(F.col("vector").alias("same"), F.struct("n", "component").alias("shared"))
    every = salted_join(rows, shared, "vector", "same", "left").select("id", "shared")
    every = every.join(found, "id", "left")
    linked = F.col("id").isNotNull()
    return every.select(
        F.col("id").alias(key),
        F.when(linked, F.coalesce("shared.n", "n", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(linked, F.coalesce("shared.component", "component", "id")).alias("component"),
    )


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding; one row of each component is kept."""
    prepare(spark)
    found = similar_vectors(read_table(spark, root, "embeddings"))
    return found.select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept")
    )
