"""Whitened embeddings: centred, turned onto the leading components, scaled to unit variance.

Spark sums up the vectors and their covariance; what comes to the driver is one
square matrix as wide as a vector, whatever the number of rows. Its leading
components are found by slicing the spectrum. The signs of the pivots in the
LDL' factors of the shifted matrix tell how many eigenvalues lie above the
shift, so bisection shuts each leading eigenvalue into a bracket of its own.
Rayleigh quotient iteration then converges cubically, and a result counts as
the j-th component only if it lies in the j-th bracket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.session import prepare, read_table, run_dir, save

COMPONENTS = 32

# Entries are counted in steps of 1 / 64 from an offset, so sums over all rows are exact.
STEPS = 64
OFFSET = 1_000_000
# Vectors with an entry of this size or more are left out like non-finite ones.
LARGEST = 2.0**30

# Rows that are held as a matrix at a time.
BLOCK = 2048


def on_grid(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``key`` and whole-number vectors of the rows that have ``width`` sound entries, in blocks."""
    for start in range(0, batch.num_rows, BLOCK):
        part = batch.slice(start, BLOCK)
        part = part.filter(pc.fill_null(pc.equal(pc.list_value_length(part["vector"]), width), False))
        entries = part["vector"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
        sound = (np.abs(entries) < LARGEST).all(axis=1)
        yield part["key"].filter(pa.array(sound)), np.floor(STEPS * entries[sound]).astype(np.int64) + OFFSET


def totals(rows: DataFrame, of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], kind: str) -> np.ndarray:
    """Sum of the flat arrays that ``of`` gives for all batches; empty without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in of(batch):
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = rows.mapInArrow(add, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return found.sort_by("at")["value"].to_numpy()


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues are larger: the positive pivots of the shifted LDL' factors."""
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for entry, beside in zip(diagonal[1:], side):
        pivot = entry - shifts - beside**2 / np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def component_in(matrix: np.ndarray, low: float, high: float, before: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit vector that Rayleigh quotient iteration reaches from the middle of a bracket.

    The vector is kept at right angles to the columns of ``before``.
    """
    scale = np.linalg.norm(matrix, 1)
    shift, vector = (low + high) / 2, rng.normal(size=len(matrix))
    for step in range(20):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += np.finfo(float).eps * scale
            continue
        vector -= before @ (before.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * np.finfo(float).eps * scale:
            break
        # The first steps stay at the middle, which draws the vector into the bracket.
        shift = value if step else shift
    return value, vector


def leading_components(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are zero to rounding have no direction of their own and are
    left out. Of equal eigenvalues, any vectors at right angles are returned.
    """
    number = min(number, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    if not scale:
        return values, vectors
    diagonal, side = tridiagonal(matrix)
    tolerance = len(matrix) * np.finfo(float).eps * scale
    rank = np.arange(1, number + 1)
    low, high = np.full(number, -tolerance), np.full(number, scale * (1 + 1e-9))

    def halve() -> None:
        middle = (low + high) / 2
        above = count_above(diagonal, side, middle) >= rank
        low[above], high[~above] = middle[above], middle[~above]

    alone = np.zeros(number, dtype=bool)
    while not (alone | (high - low < tolerance)).all():
        halve()
        alone = count_above(diagonal, side, low) - count_above(diagonal, side, high) == 1
    rng = np.random.default_rng(11)
    for j in range(number):
        while True:
            value, vector = component_in(matrix, low[j], high[j], vectors, rng)
            if low[j] - tolerance <= value <= high[j] + tolerance or high[j] - low[j] < tolerance:
                break
            halve()
        if value <= tolerance:
            break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors: ``key``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries are rounded down to 1 / 64. ``whitened`` holds one value per
    component, ``explained`` each component's share of the total variance.
    ``deviation`` is the squared distance from the mean times ``n`` squared, in
    1 / 64 steps: exact, or NULL if it exceeds a 64-bit integer. ``n`` counts the
    rows, and ``identity_error`` is the largest difference between the
    covariance of the whitened vectors and the identity.

    Left out are rows whose vector is NULL, has NULL, non-finite or huge
    entries, or another length than most vectors. Repeated rows count as often
    as given, NULL keys are carried along, and other columns are not read. The
    result is empty if no vectors remain or all are equal.
    """
    spark = table.sparkSession
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(F.size("vector") > 0)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    sums = totals(rows.select("key", "vector"), lambda batch: (np.append(x.sum(axis=0), len(x)) for _, x in on_grid(batch, width)), "long")
    n, sums = (int(sums[-1]), sums[:-1]) if len(sums) else (0, sums)

    def products(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, x in on_grid(batch, width):
            centred = (n * x - sums) / n
            yield (centred.T @ centred).ravel()

    covariance = totals(rows, products, "double").reshape(width, width) / n if n else np.zeros((1, 1))
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    turned = vectors / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, x in (block for batch in batches for block in on_grid(batch, width)):
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([keys, deviation, pa.array(list(apart / n @ turned), pa.list_(pa.float64()))], ["key", "deviation", "whitened"])

    kind = table.schema[key].dataType.simpleString()
    found = rows.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>")
    found = save(found.where(F.size("whitened") > 0), run_dir(spark, "whitened"))

    def squares(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch["whitened"].slice(start, BLOCK).flatten().to_numpy().reshape(-1, len(values))
            yield (part.T @ part).ravel()

    spread = totals(found.select("whitened"), squares, "double").reshape(len(values), -1) / n if len(values) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0.0))
    explained = F.lit([float(value) for value in values / np.trace(covariance)] or None).cast("array<double>")
    return found.select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """A row per embedding and leading component."""
    prepare(spark)
    found = whiten(read_table(spark, root, "embeddings"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", F.col("explained").alias("share"))).alias("place", "of"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("of.whitened").alias("whitened"), F.col("of.share").alias("explained"), "identity_error"
    )
