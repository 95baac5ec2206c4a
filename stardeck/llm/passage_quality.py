"""Document quality by attention over passages, learned from document labels alone.

A label says whether a document is good, not which part of it is bad. Every
passage of a text is encoded, a gated attention weighs the passages, and the
weighted sum of their codes is scored. Training on document labels teaches the
attention where to look, so that a long document is judged by its telling
passages instead of by an average that hides them.

Passages hold 64 words each and cover the whole text. The encoder reads shares
of character kinds and measures of repetition; it does not depend on vocabulary
or language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.labelled import held_out, training_texts
from stardeck.session import read_table

PASSAGE_WORDS = 64
# Labelled rows of either class that the model is fitted on.
ROWS_PER_CLASS = 4_000
CODE, GATE = 12, 8
STEPS, RATE, DECAY = 400, 0.02, 1e-3

THRESHOLD = 0.5

# Kinds of bytes whose shares are features; bytes from 128 on belong to letters
# of other scripts.
LETTER, CAPITAL, DIGIT, MARK, SYMBOL, SPACE, OTHER = range(7)
KINDS = np.full(256, OTHER)
KINDS[128:] = LETTER
for kind, characters in (
    (LETTER, b"abcdefghijklmnopqrstuvwxyz"),
    (CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (DIGIT, b"0123456789"),
    (MARK, b".,;:!?'\"()-"),
    (SYMBOL, b"#$%&*+/<=>@[\\]^_`{|}~"),
    (SPACE, b" \t\n\r\x0b\x0c"),
):
    KINDS[list(characters)] = kind
FEATURES = 12


def passages(text: str | None) -> np.ndarray:
    """One row of features for every 64 words of the text; one zero row without words."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    kinds = KINDS[data]
    space = kinds == SPACE
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]]) if len(data) else np.empty(0, dtype=np.int64)
    if not len(starts):
        return np.zeros((1, FEATURES), dtype=np.float32)
    # Words as numbers: sums of their bytes times powers that depend on the place.
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    mixed = np.where(space, 0, (data.astype(np.uint64) + np.uint64(1)) * POWERS[place & 63])
    words = np.add.reduceat(mixed, starts)
    first = starts[::PASSAGE_WORDS]
    sizes = np.diff(np.r_[first, len(data)]).astype(np.float32)
    rows = np.zeros((len(first), FEATURES), dtype=np.float32)
    for kind in range(7):
        rows[:, kind] = np.add.reduceat((kinds == kind).astype(np.float32), first) / sizes
    marks = np.arange(0, len(words), PASSAGE_WORDS)
    counts = np.diff(np.r_[marks, len(words)]).astype(np.float32)
    rows[:, 7] = np.log2(sizes / counts) / 4
    repeat = np.r_[False, words[1:] == words[:-1]].astype(np.float32)
    rows[:, 8] = np.add.reduceat(repeat, marks) / counts
    # Words that the text had before, and words that come back within a passage.
    _, seen, group = np.unique(words, return_index=True, return_inverse=True)
    rows[:, 9] = np.add.reduceat((seen[group] != np.arange(len(words))).astype(np.float32), marks) / counts
    passage = np.arange(len(words)) // PASSAGE_WORDS
    _, local = np.unique(passage * np.int64(len(words) + 1) + group, return_index=True)
    rows[:, 10] = 1 - np.bincount(passage[local], minlength=len(marks)) / counts
    rows[:, 11] = 1.0
    return rows


POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


@dataclass(frozen=True)
class AttentionModel:
    """Encoder ``code``, attention (``tanh``, ``gate``, ``weigh``) and score weights."""

    mean: np.ndarray
    scale: np.ndarray
    code: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    out: np.ndarray

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts``, and what led to them."""
        sizes = np.diff(np.r_[starts, len(rows)])
        x = (rows - self.mean) * self.scale
        h = np.tanh(x @ self.code)
        t, g = np.tanh(h @ self.tanh), 1 / (1 + np.exp(-(h @ self.gate)))
        energy = (t * g) @ self.weigh
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        pooled = np.add.reduceat(h * share[:, None], starts, axis=0)
        score = 1 / (1 + np.exp(-(pooled @ self.out[:-1] + self.out[-1])))
        return {"x": x, "h": h, "t": t, "g": g, "share": share, "pooled": pooled, "score": score, "sizes": sizes}

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        found = [passages(text) for text in texts]
        if not found:
            return np.empty(0)
        return self.forward(np.concatenate(found), np.cumsum([0, *map(len, found[:-1])]))["score"]


def fit_attention(rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 1) -> AttentionModel:
    """Fit by gradient descent (Adam) on the balanced log loss of the documents."""
    rng = np.random.default_rng(seed)
    weights = {
        "code": rng.normal(0, 0.3, (rows.shape[1], CODE)),
        "tanh": rng.normal(0, 0.3, (CODE, GATE)),
        "gate": rng.normal(0, 0.3, (CODE, GATE)),
        "weigh": rng.normal(0, 0.3, GATE),
        "out": np.zeros(CODE + 1),
    }
    mean, scale = rows.mean(axis=0), 1 / np.maximum(rows.std(axis=0), 0.02)
    mean[-1], scale[-1] = 0, 1
    balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    for step in range(1, STEPS + 1):
        model = AttentionModel(mean, scale, **weights)
        f = model.forward(rows, starts)
        error = balance * (f["score"] - labels)
        wide = np.repeat(error, f["sizes"])[:, None] * weights["out"][:-1]
        # A passage's energy matters by how far its code is from the pooled one.
        pull = f["share"] * ((f["h"] - np.repeat(f["pooled"], f["sizes"], axis=0)) * wide).sum(axis=1)
        to_t = pull[:, None] * weights["weigh"] * f["g"] * (1 - f["t"] ** 2)
        to_g = pull[:, None] * weights["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        to_h = wide * f["share"][:, None] + to_t @ weights["tanh"].T + to_g @ weights["gate"].T
        slopes = {
            "code": f["x"].T @ (to_h * (1 - f["h"] ** 2)),
            "tanh": f["h"].T @ to_t,
            "gate": f["h"].T @ to_g,
            "weigh": (f["t"] * f["g"]).T @ pull,
            "out": np.r_[f["pooled"].T @ error, error.sum()],
        }
        for name, w in weights.items():
            slope = slopes[name] + DECAY * w
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[name] = w - rate * first[name] / (np.sqrt(second[name]) + 1e-9)
    return AttentionModel(mean, scale, **weights)


def fit_quality(rows: DataFrame) -> AttentionModel:
    """Learn from ``text`` and ``label`` (1: good).

    Tasks encode the passages; the numbers of a bounded sample come to the
    driver. Without rows the model scores every text 0.5.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([passages(text).tobytes() for text in texts.to_pylist()], pa.binary())

    sample = rows.select(encoded(F.col("text")).alias("passages"), "label").orderBy("passages", "label").collect()
    found = [np.frombuffer(row["passages"], dtype=np.float32).reshape(-1, FEATURES) for row in sample] or [passages("")]
    labels = np.array([row["label"] for row in sample] or [0.5], dtype=float)
    return fit_attention(np.concatenate(found), np.cumsum([0, *map(len, found[:-1])]), labels)


def quality(text: Column, model: AttentionModel) -> Column:
    """Score from 0 to 1; NULL and empty texts score as one passage without words."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist()), pa.float64())

    return scores(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model fitted outside the held-out third."""
    prepare_for_documents(spark)
    model = fit_quality(training_texts(spark, root, "quality", ROWS_PER_CLASS))
    scored = read_table(spark, root, "documents").select("doc_id", quality(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
