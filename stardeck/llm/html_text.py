"""Main text of web pages by a recurrent labeller that reads the whole page.

A page is cut into blocks of text. Each becomes a vector of the hashed names of
the elements around it, its hashed words, and a few measures. A bidirectional
LSTM reads the blocks in page order, so the label of a block depends on what
comes before and after it: a short line between paragraphs is text, and the same
line among links is not. The network is plain numpy and is trained here, on
layouts filled with texts of a bounded sample of the pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.page_blocks import Block, Path, page_blocks
from stardeck.llm.page_layouts import ARTICLE, OTHER, layout
from stardeck.session import read_table

PATH_SIZE, WORD_SIZE, MEASURES = 128, 16, 5
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 20

# Pages whose texts fill the layouts, layouts to learn from, and passes over them.
SAMPLE_PAGES = 200
LAYOUTS, PASSES, BATCH, RATE = 1500, 5, 50, 0.01

# Pages that are read side by side.
SIDE_BY_SIDE = 256

WORDLESS = "text of a page without words to learn from"


@lru_cache(maxsize=50_000)
def slot(name: str, size: int) -> int:
    return crc32(name.encode()) % size


def last_places(path: Path) -> tuple[np.ndarray, int]:
    """Where in the path the last name of each slot stands, far below 0 if nowhere, and the path's length."""
    unread = []
    while path is not None and path.read is None:
        unread.append(path)
        path = path.outer
    last, length = path.read if path else (np.full(PATH_SIZE, -np.inf, dtype=np.float32), 0)
    for path in reversed(unread):
        if path.own:
            last = last.copy()
            for name in path.own:
                last[slot(name, PATH_SIZE)] = length
                length += 1
        path.read = last, length
    return last, length


def path_vector(path: Path) -> np.ndarray:
    """Hashed names; those near the text count more."""
    last, length = last_places(path)
    return 1 / (1 + 0.1 * (length - 1 - last))


def block_vectors(blocks: list[Block]) -> np.ndarray:
    rows = np.zeros((len(blocks), INPUT), dtype=np.float32)
    for i, (text, path, linked) in enumerate(blocks):
        rows[i, :PATH_SIZE] = path_vector(path)
        words = text.split(" ")
        hashed = np.bincount([slot(word, WORD_SIZE) for word in words], minlength=WORD_SIZE)
        rows[i, PATH_SIZE:-MEASURES] = hashed / len(words)
        ends = text.count(".") + text.count(",")
        rows[i, -MEASURES:] = np.log2(1 + len(words)) / 8, linked, ends / len(words), (i + 1) / len(blocks), 1.0
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read_forward(x: np.ndarray, there: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM over ``x`` (page, place, input); ``there`` is 0 beyond a page's end."""
    h = np.zeros((len(x), HIDDEN), dtype=x.dtype)
    c, states, kept = h, [], []
    given = x @ w
    for t in range(x.shape[1]):
        z = given[:, t] + h @ u
        i, f, o = (sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN :])
        on = there[:, t, None]
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, np.tanh(new), on))
        c = np.where(on > 0, new, c)
        h = np.where(on > 0, o * kept[-1][6], h)
        states.append(h)
    return np.stack(states, axis=1), kept


def read_backward(x: np.ndarray, u: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``w`` and ``u`` from those of the states."""
    to_h, to_c = np.zeros_like(kept[0][0]), np.zeros_like(kept[0][0])
    to_u, to_z = np.zeros_like(u), np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=x.dtype)
    for t in reversed(range(x.shape[1])):
        h, c, i, f, o, g, th, on = kept[t]
        to_h = to_h + slope[:, t]
        at_h, at_c = to_h * on, to_c * on
        at_c = at_c + at_h * o * (1 - th**2)
        z = np.concatenate([at_c * g * i * (1 - i), at_c * c * f * (1 - f), at_h * th * o * (1 - o), at_c * i * (1 - g**2)], axis=1)
        to_z[:, t] = z
        to_u += h.T @ z
        to_h = to_h * (1 - on) + z @ u.T
        to_c = to_c * (1 - on) + at_c * f
    return np.einsum("bti,btz->iz", x, to_z, optimize=True), to_u


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of the two directions and of the label."""

    ahead_w: np.ndarray
    ahead_u: np.ndarray
    back_w: np.ndarray
    back_u: np.ndarray
    out: np.ndarray

    def read(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_ahead = read_forward(x, there, self.ahead_w, self.ahead_u)
        back, kept_back = read_forward(x[:, ::-1], there[:, ::-1], self.back_w, self.back_u)
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return sigmoid(states @ self.out[:-1] + self.out[-1]), states, kept_ahead, kept_back

    def article_blocks(self, pages: list[list[Block]]) -> list[list[str]]:
        """Texts of the blocks that belong to the article of each page."""
        found: list[list[str]] = [[] for _ in pages]
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        for start in range(0, len(order), SIDE_BY_SIDE):
            group = order[start : start + SIDE_BY_SIDE]
            # A very long page is not padded together with shorter ones.
            for part in ([i for i in group if len(pages[i]) <= 512], *([i] for i in group if len(pages[i]) > 512)):
                if part:
                    score = self.read(*padded([block_vectors(pages[i]) for i in part]))[0]
                    for row, i in enumerate(part):
                        found[i] = [block.text for block, p in zip(pages[i], score[row]) if p >= 0.5]
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, INPUT), dtype=np.float32)
    there = np.zeros((len(pages), longest), dtype=np.float32)
    for row, page in enumerate(pages):
        x[row, : len(page)], there[row, : len(page)] = page, 1
    return x, there


def train(texts: list[str], seed: int = 3) -> BlockLabeller:
    """Fit on layouts filled with the given texts."""
    rng = np.random.default_rng(seed)
    pages, labels = [], []
    for _ in range(LAYOUTS):
        blocks = page_blocks(layout(texts, rng))
        labels.append(np.array([block.text[0] == ARTICLE for block in blocks], dtype=np.float32))
        pages.append(block_vectors([block._replace(text=block.text.replace(ARTICLE, "").replace(OTHER, "") or "-") for block in blocks]))
    shape = {"ahead_w": (INPUT, 4 * HIDDEN), "ahead_u": (HIDDEN, 4 * HIDDEN), "back_w": (INPUT, 4 * HIDDEN), "back_u": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN + 1,)}
    weights = {name: rng.normal(0, 0.1, size).astype(np.float32) for name, size in shape.items()}
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for _ in range(PASSES):
        # Batches of pages of like length, in random order.
        order = np.argsort([len(page) + rng.random() for page in pages])
        for batch in rng.permutation(len(order) // BATCH):
            chosen = order[batch * BATCH : (batch + 1) * BATCH]
            x, there = padded([pages[i] for i in chosen])
            y = padded_labels([labels[i] for i in chosen], x.shape[1])
            model = BlockLabeller(**weights)
            score, states, ahead, back = model.read(x, there)
            error = (score - y) * there / there.sum()
            slope = error[:, :, None] * weights["out"][:-1]
            slopes = {"out": np.r_[np.einsum("bt,bth->h", error, states), error.sum()]}
            slopes["ahead_w"], slopes["ahead_u"] = read_backward(x, weights["ahead_u"], ahead, slope[:, :, :HIDDEN])
            slopes["back_w"], slopes["back_u"] = read_backward(x[:, ::-1], weights["back_u"], back, slope[:, ::-1, HIDDEN:])
            step += 1
            for name, w in weights.items():
                first[name] += 0.1 * (slopes[name] - first[name])
                second[name] += 0.01 * (slopes[name] ** 2 - second[name])
                rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[name] = (w - rate * (first[name] / (np.sqrt(second[name]) + 1e-8) + 1e-3 * w)).astype(np.float32)
    return BlockLabeller(**weights)


def padded_labels(labels: list[np.ndarray], longest: int) -> np.ndarray:
    return np.stack([np.pad(row, (0, longest - len(row))) for row in labels])


def fit_labeller(pages: DataFrame, html: str = "html") -> BlockLabeller:
    """Train with texts of at most 200 pages, chosen by a hash of their content."""

    @F.arrow_udf("array<string>")
    def texts_of(batch: pa.Array) -> pa.Array:
        return pa.array([[block.text[:600] for block in page_blocks(page)][:40] for page in batch.to_pylist()], pa.list_(pa.string()))

    chosen = pages.where(F.length(html) > 0).select(html).orderBy(F.xxhash64(html)).limit(SAMPLE_PAGES)
    texts = [text for row in chosen.select(texts_of(F.col(html)).alias("texts")).collect() for text in row["texts"]]
    return train(texts or [WORDLESS])


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """Article text of each page, one line per block; empty for NULL and for pages without text."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = labeller.article_blocks([page_blocks(page) for page in batch.to_pylist()])
            yield pa.array(["\n".join(texts) for texts in found], pa.string())

    return extracted(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    prepare_for_documents(spark)
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_labeller(pages)).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
