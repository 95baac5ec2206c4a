"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token starts as single bytes. The pair with the lowest merge rank is
joined first, the leftmost one among equals, until no adjacent pair is in the
vocabulary. Pairs wait in one bucket per rank. Two levels of bitmaps mark the
buckets in use, so finding the next rank takes two find-first-set steps however
long the pre-token is, and joined pairs are skipped when they surface instead
of being searched for. A pre-token of n bytes takes about n log n steps, where
rescanning all pairs after each merge takes n squared.

Most pre-tokens are words of a few bytes. They are merged side by side, as rows of
one table: each step joins the first pair of lowest rank in every word at once.

NULL and empty texts encode to no ids. Ids come packed as little-endian
unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.word_cache import KnownWords, TextEncoder
from stardeck.session import read_table

# Splits a text into pre-tokens; no merge crosses their borders.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# Ranks per bitmap word: 256 words of 256 bits cover 65,536 ranks, and more
# words simply make the upper bitmap longer.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1

# Bytes of the longest words that are merged side by side.
LONGEST_WORD = 40


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class RankQueue:
    """Positions by rank; ``pop`` gives the lowest rank and its leftmost position."""

    __slots__ = ("upper", "words", "buckets")

    def __init__(self) -> None:
        self.upper = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        buckets = self.buckets
        if rank in buckets:
            heappush(buckets[rank], position)
            return
        buckets[rank] = [position]
        word, bit = rank >> WORD_BITS, 1 << (rank & WORD_MASK)
        if word in self.words:
            self.words[word] |= bit
        else:
            self.words[word] = bit
            self.upper |= 1 << word

    def pop(self) -> tuple[int, int]:
        first = self.upper & -self.upper
        word = first.bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        rank = word << WORD_BITS | low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        if bits == low:
            del self.words[word]
            self.upper ^= first
        else:
            self.words[word] = bits ^ low
        return rank, bucket[0]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Parts form a linked list: part i covers piece[i:after[i]].
    after = list(range(1, size + 1))
    before = list(range(-1, size))
    # Rank of the pair that starts at a part; None once the part is joined away.
    pair: list[int | None] = [None] * size
    queue = RankQueue()
    push, pop, rank_of = queue.push, queue.pop, ranks.get
    for i in range(size - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            pair[i] = rank
            push(rank, i)
    while queue.upper:
        rank, i = pop()
        if pair[i] != rank:
            continue
        joined = after[i]
        end = after[i] = after[joined]
        pair[joined] = None
        if end < size:
            before[end] = i
            pair[i] = new = rank_of(piece[i : after[end]])
            if new is not None:
                push(new, i)
        else:
            pair[i] = None
        left = before[i]
        if left >= 0:
            new = rank_of(piece[left:end])
            if new != pair[left]:
                pair[left] = new
                if new is not None:
                    push(new, left)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class WordMerger:
    """Merge many short pre-tokens at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # No token has this rank; it also stands before and after each word.
        self.none = none = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks.get(bytes([i]), none) for i in range(256)], dtype=np.int64)
        joined = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    joined[left * (none + 1) + right] = rank
        # The last entry is above all pairs, so that each search ends at an entry.
        self.pairs = np.array([*sorted(joined), (none + 1) ** 2], dtype=np.int64)
        self.ranks = np.array([*map(joined.__getitem__, self.pairs[:-1].tolist()), none], dtype=np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids joins to."""
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], self.none)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        if not words:
            return []
        none, sizes = self.none, np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(sizes.max()) + 2
        column = np.arange(width)
        inside = (column > 0) & (column <= sizes[:, None])
        ids = np.full(inside.shape, none)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        rank = np.full(inside.shape, none)
        rank[:, :-1] = self.rank_of(ids[:, :-1], ids[:, 1:])
        # Parts form linked lists; joined parts and the places around a word have no id.
        flat_ids, flat_rank = ids.ravel(), rank.ravel()
        after, before = np.arange(1, ids.size + 1), np.arange(-1, ids.size - 1)
        rows = np.arange(len(words))
        while rows.size:
            at = rows * width + rank[rows].argmin(axis=1)
            found = flat_rank[at] < none
            rows, at = rows[found], at[found]
            right = after[at]
            end = after[right]
            after[at], before[end] = end, at
            flat_ids[at], flat_ids[right], flat_rank[right] = flat_rank[at], none, none
            flat_rank[at] = self.rank_of(flat_ids[at], flat_ids[end])
            left = before[at]
            flat_rank[left] = self.rank_of(flat_ids[left], flat_ids[at])
        kept = ids < none
        packed = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """Function from texts to their packed ids."""
    split = regex.compile(pattern).findall
    merge_words = WordMerger(ranks)

    def merge(tokens: list[str]) -> Iterator[bytes]:
        pieces = [token.encode() for token in tokens]
        words = iter(merge_words([piece for piece in pieces if len(piece) <= LONGEST_WORD]))
        for piece in pieces:
            if len(piece) <= LONGEST_WORD:
                yield next(words)
            else:
                ids = merge_bytes(piece, ranks)
                yield struct.pack(f"<{len(ids)}I", *ids)

    known = KnownWords(merge)

    def encode(texts: list[str]) -> Iterator[bytes]:
        tokens = list(map(split, texts))
        ids = iter(known.of(list(chain.from_iterable(tokens))))
        return (b"".join(islice(ids, len(some))) for some in tokens)

    return TextEncoder(encode)


@lru_cache(maxsize=1)
def shared_encoder(rank_data: bytes) -> TextEncoder:
    """The encoder of this Python worker, which keeps its known words between tasks."""
    return text_encoder(parse_ranks(rank_data))


def text_decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes]:
    """Function from packed ids to the bytes they stand for."""
    token = {rank: piece for piece, rank in ranks.items()}
    tokens = pa.array(map(token.get, range(max(token) + 1)), pa.large_binary())

    def decode(ids: bytes | None) -> bytes:
        if not ids:
            return b""
        found = tokens.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        _, edges, data = found.buffers()
        return data[: np.frombuffer(edges, dtype=np.int64)[len(found)]].to_pybytes()

    return decode


@lru_cache(maxsize=1)
def shared_decoder(rank_data: bytes) -> Callable[[bytes | None], bytes]:
    """The decoder of this Python worker."""
    return text_decoder(parse_ranks(rank_data))


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, rank_data: bytes) -> Column:
    """Packed ids of a text column under the ranks of a rank file's content."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = shared_encoder(rank_data)
        for texts in batches:
            yield pa.array(ids_of(texts.to_pylist()), pa.binary())

    return encoded(text)


def decode(ids: Column, rank_data: bytes) -> Column:
    """UTF-8 bytes of a packed id column."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = shared_decoder(rank_data)
        for packed in batches:
            yield pa.array([one(x) for x in packed.to_pylist()], pa.binary())

    return decoded(ids)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    Equal digests of ``decoded_sha256`` and of the text's own bytes show that
    the ids carry the whole text.
    """
    prepare_for_documents(spark)
    data = read_rank_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = read_table(spark, root, "documents").select("doc_id", encode(F.col("text"), data).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), data), 256).alias("decoded_sha256"),
    )
