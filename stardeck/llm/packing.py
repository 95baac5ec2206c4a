"""Pack tokenized documents into fixed-length training sequences.

Only the lengths decide how pieces are packed, and there are at most as many
lengths as a sequence has tokens. The plan is therefore made from a table of
counts per length, however many documents there are: large items (over a third
of a sequence, so that two share one at most) are matched in pairs, each with
the largest partner that fits, and smaller items then go where the least room
is left. The plan is a short list of layouts, each used by many sequences, and
every piece finds its place by its rank among the pieces of its length.

A document longer than a sequence is cut from its end into full pieces; its
first piece holds the rest. Nothing else is cut, dropped or padded.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.word_cache import TextEncoder
from stardeck.session import read_table, run_dir, save

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

# Short words that the tokenizer gets as one text; longer texts take it more time per word.
PIECES_PER_CALL = 100

# Ranks of a length that go to a run of equal sequences, whose first is
# ``sequence``; ``offset`` is where the first piece of the length starts.
PLACE_SCHEMA = "length long, rank_from long, rank_to long, sequence long, sequences long, offset long"


def piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode pieces that have a space or line break at their start and nowhere else.

    A call of the tokenizer costs about as much as a word, so many pieces go to it
    as one text. It splits that text before each piece, so a token that starts
    with a space or line break is the first one of a piece.
    """
    vocabulary = tokenizer.get_vocab()
    first = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    # Byte-level vocabularies write a space as Ġ and a line break as Ċ.
    first[[i for token, i in vocabulary.items() if token.startswith(("Ġ", "Ċ"))]] = True

    def encode(pieces: list[str]) -> list[bytes]:
        texts = ("".join(pieces[i : i + PIECES_PER_CALL]) for i in range(0, len(pieces), PIECES_PER_CALL))
        found = (tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(found), dtype="<u4")
        edges = [*(4 * np.flatnonzero(first[ids])).tolist(), 4 * len(ids)]
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(edges, edges[1:])]

    return encode


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its known words between tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            yield struct.pack(f"<{len(ids)}I", *ids)

    return TextEncoder(encode, encode_pieces=piece_encoder(tokenizer))


def cut(ids: bytes, longest: int) -> list[tuple[int, int, int, int]]:
    """``piece``, ``start``, ``length`` and ``ids_crc32`` of a document's packed ids."""
    total = len(ids) // 4
    head = (total - 1) % longest + 1
    edges = [0, *range(head, total + 1, longest)]
    return [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pieces(text: Column, tokenizer_json: str, longest: int, end: int) -> Column:
    """Array of the pieces of each text, whose last token is ``end``."""
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
    names = [field.name for field in kind.value_type]
    closing = struct.pack("<I", end)

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = shared_encoder(tokenizer_json)
        for texts in batches:
            found = [cut(ids + closing, longest) for ids in encode(texts.to_pylist())]
            yield pa.array([[dict(zip(names, p)) for p in row] for row in found], kind)

    return cut_texts(text)


def plan_layouts(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Layouts and how many sequences use each, for ``lengths`` (length: count).

    Equal sequences are handled as one group, so the work depends on the number
    of different lengths and not on the number of items.
    """
    left = {size: n for size, n in lengths.items() if n}
    # Groups of equal sequences by the room they have left; ``rooms`` is sorted.
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(layout: tuple[int, ...], n: int) -> None:
        room = capacity - sum(layout)
        if not groups[room]:
            insort(rooms, room)
        groups[room].append((layout, n))

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        if at < 0:
            put((size,), left[size])
            large.pop()
            continue
        partner = large[at]
        if partner == size:
            if left[size] > 1:
                put((size, size), left[size] // 2)
            left[size] %= 2
            if left[size] and at == 0:
                put((size,), 1)
                left[size] = 0
            elif left[size]:
                below = large[at - 1]
                put((size, below), 1)
                left[size] = 0
                left[below] -= 1
        else:
            n = min(left[size], left[partner])
            put((size, partner), n)
            left[size] -= n
            left[partner] -= n
        large = [x for x in large if left[x]]

    for size in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                # No sequence has room: open new ones.
                each = capacity // size
                if n >= each:
                    put((size,) * each, n // each)
                if n % each:
                    put((size,) * (n % each), 1)
                break
            room = rooms[at]
            layout, sequences = groups[room].pop()
            if not groups[room]:
                rooms.pop(at)
            # Best fit fills one sequence before it turns to the next.
            each = room // size
            full = min(sequences, n // each)
            rest = n - full * each if full < sequences else 0
            if full:
                put(layout + (size,) * each, full)
            if rest:
                put(layout + (size,) * rest, 1)
            if untouched := sequences - full - bool(rest):
                put(layout, untouched)
            n -= full * each + rest
    return [group for room in rooms for group in groups[room]]


def places(layouts: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks go to which sequences and offsets."""
    rows, rank, sequence = [], defaultdict(int), 0
    for layout, n in layouts:
        offset = 0
        for size, equal in Counter(layout).items():
            rows.append((size, rank[size], rank[size] + n * equal, sequence, n, offset))
            rank[size] += n * equal
            offset += size * equal
        sequence += n
    return rows


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    longest: int = SEQUENCE_LENGTH,
    end: int = END_OF_DOCUMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: its document, place in the document, and place in a sequence.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. NULL and empty texts give one piece that
    holds the end token alone. Repeated rows and NULL keys are packed like any
    other row. Other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    cut_docs = docs.select(F.col(key).alias("key"), F.explode(pieces(F.col(text), tokenizer_json, longest, end)).alias("p"))
    # Sorted by length, a piece's rank is the count of pieces before its
    # partition plus its position there, so a frequent length is no hot spot.
    ranked = cut_docs.select("key", "p.*")
    work = run_dir(spark, "packing")
    ranked = save(ranked, f"{work}/pieces").repartitionByRange("length", "key", "piece").sortWithinPartitions("length")
    ranked = save(ranked.withColumn("id", F.monotonically_increasing_id()), f"{work}/sorted")
    # Ids number the partition in their upper bits and the row in their lower 33.
    ranked = ranked.withColumn("part", F.shiftright("id", 33)).withColumn("id", F.col("id").bitwiseAND((1 << 33) - 1))
    counts = ranked.groupBy("part", "length").agg(F.count("*").alias("n"), F.min("id").alias("first")).collect()
    lengths, starts = defaultdict(int), []
    for row in sorted(counts, key=lambda row: row["part"]):
        starts.append((row["part"], row["length"], lengths[row["length"]] - row["first"]))
        lengths[row["length"]] += row["n"]
    plan = spark.createDataFrame(places(plan_layouts(lengths, longest)), PLACE_SCHEMA)
    shift = spark.createDataFrame(starts, "part long, length long, shift long")
    ranked = ranked.join(F.broadcast(shift), ["part", "length"]).withColumn("rank", F.col("id") + F.col("shift"))
    fits = (F.col("r.length") == F.col("p.length")) & F.col("rank").between(F.col("rank_from"), F.col("rank_to") - 1)
    placed = ranked.alias("r").join(F.broadcast(plan).alias("p"), fits)
    return placed.select(
        F.col("key").alias(key),
        "piece",
        "start",
        "r.length",
        "ids_crc32",
        F.expr("sequence + (rank - rank_from) % sequences").alias("sequence_id"),
        F.expr("offset + (rank - rank_from) div sequences * r.length").alias("offset"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    prepare_for_documents(spark)
    return pack(read_table(spark, root, "documents"), read_tokenizer(tokenizer_dir))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()
