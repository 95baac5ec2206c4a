"""Encoding against the tokenizer libraries, and the laws of packing."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stardeck.llm import byte_bpe, packing
from stardeck.llm.word_cache import TextEncoder

PIECES = ["a", "b", "aa", " ", "  ", "\n", "'s", "'", "\x1c", "\x85", "é", "1", "!", "the", "\t", "ing", "　", " x", " y", "\nz", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rank_data():
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def unpacked(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_ids_equal_the_library_and_decode_to_the_text(rank_data):
    ranks = byte_bpe.parse_ranks(rank_data)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(30))) for _ in range(3000)]
    texts += ["a" * 50_000 + " " * 20_000 + "xyzzy" * 5_000, "", "\n", " a", "a "]
    decode = byte_bpe.text_decoder(ranks)
    for text, ids in zip(texts, byte_bpe.text_encoder(ranks)(texts), strict=True):
        assert unpacked(ids) == library.encode_ordinary(text)
        assert decode(ids) == text.encode()


def test_words_merged_side_by_side_equal_words_merged_alone(rank_data):
    ranks = byte_bpe.parse_ranks(rank_data)
    pick = random.Random(8)
    words = ["".join(pick.choices("aeinrst é'1!", k=pick.randrange(1, 30))).encode() for _ in range(2000)] + [b"\xff", b" "]
    merged = byte_bpe.WordMerger(ranks)(words)
    assert [unpacked(ids) for ids in merged] == [byte_bpe.merge_bytes(word, ranks) for word in words]
    assert byte_bpe.WordMerger(ranks)([]) == []


def test_new_words_are_encoded_together_and_known_ones_not_again():
    asked = []

    def encode(pieces):
        asked.append(pieces)
        return [struct.pack("<II", 0, len(piece)) if piece[0] == "\n" else struct.pack("<I", len(piece)) for piece in pieces]

    encoder = TextEncoder(encode)
    assert [unpacked(ids) for ids in encoder(["one four one", "four seven"])] == [[4, 5, 4], [5, 6]]
    assert [unpacked(ids) for ids in encoder(["one seven four"])] == [[4, 6, 5]]
    assert asked == [["\none", " four", " one", "\nfour", " seven"]]


def test_rank_queue_pops_by_rank_then_position():
    queue, pick = byte_bpe.RankQueue(), random.Random(1)
    pushed = [(pick.randrange(70_000), pick.randrange(50)) for _ in range(500)]
    for item in pushed:
        queue.push(*item)
    assert [queue.pop() for _ in pushed] == sorted(pushed) and not queue.upper


def test_odd_documents_encode(odd_documents, rank_data):
    ids = odd_documents.select("text", byte_bpe.encode(F.col("text"), rank_data).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(F.col("ids"), rank_data).alias("back")).collect():
        assert bytes(row.back) == (row.text or "").encode()


@pytest.mark.parametrize("capacity", [16, 50])
def test_plans_place_every_item_once(capacity):
    pick = random.Random(capacity)
    for _ in range(60):
        lengths = Counter(pick.randrange(1, capacity + 1) for _ in range(pick.randrange(1, 400)))
        layouts = packing.plan_layouts(dict(lengths), capacity)
        used = Counter()
        for layout, n in layouts:
            assert n > 0 and sum(layout) <= capacity
            assert sum(3 * size > capacity for size in layout) <= 2
            for size in layout:
                used[size] += n
        assert used == lengths
        bound = sum(size * n for size, n in lengths.items()) / capacity
        assert sum(n for _, n in layouts) <= 1.25 * bound + 2


def test_new_words_go_to_the_tokenizer_many_at_once():
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    tokenizer.encode_special_tokens = True
    calls = []

    class Counted:
        get_vocab = tokenizer.get_vocab

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    pick = random.Random(3)
    letters = [piece for piece in PIECES if not any(map(str.isspace, piece))]
    pieces = [pick.choice(" \n") + "".join(pick.choices(letters, k=pick.randrange(1, 12))) for _ in range(2000)]
    found = packing.piece_encoder(Counted())(pieces)
    assert [unpacked(ids) for ids in found] == [tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces]
    assert len(calls) == 2000 // packing.PIECES_PER_CALL


def test_documents_are_packed_whole(odd_documents):
    data = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(data)
    tokenizer.encode_special_tokens = True
    packed = packing.pack(odd_documents, data, longest=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for row in odd_documents.where("doc_id > 1").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        found = sorted(documents[row.doc_id], key=lambda piece: piece.piece)
        assert sum(piece.length for piece in found) == len(ids)
        for piece in found:
            part = ids[piece.start : piece.start + piece.length]
            assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == piece.ids_crc32
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)
    assert packing.pack(odd_documents.limit(0), data).count() == 0
