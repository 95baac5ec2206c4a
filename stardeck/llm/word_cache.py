"""Encode batches of texts word by word, so that repeated words cost next to nothing.

Byte-level tokenizers split a text before they merge anything, and they always
split before a single space or line break between two visible characters. Texts
are therefore cut there, each different piece of a batch is looked up once, and
the ids of all pieces are put together as arrays. Pieces that are new go to the
tokenizer in groups, as it takes many short strings at once much faster than one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer pieces are encoded each time; they rarely repeat.
LONGEST_KEPT = 40

# About 150 bytes each.
CAPACITY = 500_000

# Characters that are encoded together; bounds the memory of the arrays.
CHARACTERS = 4_000_000

# Characters of new pieces that a tokenizer gets at once.
NEW_CHARACTERS = 100_000


def in_groups(texts: Iterable[str], characters: int = NEW_CHARACTERS) -> Iterator[list[str]]:
    """Texts in order, in lists of about so many characters; a longer text ends its list."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class KnownWords(dict):
    """``of(pieces)`` encodes pieces the first time and remembers the results.

    ``encode`` takes a list of pieces. The memory is emptied when ``capacity``
    entries are reached, which bounds it; frequent words come back at once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = CAPACITY):
        super().__init__()
        self.encode, self.capacity = encode, capacity

    def of(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece."""
        found = list(map(self.get, pieces))
        new = dict.fromkeys(piece for piece, ids in zip(pieces, found) if ids is None)
        if not new:
            return found
        for group in in_groups(new):
            new.update(zip(group, self.encode(group)))
        if len(self) + len(new) > self.capacity:
            self.clear()
        kept = ((piece, ids) for piece, ids in new.items() if len(piece) <= LONGEST_KEPT)
        self.update(islice(kept, self.capacity))
        return [new[piece] if ids is None else ids for piece, ids in zip(pieces, found)]


def evenly_spaced(text: str) -> bool:
    """True if all white space is single spaces and line breaks between visible characters."""
    words = text.split()
    gaps = text.count(" ") + text.count("\n")
    return len(words) == gaps + 1 and sum(map(len, words)) + gaps == len(text)


class TextEncoder:
    """Turn texts into packed ids (little-endian, 32 bits each).

    ``encode`` gives the packed ids of each string of a list; it is called for whole
    texts and for pieces of a text that a tokenizer would split off anyway. Such a
    piece has a space or line break at its start and nowhere else; ``encode_pieces``
    can be a faster way for them.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = CAPACITY,
        encode_pieces: Callable[[list[str]], Iterable[bytes]] | None = None,
    ):
        self.encode = encode
        of_pieces = encode_pieces or encode
        self.pieces = KnownWords(lambda new: of_pieces([piece if piece[0] == "\n" else " " + piece for piece in new]), capacity)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, in order; none for NULL and empty texts."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= CHARACTERS:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        even = [evenly_spaced(text) for text in texts]
        joined = self._joined([text for text, plain in zip(texts, even) if plain]) if any(even) else iter(())
        uneven = in_groups(text for text, plain in zip(texts, even) if text and not plain)
        others = chain.from_iterable(map(self.encode, uneven))
        for text, plain in zip(texts, even):
            yield next(joined) if plain else next(others) if text else b""

    def _joined(self, texts: list[str]) -> Iterator[bytes]:
        # A line break goes with the word after it, and one is put before each text.
        lists = pc.split_pattern(pa.array([f"\n{text}".replace("\n", " \n")[1:] for text in texts], pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        known = self.pieces.of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        starts, codes = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        counts = sizes[codes]
        ends = np.cumsum(counts)
        ids = ids[np.repeat(starts[codes] - ends + counts, counts) + np.arange(ends[-1])]
        edges = np.r_[0, ends][lists.offsets.to_numpy()]
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield ids[start + 1 : end].tobytes()
