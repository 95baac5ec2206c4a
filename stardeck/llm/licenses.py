"""Find licence notices with a positional index of the templates' rarest words.

Each template is indexed under its words of highest inverse document frequency
in the corpus, with their places. A text looks its words up; words that belong
to one template and stand as far apart as they do there vote for the same
starting place. A place with most of a template's index words is a match if the
template's mandatory phrases stand there too, so that single words of a notice,
or a notice for another licence, do not count.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.license_templates import TEMPLATES, Template
from stardeck.session import read_table

# Phrases that name a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Index words of a template, the share of them that a match needs, and by how
# many words a place may be off (line prefixes, a name put in).
INDEX_WORDS = 6
NEEDED = 0.6
SLACK = 3

# Bytes between words: all ASCII characters but letters and digits.
SEPARATE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case; characters beyond ASCII are parts of words."""
    return (text or "").encode().translate(SEPARATE).split()


def places_of(phrase: bytes, joined: bytes) -> list[int]:
    """Numbers of the words at which a phrase starts in words joined by spaces."""
    found, at = [], joined.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(joined.count(b" ", 0, at))
        at = joined.find(b" " + phrase + b" ", at + 1)
    return found


class Match(NamedTuple):
    label: str
    start: int
    share: float


class LicenseIndex:
    """Postings of the templates' index words, by document frequency in a corpus."""

    def __init__(self, documents: int, frequency: dict[bytes, int], templates: Sequence[Template] = TEMPLATES):
        self.templates = templates
        self.sizes, self.postings = [], defaultdict(list)
        self.phrases = [[phrase.encode() for phrase in template.phrases] for template in templates]
        for number, template in enumerate(templates):
            words = words_of(template.text)
            idf = {word: math.log((documents + 1) / (frequency.get(word, 0) + 1)) for word in words}
            rarest = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:INDEX_WORDS]
            self.sizes.append(len(rarest))
            for place in rarest:
                self.postings[words[place]].append((number, place))
        self.spans = [len(words_of(template.text)) for template in templates]

    def matches(self, words: list[bytes], joined: bytes) -> list[Match]:
        """Templates found in a text, given its words and the same joined by spaces."""
        votes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.postings:
                for number, place in self.postings[word]:
                    votes[number].append((at - place, place))
        found = []
        for number, starts in votes.items():
            needed = math.ceil(NEEDED * self.sizes[number])
            if len(starts) < needed:
                continue
            starts.sort()
            phrases, last = None, -math.inf
            for low, (start, _) in enumerate(starts):
                # A notice may be seen from several starts; the first counts.
                high = bisect_right(starts, (start + SLACK, math.inf))
                if start <= last or high - low < needed:
                    continue
                share = len({place for _, place in starts[low:high]}) / self.sizes[number]
                if share < NEEDED:
                    continue
                phrases = phrases or [places_of(phrase, joined) for phrase in self.phrases[number]]
                end = start + self.spans[number] + 2 * SLACK
                if all(any(start - SLACK <= place <= end for place in places) for places in phrases):
                    found.append(Match(self.templates[number].label, max(0, start), share))
                    last = start + SLACK
        return found


def corpus_frequency(texts: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and of those with each word of the templates."""
    wanted = {word for template in templates for word in words_of(template.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = Counter(), 0
        for batch in batches:
            for body in batch.column(0).to_pylist():
                seen.update(wanted.intersection(words_of(body)))
            rows += batch.num_rows
        seen[b""] = rows
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = texts.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(row["word"]): row["n"] for row in counts.collect()}
    return frequency.pop(b"", 0), frequency


RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.int64())),
        ("names", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("starts", pa.list_(pa.int64())),
        ("score", pa.float64()),
    ]
)


def scan_text(text: str | None, index: LicenseIndex) -> dict:
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    named = [(place, label) for name, label in NAMES.items() for place in places_of(name.encode(), joined)]
    found = index.matches(words, joined)
    return {
        "n_words": len(words),
        "places": sorted(place for place, _ in named),
        "names": sorted({label for _, label in named}),
        "labels": [match.label for match in found],
        "starts": [match.start for match in found],
        "score": max([match.share for match in found], default=0.5 if named else 0.0),
    }


def licenses(text: Column, index: LicenseIndex) -> Column:
    """Struct of what a text says about its licence.

    ``n_words``; ``places`` (word numbers) and ``names`` of licence names;
    ``labels`` and ``starts`` of matched notices; ``score``, the share of index
    words of the best notice, or 0.5 for a name without one. NULL and empty
    texts have no words and score 0.
    """

    @F.arrow_udf("n_words long, places array<long>, names array<string>, labels array<string>, starts array<long>, score double")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([scan_text(body, index) for body in texts.to_pylist()], RESULT)

    return scanned(text)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or carries a notice of."""
    prepare_for_documents(spark)
    docs = read_table(spark, root, "documents")
    index = LicenseIndex(*corpus_frequency(docs))
    found = docs.select("doc_id", licenses(F.col("text"), index).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"),
        F.array_max("found.places").alias("last_word"),
        F.array_join("found.names", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found.names", "found.labels")), ",").alias("labels"),
        "found.score",
    )
