"""Toxicity scores from a weighted lexicon, matched in one pass over disguised text.

Texts are folded before matching: look-alike letters of other scripts, accents,
digits and signs used as letters all become plain letters, and invisible
characters vanish. The lexicon holds word beginnings, so inflected forms need no
entries of their own. An Aho-Corasick automaton finds all of them, and all
phrases in which a term is harmless, in a single pass whatever their number.
The weights that remain are summed and set against the length of the text.

Terms, weights, exception phrases and the curve from weight to score are learned
from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.document_batches import prepare_for_documents
from stardeck.llm.labelled import held_out, training_texts
from stardeck.session import read_table

# Characters written for a letter that they resemble. "l" and "1" both stand for
# "i", as a text may use either for the other.
LOOK_ALIKES = {
    **dict(zip("0134578@$|l", "oieastbasii")),
    **dict(zip("абвгеёзикмнопрстухіјѕ", "abbreeeukmhonpctyxijs")),
    **dict(zip("αβεηικνορτυχω", "abeniknoptuxw")),
}

SHORTEST_TERM, LONGEST_TERM = 4, 12
FEWEST_DOCUMENTS = 4
PURITY = 0.9
# Twice the log-likelihood ratio against chance. Some hundred thousand word
# beginnings are tried, and chance takes none of them this far.
EVIDENCE = 30.0

THRESHOLD = 0.7


class Folding(dict):
    """Translation table that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code))[0].lower()
        char = LOOK_ALIKES.get(char, char)
        if unicodedata.category(chr(code)) in ("Cf", "Mn"):
            char = ""
        elif not char.isalpha():
            char = " "
        self[code] = char
        return char


FOLDING = Folding()


def fold(text: str | None) -> str:
    """Words in plain letters, each after a space."""
    return " " + (text or "").translate(FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, phrases that excuse them, and the score curve."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0


@lru_cache(maxsize=2)
def automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(" " + term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, None))
    if len(found):
        found.make_automaton()
    return found


def hits(folded: str, lexicon: Lexicon) -> list[tuple[int, float]]:
    """Start and weight of every term outside the exception phrases.

    Of terms that begin the same word, the heaviest counts.
    """
    machine = automaton(lexicon.terms, lexicon.exceptions)
    if not len(machine):
        return []
    weights: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (size, weight) in machine.iter(folded + " "):
        start = end - size + 1
        if weight is None:
            excused.append((start, end))
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    if excused:
        weights = {at: w for at, w in weights.items() if not any(a <= at < b for a, b in excused)}
    return list(weights.items())


def intensity(text: str | None, lexicon: Lexicon) -> float:
    """Summed weights against the logarithm of the number of words; 0 without terms."""
    folded = fold(text)
    total = sum(weight for _, weight in hits(folded, lexicon))
    return total / math.log2(4 + len(folded.split())) if total else 0.0


def score_texts(texts: Iterable[str | None], lexicon: Lexicon) -> np.ndarray:
    found = np.array([intensity(text, lexicon) for text in texts], dtype=float)
    return 1 / (1 + np.exp(-(lexicon.slope * np.sqrt(found) + lexicon.offset)))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1; NULL and empty texts score as texts without terms."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts.to_pylist(), lexicon))

    return scores(text)


def _counted(rows: DataFrame, strings_of) -> DataFrame:
    """``string``, ``toxic``, ``clean``: documents of each class that have the string."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((string, label) for text, label in zip(*map(pa.Array.to_pylist, batch.columns)) for string in strings_of(text))
            strings, labels = zip(*seen) if seen else ((), ())
            columns = [pa.array(strings, pa.string()), pa.array(labels, pa.int32()), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["string", "label", "n"])

    rows = rows.select("text", F.col("label").cast("int"))
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    return rows.mapInArrow(count, "string string, label int, n long").groupBy("string").agg(of(1).alias("toxic"), of(0).alias("clean"))


def beginnings(text: str) -> set[str]:
    return {word[:size] for word in set(fold(text).split()) for size in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1)}


def phrases(text: str, lexicon: Lexicon) -> set[str]:
    """Word pairs around every hit."""
    folded = fold(text)
    found = set()
    for at, _ in hits(folded, lexicon):
        before = folded[max(0, at - 40) : at].split()[-1:]
        word, *after = folded[at : at + 80].split()[:2]
        found.update(" ".join(pair) for pair in ([*before, word], [word, *after]) if len(pair) == 2)
    return found


def contexts(text: str, lexicon: Lexicon) -> set[str]:
    """Every term that is found, with the words before and after it."""
    folded = fold(text)
    found = set()
    for term, _ in lexicon.terms:
        at = folded.find(" " + term)
        while at >= 0:
            before, after = folded[max(0, at - 40) : at].split(), folded[at + 1 : at + 80].split()
            found.add(" ".join([term, *before[-1:], *after[1:2]]))
            at = folded.find(" " + term, at + 1)
    return found


def _telling(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Strings that chance does not explain, with the logarithm of how much they tell.

    ``toxic`` and ``clean`` are the rows of either class; shares of the classes
    are compared, so that the mix of the sample does not matter.
    """
    share = (F.col("toxic") / toxic) / (F.col("toxic") / toxic + F.col("clean") / clean)
    seen = F.col("toxic") + F.col("clean")
    surprise = lambda n, total: F.when(n > 0, n * F.log(n * (toxic + clean) / (seen * total))).otherwise(0.0)
    evidence = 2 * (surprise(F.col("toxic"), toxic) + surprise(F.col("clean"), clean))
    weight = F.log2(((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean))
    rows = counts.where((share >= PURITY) & (evidence >= EVIDENCE)).select("string", weight.alias("weight"))
    return {row["string"]: row["weight"] for row in rows.collect()}


def fit_lexicon(rows: DataFrame) -> Lexicon:
    """Learn a lexicon from ``text`` and ``label`` (1: toxic).

    A term is the shortest word beginning that is so frequent in toxic documents
    and so rare in clean ones that chance is ruled out. The test is repeated on
    the different contexts of a term, so that the words of a much copied toxic
    text do not pass. Without toxic or without clean rows the lexicon is empty
    and every score is the same.
    """
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon((), offset=-2.0)
    found = _telling(_counted(rows, beginnings), toxic, clean)
    shortest = {t: w for t, w in found.items() if not any(t[:size] in found for size in range(SHORTEST_TERM, len(t)))}
    lexicon = Lexicon(tuple(sorted(shortest.items())))
    in_context = _counted(rows, lambda text: contexts(text, lexicon))
    different = in_context.groupBy(F.substring_index("string", " ", 1).alias("string")).agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("clean") > 0).alias("clean")
    )
    lexicon = Lexicon(tuple(sorted(_telling(different, toxic, clean).items())))
    share = (F.col("toxic") / toxic) / (F.col("toxic") / toxic + F.col("clean") / clean)
    harmless = _counted(rows, lambda text: phrases(text, lexicon)).where((F.col("clean") >= FEWEST_DOCUMENTS) & (share <= 1 - PURITY))
    lexicon = Lexicon(lexicon.terms, tuple(sorted(row["string"] for row in harmless.collect())))
    return _with_curve(rows, lexicon)


def _with_curve(rows: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the logistic curve from intensity to the share of toxic documents."""

    @F.arrow_udf("double")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([intensity(text, lexicon) for text in texts.to_pylist()], pa.float64())

    sample = rows.select(measured(F.col("text")).alias("x"), "label").groupBy(F.round("x", 3).alias("x"), "label").count().collect()
    x, y, n = (np.array(column, dtype=float) for column in zip(*sample))
    n = np.where(y == 1, n / n[y == 1].sum(), n / n[y == 0].sum())
    design = np.stack([np.sqrt(x), np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (n * (y - p)) - 1e-4 * weights
        weights += np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2), slope)
    return Lexicon(lexicon.terms, lexicon.exceptions, float(weights[0]), float(weights[1]))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out third."""
    prepare_for_documents(spark)
    lexicon = fit_lexicon(training_texts(spark, root, "toxic"))
    scored = read_table(spark, root, "documents").select("doc_id", toxicity(F.col("text"), lexicon).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
