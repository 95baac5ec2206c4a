"""Find credentials in text: known shapes, and strings of high local entropy.

Three patterns find assignments, access keys and long hexadecimal strings. The
entropy scan finds the rest: every unbroken string of key characters is read
with a sliding window, whose character counts change by one character in and
one out per step, and a string is reported if the entropy of any window is
higher than text of its character class reaches. Long words reach as much as
random letters, so strings of letters must also hold pairs that words lack.
Placeholders are cut out of a string, and its unbroken runs are judged on their
own too, so a key at the end of a path is found.

Everything is a projection over the text column: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.session import prepare, read_table

# Patterns and the shortest match (of the group named) that counts.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"(?<![0-9a-f])[0-9a-f]{32,}+"

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Strings that match ``pattern`` are secret from ``bits`` of entropy in a window.

    At least the share ``unlike_words`` of their characters must start a pair of
    ``UNLIKELY_PAIRS``.
    """

    pattern: str
    alphabet: str
    bits: float
    unlike_words: float = 0.0


# The first class that a whole string matches decides. Bits lie between what
# words and counters reach and what random strings of 20 characters have.
HEX_DIGITS = "0123456789abcdefABCDEF"
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = (
    CharacterClass(r"\A[^0-9]+\z", KEY_CHARACTERS, 3.2, 0.2),
    CharacterClass(r"\A(?:[0-9a-f]+|[0-9A-F]+)\z", HEX_DIGITS, 2.9),
    CharacterClass(r"\A(?:[0-9a-z]+|[0-9A-Z]+)\z", KEY_CHARACTERS, 3.2, 0.2),
    CharacterClass(r"\A.+\z", KEY_CHARACTERS, 3.8),
)

# Letters that hardly ever follow a letter in words of European languages.
RARE_AFTER = {
    "a": "aoq", "b": "cdfgkmnpqvwxz", "c": "bdfgjmnpvwxz", "d": "bcfkpqxz", "f": "bcdghjkmnpqvwxz", "g": "bcdfjkpqvwxz",
    "h": "bcdfghjkpqvxz", "i": "hijquwy", "j": "bcdfghjklmnpqrstvwxyz", "k": "bcdfgjkmpqvxz", "l": "hjnqrwx", "m": "cdfghjkqrvwxz",
    "n": "bpqrwx", "o": "hjqz", "p": "bcdgjkmnqvwxz", "q": "abcdefghijklmnopqrstvwxyz", "r": "hjqwx", "s": "bdfgjrvxz",
    "t": "bdgjknpqvx", "u": "hjoquvwxyz", "v": "bcdfghjklmnpqstuvwxz", "w": "bcdfgjkmpqtuvwxyz", "x": "bdfghjklmnqrsvwxz",
    "y": "bfghjkquvwxyz", "z": "bcdfghjkmnpqrsvxy",
}
UNLIKELY_PAIRS = "(?i)" + "|".join(f"{a}(?=[{b}])" for a, b in RARE_AFTER.items()) + "|[0-9](?=[a-z])|[a-z](?=[0-9])"

# Not secret: numbers and UUIDs. Placeholders are not part of a secret.
ALLOWED = (
    r"\A[0-9+/_=-]+\z",
    r"\A[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z",
)
PLACEHOLDER = r"(?i)example|placeholder|0123456789|abcdefghij"
RUN = r"[A-Za-z0-9]{20,}+"

BLOCK = 512


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column) -> Column:
    """0 and the sums of the first 1, 2, ... values."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(sums, F.array(sums[F.size(sums) - 1] + x)))


def running_totals(values: Column) -> Column:
    """For each value of an array, the sum of the values before it.

    Blocks keep the copying low for texts with very many matches.
    """
    firsts = F.filter(F.sequence(F.lit(1), F.size(values) + 1, F.lit(BLOCK)), lambda i: i <= F.size(values))
    sums = F.transform(firsts, lambda i: _running(F.slice(values, i, F.lit(BLOCK))))
    return let(
        sums,
        lambda blocks: let(
            _running(F.transform(blocks, lambda b: b[F.size(b) - 1])),
            lambda base: F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + base[i]))),
        ),
    )


def matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Array of ``kind``, ``start``, ``end`` and ``value`` (the group) of all matches.

    Positions count characters from 0. They follow from the lengths of the
    matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))
    spans = let(
        gaps,
        lambda gap: let(
            F.transform(found, lambda x: F.length(x).cast("long")),
            lambda size: let(
                running_totals(F.transform(size, lambda n, i: n + gap[i])),
                lambda before: F.transform(
                    values,
                    lambda value, i: F.struct(
                        F.lit(kind).alias("kind"),
                        (before[i] + gap[i]).alias("start"),
                        (before[i] + gap[i] + size[i]).alias("end"),
                        value.alias("value"),
                    ),
                ),
            ),
        ),
    )
    none = F.array().cast("array<struct<kind: string, start: long, end: long, value: string>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def peak_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters of a string.

    The state holds the count of each character in the window and the sum of
    n * log2(n) over them; a step changes both by the character that enters and
    the one that leaves.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    places = F.transform(F.split(string, ""), lambda character: F.position(character, F.lit(alphabet)))
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("lowest")
    )

    def step(state: Column, i: Column, codes: Column) -> Column:
        enters = codes[i]
        leaves = F.when(i >= window, codes[i - window]).otherwise(F.lit(0))
        more, less = state["counts"][enters], state["counts"][leaves]
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(
            weight(more + 1) - weight(more) + F.when(leaves > 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0))
        )
        counts = F.transform(state["counts"], lambda n, j: n + (j == enters).cast("int") - ((j == leaves) & (j > 0)).cast("int"))
        return let(
            state["sum"] + change,
            lambda total: F.struct(
                counts.alias("counts"),
                total.alias("sum"),
                F.when(i >= window - 1, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
            ),
        )

    lowest = let(
        places,
        lambda codes: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), start, lambda state, i: step(state, i, codes), lambda state: state["lowest"]
        ),
    )
    return F.log2(F.lit(float(window))) - lowest / window


def is_random(string: Column) -> Column:
    """True if a string of key characters, or a part of it, is too random for its class and not allowed."""

    def judged(part: Column) -> Column:
        verdict = F.lit(False)
        for kind in reversed(CLASSES):
            secret = peak_entropy(part, kind.alphabet) >= kind.bits
            if kind.unlike_words:
                secret = (F.regexp_count(part, F.lit(UNLIKELY_PAIRS)) >= kind.unlike_words * F.length(part)) & secret
            verdict = F.when(part.rlike(kind.pattern), secret).otherwise(verdict)
        for pattern in ALLOWED:
            verdict = F.when(part.rlike(pattern), F.lit(False)).otherwise(verdict)
        return verdict

    pieces = F.filter(F.split(string, PLACEHOLDER), lambda piece: F.length(piece) >= WINDOW)
    runs = F.flatten(F.transform(pieces, lambda piece: F.regexp_extract_all(piece, F.lit(RUN), F.lit(0))))
    return F.exists(F.array_distinct(F.concat(pieces, runs)), judged)


def secret_spans(text: Column) -> Column:
    """Array of ``start``, ``rank``, ``kind`` and ``end`` of all secrets, in order.

    ``rank`` is the kind's place in ``KINDS``. NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.concat(
        F.filter(matches(text, ASSIGNMENT, "assign", 2), lambda m: F.length(m["value"]) >= ASSIGNED_CHARS),
        matches(text, ACCESS_KEY, "access"),
        matches(text, HEX_STRING, "hex"),
        F.filter(matches(text, CANDIDATE, "entropy"), lambda m: is_random(m["value"])),
    )
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    return F.sort_array(F.transform(found, lambda m: F.struct(m["start"], rank(m["kind"]).alias("rank"), m["kind"], m["end"])))


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of their spans, all spans."""
    prepare(spark)
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
