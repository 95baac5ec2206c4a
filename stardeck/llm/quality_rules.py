"""Quality rules: fixed limits, then robust outliers among what passes them.

Every document gets counts of words, symbols, repeated lines and repeated word
windows. Texts that are too short or mostly repeat themselves fail at once. The
others are compared with the bulk of their own language and source: a minimum
covariance determinant estimate gives centre and scatter of the transformed
counts, and documents at a large Mahalanobis distance are rejected. Text length
is not among the features, so long documents are not outliers.

The estimate starts from medians and from the plain covariance, and repeats
concentration steps until no determinant falls: keep the share of rows nearest to
the centre, and take mean and covariance of those. Each step is two grouped
aggregations, so a large source is reduced before the shuffle and no group is
gathered anywhere. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.llm.secrets import let
from stardeck.operators.skew import salted_join
from stardeck.session import prepare, read_table, run_dir, save

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

FEWEST_WORDS = 50
REPEATED_PERCENT = 50

# Features of a text with words, and the least spread each is taken to have: a
# source whose texts agree exactly must not reject one that has a few symbols.
FEATURES = {
    "log2(word_chars / n_words)": 0.12,
    "log2(1 + 10 * n_symbols / n_words)": 0.25,
    "sqrt(n_dup_lines / n_lines)": 0.145,
    "sqrt(n_repeat_words / n_words)": 0.145,
}
# Least correlation of features: a repeated line repeats its words as well, which
# is one irregularity and not two.
TOGETHER = {(2, 3): 0.5}

KEPT_SHARE = 0.75
# A determinant that falls by less than this share has settled.
SETTLED = 0.001
# Squared distances of normal rows follow a chi-square distribution with a degree
# of freedom per feature. Its median, and the distance that one in 10,000 exceeds:
MEDIAN = 3.357
CUTOFF = 23.51


def repeated_words(words: Column) -> Column:
    """Words that stand in a window of three found twice or more in the same text."""
    windows = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: i < F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    again = let(
        F.sort_array(windows),
        lambda w: F.filter(
            w,
            lambda x, i: F.coalesce(x["hash"] == F.get(w, i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(w, i + 1)["hash"], F.lit(False)),
        ),
    )
    # Windows overlap: each adds the words that the one before it did not reach.
    start = F.struct(F.lit(0).alias("reached"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["at"])),
        start,
        lambda s, at: F.struct((at + 3).alias("reached"), (s["total"] + at + 3 - F.greatest(at, s["reached"])).alias("total")),
        lambda s: s["total"],
    )


def text_counts(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` and the counts of every text; NULL counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(
        *keep,
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        lines.alias("lines"),
    )
    return split.select(
        *(name for name in split.columns if name not in ("words", "lines")),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _cell(i: int, j: int) -> str:
    return f"s{min(i, j)}{max(i, j)}"


def inverted(scatter: DataFrame, keep: list[str], size: int) -> DataFrame:
    """Replace the covariance columns of each row by those of the inverse, and add its determinant as ``volume``.

    Sweeps one pivot after the other over the upper triangle; their product is
    the determinant.
    """
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    scatter = scatter.withColumn("volume", F.lit(1.0))
    for k in range(size):
        pivot = F.col(_cell(k, k))
        swept = {}
        for i, j in cells:
            value = F.col(_cell(i, j))
            if i == j == k:
                swept[_cell(i, j)] = -1 / pivot
            elif k in (i, j):
                swept[_cell(i, j)] = value / pivot
            else:
                swept[_cell(i, j)] = value - F.col(_cell(i, k)) * F.col(_cell(j, k)) / pivot
        volume = (F.col("volume") * pivot).alias("volume")
        scatter = scatter.select(*keep, volume, *(value.alias(name) for name, value in swept.items()))
    return scatter.select(*keep, "volume", *((-F.col(_cell(i, j))).alias(_cell(i, j)) for i, j in cells))


def squared_distance(size: int) -> Column:
    """Mahalanobis distance of features x0.. from centre m0.. under the inverse s00.."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(size)]
    terms = [(1 if i == j else 2) * F.col(_cell(i, j)) * off[i] * off[j] for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def with_model(rows: DataFrame, model: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with the columns of their group's models. A source with very many rows is spread over tasks."""
    model = model.withColumn("__of", F.struct(*groups)).drop(*groups)
    return salted_join(rows.withColumn("__group", F.struct(*groups)), model, "__group", "__of", "inner").drop("__group", "__of")


def robust_distances(rows: DataFrame, groups: list[str], floors: list[float], together: dict[tuple[int, int], float]) -> DataFrame:
    """``rows`` with ``distance``: squared, and scaled so that its group's median is ``MEDIAN`` at most.

    ``rows`` has features x0, x1, ... and group columns without NULLs. ``floors``
    are the least standard deviations, and ``together`` the correlations that go
    with them. A group of one row has distance 0.

    The estimate of each group starts from its medians and from its plain
    covariance. Every step keeps the share ``KEPT_SHARE`` of rows nearest to the
    centre and takes their covariance. The steps end when no determinant falls any
    more, and the estimate with the smallest one counts.
    """
    size = len(floors)
    least = lambda i, j: floors[i] * floors[j] * (1.0 if i == j else together.get((i, j), 0.0))
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    centres = [f"m{i}" for i in range(size)]
    scatter = [_cell(i, j) for i, j in cells]
    kinds = [*groups, "start"]
    estimate = (
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(size)),
        *((F.covar_pop(f"x{i}", f"x{j}") + least(i, j)).alias(_cell(i, j)) for i, j in cells),
    )
    medians = rows.groupBy(*groups).agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(size)))
    spread = with_model(rows, medians, groups).groupBy(*groups, *centres)
    spread = spread.agg(*(F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i in range(size)))
    # The first scatter: squared median deviations (times 1.4826, as for a normal) on the diagonal.
    middle = spread.select(
        *groups,
        F.lit(0).alias("start"),
        *centres,
        *((F.pow(1.4826 * F.col(f"d{i}"), 2) + least(i, j) if i == j else F.lit(least(i, j))).alias(_cell(i, j)) for i, j in cells),
    )
    model = middle.union(rows.groupBy(*groups).agg(*estimate).select(*groups, F.lit(1), *centres, *scatter))
    model = save(inverted(model, [*kinds, *centres], size), run_dir(rows.sparkSession, "scatter"))
    best = None
    while True:
        near = with_model(rows, model, groups).withColumn("distance", squared_distance(size))
        limit = near.groupBy(*kinds).agg(F.percentile_approx("distance", KEPT_SHARE).alias("limit"))
        kept = with_model(near, limit, kinds).where("distance <= limit")
        model = save(inverted(kept.groupBy(*kinds).agg(*estimate), [*kinds, *centres], size), run_dir(rows.sparkSession, "scatter"))
        if best is not None:
            smallest = best.groupBy(*kinds).agg(F.min("volume").alias("smallest"))
            if model.join(smallest, kinds).where(F.col("volume") < (1 - SETTLED) * F.col("smallest")).isEmpty():
                break
        best = model if best is None else best.union(model)
    best = best.groupBy(*groups).agg(F.min(F.struct("volume", *centres, *scatter)).alias("best")).select(*groups, "best.*")
    found = with_model(rows, best, groups).withColumn("distance", squared_distance(size))
    found = save(found.select(*rows.columns, "distance"), run_dir(rows.sparkSession, "distances"))
    middle = found.groupBy(*groups).agg(F.percentile_approx("distance", 0.5).alias("middle"))
    scaled = F.col("distance") * MEDIAN / F.greatest("middle", F.lit(MEDIAN))
    return with_model(found, middle, groups).select(*rows.columns, scaled.alias("distance"))


def judge(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Counts and verdict of every row: ``key``, the counts, ``base_failed``, ``distance``, ``kept``.

    NULL and empty texts have no words and fail the fixed limits. Rows without a
    language or source form a group of their own. Repeated rows are judged
    alike, NULL keys are kept as they are, and other columns are not read. An
    empty table gives an empty result.
    """
    keep = [F.col(key).alias("key"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))]
    counts = text_counts(docs, text, keep)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    counts = save(counts.withColumn("base_failed", failed), run_dir(docs.sparkSession, "text-counts"))
    passed = counts.where("not base_failed")
    rows = passed.select("*", *(F.expr(feature).alias(f"x{i}") for i, feature in enumerate(FEATURES)))
    judged = robust_distances(rows, ["lang", "source"], [*FEATURES.values()], TOGETHER)
    judged = judged.select(*counts.columns, "distance", (F.col("distance") <= CUTOFF).alias("kept"))
    rejected = counts.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.union(rejected).withColumnRenamed("key", key)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, fixed limits and outlier verdict of every document."""
    prepare(spark)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(read_table(spark, root, "documents")).select("doc_id", *counts, "base_failed", "kept", "distance")
