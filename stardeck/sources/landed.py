"""Typed loads of landed delimited files with row- and file-level error handling.

Landed files arrive as a table of lines, ``(file_path, line_no, line)``, one
row per line of every file under ``stage/tickets/<dataset>/<yyyymmdd>/``. A
load picks the files of one dataset by folder and name pattern, skips the
header line, splits and types every other line, and splits the result into
loaded rows and rejected lines with the first problem found. Datasets loaded
with ``skip_file_on_error`` leave out every line of a file that holds any bad
line.

Everything is one narrow projection per line except the file-level skip, which
aggregates bad lines to one row per file (partial aggregation, so a huge file
does not become a hot task) and anti-joins that set back with salted keys, so
the lines of one huge file are spread over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardeck.functions import text as T
from stardeck.operators.skew import salted_join
from stardeck.session import run_dir, save

LANDING_ROOT = "stage/tickets/"
LOADABLE_SUFFIX = ".csv.gz"
FILE_SKIPPED = "FILE_SKIPPED"

_SPARK_TYPES = {
    "bigint": "bigint",
    "decimal": "decimal(8,2)",
    "timestamp": "timestamp_ntz",
    "date": "date",
    "flag": "boolean",
    "text": "string",
}


@dataclass(frozen=True)
class Field:
    """One positional column of a landed file."""

    name: str
    kind: str = "text"
    required: bool = False
    max_len: int | None = None

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class LandedDataset:
    """How the files of one dataset are selected, split and typed."""

    name: str
    table: str
    delimiter: str
    fields: tuple[Field, ...]
    skip_file_on_error: bool = False
    suffix: str = LOADABLE_SUFFIX
    root: str = LANDING_ROOT
    quote: str = '"'
    null_tokens: tuple[str, ...] = T.NULL_TOKENS
    # Reject rows whose field count differs from the layout instead of padding
    # short rows and dropping extra fields.
    strict_field_count: bool = False
    # Optional regex the file name (after the dataset folder) must match.
    name_pattern: str | None = None

    @property
    def prefix(self) -> str:
        return f"{self.root}{self.name}/"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.spark_type}" for f in self.fields)


def dataset_of(path: Column, root: str = LANDING_ROOT) -> Column:
    """The folder after the landing root, e.g. ``sales``."""
    pattern = "^" + root.replace("/", "\\/") + "([^/]+)/"
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))


def select_files(lines: DataFrame, ds: LandedDataset) -> DataFrame:
    """Lines of the files the dataset's load picks (prefix and suffix, exact case).

    Both tests reach the Parquet scan as pushed string filters.
    """
    path = F.col("file_path")
    picked = lines.where(path.startswith(ds.prefix) & path.endswith(ds.suffix))
    if ds.name_pattern is not None:
        rest = F.substr(path, F.lit(len(ds.prefix) + 1))
        picked = picked.where(rest.rlike(ds.name_pattern))
    return picked


def _value(f: Field, text: Column) -> Column:
    if f.kind == "bigint":
        return T.parse_bigint(text)
    if f.kind == "decimal":
        return T.parse_decimal_8_2(text)
    if f.kind == "timestamp":
        return T.parse_timestamp(text)
    if f.kind == "date":
        return T.parse_date(text)
    if f.kind == "flag":
        return T.parse_flag(text)
    return text


def _problem(f: Field, text: Column, value: Column) -> Column:
    """Reason text when the field breaks a rule, else NULL."""
    checks: list[tuple[Column, str]] = []
    if f.required:
        checks.append((text.isNull(), f"{f.name}: NULL in a required column"))
    if f.kind == "text":
        if f.max_len is not None:
            checks.append(
                (F.char_length(text) > f.max_len, f"{f.name}: longer than {f.max_len} characters")
            )
    else:
        checks.append((text.isNotNull() & value.isNull(), f"{f.name}: not a valid {f.kind}"))
    out = None
    for cond, msg in checks:
        out = F.when(cond, F.lit(msg)) if out is None else out.when(cond, F.lit(msg))
    return out


def parse_lines(lines: DataFrame, ds: LandedDataset) -> DataFrame:
    """Split and type every data line of the selected files.

    Returns ``file_path, line_no, line``, the typed columns and ``reason``
    (NULL for a good line, else the first problem in column order). The
    fields are cleaned in one ``transform`` over the split array, then typed
    in one projection and checked in the next, which keeps each generated
    method small enough for whole-stage code generation.
    """
    data = select_files(lines, ds).where(F.col("line_no") > 1)
    split = data.select(
        "file_path",
        "line_no",
        "line",
        T.split_delimited(F.col("line"), ds.delimiter, ds.quote).alias("_raw"),
    ).select(
        "file_path",
        "line_no",
        "line",
        F.size("_raw").alias("_n"),
        F.transform("_raw", lambda raw: T.clean_field(raw, ds.quote, ds.null_tokens)).alias("_texts"),
    )
    n = len(ds.fields)
    typed = split.select(
        "file_path",
        "line_no",
        "line",
        "_n",
        *[F.get(F.col("_texts"), i).alias(f"_t{i}") for i in range(n)],
        *[_value(f, F.get(F.col("_texts"), i)).alias(f"_v{i}") for i, f in enumerate(ds.fields)],
    )
    values = [F.col(f"_v{i}").cast(f.spark_type).alias(f.name) for i, f in enumerate(ds.fields)]
    problems = [_problem(f, F.col(f"_t{i}"), F.col(f"_v{i}")) for i, f in enumerate(ds.fields)]
    if ds.strict_field_count:
        problems.insert(0, F.when(F.col("_n") != n, F.lit(f"expected {n} fields")))
    return typed.select(
        "file_path", "line_no", "line", *values, F.coalesce(*problems).alias("reason")
    )


@dataclass
class LoadResult:
    """Loaded rows (``file_path, line_no`` + typed columns) and rejected lines."""

    loaded: DataFrame
    rejected: DataFrame


def with_skipped_files(parsed: DataFrame, ds: LandedDataset) -> DataFrame:
    """``parsed`` with a reason for the good lines of files that are left out whole.

    The parsed lines are written first, as they are read twice: to find the bad
    files, and to leave them out.
    """
    if not ds.skip_file_on_error:
        return parsed
    parsed = save(parsed, run_dir(parsed.sparkSession, "parsed"))
    bad_files = parsed.where(F.col("reason").isNotNull()).groupBy(F.col("file_path").alias("_bad_file")).agg(F.count(F.lit(1)).alias("_bad_lines"))
    joined = salted_join(parsed, bad_files, "file_path", "_bad_file", "left")
    skipped = F.when(F.col("_bad_file").isNotNull(), F.lit(FILE_SKIPPED))
    return joined.withColumn("reason", F.coalesce("reason", skipped)).drop("_bad_file", "_bad_lines")


def split_judged(judged: DataFrame, ds: LandedDataset) -> LoadResult:
    """Loaded rows and rejected lines from the output of :func:`with_skipped_files`."""
    loaded = judged.where(F.col("reason").isNull()).select("file_path", "line_no", *ds.columns)
    rejected = judged.where(F.col("reason").isNotNull())
    return LoadResult(loaded, rejected.select(F.lit(ds.name).alias("dataset"), "file_path", "line_no", "line", "reason"))


def load(lines: DataFrame, ds: LandedDataset) -> LoadResult:
    """Load one dataset with its error mode: skip bad rows, or whole files."""
    return split_judged(with_skipped_files(parse_lines(lines, ds), ds), ds)


def not_yet_loaded(lines: DataFrame, loaded_files: DataFrame | None, force: bool = False) -> DataFrame:
    """Lines of files whose full path is not in ``loaded_files.file_path``.

    With ``force`` every file is read again.
    """
    if force or loaded_files is None:
        return lines
    return lines.join(loaded_files.select("file_path").distinct(), "file_path", "left_anti")


def _landed_date(path: Column) -> Column:
    folder = F.regexp_extract(path, r"/([0-9]{8})/", 1)
    return F.when(folder != "", F.try_to_date(folder, "yyyyMMdd"))


def file_inventory(lines: DataFrame, root: str = LANDING_ROOT, suffix: str = LOADABLE_SUFFIX) -> DataFrame:
    """One row per landed file: dataset, line count, UTF-8 size, selection, landing date."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    path = F.col("file_path")
    return per_file.select(
        "file_path",
        dataset_of(path, root).alias("dataset"),
        "lines",
        "bytes",
        path.endswith(suffix).alias("selected"),
        _landed_date(path).alias("landed_date"),
    )
