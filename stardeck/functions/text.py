"""Delimited-text parsing as JVM-side column expressions.

A landed line is split at the delimiter wherever it stands outside quotes
(double quotes by default; any single character can enclose fields). An
enclosed field loses its quotes and a doubled quote inside it becomes one
quote. Everything runs as regular expressions inside whole-stage
code generation, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as SQL NULL after unquoting (so a quoted empty field too).
NULL_TOKENS = ("", "NULL", "null")

# Accepted spellings of a boolean flag, compared after lower-casing.
FLAG_TRUE = ("true", "t", "yes", "y", "on", "1")
FLAG_FALSE = ("false", "f", "no", "n", "off", "0")

# Value shapes accepted by the typed loaders. They end with \z, as $ also matches
# before a final line break.
BIGINT_TEXT = r"^-?[0-9]+\z"
DECIMAL_8_2_TEXT = r"^-?[0-9]{1,6}(\.[0-9]{1,2})?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _regex_char(ch: str) -> str:
    if len(ch) != 1:
        raise ValueError(f"expected one character, got {ch!r}")
    return "\\t" if ch == "\t" else ("\\" + ch if not ch.isalnum() else ch)


def field_pattern(delimiter: str, quote: str = '"') -> str:
    """Java regex whose group 1 matches one raw field, quotes included.

    A field starts at the line start or right after a delimiter, and runs over
    quoted sections (which may hold delimiters and doubled quotes), ordinary
    characters and any stray quote that opens no closed section. All repetition
    is possessive, so the length of a field is not limited by the stack.
    """
    d, q = _regex_char(delimiter), _regex_char(quote)
    return f"(?<=^|{d})((?:[^{d}{q}]++|{q}[^{q}]*{q}|{q})*+)"


def split_delimited(line: Column, delimiter: str, quote: str = '"') -> Column:
    """Raw fields of a delimited line as ``array<string>``, quotes kept."""
    return F.regexp_extract_all(line, F.lit(field_pattern(delimiter, quote)), 1)


def unquote(field: Column, quote: str = '"') -> Column:
    """Strip enclosing quotes and turn doubled quotes into one."""
    n = F.length(field)
    enclosed = field.startswith(quote) & field.endswith(quote) & (n >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), n - 2), _regex_char(quote) * 2, quote)
    return F.when(enclosed, inner).otherwise(field)


def clean_field(raw: Column, quote: str = '"', null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Field text: unquoted, with the NULL tokens read as NULL."""
    text = unquote(raw, quote)
    return F.when(text.isin(*null_tokens), F.lit(None).cast("string")).otherwise(text)


def field_value(fields: Column, position: int, quote: str = '"', null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Text of field ``position`` (0-based): unquoted, NULL tokens as NULL.

    A missing trailing field is NULL, so short rows are padded.
    """
    return clean_field(F.get(fields, position), quote, null_tokens)


def parse_flag(text: Column) -> Column:
    """Boolean for the accepted flag spellings, NULL for anything else."""
    low = F.lower(text)
    return F.when(low.isin(*FLAG_TRUE), F.lit(True)).when(low.isin(*FLAG_FALSE), F.lit(False))


def flag_ok(text: Column) -> Column:
    return text.isNull() | F.lower(text).isin(*(FLAG_TRUE + FLAG_FALSE))


def parse_bigint(text: Column) -> Column:
    return F.when(text.rlike(BIGINT_TEXT), text.try_cast("bigint"))


def parse_decimal_8_2(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_8_2_TEXT), text.try_cast("decimal(8,2)"))


def parse_timestamp(text: Column) -> Column:
    """A real calendar time written 'YYYY-MM-DD HH:MM:SS', without zone."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
