"""JSON documents: strict and lenient parsing, outer arrays, and JSON-lines files.

Documents are Spark ``variant`` values. Parsing, path access and flattening
are built-in expressions and generators, so they run inside the scan's stage
with no shuffle. A document file holding one top-level array per line is read
line by line like any other, so it splits across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON text written by exports: UTC instants with microseconds.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "true", "timestampFormat": ISO_TIMESTAMP}


# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"


def _only_value(text: Column, parse: Callable[[Column], Column]) -> Column:
    """The variant of ``text`` if it holds one value and nothing else.

    Parsers stop after the first value, so the text is parsed inside brackets
    and inside an object: text after the value, or a bracket that ends either
    wrapper early, breaks one of them.
    """
    listed = F.try_variant_get(parse(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = parse(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(listed) == 1) & in_object.isNotNull(), F.get(listed, 0))


def strict_json(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one strict JSON value, else NULL."""
    return _only_value(text, F.try_parse_json)


def lenient_json(text: Column) -> Column:
    """Parse JSON whose object keys may be bare identifiers; NULL when broken in any other way."""
    options = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return _only_value(text, lambda wrapped: F.from_json(wrapped, "variant", options))


def top_level_type(text: Column) -> Column:
    """'OBJECT' or 'ARRAY' by the first character after white space."""
    first = F.substring(F.ltrim(text, F.lit(JSON_SPACE)), 1, 1)
    return F.when(first == "{", F.lit("OBJECT")).when(first == "[", F.lit("ARRAY"))


def drop_trailing_comma(text: Column) -> Column:
    """Remove one comma standing right before the closing bracket of an outer array."""
    return F.regexp_replace(text, r",\s*\]\s*$", "]")


def elements(v: Column) -> Column:
    """Elements of a variant array as ``array<variant>`` (NULL if not an array)."""
    return F.try_variant_get(v, "$", "array<variant>")


def path(v: Column, json_path: str, type_name: str) -> Column:
    """Value at ``json_path`` as ``type_name``; missing, JSON null or unconvertible give NULL."""
    return F.try_variant_get(v, json_path, type_name)


def to_json_object(struct: Column) -> Column:
    """JSON object text of a struct, leaving out fields whose value is NULL."""
    return F.to_json(struct, JSON_WRITE_OPTIONS)


def read_documents(spark: SparkSession, location: str, outer_array: bool = False) -> DataFrame:
    """JSON documents stored in files as ``(file_path, doc)`` variant rows.

    JSON-lines files give one document per line and split across tasks. With
    ``outer_array`` each file holds one top-level array (one comma before the
    closing bracket is tolerated) and gives one row per element; such a file
    is read whole by one task, so this form scales with the number of files.
    """
    if not outer_array:
        return spark.read.option("singleVariantColumn", "doc").json(location).select(
            F.col("_metadata.file_path").alias("file_path"), "doc"
        )
    whole = spark.read.text(location, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text")
    )
    parsed = strict_json(drop_trailing_comma(F.col("text")))
    return whole.select("file_path", F.explode(elements(parsed)).alias("doc"))


def write_json_lines(texts: DataFrame, folder: str) -> None:
    """Write a one-column frame of JSON texts as gzip JSON-lines files."""
    texts.write.mode("errorifexists").option("compression", "gzip").text(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON-lines files in place with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP).json(folder)
