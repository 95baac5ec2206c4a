"""Read JSON files that hold one array over many lines, each file by many tasks.

Spark splits a file behind every closing brace and hands its parts to tasks by
byte range. A part starts inside a string if an odd number of quotes stands before
it, and an element of the array ends where a brace brings the nesting back to one
level. Both follow from sums over the parts before: each range adds up its own,
and one row per range carries the sums on. Only the parts of one element are then
brought together and parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators.running import with_running_sum
from stardeck.session import run_dir, save
from stardeck.sources.documents import elements, strict_json, top_level_type
from stardeck.sources.records import metadata_path, path_below

STRING = r'"[^"]*+"?+'


def nesting(text: Column) -> Column:
    """Brackets opened less brackets closed, outside strings. The text has no escapes."""
    bare = F.regexp_replace(text, STRING, "")
    return F.regexp_count(bare, F.lit(r"[\[{]")) - F.regexp_count(bare, F.lit(r"[\]}]"))


def in_file(parts: DataFrame, column: str) -> DataFrame:
    """``parts`` with the running sum of a column over the file."""
    return with_running_sum(parts, column, ["file_path"], "range", ["place"])


def read_parts(spark: SparkSession, location: str, folder: str, name_pattern: str) -> DataFrame:
    """Parts of all files, with the number of the element each belongs to."""
    reader = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern)
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    parts = reader.text(location).select(
        path_below(folder.strip("/"), metadata_path()).alias("file_path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("text"),
        (F.regexp_count(bare, F.lit('"')) % 2).alias("quotes"),
        nesting(bare).alias("from_outside"),
        nesting(F.concat(F.lit('"'), bare)).alias("from_inside"),
    )
    parts = save(parts, f"{run_dir(spark, 'json-parts')}/parts")
    position = F.struct("range", "place")
    files = parts.groupBy("file_path").agg(
        (top_level_type(F.min_by("text", position)) == "ARRAY").alias("is_array"),
        F.max(position).alias("last"),
        # The text source takes every brace away, and only the size tells if one stood at the end.
        (F.sum(F.octet_length("text") + 1) == F.max("file_size")).alias("brace_at_end"),
    )
    parts = parts.join(files, "file_path").withColumn("is_last", position == F.col("last"))
    parts = in_file(parts.withColumn("brace", ~F.col("is_last") | F.col("brace_at_end")), "quotes")
    ends_outside = F.col("quotes_sum") % 2 == 0
    starts_inside = (F.col("quotes_sum") - F.col("quotes")) % 2 == 1
    depth = F.when(starts_inside, F.col("from_inside")).otherwise(F.col("from_outside"))
    closes = F.col("brace") & ends_outside
    parts = in_file(parts.withColumns({"closes": closes, "depth": depth - closes.cast("int")}), "depth")
    ends = F.col("is_array") & F.col("closes") & (F.col("depth_sum") == 1)
    parts = in_file(parts.withColumn("ends", F.coalesce(ends, F.lit(False)).cast("int")), "ends")
    return parts.withColumn("element", F.col("ends_sum") - F.col("ends"))


def read_array_files(spark: SparkSession, location: str, folder: str, name_pattern: str) -> DataFrame:
    """``(file_path, docs)``: the documents of each piece of a file, NULL if the piece is not strict JSON.

    A file holds an array, after whose last element one comma is tolerated, or a
    single object. ``file_path`` starts with ``folder``. Compressed files cannot
    be split and are not read.
    """
    parts = read_parts(spark, location, folder, name_pattern)
    text = F.concat("text", F.when(F.col("brace"), "}").otherwise(""))
    pieces = parts.groupBy("file_path", "element").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("range", "place", text.alias("text"))))["text"], "").alias("text"),
        F.first("is_array").alias("is_array"),
        F.max("is_last").alias("is_last"),
    )
    first = F.col("element") == 0
    # What must stand around the elements of a piece; whatever lacks it is left as it is and does not parse.
    body = F.when(first, F.regexp_replace("text", r"\A\s*\[", "")).otherwise(F.col("text"))
    closed = F.when(F.col("is_last"), F.regexp_replace(body, r"(?:,\s*)?\]\s*\z", "")).otherwise(body)
    inner = F.when(first | closed.rlike(r"\A\s*\z"), closed).otherwise(F.regexp_replace(closed, r"\A\s*,", ""))
    whole = (~F.col("is_last") | body.rlike(r"\]\s*\z")) & (first | closed.rlike(r"\A\s*\z") | closed.rlike(r"\A\s*,"))
    listed = F.when(whole, elements(strict_json(F.concat(F.lit("["), inner, F.lit("]")))))
    single = strict_json(F.col("text"))
    one = F.when((top_level_type(F.col("text")) == "OBJECT") & single.isNotNull(), F.array(single))
    return pieces.select("file_path", F.when(F.col("is_array"), listed).otherwise(one).alias("docs"))
