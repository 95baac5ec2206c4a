"""Rows to JSON objects and arrays, and JSON-lines exports of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators.merge import one_row_per_key
from stardeck.plans.oracle_sql import one_per_key
from stardeck.plans.tickets import USER_FLAGS
from stardeck.session import prepare, read_table, run_dir
from stardeck.sources import documents as D

VENUE_COLUMNS = ("venueid", "venuename", "venuecity", "venuestate", "venueseats")


def venue_json_unload(spark: SparkSession, root: str) -> DataFrame:
    """Export venues as gzip JSON lines, one object per venue with NULL keys left out.

    Returns the exported objects read back from the files.
    """
    venues = read_table(prepare(spark), root, "venue_stg")
    folder = run_dir(spark, "venue-json")
    D.write_json_lines(venues.select(D.to_json_object(F.struct(*VENUE_COLUMNS)).alias("value")), folder)
    exported = spark.read.text(folder)
    return exported.select(
        F.get_json_object("value", "$.venueid").cast("bigint").alias("venueid"),
        F.col("value").alias("obj"),
    )


def users_row_to_object(spark: SparkSession, root: str) -> DataFrame:
    """Every user staging row as one JSON object keyed by column name."""
    users = read_table(prepare(spark), root, "users_stg")
    return users.select("userid", D.to_json_object(F.struct(*users.columns)).alias("obj"))


def user_likes_array(spark: SparkSession, root: str) -> DataFrame:
    """Each user's liked genres as an array in the fixed genre order."""
    users = read_table(prepare(spark), root, "users_stg")
    one = one_row_per_key(users.select("userid", *(flag for flag, _ in USER_FLAGS)), ["userid"])
    liked = F.array(*[F.when(F.col(flag), F.lit(genre)) for flag, genre in USER_FLAGS])
    return one.select("userid", F.array_compact(liked).alias("likes"))


# DuckDB statement of the same result, used by the tests as an oracle.
USER_LIKES_ARRAY_SQL = f"""
SELECT userid, list_filter([{", ".join(f"CASE WHEN {flag} THEN '{genre}' END" for flag, genre in USER_FLAGS)}],
  lambda x: x IS NOT NULL) AS likes
FROM {one_per_key("users_stg", "userid", [flag for flag, _ in USER_FLAGS])}
"""
