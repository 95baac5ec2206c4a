"""Erase users who ask for it from every place that holds their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.functions.text import field_value, parse_bigint, split_delimited
from stardeck.plans import tickets
from stardeck.plans.user_history import replay_history
from stardeck.session import prepare, read_table, run_concurrently, run_dir, save


def user_places(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table that holds user data, with the user's id as ``erase_id``.

    In landed files it is the first field of a data line of any user file, also if
    the line would not load.
    """
    extracts = read_table(spark, root, "user_extracts")
    history = replay_history(spark, extracts, run_dir(spark, "history"))
    first = parse_bigint(field_value(split_delimited(F.col("line"), tickets.USERS.delimiter), 0))
    of_users = F.col("file_path").startswith(tickets.USERS.prefix) & (F.col("line_no") > 1)
    return {
        "users_stg": read_table(spark, root, "users_stg").withColumn("erase_id", F.col("userid")),
        "ticket_lines": read_table(spark, root, "ticket_lines").withColumn("erase_id", F.when(of_users, first)),
        "user_extracts": extracts.withColumn("erase_id", F.col("userid")),
        "user_history": history.withColumn("erase_id", F.col("userid")),
    }


def erase_users(places: dict[str, DataFrame], requests: DataFrame, folder: str) -> DataFrame:
    """Write every place without the users in ``requests.userid``; report what went.

    The new tables stand under ``folder`` by the name of their place. ``folder/log``
    keeps the erased ids by place, and no other data of the users. A row without
    an id stays.
    """
    ids = save(requests.select(F.col("userid").alias("erase_id")).where("erase_id is not null").distinct(), f"{folder}/requests")

    def erase(place: str) -> DataFrame:
        rows = places[place]
        # Rows without an id are most landed lines, and would meet in one task of the join.
        with_id, without = rows.where("erase_id is not null"), rows.where("erase_id is null")
        save(with_id.join(ids, "erase_id", "left_anti").unionByName(without).drop("erase_id"), f"{folder}/{place}")
        erased = with_id.groupBy("erase_id").count().join(ids, "erase_id", "left_semi")
        erased = save(erased.select(F.col("erase_id").alias("userid"), F.col("count").alias("rows")), f"{folder}/log/{place}")
        before = rows.agg(F.count(F.lit(1)).alias("rows_before"))
        gone = erased.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_erased"), F.count(F.lit(1)).alias("users_erased"))
        return before.crossJoin(gone).select(F.lit(place).alias("place"), "*")

    report = None
    for row in run_concurrently({place: (lambda place=place: erase(place)) for place in places}).values():
        report = row if report is None else report.unionByName(row)
    return report


def erase_requested(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Erase ``requests.userid`` from staging, landed files, extracts and the type 2 history."""
    return erase_users(user_places(prepare(spark), root), requests, run_dir(spark, "erasure"))
