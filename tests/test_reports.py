"""Reports and jobs on small rows, and joins on heavy keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stardeck.operators.skew import heavy_keys, salted_join
from stardeck.plans import accounts, erasure, sales_reports

from .conftest import rows_of


def test_erased_users_are_gone_everywhere(spark, tmp_path):
    tables = {
        "one": spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "erase_id long, text string"),
        "two": spark.createDataFrame([(3, "d")], "erase_id long, text string"),
    }
    requests = spark.createDataFrame([(2,), (2,), (8,), (None,)], "userid long")
    report = erasure.erase_users(tables, requests, str(tmp_path / "first"))
    assert rows_of(report.collect()) == rows_of([("one", 4, 2, 1), ("two", 1, 0, 0)])
    assert {row.text for row in spark.read.parquet(str(tmp_path / "first/one")).collect()} == {"a", "c"}
    assert spark.read.parquet(str(tmp_path / "first/log/one")).columns == ["userid", "rows"]


def test_only_heavy_keys_are_repeated(spark):
    big = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    small = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    heavy = heavy_keys(big, ["k", "id"], rows_per_task=300)
    assert heavy == {"k": {7: 4}, "id": {}}
    plain = big.join(small, big["k"] == small["key"], "left")
    assert rows_of(salted_join(big, small, "k", "key", "left", heavy=heavy["k"]).collect()) == rows_of(plain.collect())
    assert heavy_keys(big.limit(0), ["k"]) == {"k": {}}


def test_accounts_are_linked_over_several_steps(spark):
    # Accounts made up for the test.
    rows = [
        (5, " A@x.org ", "(555) 010-0001"), (3, "a@X.org", None), (9, "b@x.org", "+1 555 010 0001"), (9, "c@x.org", "12"), (2, "C@x.org", ""),
        (7, "É@x.org", None), (8, "é@x.org", None), (1, None, None), (6, " ", "12"), (4, "  ", "12"), (None, "a@x.org", None),
    ]
    found = accounts.link_accounts(spark.createDataFrame(rows, "userid long, email string, phone string"))
    alone = {(n, n, 1) for n in (1, 4, 6, 7, 8)}
    assert rows_of(found.collect()) == rows_of([*alone, *((n, 2, 4) for n in (2, 3, 5, 9))])


def test_sales_reports_read_only_their_columns(spark, sf0001):
    plan = sales_reports.event_fill_rate(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "sales_stg" in line and "ReadSchema" in line]
    assert scans == ["struct<salesid:bigint,eventid:bigint,qtysold:bigint>"]


def test_many_small_events_are_counted_in_growing_sketches(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id % 1000 AS eventid", "id AS buyerid")
    rows.write.parquet(str(tmp_path / "sales_stg.parquet"))
    found = sales_reports.approx_distinct_buyers_per_event(spark, str(tmp_path))
    assert {row.buyers for row in found.collect()} == {3} and found.count() == 1000
    assert "hll_sketch_agg" in found._jdf.queryExecution().optimizedPlan().toString()
