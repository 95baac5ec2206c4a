"""Change-feed streaming: version order, split versions and replays."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stardeck.operators import cdc
from stardeck.streaming import changes
from stardeck.streaming.batches import run_available

DDL = "userid bigint, city string"
FEED_DDL = f"action string, is_update boolean, {DDL}, _version bigint"


def test_split_versions_apply_in_order(spark, tmp_path):
    base = str(tmp_path)
    states = [
        spark.createDataFrame([(1, "A"), (2, "X"), (3, "Q")], DDL),
        spark.createDataFrame([(1, "B"), (2, "X"), (4, "N")], DDL),
        spark.createDataFrame([(1, "C"), (4, "N")], DDL),
    ]
    changes.seed_state(states[0], f"{base}/states")
    for v in (1, 2):
        batch = cdc.capture(states[v - 1], states[v], ["userid"]).withColumn("_version", F.lit(v).cast("bigint"))
        changes.publish_changes(batch.repartition(3), f"{base}/feed")
    query = changes.start_change_apply(
        spark, f"{base}/feed", FEED_DDL, f"{base}/states", DDL, ["userid"], f"{base}/cp", max_files_per_trigger=1
    )
    run_available(query)
    final = sorted(tuple(r) for r in changes.current_state(spark, f"{base}/states", DDL).collect())
    assert final == [(1, "C"), (4, "N")]
    again = changes.start_change_apply(spark, f"{base}/feed", FEED_DDL, f"{base}/states", DDL, ["userid"], f"{base}/cp")
    run_available(again)
    assert sorted(tuple(r) for r in changes.current_state(spark, f"{base}/states", DDL).collect()) == final


def test_folded_changes_equal_one_version_after_the_other(spark):
    # Random changes, also such that no capture would write, like inserts of rows that exist.
    rng = random.Random(3)
    kinds = [("INSERT", False), ("DELETE", False), ("INSERT", True)]
    feed = [(*rng.choice(kinds), key, f"v{version}", version) for key in range(60) for version in range(5) if rng.random() < 0.6]
    feed += [("DELETE", True, row[2], "old", row[4]) for row in feed if row[:2] == ("INSERT", True)]
    batch = spark.createDataFrame(feed, FEED_DDL)
    table = start = spark.createDataFrame([(key, "start") for key in range(0, 60, 2)], DDL)
    for version in range(5):
        table = cdc.apply_changes(table, batch.where(F.col("_version") == version).drop("_version"), ["userid"]).checkpoint()
    once = cdc.apply_changes(start, cdc.fold_changes(batch, ["userid"]), ["userid"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, table.collect()))


def test_a_batch_delivered_again_changes_nothing(spark, tmp_path):
    states = str(tmp_path)
    changes.seed_state(spark.createDataFrame([(1, "A"), (2, "X")], DDL), states)
    batch = spark.createDataFrame([("DELETE", False, 2, "X", 1), ("INSERT", False, 3, "N", 1), ("INSERT", True, 1, "B", 2)], FEED_DDL)
    handle = changes._apply_batch(states, ["userid"], DDL)
    for _ in range(2):
        handle(batch, 0)
        assert sorted(map(tuple, changes.current_state(spark, states, DDL).collect())) == [(1, "B"), (3, "N")]
