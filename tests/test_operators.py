"""Operators on small tables built here, including NULL keys and repeated rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stardeck.operators import cdc, scd
from stardeck.operators.merge import WhenMatched, WhenNotMatched, merge, one_row_per_key
from stardeck.operators.sequence import assign_ids
from stardeck.session import run_dir, save_bucketed

from .conftest import rows_of

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
END = dt.datetime(9999, 12, 31)


def test_scd1_overwrite(spark):
    target = spark.createDataFrame(
        [(1, "a", "Chennai"), (2, "b", "Hyderabad"), (3, "c", "Bangalore")], "id bigint, name string, location string"
    )
    source = spark.createDataFrame([(1, "a", "Mumbai"), (4, "d", "Hyderabad"), (5, "e", "Pune")], target.schema)
    out = scd.scd1_overwrite(target, source, ["id"])
    got = sorted((r.id, r.location) for r in out.collect())
    assert got == [(1, "Mumbai"), (2, "Hyderabad"), (3, "Bangalore"), (4, "Hyderabad"), (5, "Pune")]
    again = scd.scd1_overwrite(out, source, ["id"])
    assert sorted(again.collect()) == sorted(out.collect())


def _history(spark):
    rows = [
        (1, "n1", "Bangalore"),
        (2, "n2", "Hyderabad"),
        (3, "n3", "Chennai"),
        (4, "n4", "Pune"),
    ]
    src = spark.createDataFrame(rows, "cust_id bigint, name string, address string").withColumn(
        "start_date", F.lit(T0).cast("timestamp_ntz")
    )
    return scd.scd2_initial(src, "cust_id", ["name", "address"], "start_date")


def test_scd2_history_and_staging(spark):
    history = _history(spark)
    source = spark.createDataFrame(
        [(1, "n1", "Hyderabad"), (2, "x2", "Bangalore"), (5, "n5", "Delhi"), (6, "n6", "Mumbai")],
        "cust_id bigint, name string, address string",
    ).withColumn("start_date", F.lit(T1).cast("timestamp_ntz"))
    staged = scd.scd2_stage_changes(history.where("status"), source, "cust_id", ["address"])
    assert sorted((r.merge_key, r.cust_id) for r in staged.collect() if r.merge_key is not None) == [
        (1, 1), (2, 2), (5, 5), (6, 6)
    ]
    assert sorted(r.cust_id for r in staged.collect() if r.merge_key is None) == [1, 2]
    out = scd.scd2_apply(history, source, "cust_id", ["address"], ["name", "address"], "start_date")
    got = sorted((r.cust_id, r.address, r.status, r.start_date, r.end_date) for r in out.collect())
    assert got == sorted([
        (1, "Bangalore", False, T0, T1),
        (1, "Hyderabad", True, T1, END),
        (2, "Hyderabad", False, T0, T1),
        (2, "Bangalore", True, T1, END),
        (3, "Chennai", True, T0, END),
        (4, "Pune", True, T0, END),
        (5, "Delhi", True, T1, END),
        (6, "Mumbai", True, T1, END),
    ])
    again = scd.scd2_apply(out, source, "cust_id", ["address"], ["name", "address"], "start_date")
    assert sorted(again.collect()) == sorted(out.collect())
    assert all(n == 1 for n in [r["count"] for r in again.where("status").groupBy("cust_id").count().collect()])


def test_scd2_null_is_no_change_and_closed_keys_stay_closed(spark):
    history = spark.createDataFrame(
        [(1, "a", "X", False, T0, T1), (2, "b", "Y", True, T0, END)],
        "cust_id bigint, name string, address string, status boolean, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    source = spark.createDataFrame(
        [(1, "a", "Z"), (2, "b", None)], "cust_id bigint, name string, address string"
    ).withColumn("start_date", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    out = scd.scd2_apply(history, source, "cust_id", ["address"], ["name", "address"], "start_date")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in history.collect())


def test_scd3_forms_differ_on_case(spark):
    target = spark.createDataFrame(
        [(1, "n", "Bangalore", None), (2, "m", "Pune", None)], "id bigint, name string, curr string, prev string"
    )
    source = spark.createDataFrame([(1, "n", "Chennai"), (2, "m2", "PUNE"), (3, "k", "Goa")], "id bigint, name string, loc string")
    guarded = {r.id: r for r in scd.scd3_apply(target, source, "id", "curr", "prev", "loc", ["name"]).collect()}
    assert (guarded[1].curr, guarded[1].prev) == ("Chennai", "Bangalore")
    assert (guarded[2].curr, guarded[2].prev, guarded[2].name) == ("Pune", None, "m")
    assert (guarded[3].curr, guarded[3].prev) == ("Goa", None)
    refresh = {
        r.id: r
        for r in scd.scd3_apply(target, source, "id", "curr", "prev", "loc", ["name"], refresh=True, ignore_case=False).collect()
    }
    assert (refresh[2].curr, refresh[2].prev, refresh[2].name) == ("PUNE", "Pune", "m2")


def test_merge_null_keys_never_match_and_delete(spark):
    target = spark.createDataFrame([(None, "t0"), (1, "t1"), (2, "t2")], "k bigint, v string")
    source = spark.createDataFrame([(None, "s0"), (1, "s1"), (2, "del"), (3, "s3")], "k bigint, v string")
    out = merge(
        target,
        source,
        ["k"],
        matched=[
            WhenMatched(update=None, condition=F.col("s.v") == "del"),
            WhenMatched(update={"v": F.col("s.v")}),
        ],
        not_matched=[WhenNotMatched(insert={"k": F.col("s.k"), "v": F.col("s.v")})],
    )
    assert sorted((r.k or -1, r.v) for r in out.collect()) == [(-1, "s0"), (-1, "t0"), (1, "s1"), (3, "s3")]


def _users(spark, rows):
    return spark.createDataFrame(rows, "userid bigint, username string, city string")


def test_capture_apply_law_and_net_changes(spark):
    a = _users(spark, [(1, "a", "X"), (2, "b", None), (3, "c", "Z"), (4, "d", "W")])
    b = _users(spark, [(1, "a", "x"), (2, "b", None), (4, "d", "W"), (5, "e", "V")])
    c = _users(spark, [(1, "a", "X"), (2, "b", "Q"), (4, "d", "W")])
    ab = cdc.capture(a, b, ["userid"])
    kinds = sorted((r.action, r.is_update, r.userid) for r in ab.collect())
    assert kinds == [("DELETE", False, 3), ("DELETE", True, 1), ("INSERT", False, 5), ("INSERT", True, 1)]
    assert sorted(cdc.apply_changes(a, ab, ["userid"]).collect()) == sorted(b.collect())
    assert sorted(cdc.apply_changes(cdc.apply_changes(a, ab, ["userid"]), ab, ["userid"]).collect()) == sorted(b.collect())
    batches = ab.withColumn("_version", F.lit(1)).unionByName(
        cdc.capture(b, c, ["userid"]).withColumn("_version", F.lit(2))
    )
    net = sorted(tuple(r) for r in cdc.net_changes(batches, ["userid"]).collect())
    assert net == sorted(tuple(r) for r in cdc.capture(a, c, ["userid"]).collect())
    backlog = {r.version: r for r in cdc.backlog(batches).collect()}
    assert (backlog[1].inserts, backlog[1].deletes, backlog[1].updates, backlog[1].total) == (1, 1, 1, 4)


def test_one_row_per_key_keeps_greatest_row(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", 5), (1, "a", 5), (2, None, 1)], "k bigint, x string, y bigint")
    assert sorted(tuple(r) for r in one_row_per_key(df, ["k"]).collect()) == [(1, "a", 5), (2, None, 1)]


def test_sequence_ids_are_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"), (F.col("id") % 3).alias("g"))
    out = assign_ids(df, [F.col("v").asc()], tempfile.mkdtemp() + "/ranged", start_after=1000, partitions=7)
    rows = sorted((r.seq_id, r.v) for r in out.collect())
    assert [s for s, _ in rows] == list(range(1001, 2001))
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from stardeck.operators.skew import salted_join

    # A third of the rows share key 1; key 7 has no parent; NULL keys never match.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    ).where(F.col("k").isNull() | (F.col("k") != 7))
    big = big.unionByName(spark.createDataFrame([(7, -1), (7, -1)], "k bigint, v bigint"))
    small = spark.range(0, 40).select(F.col("id").alias("pk"), (F.col("id") * 10).alias("w"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(small, big.k == small.pk, how)
        salted = salted_join(big, small, "k", "pk", how, salts=8)
        assert rows_of(salted.collect()) == rows_of(plain.collect()), how


def test_table_write_steps(spark):
    from stardeck.operators.tables import delete_where, insert_rows, insert_select, truncate, update_where

    table = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))], "id bigint, name string, day date")
    added = insert_rows(table, spark.createDataFrame([(2,)], "id int"))
    assert sorted((r.id, r.name) for r in added.collect()) == [(1, "a"), (2, None)]
    stamps = spark.createDataFrame([(3, "c", dt.datetime(2024, 2, 3, 4, 5))], "x bigint, y string, z timestamp_ntz")
    selected = insert_select(table, stamps)
    assert dict((r.id, r.day) for r in selected.collect())[3] == dt.date(2024, 2, 3)
    updated = update_where(selected, F.col("name") == "c", {"name": F.lit("C")}, flag="changed")
    assert sorted((r.name, r.changed) for r in updated.collect()) == [("C", True), ("a", False)]
    nulls = spark.createDataFrame([(1, None), (2, 0.5), (3, 2.0)], "id bigint, price double")
    assert sorted(r.id for r in delete_where(nulls, F.col("price") < 1).collect()) == [1, 3]
    assert truncate(table).count() == 0 and truncate(table).schema == table.schema


def test_merge_with_null_and_repeated_keys(spark):
    # Made up for the test: repeated target keys, NULL keys, deletes, guarded updates and inserts.
    target = spark.createDataFrame(
        [(None, "t0", 1), (1, "t1", 1), (2, "t2", 2), (3, "t3", 3), (3, "t3b", 3), (4, "t4", 4)],
        "k bigint, v string, n bigint",
    )
    source = spark.createDataFrame(
        [(None, "s0", 0), (1, "s1", 10), (2, "del", 20), (3, "s3", 30), (5, "s5", 50), (6, "skip", 60)],
        "k bigint, v string, n bigint",
    )
    matched = [
        WhenMatched(update=None, condition=F.col("s.v") == "del"),
        WhenMatched(update={"v": F.col("s.v"), "n": F.col("t.n") + F.col("s.n")}, condition=F.col("s.n") > 15),
    ]
    not_matched = [WhenNotMatched(insert={"k": F.col("s.k"), "v": F.col("s.v"), "n": F.col("s.n")}, condition=F.col("s.v") != "skip")]
    merged = merge(target, source, ["k"], matched, not_matched)
    got = sorted((r.k if r.k is not None else -1, r.v, r.n) for r in merged.collect())
    assert got == [(-1, "s0", 0), (-1, "t0", 1), (1, "t1", 1), (3, "s3", 33), (3, "s3", 33), (4, "t4", 4), (5, "s5", 50)]


def test_merge_keeps_unmatched_rows_of_a_checkpointed_target(spark):
    target = spark.createDataFrame([(10, "a"), (17, "b")], "k bigint, v string")
    target = target.withColumn("h", F.sha2(F.col("k").cast("string"), 256)).checkpoint()
    source = spark.createDataFrame([(11, "c", 2), (10, "z", 1)], "k bigint, v string, n int").persist()
    tonight = source.where("n = 2").select("k", "v", F.sha2(F.col("k").cast("string"), 256).alias("h"))
    out = merge(
        target,
        tonight,
        ["k"],
        [WhenMatched(update={"v": F.col("s.v")})],
        [WhenNotMatched(insert={"k": F.col("s.k"), "v": F.col("s.v"), "h": F.col("s.h")})],
    )
    assert sorted(r.k for r in out.collect()) == [10, 11, 17]
    source.unpersist()


def test_history_from_snapshots_null_and_case_rules(spark):
    from stardeck.operators.scd import scd2_from_snapshots

    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    rows = [
        (1, "u", "A", t[0]), (1, "u", None, t[1]), (1, "v", "a", t[2]), (1, "w", "a", t[3]),
        (2, "u", None, t[0]), (2, "u", "B", t[1]),
        (3, "u", "C", t[1]), (3, "u", "D", t[3]),
    ]
    snaps = spark.createDataFrame(rows, "id bigint, name string, city string, ts timestamp_ntz")
    got = sorted(
        (r.id, r.name, r.city, r.status, r.start_date, r.end_date)
        for r in scd2_from_snapshots(snaps, "id", "city", ["name", "city"], "ts").collect()
    )
    assert got == [
        (1, "u", "A", False, t[0], t[2]),
        (1, "v", "a", True, t[2], END),
        (2, "u", None, True, t[0], END),
        (3, "u", "C", False, t[1], t[3]),
        (3, "u", "D", True, t[3], END),
    ]


def test_capture_without_keys_round_trips_multisets(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "x string, y bigint")
    new = spark.createDataFrame([("a", 1), ("b", 3), (None, 3), ("c", 4)], "x string, y bigint")
    changes = cdc.capture_without_keys(old, new)
    got = sorted((r.action, r.x or "", r.y) for r in changes.collect())
    assert got == [("DELETE", "a", 1), ("DELETE", "b", 2), ("INSERT", "b", 3), ("INSERT", "c", 4)]
    deletes = changes.where("action = 'DELETE'").select("x", "y")
    inserts = changes.where("action = 'INSERT'").select("x", "y")
    assert rows_of(old.exceptAll(deletes).unionByName(inserts).collect()) == rows_of(new.collect())


def test_defaults_fill_only_omitted_columns(spark):
    from stardeck.operators.tables import with_defaults

    table = spark.createDataFrame([(7, None)], "n bigint, note string")
    filled = with_defaults(table, {"n": F.lit(0), "note": F.lit("-"), "day": F.lit(dt.date(2026, 7, 1))}).first()
    assert tuple(filled) == (7, None, dt.date(2026, 7, 1))


def test_changes_of_all_extracts_come_from_one_pass(spark):
    from stardeck.plans.user_history import change_batches

    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    # User 1 moves, 2 is missed once, 3 arrives late and repeats, 4 leaves.
    cities = {1: "AABB", 2: "C-CC", 3: "--DD", 4: "EE--"}
    rows = [(day, user, "u", city, None, None) for user, all_ in cities.items() for day, city in zip(days, all_) if city != "-"]
    rows.append(rows[-3])
    extracts = spark.createDataFrame(rows, "extract_ts timestamp_ntz, userid bigint, username string, city string, state string, email string")
    got = sorted((r["_version"], r.userid, r.action, r.is_update, r.city) for r in change_batches(extracts, days).collect())
    assert got == [
        (1, 2, "DELETE", False, "C"),
        (2, 1, "DELETE", True, "A"),
        (2, 1, "INSERT", True, "B"),
        (2, 2, "INSERT", False, "C"),
        (2, 3, "INSERT", False, "D"),
        (2, 4, "DELETE", False, "E"),
    ]


def test_merge_into_buckets_shuffles_the_source_only(spark, tmp_path):
    target = spark.range(4000).select(F.col("id").alias("k"), F.lit("old").alias("v")).repartition(8, "k")
    target = save_bucketed(target, run_dir(spark, "bucketed"), "k", 8)
    source = spark.range(3500, 4500).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        inserted = {"k": F.col("s.k"), "v": F.col("s.v")}
        merged = merge(target, source, ["k"], [WhenMatched(update={"v": F.col("s.v")})], [WhenNotMatched(insert=inserted)])
        # The three joins shuffle the source and what was matched of it, never the target.
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Bucketed: true") == 2 and plan.count("Exchange hashpartitioning") == 3
        again = save_bucketed(merged, run_dir(spark, "bucketed"), "k", 8)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(again.inputFiles()) <= 16
    assert {row.v: row["count"] for row in again.groupBy("v").count().collect()} == {"old": 3500, "new": 1000}
