"""Change tracking on stored rows, and the repair of keys whose parent came late."""

from __future__ import annotations

from pyspark.sql import functions as F

from stardeck.operators import tracking
from stardeck.plans import star_schema


def test_changes_are_net_per_stored_row(spark):
    table = tracking.track(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "D")], "id int, v string"))
    new = spark.createDataFrame([(5, "e"), (6, "f"), (2, "b")], "id int, v string")
    table = table.unionByName(tracking.appended(table, new))
    table = tracking.update_tracked(table, F.col("id").isin(1, 4, 5), {"v": F.upper("v")})
    table = tracking.delete_tracked(table, F.col("v").isin("b", "f"))
    found = sorted(map(tuple, tracking.changes(table).collect()))
    update = [("DELETE", True, 1, "a"), ("INSERT", True, 1, "A")]
    assert found == sorted([*update, *update, ("DELETE", False, 2, "b"), ("INSERT", False, 5, "E")])


def test_key_repair_report_adds_up(spark, sf0001):
    rows = star_schema.fact_key_repair(spark, sf0001).collect()
    assert len(rows) == 11
    assert all(r.null_before == r.filled + r.null_after and r.filled >= 0 for r in rows)
