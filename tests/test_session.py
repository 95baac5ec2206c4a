"""Work folders and writes that never overwrite what they read."""

from __future__ import annotations

import pytest

from stardeck.session import prepare, run_concurrently, run_dir, save, work_dir


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = work_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/"))


def test_save_refuses_an_existing_folder(spark, tmp_path):
    path = str(tmp_path / "t")
    df = save(spark.range(3), path)
    with pytest.raises(Exception):
        save(df.where("id > 0"), path)
    assert df.count() == 3


def test_run_concurrently_returns_every_result(spark):
    out = run_concurrently({str(i): (lambda i=i: spark.range(i).count()) for i in range(5)})
    assert out == {str(i): i for i in range(5)}


def test_register_tables_for_sql(spark, sf001):
    from stardeck.plans.tickets import STAGING_TABLES
    from stardeck.session import register_tables

    register_tables(spark, sf001, STAGING_TABLES)
    n = spark.sql("SELECT count(*) AS n FROM sales_stg s JOIN events_stg e USING (eventid)").first().n
    assert n > 0


def test_a_small_file_of_many_ids_is_not_broadcast_for_its_size_on_disk(spark, tmp_path):
    prepare(spark)
    spark.range(2_000_000).selectExpr("id % 1000000 AS id").coalesce(1).write.parquet(str(tmp_path / "ids"))
    ids = spark.read.parquet(str(tmp_path / "ids"))
    size = ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)) >= 2_000_000 * 8
