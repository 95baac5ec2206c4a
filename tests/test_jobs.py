"""Laws that jobs without an exact SQL statement must keep, at sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stardeck.operators import cdc
from stardeck.plans import loading, sales_reports, star_schema, streams, tickets, user_history, weather
from stardeck.plans import monitoring
from stardeck.sources import delimited, landed

from .conftest import rows_of


def test_replayed_history_has_one_current_row_and_replay_is_idempotent(spark, sf001, tmp_path):
    ex = user_history.user_extracts(spark, sf001)
    stamps = user_history.extract_stamps(ex)
    history = user_history.replay_history(spark, ex, str(tmp_path / "h"))
    current = history.where("status").groupBy("userid").count()
    assert current.where("count > 1").count() == 0
    assert current.count() == ex.select("userid").distinct().count()
    again = user_history.apply_history(history, ex, stamps[-1])
    assert rows_of(again.collect()) == rows_of(history.collect())
    point = user_history.scd2_point_in_time(spark, sf001)
    assert point.count() == point.select("userid").distinct().count()


def test_net_changes_equal_first_to_last_capture(spark, sf001):
    ex = user_history.user_extracts(spark, sf001)
    stamps = user_history.extract_stamps(ex)
    want = cdc.capture(user_history.extract_state(ex, stamps[0]), user_history.extract_state(ex, stamps[-1]), ["userid"])
    assert rows_of(user_history.cdc_net_changes(spark, sf001).collect()) == rows_of(want.collect())


def test_streamed_changes_reach_the_last_extract(spark, sf001):
    ex = user_history.user_extracts(spark, sf001)
    last = user_history.extract_state(ex, user_history.extract_stamps(ex)[-1])
    got = streams.cdc_incremental(spark, sf001)
    assert rows_of(got.select(*last.columns).collect()) == rows_of(last.collect())


def test_gated_load_runs_only_with_changes(spark, sf001):
    report = {r.version: r for r in user_history.cdc_gated_load(spark, sf001).collect()}
    backlog = {r.version: r.total for r in user_history.cdc_backlog(spark, sf001).collect()}
    last = max(report)
    assert report[last].changes == 0 and report[last].ran is False
    for v, total in backlog.items():
        assert report[v].changes == total and report[v].ran == (total > 0)


def test_stream_ingest_matches_batch_loads(spark, sf001):
    lines = loading.ticket_lines(spark, sf001)
    got = {r.dataset: (r.loaded, r.rejected) for r in streams.stream_ingest_tickets(spark, sf001).collect()}
    for ds in tickets.DATASETS:
        result = landed.load(lines, ds)
        assert got[ds.name] == (result.loaded.count(), result.rejected.count()), ds.name


def test_stamped_append_ids_are_gap_free(spark, sf001):
    log = streams.stream_stamped_append(spark, sf001)
    sales = spark.read.parquet(os.path.join(sf001, "sales_stg.parquet"))
    n = sales.count()
    ids = sorted(r.seq_id for r in log.select("seq_id").collect())
    assert ids == list(range(1, n + 1))
    assert rows_of(log.select(*sales.columns).collect()) == rows_of(sales.collect())


def test_multi_hop_copies_each_row_once(spark, sf001):
    out = streams.stream_multi_hop(spark, sf001)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > 0


def test_csv_round_trip(spark, sf001, tmp_path):
    for ds in tickets.DATASETS:
        table = spark.read.parquet(os.path.join(sf001, f"{ds.table}.parquet"))
        if ds is tickets.VENUE:
            # Made up for the test: line breaks, quotes and delimiters inside a name.
            table = table.withColumn("venuename", F.concat(F.substring("venuename", 1, 50), F.lit('\n|"x"\r\n"')))
        folder = str(tmp_path / ds.name)
        delimited.write_delimited(table, folder, ds.delimiter)
        lines = delimited.read_lines(spark, folder, ds)
        back = landed.load(lines, ds).loaded.select(*ds.columns)
        keep = table
        for f in ds.fields:
            if f.max_len is not None:
                keep = keep.where(F.col(f.name).isNull() | (F.char_length(f.name) <= f.max_len))
            if f.kind == "text":
                keep = keep.withColumn(
                    f.name, F.when(F.col(f.name).isin("", "NULL", "null"), None).otherwise(F.col(f.name))
                )
        if not ds.skip_file_on_error:
            assert rows_of(back.collect()) == rows_of(keep.collect()), ds.name


def test_weather_export_round_trip(spark, sf001):
    typed = weather.shred(weather.observations(weather.weather_docs(spark, sf001)))
    cols = [c.split(" ")[0] for c in weather.TYPED_SCHEMA.split(", ")]
    back = weather.weather_export_roundtrip(spark, sf001)
    assert rows_of(back.select(*cols).collect()) == rows_of(typed.select(*cols).collect())


def test_approximate_distinct_buyers_within_five_percent(spark, sf001):
    sales = spark.read.parquet(os.path.join(sf001, "sales_stg.parquet"))
    exact = {r.eventid: r.n for r in sales.groupBy("eventid").agg(F.countDistinct("buyerid").alias("n")).collect()}
    approx = {r.eventid: r.buyers for r in sales_reports.approx_distinct_buyers_per_event(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_task_duration_quantiles_within_one_percent_rank(spark, sf001):
    runs = spark.read.parquet(os.path.join(sf001, "run_history.parquet")).where(
        "kind = 'TASK' AND completed_time IS NOT NULL"
    )
    secs = (F.unix_micros("completed_time") - F.unix_micros("scheduled_time")) / 1e6
    durations = {}
    for r in runs.select("name", secs.alias("d")).collect():
        durations.setdefault(r.name, []).append(r.d)
    for r in monitoring.approx_task_duration_quantiles(spark, sf001).collect():
        values = sorted(durations[r.name])
        n = len(values)
        assert r.runs == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, x in enumerate(values, start=1) if abs(x - v) < 1e-9]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_star_load_counts(spark, sf001):
    counts = {r.table_name: r.total_rows for r in star_schema.star_load(spark, sf001).collect()}
    lines = loading.ticket_lines(spark, sf001)
    for ds in tickets.DATASETS:
        loaded = landed.load(lines, ds).loaded
        assert counts[ds.table] == loaded.count()
        spec = next(t for t in tickets.STAR_TABLES if t.staging == ds.table)
        assert counts[spec.name] == loaded.select(spec.natural_id).distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        sales_reports.sales_by_category_month,
        sales_reports.approx_price_quantiles,
        star_schema.staging_orphan_ids,
        user_history.cdc_capture,
        weather.weather_typed_view,
        loading.load_events_files,
    ],
)
def test_plans_have_no_python_or_cartesian_nodes(spark, sf001, job, capsys):
    job(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_load_reconcile_balances(spark, sf001):
    rows = loading.load_reconcile(spark, sf001).collect()
    assert {r.dataset for r in rows} == {ds.name for ds in tickets.DATASETS}
    assert all(r.balanced for r in rows)
    events = next(r for r in rows if r.dataset == "events")
    assert events.files_skipped >= 1


def test_history_rebuild_equals_replay(spark, sf001, tmp_path):
    ex = user_history.user_extracts(spark, sf001)
    replayed = user_history.replay_history(spark, ex, str(tmp_path / "h"))
    rebuilt = user_history.scd2_history_rebuild(spark, sf001)
    assert rows_of(rebuilt.collect()) == rows_of(replayed.select(*rebuilt.columns).collect())


def test_reject_reason_summary_totals_match_rejects(spark, sf001):
    summary = loading.reject_reason_summary(spark, sf001).collect()
    rejects = loading.load_rejects(spark, sf001)
    assert sum(r.lines for r in summary) == rejects.count()
    per_dataset = {r.dataset: r["count"] for r in rejects.groupBy("dataset").count().collect()}
    for ds, n in per_dataset.items():
        assert sum(r.lines for r in summary if r.dataset == ds) == n


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_landed_file_selection_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(landed.load(loading.ticket_lines(spark, sf001), tickets.SALES).loaded, capsys)
    assert "StringStartsWith(file_path,stage/tickets/sales/)" in plan
    assert "StringEndsWith(file_path,.csv.gz)" in plan


def test_credit_window_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(monitoring.credit_usage_24h(spark, sf001), capsys)
    assert "GreaterThanOrEqual(start_time" in plan
    assert "ReadSchema: struct<warehouse_name:string,start_time:timestamp,credits_used:decimal(18,2)>" in plan


def test_extract_selection_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(user_history.cdc_capture(spark, sf001), capsys)
    assert "EqualTo(extract_ts" in plan


def test_outbox_keeps_earlier_notifications(spark, sf0001, tmp_path):
    from stardeck.plans.monitoring import alert_outbox

    outbox = str(tmp_path / "outbox")
    first = alert_outbox(spark, sf0001, outbox).count()
    assert first > 0 and alert_outbox(spark, sf0001, outbox).count() == 2 * first
