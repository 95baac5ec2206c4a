"""Alerts and run history over metering and task/alert run tables.

Alert conditions are DataFrames; an alert fires when its condition has a row.
Instead of sending email, a firing alert appends a notification row to an
outbox table. Check times are parameters, never the wall clock, so reruns give
the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.functions.time import parse_instant
from stardeck.operators.running import with_running_sum
from stardeck.session import prepare, read_table, run_dir

UTC = dt.timezone.utc
CREDIT_CHECK_AT = dt.datetime(2026, 6, 30, 1, 30, tzinfo=UTC)
NEW_ROWS_CHECK_AT = dt.datetime(2026, 6, 30, 12, 0, tzinfo=UTC)
CREDIT_LIMIT = 10
OUTBOX_CHANNEL = "email"
OUTBOX_RECIPIENT = "ops@example.invalid"
# Alert name, subject and body of each notification the outbox can receive.
ALERT_MESSAGES = {
    "credit_usage_alert": (
        "Email Alert: Excessive warehouse usage!",
        "Warehouse usage exceeds 10 credits in the past 24 hours",
    ),
    "alert_new_rows": (
        "Email Alert: Sales Table Upsert",
        "New rows have been inserted in the sales table",
    ),
}
TASK_HISTORY_NAME = "tickets_ingest_task"
TASK_HISTORY_START = "2026-06-20 01:28:32.776 -0530"
TASK_HISTORY_END = "2026-06-25 11:35:32.776 -0530"
TASK_HISTORY_LIMIT = 100
RUN_STATES = ("SUCCEEDED", "FAILED", "SKIPPED", "CANCELLED")


def _instant(ts: dt.datetime) -> Column:
    return F.lit(ts.astimezone(UTC).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz").cast(
        "timestamp"
    )


def trailing_window_sum(
    df: DataFrame, key: str, value: str, ts: str, hours: int, as_of: dt.datetime, out: str
) -> DataFrame:
    """Sum of ``value`` per ``key`` over rows at most ``hours`` hour boundaries
    before ``as_of``; rows after ``as_of`` count too (no upper bound).

    The window is written as a plain lower bound on ``ts`` so it reaches the
    Parquet scan: ``ts >= trunc_hour(as_of) - hours``.
    """
    floor = as_of.astimezone(UTC).replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=hours)
    return (
        df.where(F.col(ts) >= _instant(floor))
        .groupBy(key)
        .agg(F.sum(value).alias(out))
    )


def metering(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "metering_history")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "run_history")


def credit_usage(spark: SparkSession, root: str, as_of: dt.datetime = CREDIT_CHECK_AT) -> DataFrame:
    return trailing_window_sum(
        metering(spark, root), "warehouse_name", "credits_used", "start_time", 24, as_of, "credits"
    )


def credit_usage_24h(spark: SparkSession, root: str) -> DataFrame:
    """Credits per warehouse over the trailing 24 hour boundaries, largest first."""
    return credit_usage(spark, root).orderBy(F.desc("credits"), "warehouse_name")


def credit_usage_alert(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses over the credit limit in the trailing 24 hours."""
    return (
        credit_usage(spark, root)
        .where(F.col("credits") > CREDIT_LIMIT)
        .orderBy(F.desc("credits"), "warehouse_name")
    )


def last_successful_check(run_history: DataFrame, alert: str, until: dt.datetime) -> str | None:
    """The latest scheduled time of a successful run of ``alert`` before ``until``."""
    return (
        run_history.where(
            (F.col("name") == alert)
            & (F.col("kind") == "ALERT")
            & F.col("state").isin("TRIGGERED", "CONDITION_FALSE")
            & (F.col("scheduled_time") < _instant(until))
        )
        .agg(F.max("scheduled_time").cast("string"))
        .first()[0]
    )


def rows_between(
    df: DataFrame, ts: str, since: str | None, until: dt.datetime, half_open: bool = False
) -> DataFrame:
    """Rows stamped in ``[since, until]``, both ends included; ``since`` is a UTC time
    as text, and None means no lower bound. The zoneless stamp is read as UTC wall time.

    Inclusive bounds put a row stamped exactly on a check time into both
    neighbouring checks; ``half_open`` uses ``[since, until)`` so every row
    falls in exactly one check.
    """
    stamp = F.col(ts)
    limit = _instant(until).cast("timestamp_ntz")
    upper = stamp < limit if half_open else stamp <= limit
    # A plain value, so that both bounds reach the scan.
    return df.where(upper if since is None else upper & (stamp >= F.lit(since).cast("timestamp_ntz")))


def new_sales_alert(spark: SparkSession, root: str, until: dt.datetime = NEW_ROWS_CHECK_AT) -> DataFrame:
    """Sales stamped between the alert's last successful check and this one."""
    sales = read_table(prepare(spark), root, "sales_stg")
    since = last_successful_check(runs(spark, root), "alert_new_rows", until)
    return rows_between(sales, "saletime", since, until)


def message_columns(alert: str) -> list[Column]:
    """The columns of an outbox row before its time."""
    subject, body = ALERT_MESSAGES[alert]
    return [
        F.lit(alert).alias("alert_name"),
        F.lit(OUTBOX_CHANNEL).alias("channel"),
        F.lit(OUTBOX_RECIPIENT).alias("recipient"),
        F.lit(subject).alias("subject"),
        F.lit(body).alias("body"),
    ]


def notification(condition: DataFrame, alert: str, fired_at: dt.datetime) -> DataFrame:
    """One outbox row when ``condition`` has a row, none otherwise."""
    return condition.select(*message_columns(alert), _instant(fired_at).alias("fired_at")).limit(1)


def alert_outbox(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Check both alerts and append a notification per firing alert to the outbox.

    ``outbox`` is the folder of a lasting table; earlier notifications stay in
    it. Without one, a new table is started.
    """
    fired = notification(credit_usage_alert(spark, root), "credit_usage_alert", CREDIT_CHECK_AT).unionByName(
        notification(new_sales_alert(spark, root), "alert_new_rows", NEW_ROWS_CHECK_AT)
    )
    outbox = outbox or run_dir(spark, "outbox")
    fired.write.mode("append").parquet(outbox)
    return spark.read.parquet(outbox)


def credit_check_times(metering: DataFrame, until: dt.datetime) -> DataFrame:
    """Daily check times up to ``until`` at which some warehouse was over the credit limit.

    Each row of use is given to the checks that see it: it has ended by then and
    starts within the trailing 24 hours. An hour of use belongs to one or two
    checks, so one aggregation replays them all.
    """
    at = dt.timedelta(hours=CREDIT_CHECK_AT.hour, minutes=CREDIT_CHECK_AT.minute)
    window = dt.timedelta(hours=24 - CREDIT_CHECK_AT.hour)
    first = F.to_date(F.col("end_time") - at + dt.timedelta(days=1) - dt.timedelta(microseconds=1))
    last = F.to_date(F.col("start_time") + window)
    days = F.when(first <= last, F.sequence(first, last))
    return (
        metering.select("warehouse_name", "credits_used", F.explode(days).alias("day"))
        .withColumn("fired_at", F.col("day").cast("timestamp") + at)
        .where(F.col("fired_at") <= _instant(until))
        .groupBy("fired_at", "warehouse_name")
        .agg(F.sum("credits_used").alias("credits"))
        .where(F.col("credits") > CREDIT_LIMIT)
        .select("fired_at")
        .distinct()
    )


def new_sales_check_times(sales: DataFrame, until: dt.datetime) -> DataFrame:
    """Full minutes up to ``until`` with a sale since the minute before, both ends included.

    A sale stamped exactly on a full minute fires that check and the next.
    """
    stamp = F.col("saletime").cast("timestamp")
    minute = F.date_trunc("minute", stamp)
    after = minute + dt.timedelta(minutes=1)
    checks = F.when(stamp == minute, F.array(minute, after)).otherwise(F.array(after))
    return (
        sales.where(F.col("saletime").isNotNull())
        .select(F.explode(checks).alias("fired_at"))
        .where(F.col("fired_at") <= _instant(until))
        .distinct()
    )


def alert_schedule_replay(
    spark: SparkSession, root: str, until: dt.datetime = NEW_ROWS_CHECK_AT, outbox: str | None = None
) -> DataFrame:
    """Replay every scheduled check of both alerts and append what fires to the outbox.

    ``outbox`` is the folder of a lasting table, as for :func:`alert_outbox`.
    """
    fired = {
        "credit_usage_alert": credit_check_times(metering(spark, root), until),
        "alert_new_rows": new_sales_check_times(read_table(spark, root, "sales_stg"), until),
    }
    outbox = outbox or run_dir(spark, "outbox")
    for alert, times in fired.items():
        times.select(*message_columns(alert), "fired_at").write.mode("append").parquet(outbox)
    return spark.read.parquet(outbox)


def run_history_window(
    run_history: DataFrame, task_name: str, range_start: str, range_end: str, limit: int
) -> DataFrame:
    """A task's runs between two instants given as text with offsets, newest first."""
    lo, hi = parse_instant(range_start), parse_instant(range_end)
    return (
        run_history.where(
            (F.col("name") == task_name)
            & (F.col("kind") == "TASK")
            & (F.col("scheduled_time") >= lo)
            & (F.col("scheduled_time") <= hi)
        )
        .orderBy(F.desc("scheduled_time"), F.asc("query_id"))
        .limit(limit)
        .select("query_id", "name", "state", "scheduled_time", "completed_time", "error_message")
    )


def task_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The ingest task's runs in a five-day range, newest first, up to 100."""
    return run_history_window(
        runs(spark, root), TASK_HISTORY_NAME, TASK_HISTORY_START, TASK_HISTORY_END, TASK_HISTORY_LIMIT
    )


ALERT_RUN_COLUMNS = ("query_id", "name", "condition", "state", "completed_time")


def alert_runs_latest(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently completed alert runs."""
    return (
        runs(spark, root)
        .where((F.col("kind") == "ALERT") & F.col("completed_time").isNotNull())
        .orderBy(F.desc("completed_time"), F.asc("query_id"))
        .limit(n)
        .select(*ALERT_RUN_COLUMNS)
    )


def alert_runs_past_hour(spark: SparkSession, root: str, as_of: dt.datetime = NEW_ROWS_CHECK_AT) -> DataFrame:
    """Alert runs completed within the hour before ``as_of``."""
    return (
        runs(spark, root)
        .where((F.col("kind") == "ALERT") & (F.col("completed_time") > _instant(as_of - dt.timedelta(hours=1))))
        .select(*ALERT_RUN_COLUMNS)
    )


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Task runs per task and UTC day by outcome, with the success share."""
    counts = (
        runs(spark, root)
        .where(F.col("kind") == "TASK")
        .groupBy("name", F.to_date("scheduled_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            *[F.count(F.when(F.col("state") == s, 1)).alias(s.lower()) for s in RUN_STATES],
        )
    )
    decided = F.col("runs") - F.col("skipped")
    return counts.withColumn(
        "success_share",
        F.when(decided != 0, F.col("succeeded").cast("double") / decided.cast("double")),
    )


def run_outages(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs of every task and alert, grouped from the first failure to the next success.

    An outage and the success that ends it have the same number of successes
    before them. That number is summed up day by day, as one task may hold a
    quarter of all runs.
    """
    runs = read_table(prepare(spark), root, "run_history")
    failed = F.col("state").isin("FAILED", "CONDITION_FAILED", "ACTION_FAILED")
    succeeded = F.col("state").isin("SUCCEEDED", "TRIGGERED", "CONDITION_FALSE")
    runs = runs.where(failed | succeeded).select(
        "kind", "name", "query_id", "scheduled_time", "error_message", failed.alias("failed"),
        succeeded.cast("long").alias("success"), F.to_date("scheduled_time").alias("day"),
    )
    runs = with_running_sum(runs, "success", ["kind", "name"], "day", ["scheduled_time", "query_id"])
    first = F.min(F.when(F.col("failed"), F.struct("scheduled_time", "query_id", "error_message"))).alias("first")
    outages = runs.groupBy("kind", "name", (F.col("success_sum") - F.col("success")).alias("before")).agg(
        first,
        F.max(F.when(F.col("failed"), F.col("scheduled_time"))).alias("last_failure_at"),
        F.max(F.when(~F.col("failed"), F.col("scheduled_time"))).alias("recovered_at"),
        F.count_if("failed").alias("failures"),
    )
    return outages.where("failures > 0").select(
        "first.query_id", "kind", "name", F.col("first.scheduled_time").alias("started_at"), "last_failure_at", "recovered_at",
        "failures", F.col("first.error_message").alias("first_error"),
    )


def latest_run_per_task(spark: SparkSession, root: str) -> DataFrame:
    """Each task's and alert's latest run (ties: largest query_id)."""
    run = F.struct("kind", "query_id", "state", "scheduled_time", "completed_time")
    return (
        runs(spark, root)
        .groupBy("name")
        .agg(F.max_by(run, F.struct("scheduled_time", "query_id")).alias("r"))
        .select("name", "r.kind", "r.query_id", "r.state", "r.scheduled_time", "r.completed_time")
    )


def credit_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Credits per warehouse and UTC day, split into compute and cloud services."""
    return (
        metering(spark, root)
        .groupBy("warehouse_name", F.to_date("start_time").alias("day"))
        .agg(
            F.sum("credits_used").alias("credits"),
            F.sum("credits_used_compute").alias("compute"),
            F.sum("credits_used_cloud_services").alias("cloud_services"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def approx_task_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile run duration per task, in seconds."""
    seconds = (F.unix_micros("completed_time") - F.unix_micros("scheduled_time")).cast("double") / 1e6
    return (
        runs(spark, root)
        .where((F.col("kind") == "TASK") & F.col("completed_time").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.percentile_approx(seconds, [0.5, 0.95], 10000).alias("q"),
        )
        .select("name", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# DuckDB statements of the same results, used by the tests as an independent
# oracle over the same tables (timestamps with zone are read in UTC).
CREDIT_USAGE_24H_SQL = """
SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(28,2)) AS credits
FROM metering_history
WHERE date_diff('hour', date_trunc('hour', timezone('UTC', start_time)), TIMESTAMP '2026-06-30 01:00:00') <= 24
GROUP BY warehouse_name
ORDER BY credits DESC
"""

CREDIT_USAGE_ALERT_SQL = """
SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(28,2)) AS credits
FROM metering_history
WHERE date_diff('hour', date_trunc('hour', timezone('UTC', start_time)), TIMESTAMP '2026-06-30 01:00:00') <= 24
GROUP BY warehouse_name
HAVING sum(credits_used) > 10
ORDER BY credits DESC
"""

NEW_SALES_ALERT_SQL = """
WITH bound AS (
  SELECT max(timezone('UTC', scheduled_time)) AS since FROM run_history
  WHERE name = 'alert_new_rows' AND kind = 'ALERT' AND state IN ('TRIGGERED', 'CONDITION_FALSE')
    AND timezone('UTC', scheduled_time) < TIMESTAMP '2026-06-30 12:00:00')
SELECT s.* FROM sales_stg s, bound
WHERE s.saletime <= TIMESTAMP '2026-06-30 12:00:00' AND (bound.since IS NULL OR s.saletime >= bound.since)
"""

TASK_RUN_HISTORY_SQL = """
SELECT query_id, name, state, scheduled_time, completed_time, error_message
FROM run_history
WHERE name = 'tickets_ingest_task' AND kind = 'TASK'
  AND scheduled_time BETWEEN TIMESTAMPTZ '2026-06-20 01:28:32.776-05:30' AND TIMESTAMPTZ '2026-06-25 11:35:32.776-05:30'
ORDER BY scheduled_time DESC, query_id
LIMIT 100
"""

ALERT_RUNS_LATEST_SQL = """
SELECT query_id, name, condition, state, completed_time FROM run_history
WHERE kind = 'ALERT' AND completed_time IS NOT NULL
ORDER BY completed_time DESC, query_id
LIMIT 10
"""

ALERT_RUNS_PAST_HOUR_SQL = """
SELECT query_id, name, condition, state, completed_time FROM run_history
WHERE kind = 'ALERT' AND completed_time > TIMESTAMPTZ '2026-06-30 11:00:00+00:00'
"""

TASK_FAILURE_SUMMARY_SQL = """
SELECT name, CAST(timezone('UTC', scheduled_time) AS DATE) AS day,
  count(*) AS runs,
  count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
  count(*) FILTER (WHERE state = 'FAILED') AS failed,
  count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
  count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
  CASE WHEN count(*) - count(*) FILTER (WHERE state = 'SKIPPED') = 0 THEN NULL
       ELSE CAST(count(*) FILTER (WHERE state = 'SUCCEEDED') AS DOUBLE)
            / (count(*) - count(*) FILTER (WHERE state = 'SKIPPED')) END AS success_share
FROM run_history WHERE kind = 'TASK'
GROUP BY 1, 2
"""

LATEST_RUN_PER_TASK_SQL = """
SELECT name, kind, query_id, state, scheduled_time, completed_time FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY scheduled_time DESC, query_id DESC) AS rn
  FROM run_history) WHERE rn = 1
"""

CREDIT_USAGE_DAILY_SQL = """
SELECT warehouse_name, CAST(timezone('UTC', start_time) AS DATE) AS day,
  CAST(sum(credits_used) AS DECIMAL(28,2)) AS credits,
  CAST(sum(credits_used_compute) AS DECIMAL(28,2)) AS compute,
  CAST(sum(credits_used_cloud_services) AS DECIMAL(28,2)) AS cloud_services,
  count(*) AS hours
FROM metering_history GROUP BY 1, 2
"""

ALERT_SCHEDULE_REPLAY_SQL = f"""
WITH credit_checks AS (
  SELECT CAST(d AS TIMESTAMP) + INTERVAL 90 MINUTE AS check_time
  FROM (SELECT unnest(generate_series(
    (SELECT min(start_time AT TIME ZONE 'UTC')::DATE FROM metering_history), DATE '2026-06-30', INTERVAL 1 DAY)) AS d)
), sale_checks AS (
  SELECT date_trunc('minute', saletime) + INTERVAL 1 MINUTE AS check_time FROM sales_stg WHERE saletime IS NOT NULL
  UNION SELECT saletime FROM sales_stg WHERE saletime = date_trunc('minute', saletime)
), fired AS (
  SELECT DISTINCT 'credit_usage_alert' AS alert_name, check_time FROM (
    SELECT check_time, warehouse_name FROM credit_checks JOIN metering_history
      ON end_time AT TIME ZONE 'UTC' <= check_time
      AND start_time AT TIME ZONE 'UTC' >= date_trunc('hour', check_time) - INTERVAL 24 HOUR
    GROUP BY check_time, warehouse_name HAVING sum(credits_used) > {CREDIT_LIMIT})
  UNION ALL SELECT 'alert_new_rows', check_time FROM sale_checks
)
SELECT alert_name, '{OUTBOX_CHANNEL}' AS channel, '{OUTBOX_RECIPIENT}' AS recipient,
  CASE alert_name {" ".join(f"WHEN '{a}' THEN '{m[0]}'" for a, m in ALERT_MESSAGES.items())} END AS subject,
  CASE alert_name {" ".join(f"WHEN '{a}' THEN '{m[1]}'" for a, m in ALERT_MESSAGES.items())} END AS body,
  check_time AS fired_at
FROM fired WHERE check_time <= TIMESTAMP '2026-06-30 12:00:00'
"""

RUN_OUTAGES_SQL = """
WITH runs AS (
  SELECT *, state IN ('FAILED', 'CONDITION_FAILED', 'ACTION_FAILED') AS failed FROM run_history
  WHERE state IN ('FAILED', 'CONDITION_FAILED', 'ACTION_FAILED', 'SUCCEEDED', 'TRIGGERED', 'CONDITION_FALSE')
), placed AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS successes,
    min(scheduled_time) FILTER (WHERE NOT failed) OVER (
      PARTITION BY kind, name ORDER BY scheduled_time, query_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovery
  FROM runs WINDOW w AS (PARTITION BY kind, name ORDER BY scheduled_time, query_id ROWS UNBOUNDED PRECEDING)
)
SELECT arg_min(query_id, (scheduled_time, query_id)) AS query_id, kind, name, min(scheduled_time) AS started_at,
  max(scheduled_time) AS last_failure_at, min(recovery) AS recovered_at, count(*) AS failures,
  first(error_message ORDER BY scheduled_time, query_id) AS first_error
FROM placed WHERE failed GROUP BY kind, name, successes
"""
