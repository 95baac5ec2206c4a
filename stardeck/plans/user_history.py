"""User dimension maintenance from daily full extracts.

``user_extracts`` holds several full extracts of the user base, one
``extract_ts`` per extract. Extract *k* is the set of rows with the *k*-th
smallest distinct ``extract_ts``. The jobs here keep a user table by reload
(type 0), overwrite (type 1), history (type 2) and previous value (type 3),
and capture, collapse, count and apply the changes between extracts.

The list of extract stamps (one per daily extract) is the only thing brought
to the driver; each extract is then read with a pushed-down filter on its stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardeck.operators import cdc, scd
from stardeck.operators.merge import one_row_per_key
from stardeck.plans.oracle_sql import one_per_key
from stardeck.session import prepare, read_table, run_dir, save

USER_COLUMNS = ("userid", "username", "city", "state", "email")
KEY = "userid"
POINT_IN_TIME = dt.datetime(2026, 6, 5, 12, 0, 0)


def user_extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "user_extracts")


def extract_stamps(extracts: DataFrame) -> list[dt.datetime]:
    """The distinct extract stamps in ascending order."""
    return [r[0] for r in extracts.select("extract_ts").distinct().orderBy("extract_ts").collect()]


def _at(ts: dt.datetime):
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_rows(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    """Every row of the extract stamped ``ts``, repeats kept, without the stamp."""
    return extracts.where(F.col("extract_ts") == _at(ts)).select(*USER_COLUMNS)


def extract_state(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    """One row per userid of the extract stamped ``ts`` (repeats count once)."""
    return one_row_per_key(extract_rows(extracts, ts), [KEY])


def _first_two(spark: SparkSession, root: str) -> tuple[DataFrame, dt.datetime, dt.datetime]:
    ex = user_extracts(spark, root)
    stamps = extract_stamps(ex)
    if len(stamps) < 2:
        raise ValueError("need at least two extracts")
    return ex, stamps[0], stamps[1]


def scd0_reload(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """Type 0: the table holding extract 1 after reloading the last extract."""
    ex = user_extracts(spark, root)
    stamps = extract_stamps(ex)
    folder = run_dir(spark, "scd0")
    table = save(extract_rows(ex, stamps[0]), f"{folder}/v1")
    return save(scd.scd0_reload(table, extract_rows(ex, stamps[-1]), mode), f"{folder}/v2")


def scd1_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Type 1: extract 1 overwritten by extract 2 on userid."""
    ex, t1, t2 = _first_two(spark, root)
    merged = scd.scd1_overwrite(extract_state(ex, t1), extract_state(ex, t2), [KEY])
    return save(merged, run_dir(spark, "scd1"))


def _history_source(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    return extract_state(extracts, ts).withColumn("start_date", _at(ts))


def initial_history(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    return scd.scd2_initial(
        _history_source(extracts, ts).select(KEY, "username", "city", "start_date"),
        KEY,
        ["username", "city"],
        "start_date",
    )


def scd2_stage_changes(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 merge input for extract 2 against the history holding extract 1."""
    ex, t1, t2 = _first_two(spark, root)
    current = initial_history(ex, t1).where("status")
    source = _history_source(ex, t2)
    return scd.scd2_stage_changes(current, source, KEY, ["city"])


def apply_history(history: DataFrame | None, extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    """The type 2 history after applying the extract stamped ``ts``."""
    if history is None:
        return initial_history(extracts, ts)
    source = _history_source(extracts, ts).select(KEY, "username", "city", "start_date")
    return scd.scd2_apply(history, source, KEY, ["city"], ["username", "city"], "start_date")


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2: the history holding extract 1 after applying extract 2."""
    ex, t1, t2 = _first_two(spark, root)
    folder = run_dir(spark, "scd2")
    history = save(initial_history(ex, t1), f"{folder}/v1")
    return save(apply_history(history, ex, t2), f"{folder}/v2")


def replay_history(spark: SparkSession, extracts: DataFrame, folder: str) -> DataFrame:
    """Apply every extract in stamp order, writing the history after each one."""
    history = None
    for k, ts in enumerate(extract_stamps(extracts), start=1):
        history = save(apply_history(history, extracts, ts), f"{folder}/v{k}")
    return history


def scd2_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The full type 2 history built from all extracts in time order."""
    return replay_history(spark, user_extracts(spark, root), run_dir(spark, "scd2-replay"))


def scd2_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The full type 2 history rebuilt from all extracts in one pass, without a loop.

    Gives the same history as applying the extracts one by one; suited to
    rebuilding years of daily extracts at once.
    """
    ex = user_extracts(spark, root)
    snapshots = one_row_per_key(ex.select("extract_ts", KEY, "username", "city"), ["extract_ts", KEY])
    return scd.scd2_from_snapshots(snapshots, KEY, "city", ["username", "city"], "extract_ts")


def scd2_point_in_time(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """Each user's version valid at ``at``, from the full type 2 history.

    The history comes from the one-pass rebuild, which equals the replay of
    every extract in order.
    """
    history = scd2_history_rebuild(spark, root)
    return scd.as_of(history, at).select(KEY, "username", "city", "start_date")


def _scd3(spark: SparkSession, root: str, refresh: bool, ignore_case: bool) -> DataFrame:
    ex, t1, t2 = _first_two(spark, root)
    target = extract_state(ex, t1).select(
        KEY,
        "username",
        F.col("city").alias("curr_city"),
        F.lit(None).cast("string").alias("prev_city"),
    )
    source = extract_state(ex, t2).select(KEY, "username", "city")
    merged = scd.scd3_apply(
        target, source, KEY, "curr_city", "prev_city", "city", ["username"], refresh, ignore_case
    )
    return save(merged, run_dir(spark, "scd3"))


def scd3_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Type 3: shift city to previous when it differs ignoring case."""
    return _scd3(spark, root, refresh=False, ignore_case=True)


def scd3_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Type 3 refresh: overwrite matched users; shift city when it differs in exact text."""
    return _scd3(spark, root, refresh=True, ignore_case=False)


def cdc_capture(spark: SparkSession, root: str) -> DataFrame:
    """Net row changes from extract 1 to extract 2."""
    ex, t1, t2 = _first_two(spark, root)
    return cdc.capture(extract_state(ex, t1), extract_state(ex, t2), [KEY])


def change_batches(extracts: DataFrame, stamps: list[dt.datetime]) -> DataFrame:
    """Version k holds the changes from extract k to extract k+1.

    Each user's rows are put in order of their extracts once, and every row is
    compared with the one before it, so the plan is the same for any number of
    extracts.
    """
    spark = extracts.sparkSession
    numbers = spark.createDataFrame(list(enumerate(stamps, 1)), "_k long, extract_ts timestamp_ntz")
    rows = extracts.join(numbers, "extract_ts").where(F.col(KEY).isNotNull()).select("_k", *USER_COLUMNS)
    rows = one_row_per_key(rows, ["_k", KEY]).select("_k", KEY, F.struct(*USER_COLUMNS).alias("row"))
    history = Window.partitionBy(KEY).orderBy("_k")
    rows = rows.select(
        "_k",
        "row",
        F.lag("row").over(history).alias("old"),
        F.lag("_k").over(history).eqNullSafe(F.col("_k") - 1).alias("existed"),
        F.lead("_k").over(history).eqNullSafe(F.col("_k") + 1).alias("stays"),
    )

    def change(action: str, is_update: bool, row: str, version: Column) -> Column:
        return F.struct(
            F.lit(action).alias("action"),
            F.lit(is_update).alias("is_update"),
            *(F.col(f"{row}.{c}").alias(c) for c in USER_COLUMNS),
            version.cast("bigint").alias("_version"),
        )

    k = F.col("_k")
    updated = F.array(change(cdc.DELETE, True, "old", k - 1), change(cdc.INSERT, True, "row", k - 1))
    arrived = F.when(F.col("existed") & ~F.col("row").eqNullSafe(F.col("old")), updated).when(
        ~F.col("existed") & (k > 1), F.array(change(cdc.INSERT, False, "row", k - 1))
    )
    left = F.when(~F.col("stays") & (k < len(stamps)), F.array(change(cdc.DELETE, False, "row", k)))
    changes = F.concat(F.coalesce(arrived, F.array()), F.coalesce(left, F.array()))
    return rows.select(F.explode(changes).alias("c")).select("c.*")


def cdc_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """All pending batches collapsed into their net effect."""
    ex = user_extracts(spark, root)
    return cdc.net_changes(change_batches(ex, extract_stamps(ex)), [KEY])


def _versions(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").alias("version"))


def cdc_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending changes per batch by kind; a batch without changes gives zeros."""
    ex = user_extracts(spark, root)
    stamps = extract_stamps(ex)
    counts = cdc.backlog(change_batches(ex, stamps))
    return (
        _versions(spark, len(stamps) - 1)
        .join(counts, "version", "left")
        .select(
            "version",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "deletes", "updates", "total")],
        )
    )


def cdc_gated_load(spark: SparkSession, root: str) -> DataFrame:
    """Apply each change batch only when it holds changes; report which ran.

    Versions 1..n-1 compare consecutive extracts; version n compares the last
    extract with itself and is always empty. All batches are captured and
    written once, counted in one aggregation, and the merges run in version
    order for the versions with pending changes. A version that does not run
    writes nothing.
    """
    ex = user_extracts(spark, root)
    stamps = extract_stamps(ex)
    folder = run_dir(spark, "cdc-gated")
    versions = len(stamps)
    batches = change_batches(ex, stamps)
    pending = save(batches, f"{folder}/changes")
    counts = {
        r["version"]: r["total"] for r in cdc.backlog(pending).select("version", "total").collect()
    }
    target = save(extract_state(ex, stamps[0]), f"{folder}/target-v0")
    report = []
    for version in range(1, versions + 1):
        changes = counts.get(version, 0)
        if changes > 0:
            batch = pending.where(F.col("_version") == version).drop("_version")
            target = save(cdc.apply_changes(target, batch, [KEY]), f"{folder}/target-v{version}")
        report.append((version, changes, changes > 0))
    schema = T.StructType(
        [
            T.StructField("version", T.LongType()),
            T.StructField("changes", T.LongType()),
            T.StructField("ran", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(report, schema)


def apply_captured(spark: SparkSession, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one captured batch to a maintained user table and write the result."""
    return save(cdc.apply_changes(target, changes, [KEY]), run_dir(spark, "cdc-apply"))


def _extract_sql(k: int) -> str:
    ranked = (
        "(SELECT userid, username, city, state, email FROM "
        "(SELECT *, dense_rank() OVER (ORDER BY extract_ts) AS __k FROM user_extracts) "
        f"WHERE __k = {k})"
    )
    return one_per_key(ranked, KEY, USER_COLUMNS[1:])


def _stamp_sql(k: int) -> str:
    return f"(SELECT DISTINCT extract_ts FROM (SELECT extract_ts, dense_rank() OVER (ORDER BY extract_ts) AS __k FROM user_extracts) WHERE __k = {k})"


# DuckDB statements of the same results, used by the tests as an oracle.
SCD1_OVERWRITE_SQL = f"""
SELECT * FROM {_extract_sql(2)}
UNION ALL
SELECT * FROM {_extract_sql(1)} WHERE userid NOT IN (SELECT userid FROM {_extract_sql(2)})
"""

SCD3_GUARDED_SQL = f"""
SELECT coalesce(t.userid, s.userid) AS userid,
  CASE WHEN t.userid IS NULL THEN s.username ELSE t.username END AS username,
  CASE WHEN t.userid IS NULL THEN s.city
       WHEN s.userid IS NOT NULL AND lower(t.city) <> lower(s.city) THEN s.city ELSE t.city END AS curr_city,
  CASE WHEN t.userid IS NOT NULL AND s.userid IS NOT NULL AND lower(t.city) <> lower(s.city) THEN t.city END AS prev_city
FROM {_extract_sql(1)} t FULL JOIN {_extract_sql(2)} s ON t.userid = s.userid
"""

SCD3_REFRESH_SQL = f"""
SELECT coalesce(t.userid, s.userid) AS userid,
  CASE WHEN s.userid IS NULL THEN t.username ELSE s.username END AS username,
  CASE WHEN s.userid IS NULL THEN t.city ELSE s.city END AS curr_city,
  CASE WHEN t.userid IS NOT NULL AND s.userid IS NOT NULL AND t.city <> s.city THEN t.city END AS prev_city
FROM {_extract_sql(1)} t FULL JOIN {_extract_sql(2)} s ON t.userid = s.userid
"""

CDC_CAPTURE_SQL = f"""
WITH o AS {_extract_sql(1)}, n AS {_extract_sql(2)},
changed AS (SELECT o.userid FROM o JOIN n USING (userid)
  WHERE o.username IS DISTINCT FROM n.username OR o.city IS DISTINCT FROM n.city
     OR o.state IS DISTINCT FROM n.state OR o.email IS DISTINCT FROM n.email)
SELECT 'INSERT' AS action, false AS is_update, * FROM n WHERE userid NOT IN (SELECT userid FROM o)
UNION ALL SELECT 'DELETE', false, * FROM o WHERE userid NOT IN (SELECT userid FROM n)
UNION ALL SELECT 'DELETE', true, * FROM o WHERE userid IN (SELECT userid FROM changed)
UNION ALL SELECT 'INSERT', true, * FROM n WHERE userid IN (SELECT userid FROM changed)
"""

SCD2_HISTORY_SQL = f"""
WITH t AS {_extract_sql(1)}, s AS {_extract_sql(2)},
t1 AS (SELECT CAST(extract_ts AS TIMESTAMP) AS ts FROM {_stamp_sql(1)}),
t2 AS (SELECT CAST(extract_ts AS TIMESTAMP) AS ts FROM {_stamp_sql(2)}),
changed AS (SELECT t.userid FROM t JOIN s USING (userid) WHERE t.city <> s.city)
SELECT t.userid, t.username, t.city, t.userid NOT IN (SELECT userid FROM changed) AS status, t1.ts AS start_date,
  CASE WHEN t.userid IN (SELECT userid FROM changed) THEN t2.ts ELSE TIMESTAMP '9999-12-31 00:00:00' END AS end_date
FROM t, t1, t2
UNION ALL
SELECT s.userid, s.username, s.city, true, t2.ts, TIMESTAMP '9999-12-31 00:00:00'
FROM s, t2 WHERE s.userid IN (SELECT userid FROM changed) OR s.userid NOT IN (SELECT userid FROM t)
"""

_STATES_SQL = """
WITH e AS (SELECT dense_rank() OVER (ORDER BY extract_ts) AS k, userid, username, city, state, email FROM user_extracts),
s AS (SELECT k, userid, username, city, state, email FROM (
        SELECT *, row_number() OVER (PARTITION BY k, userid ORDER BY username DESC NULLS LAST, city DESC NULLS LAST,
                                     state DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM e) WHERE rn = 1),
v AS (SELECT range AS version FROM range(1, (SELECT max(k) FROM e)))
"""

CDC_BACKLOG_SQL = _STATES_SQL + """
SELECT CAST(v.version AS BIGINT) AS version, ins AS inserts, del AS deletes, upd AS updates, ins + del + 2 * upd AS total
FROM (SELECT version,
  (SELECT count(*) FROM s n WHERE n.k = v.version + 1
     AND NOT EXISTS (SELECT 1 FROM s o WHERE o.k = v.version AND o.userid = n.userid)) AS ins,
  (SELECT count(*) FROM s o WHERE o.k = v.version
     AND NOT EXISTS (SELECT 1 FROM s n WHERE n.k = v.version + 1 AND n.userid = o.userid)) AS del,
  (SELECT count(*) FROM s o JOIN s n ON n.userid = o.userid AND n.k = v.version + 1
     WHERE o.k = v.version AND (o.username IS DISTINCT FROM n.username OR o.city IS DISTINCT FROM n.city
       OR o.state IS DISTINCT FROM n.state OR o.email IS DISTINCT FROM n.email)) AS upd
  FROM v) v
"""
