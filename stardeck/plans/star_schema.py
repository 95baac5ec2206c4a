"""Star-schema loads and staging checks for the ticket warehouse.

``load_star`` runs landed files through staging, the four dimensions and the
three facts in dependency order and audits every table's row count. The other
jobs profile staging: reconciliation with the target a load would build,
duplicate and orphan ids, and declared-constraint violations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators import audit
from stardeck.functions.keys import ETL_ACTOR, landing_day, surrogate_key
from stardeck.operators.skew import heavy_keys, salted_join
from stardeck.operators.star import StarTable, key_table, load_star_table
from stardeck.plans import tickets
from stardeck.plans.loading import ticket_lines, write_staging
from stardeck.plans.oracle_sql import one_per_key
from stardeck.sources import landed
from stardeck.session import prepare, read_table, run_concurrently, run_dir, save

STAR_RUN_DATE = dt.date(2026, 7, 1)


def staging_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    prepare(spark)
    return {t: read_table(spark, root, t) for t in tickets.STAGING_TABLES}


def parent_keys_from_staging(staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``(id, key)`` per staging table: the keys its dimension or fact holds."""
    return {
        spec.staging: key_table(staging[spec.staging], spec.natural_id)
        for spec in tickets.STAR_TABLES
    }


def parent_keys_from_target(spec: StarTable, target: DataFrame) -> DataFrame:
    return target.select(F.col(spec.natural_id).alias("id"), F.col(spec.key).alias("key"))


def build_star(
    staging: Mapping[str, DataFrame],
    as_of: dt.date,
    folder: str,
    targets: Mapping[str, DataFrame] | None = None,
    only: Sequence[StarTable] = tickets.STAR_TABLES,
) -> dict[str, DataFrame]:
    """Upsert staging into the seven targets (or ``only`` some) in order and write each one.

    Facts resolve keys against the targets written before them: events use
    the venue, category and date dimensions; listings use users, events and
    dates; sales also use listings.
    """
    targets = dict(targets or {})
    out: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}

    def load_one(spec: StarTable) -> DataFrame:
        table = load_star_table(targets.get(spec.name), staging[spec.staging], spec, as_of, parents)
        return save(table, f"{folder}/{spec.name}")

    # Dimensions depend on nothing and load concurrently; facts follow in order.
    out.update(run_concurrently({spec.name: (lambda spec=spec: load_one(spec)) for spec in tickets.DIMENSIONS if spec in only}))
    for spec in (table for table in tickets.DIMENSIONS if table in only):
        parents[spec.staging] = parent_keys_from_target(spec, out[spec.name])
    for spec in (table for table in tickets.FACTS if table in only):
        out[spec.name] = load_one(spec)
        parents[spec.staging] = parent_keys_from_target(spec, out[spec.name])
    return out


def load_star(spark: SparkSession, lines: DataFrame, as_of: dt.date, folder: str) -> DataFrame:
    """Files to staging to dimensions to facts, then ``(table_name, total_rows)``."""
    staging = write_staging(spark, lines, f"{folder}/staging")
    star = build_star(staging, as_of, f"{folder}/star")
    counted = {**staging, **star}
    order = [*tickets.STAGING_TABLES, *(t.name for t in tickets.STAR_TABLES)]
    return audit.row_counts({name: counted[name] for name in order})


def star_load(spark: SparkSession, root: str) -> DataFrame:
    """One full run over the landed files into empty staging and targets."""
    prepare(spark)
    return load_star(spark, ticket_lines(spark, root), STAR_RUN_DATE, run_dir(spark, "star-load"))


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per fact and lookup key: rows whose key found no parent, and all rows."""
    staging = staging_tables(spark, root)
    parents = parent_keys_from_staging(staging)
    out = None
    for spec in tickets.FACTS:
        fact = load_star_table(None, staging[spec.staging], spec, STAR_RUN_DATE, parents)
        counts = fact.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            *[F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in spec.lookup_keys],
        )
        stacked = counts.select(
            "fact_rows",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_keys"))
                        for k in spec.lookup_keys
                    ]
                )
            ).alias("k"),
        ).select(
            F.lit(spec.name).alias("fact_table"), "k.key_column", "k.null_keys", "fact_rows"
        )
        out = stacked if out is None else out.unionByName(stacked)
    return out


def staging_target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct ids and target rows per staging table."""
    staging = staging_tables(spark, root)
    out = None
    for ds in tickets.DATASETS:
        row = audit.reconcile(ds.table, staging[ds.table], ds.columns[0])
        out = row if out is None else out.unionByName(row)
    return out


def staging_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once, telling re-sent copies from conflicting versions."""
    staging = staging_tables(spark, root)
    out = None
    for ds in tickets.DATASETS:
        dup = audit.duplicate_ids(ds.table, staging[ds.table], ds.columns[0])
        out = dup if out is None else out.unionByName(dup)
    return out


# Foreign-id checks: child table, column, parent table, parent id.
ORPHAN_CHECKS = (
    ("events_stg", "venueid", "venue_stg", "venueid"),
    ("events_stg", "catid", "category_stg", "catid"),
    ("events_stg", "dateid", "date_stg", "dateid"),
    ("listings_stg", "sellerid", "users_stg", "userid"),
    ("listings_stg", "eventid", "events_stg", "eventid"),
    ("listings_stg", "dateid", "date_stg", "dateid"),
    ("sales_stg", "listid", "listings_stg", "listid"),
    ("sales_stg", "sellerid", "users_stg", "userid"),
    ("sales_stg", "buyerid", "users_stg", "userid"),
    ("sales_stg", "eventid", "events_stg", "eventid"),
    ("sales_stg", "dateid", "date_stg", "dateid"),
)


def staging_orphan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Foreign ids in staging without a parent row, with the rows using them."""
    staging = staging_tables(spark, root)
    out = None
    for child, col, parent, pid in ORPHAN_CHECKS:
        found = audit.orphan_ids(child, staging[child], col, staging[parent], pid)
        out = found if out is None else out.unionByName(found)
    return out


def constraint_rules(ds) -> tuple[list[str], dict[str, int]]:
    not_null = [f.name for f in ds.fields if f.required]
    lengths = {f.name: f.max_len for f in ds.fields if f.max_len is not None}
    return not_null, lengths


def staging_schema_enforce(spark: SparkSession, root: str) -> DataFrame:
    """Write every NOT NULL and text-length violation in the typed staging tables to a quarantine table."""
    staging = staging_tables(spark, root)
    out = None
    for ds in tickets.DATASETS:
        if ds is tickets.SALES:
            continue
        not_null, lengths = constraint_rules(ds)
        found = audit.rule_violations(ds.table, staging[ds.table], ds.columns[0], not_null, lengths)
        out = found if out is None else out.unionByName(found)
    return save(out, run_dir(spark, "violations"))


def _staging_profile_sql(table: str, id_col: str) -> str:
    return f"""(SELECT {id_col} AS id, sum(n) AS rows, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {id_col})"""


# DuckDB statements of the same results, used by the tests as an oracle.
STAGING_TARGET_RECONCILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ds.table}' AS table_name, CAST(sum(rows) AS BIGINT) AS staging_rows,
  CAST(sum(versions) AS BIGINT) AS distinct_rows, count(id) AS distinct_ids, count(id) AS target_rows,
  count(id) FILTER (WHERE versions > 1) AS differing_ids FROM {_staging_profile_sql(ds.table, ds.columns[0])}"""
    for ds in tickets.DATASETS
)

STAGING_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ds.table}' AS table_name, id, CAST(rows AS BIGINT) AS rows, versions, versions > 1 AS conflicting
  FROM {_staging_profile_sql(ds.table, ds.columns[0])} WHERE rows > 1"""
    for ds in tickets.DATASETS
)

STAGING_ORPHAN_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS column_name, {col} AS id, count(*) AS rows FROM {child}
  WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pid} FROM {parent} WHERE {pid} IS NOT NULL) GROUP BY {col}"""
    for child, col, parent, pid in ORPHAN_CHECKS
)


def _violations_sql() -> str:
    parts = []
    for ds in tickets.DATASETS:
        if ds is tickets.SALES:
            continue
        not_null, lengths = constraint_rules(ds)
        rid = ds.columns[0]
        for c in not_null:
            parts.append(
                f"SELECT '{ds.table}' AS table_name, {rid} AS row_id, '{c}' AS column_name, "
                f"CAST(NULL AS VARCHAR) AS value, 'NULL' AS problem FROM {ds.table} WHERE {c} IS NULL"
            )
        for c, n in lengths.items():
            parts.append(
                f"SELECT '{ds.table}', {rid}, '{c}', CAST({c} AS VARCHAR), 'TOO_LONG' FROM {ds.table} "
                f"WHERE length({c}) > {n}"
            )
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(parts) + ")"


STAGING_SCHEMA_ENFORCE_SQL = _violations_sql()


def _orphan_keys_sql() -> str:
    parts = []
    for spec in tickets.FACTS:
        for lk in spec.lookups:
            parent = tickets.STAR_BY_NAME[
                next(t.name for t in tickets.STAR_TABLES if t.staging == lk.parent)
            ]
            parts.append(
                f"SELECT '{spec.name}' AS fact_table, '{lk.key}' AS key_column, "
                f"count(*) FILTER (WHERE {lk.fk} IS NULL OR {lk.fk} NOT IN "
                f"(SELECT {parent.natural_id} FROM {lk.parent} WHERE {parent.natural_id} IS NOT NULL)) AS null_keys, "
                f"count(*) AS fact_rows FROM {one_per_key(spec.staging, spec.natural_id, [c for c in spec.staging_columns if c != spec.natural_id])}"
            )
    return "\nUNION ALL\n".join(parts)


FACT_ORPHAN_KEYS_SQL = _orphan_keys_sql()


def last_merged(staged: DataFrame, spec: StarTable) -> DataFrame:
    """The staged row that last merged into each id's target row, with its first and last night."""
    cols = [c for c in spec.staging_columns if c != spec.natural_id]
    per_id = staged.where(F.col(spec.natural_id).isNotNull()).groupBy(spec.natural_id).agg(
        F.min("night").alias("first_night"),
        F.max(F.struct("night", *cols)).alias("__last"),
    )
    return per_id.select(
        spec.natural_id,
        "first_night",
        F.col("__last.night").alias("last_night"),
        *[F.col(f"__last.{c}").alias(c) for c in cols],
    )


def heavy_foreign_ids(staged: DataFrame, spec: StarTable) -> dict[str, dict[int, int]]:
    """Per foreign id column, the ids that lookups must spread over several tasks."""
    return heavy_keys(staged, sorted({lk.fk for lk in spec.lookups})) if spec.lookups else {}


def refresh_star_nightly(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The star schema after loading each night's landed files and merging them.

    Files land during the day and are loaded as they arrive; each night the
    tables whose staging received rows that day are merged in order
    (dimensions, then events, listings, sales), stamped with that night's date.
    Because each merge is an upsert on the natural id that never deletes, the
    state after all nights follows directly from the staged rows, without
    replaying night by night:

    * an id's values come from the latest night that staged it;
    * ``created_date`` is the first such night, ``updated_date`` the latest
      one when it differs from the first;
    * a fact's parent key is set when the parent id was first staged on or
      before the night that last merged the fact row (dimensions and earlier
      facts merge before it on the same night).

    One aggregation per table and one join per lookup, salted for the ids with a
    large share of the rows; nothing is looped.
    """
    def stage(spec: StarTable) -> DataFrame:
        ds = tickets.DATASET_BY_TABLE[spec.staging]
        rows = landed.load(lines, ds).loaded.withColumn("night", landing_day())
        return save(rows, f"{folder}/staging/{ds.table}")

    staged = run_concurrently({spec.name: (lambda spec=spec: stage(spec)) for spec in tickets.STAR_TABLES})

    first_night = {
        spec.staging: last_merged(staged[spec.name], spec).select(
            F.col(spec.natural_id).alias("__pid"), F.col("first_night").alias("__parent_night")
        )
        for spec in tickets.STAR_TABLES
    }

    def build(spec: StarTable) -> DataFrame:
        rows = last_merged(staged[spec.name], spec)
        heavy = heavy_foreign_ids(staged[spec.name], spec)
        for lk in spec.lookups:
            parent = first_night[lk.parent].withColumnsRenamed(
                {"__pid": f"__{lk.key}_pid", "__parent_night": f"__{lk.key}_night"}
            )
            rows = salted_join(rows, parent, lk.fk, f"__{lk.key}_pid", "left", heavy=heavy[lk.fk]).withColumn(
                lk.key,
                F.when(F.col(f"__{lk.key}_night") <= F.col("last_night"), surrogate_key(F.col(lk.fk))),
            )
        later = F.col("last_night") > F.col("first_night")
        table = rows.select(
            *[surrogate_key(spec.natural_id).alias(c) if c == spec.key else F.col(c) for c in spec.columns],
            F.lit(ETL_ACTOR).alias("created_by"),
            F.col("first_night").cast("timestamp_ntz").alias("created_date"),
            F.when(later, F.lit(ETL_ACTOR)).alias("updated_by"),
            F.when(later, F.col("last_night").cast("timestamp_ntz")).alias("updated_date"),
        )
        return save(table, f"{folder}/{spec.name}")

    # A parent's first night is read from staging, not from its target, so all
    # seven targets build side by side.
    return run_concurrently({spec.name: (lambda spec=spec: build(spec)) for spec in tickets.STAR_TABLES})


def nightly_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the star schema current over every landing night; report each table.

    Per target: nights whose staging received rows (the gated merges that
    ran), rows in the target, rows updated by a later night, and rows with a
    parent key still unresolved.
    """
    prepare(spark)
    lines = ticket_lines(spark, root)
    folder = run_dir(spark, "nightly-star")
    star = refresh_star_nightly(lines, folder)
    report = None
    for spec in tickets.STAR_TABLES:
        staged = spark.read.parquet(f"{folder}/staging/{spec.staging}")
        nights = staged.agg(F.countDistinct("night").alias("nights_run"))
        orphan = F.lit(False)
        for k in spec.lookup_keys:
            orphan = orphan | F.col(k).isNull()
        stats = star[spec.name].agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.count("updated_date").alias("updated_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
        )
        row = nights.select(F.lit(spec.name).alias("table_name"), "nights_run").join(
            stats.select(F.lit(spec.name).alias("table_name"), "*"), "table_name"
        )
        report = row if report is None else report.unionByName(row)
    return report


def repair_keys(
    fact: DataFrame,
    spec: StarTable,
    merged: DataFrame,
    parents: Mapping[str, DataFrame],
    heavy: Mapping[str, Mapping[int, int]] | None = None,
) -> DataFrame:
    """``fact`` with its NULL lookup keys filled where the parent row exists by now.

    ``merged`` holds, per natural id, the staged row that last merged into the
    fact. Only fact rows with a NULL key take part in the lookups; keys already
    set stay as they are. ``heavy`` is what :func:`heavy_foreign_ids` found in staging.
    """
    unresolved = F.lit(False)
    for key in spec.lookup_keys:
        unresolved = unresolved | F.col(key).isNull()
    ids = merged.select(F.col(spec.natural_id).alias("__id"), *[F.col(lk.fk).alias(f"__{lk.key}") for lk in spec.lookups])
    rows = fact.where(unresolved).join(ids, F.col(spec.natural_id) == F.col("__id"), "left")
    for lk in spec.lookups:
        parent = parents[lk.parent].select(F.col("id").alias("__parent"), F.col("key").alias("__found"))
        # Only ids still to be looked up, so that rows with a key do not meet in the join.
        rows = rows.withColumn("__wanted", F.when(F.col(lk.key).isNull(), F.col(f"__{lk.key}")))
        rows = (
            salted_join(rows, parent, "__wanted", "__parent", "left", heavy=(heavy or {}).get(lk.fk))
            .withColumn(lk.key, F.coalesce(lk.key, "__found"))
            .drop("__wanted", "__parent", "__found")
        )
    return fact.where(~unresolved).unionByName(rows.select(*fact.columns))


def null_keys(fact: DataFrame, spec: StarTable, name: str) -> DataFrame:
    """``(key_column, fact_rows, <name>)``: rows of the fact whose lookup key is NULL."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"), *[F.count_if(F.col(k).isNull()).alias(k) for k in spec.lookup_keys]
    )
    return counts.unpivot("fact_rows", list(spec.lookup_keys), "key_column", name)


def fact_key_repair(spark: SparkSession, root: str) -> DataFrame:
    """Fill fact keys that nightly merges left NULL as the parent came on a later night.

    The repaired facts are written beside the targets of the last night. Per fact
    and lookup key the report tells how many keys were missing, filled and left.
    """
    lines = ticket_lines(spark, root)
    folder = run_dir(spark, "key-repair")
    star = refresh_star_nightly(lines, folder)
    parents = {spec.staging: parent_keys_from_target(spec, star[spec.name]) for spec in tickets.STAR_TABLES}

    def repair(spec: StarTable) -> DataFrame:
        staged = spark.read.parquet(f"{folder}/staging/{spec.staging}")
        repaired = repair_keys(star[spec.name], spec, last_merged(staged, spec), parents, heavy_foreign_ids(staged, spec))
        return save(repaired, f"{folder}/repaired/{spec.name}")

    repaired = run_concurrently({spec.name: (lambda spec=spec: repair(spec)) for spec in tickets.FACTS})
    report = None
    for spec in tickets.FACTS:
        before = null_keys(star[spec.name], spec, "null_before")
        after = null_keys(repaired[spec.name], spec, "null_after").drop("fact_rows")
        rows = before.join(after, "key_column").select(
            F.lit(spec.name).alias("fact_table"),
            "key_column",
            "fact_rows",
            "null_before",
            (F.col("null_before") - F.col("null_after")).alias("filled"),
            "null_after",
        )
        report = rows if report is None else report.unionByName(rows)
    return report
