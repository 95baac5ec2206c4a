"""In-place corrections and numbered appends on staging tables.

Parquet has no UPDATE or DELETE, so each job computes the table's next state
as a single projection or filter and writes it to a new folder, never over the
files it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators import cdc, tracking
from stardeck.operators.sequence import assign_ids
from stardeck.operators.tables import delete_where, update_where
from stardeck.plans import tickets
from stardeck.plans.loading import ticket_lines
from stardeck.session import prepare, read_table, run_concurrently, run_dir, save
from stardeck.sources import landed

SEQUENCE_START_AFTER = 1000
CHEAP_PRICE = 1


def lower_case_state() -> Column:
    """Whether ``state`` is a two-letter code with a lower-case letter."""
    return F.col("state").rlike(r"^[A-Za-z]{2}\z") & F.col("state").rlike("[a-z]")


def cheap_sale() -> Column:
    """Whether a sale was paid under one unit (NULL without a price)."""
    return F.col("pricepaid") < CHEAP_PRICE


def update_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Upper-case two-letter state codes written with lower-case letters."""
    users = read_table(prepare(spark), root, "users_stg")
    corrected = update_where(users, lower_case_state(), {"state": F.upper("state")}, flag="changed")
    table = save(corrected, run_dir(spark, "users-state-fixed"))
    return table.select("userid", "state", "changed")


def delete_cheap_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales without those paid under one unit; NULL prices stay."""
    sales = read_table(prepare(spark), root, "sales_stg")
    return save(delete_where(sales, cheap_sale()), run_dir(spark, "sales-pruned"))


def staging_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed files to staging, correct states, delete cheap sales, and count what is pending.

    Each staging table is tracked from its present rows on. The landed rows are
    appended to the stored table, and the update and the delete treat them too.
    The net change rows of each table are written, and counting only reads them.
    """
    lines = ticket_lines(spark, root)
    folder = run_dir(spark, "tracked")
    later = {
        tickets.USERS.table: lambda t: tracking.update_tracked(t, lower_case_state(), {"state": F.upper("state")}),
        tickets.SALES.table: lambda t: tracking.delete_tracked(t, cheap_sale()),
    }

    def follow(ds: landed.LandedDataset) -> DataFrame:
        stored = save(tracking.track(read_table(spark, root, ds.table)), f"{folder}/{ds.table}")
        loaded = landed.load(lines, ds).loaded.select(*ds.columns)
        tracking.appended(stored, loaded).write.mode("append").parquet(f"{folder}/{ds.table}")
        table = spark.read.schema(stored.schema).parquet(f"{folder}/{ds.table}")
        return save(tracking.changes(later.get(ds.table, lambda t: t)(table)), f"{folder}/changes/{ds.table}")

    changes = run_concurrently({ds.table: (lambda ds=ds: follow(ds)) for ds in tickets.DATASETS})
    counts = None
    for table, rows in changes.items():
        action, is_update = F.col("action"), F.col("is_update")
        row = rows.agg(
            F.count_if((action == cdc.INSERT) & ~is_update).alias("inserts"),
            F.count_if((action == cdc.DELETE) & ~is_update).alias("deletes"),
            F.count_if((action == cdc.INSERT) & is_update).alias("updates"),
            F.count(F.lit(1)).alias("total"),
        ).select(F.lit(table).alias("table_name"), "*")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged sales numbered after the highest id issued (1000), by sale time."""
    sales = read_table(prepare(spark), root, "sales_stg").distinct()
    rest = [c for c in sales.columns if c not in ("saletime", "salesid")]
    order = [F.col("saletime").asc_nulls_last(), F.col("salesid").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    folder = run_dir(spark, "sequence-ids")
    return assign_ids(sales, order, f"{folder}/ranged", start_after=SEQUENCE_START_AFTER)


# DuckDB statements of the same results, used by the tests as an oracle.
UPDATE_STATE_CODES_SQL = """
SELECT userid,
  CASE WHEN regexp_full_match(state, '[A-Za-z]{2}') AND regexp_matches(state, '[a-z]') THEN upper(state) ELSE state END AS state,
  coalesce(regexp_full_match(state, '[A-Za-z]{2}') AND regexp_matches(state, '[a-z]'), false) AS changed
FROM users_stg
"""

DELETE_CHEAP_SALES_SQL = "SELECT * FROM sales_stg WHERE NOT coalesce(pricepaid < 1, false)"

SEQUENCE_IDS_SQL = """
SELECT CAST(1000 + row_number() OVER (ORDER BY saletime ASC NULLS LAST, salesid ASC NULLS LAST,
  listid ASC NULLS LAST, sellerid ASC NULLS LAST, buyerid ASC NULLS LAST, eventid ASC NULLS LAST,
  dateid ASC NULLS LAST, qtysold ASC NULLS LAST, pricepaid ASC NULLS LAST, commission ASC NULLS LAST) AS BIGINT) AS seq_id, *
FROM (SELECT DISTINCT * FROM sales_stg)
"""
