"""Sales reports over the ticket staging tables.

Sales count once per ``salesid`` (repeats are re-sent copies). One event holds
about a tenth of all sales, so reports aggregate sales by the event (and any
other grouping column) before joining events, venues or categories: the
partial aggregation absorbs the hot event and the join only sees one row per
event and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardeck.operators.merge import one_row_per_key
from stardeck.operators.skew import salted_join
from stardeck.plans.oracle_sql import one_per_key
from stardeck.session import prepare, read_table

TOP_EVENTS = 10


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def unique_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """One row per ``salesid`` with the given columns alone, so no others are read or shuffled."""
    return one_row_per_key(sales.select("salesid", *columns), ["salesid"])


def sales_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, revenue and commission per category and sale month."""
    sales, events, cats = _tables(spark, root, "sales_stg", "events_stg", "category_stg")
    per_event = (
        unique_sales(sales, "eventid", "saletime", "qtysold", "pricepaid", "commission")
        .groupBy(
            "eventid",
            F.year("saletime").alias("year"),
            F.month("saletime").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").alias("tickets"),
            F.sum("pricepaid").alias("revenue"),
            F.sum("commission").alias("commission"),
        )
    )
    ev = one_row_per_key(events.select("eventid", "catid"), ["eventid"])
    cat = one_row_per_key(cats.select("catid", "catgroup", "catname"), ["catid"])
    labelled = per_event.join(ev, "eventid", "left").join(cat, "catid", "left")
    return labelled.groupBy("catgroup", "catname", "year", "month").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("commission").cast("decimal(18,2)").alias("commission"),
    )


def top_events_by_revenue(spark: SparkSession, root: str, n: int = TOP_EVENTS) -> DataFrame:
    """The ``n`` events with the highest revenue (ties: smaller eventid)."""
    sales, events = _tables(spark, root, "sales_stg", "events_stg")
    per_event = unique_sales(sales, "eventid", "qtysold", "pricepaid").groupBy("eventid").agg(
        F.coalesce(F.sum("pricepaid"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.sum("qtysold").alias("tickets"),
    )
    top = per_event.orderBy(F.desc("revenue"), F.asc("eventid")).limit(n)
    names = one_row_per_key(events.select("eventid", "eventname"), ["eventid"])
    ranked = top.join(names, "eventid", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("eventid")))
    )
    return ranked.select("rank", "eventid", "eventname", "revenue", "tickets")


def seller_commission_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: sales, tickets, revenue, commission and distinct buyers."""
    (sales,) = _tables(spark, root, "sales_stg")
    return unique_sales(sales, "sellerid", "buyerid", "qtysold", "pricepaid", "commission").groupBy("sellerid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("qtysold").alias("tickets"),
        F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"),
        F.sum("commission").cast("decimal(18,2)").alias("commission"),
        F.countDistinct("buyerid").alias("buyers"),
    )


def listing_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """Tickets listed against tickets sold for every listing."""
    listings, sales = _tables(spark, root, "listings_stg", "sales_stg")
    sold = unique_sales(sales, "listid", "qtysold").groupBy("listid").agg(F.sum("qtysold").alias("sold"))
    lst = one_row_per_key(listings.select("listid", "eventid", "numtickets"), ["listid"])
    joined = lst.join(sold, "listid", "left")
    sold_col = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select(
        "listid",
        "eventid",
        F.col("numtickets").alias("listed"),
        sold_col.alias("sold"),
        F.try_divide(sold_col.cast("double"), F.col("numtickets").cast("double")).alias("share"),
        (sold_col > F.col("numtickets")).alias("oversold"),
    )


def event_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold per event against its venue's seats."""
    sales, events, venues = _tables(spark, root, "sales_stg", "events_stg", "venue_stg")
    sold = unique_sales(sales, "eventid", "qtysold").groupBy("eventid").agg(F.sum("qtysold").alias("sold"))
    ev = one_row_per_key(events.select("eventid", "venueid"), ["eventid"])
    ven = one_row_per_key(venues.select("venueid", "venueseats"), ["venueid"])
    joined = ev.join(sold, "eventid", "left").join(ven, "venueid", "left")
    sold_col = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    seats = F.col("venueseats")
    return joined.select(
        "eventid",
        "venueid",
        sold_col.alias("sold"),
        seats.alias("seats"),
        F.when(seats != 0, sold_col.cast("double") / seats.cast("double")).alias("fill"),
    )


def event_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per event and day, including the championship's hot event."""
    (sales,) = _tables(spark, root, "sales_stg")
    return (
        unique_sales(sales, "eventid", "saletime", "qtysold", "pricepaid")
        .where(F.col("saletime").isNotNull())
        .groupBy("eventid", F.to_date("saletime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").alias("tickets"),
            F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"),
            F.max("saletime").alias("last_sale"),
        )
    )


def venue_events_lateral(spark: SparkSession, root: str) -> DataFrame:
    """Each venue paired with its events through a correlated lateral lookup."""
    venues, events = _tables(spark, root, "venue_stg", "events_stg")
    v = venues.select("venueid", "venuename").alias("v")
    e = events.select(F.col("venueid").alias("e_venueid"), "eventid", "eventname")
    matches = e.where(F.col("e_venueid") == F.col("v.venueid").outer()).select("eventid", "eventname")
    return v.lateralJoin(matches).select("venueid", "venuename", "eventid", "eventname")


def approx_distinct_buyers_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per event, estimated with HyperLogLog sketches (0.8% standard error).

    A sketch holds the few buyers of a small event as they are and grows with them,
    so many small events take little memory.
    """
    (sales,) = _tables(spark, root, "sales_stg")
    return sales.groupBy("eventid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyerid", F.lit(14))).alias("buyers"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile price per category group, from a quantile sketch."""
    sales, events, cats = _tables(spark, root, "sales_stg", "events_stg", "category_stg")
    ev = one_row_per_key(events.select("eventid", "catid"), ["eventid"])
    cat = one_row_per_key(cats.select("catid", "catgroup"), ["catid"])
    event_group = ev.join(cat, "catid", "left").select("eventid", "catgroup")
    priced = unique_sales(sales, "eventid", "pricepaid").where(F.col("pricepaid").isNotNull()).select("eventid", "pricepaid")
    # Prices cannot be pre-aggregated before the join, so the hot event is salted.
    labelled = salted_join(priced, event_group.withColumnRenamed("eventid", "_eventid"), "eventid", "_eventid", "left")
    return (
        labelled
        .groupBy("catgroup")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.percentile_approx("pricepaid", [0.5, 0.95], 10000).alias("q"),
        )
        .select("catgroup", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# DuckDB statements of the same results, used by the tests as an oracle.
SALES_BY_CATEGORY_MONTH_SQL = f"""
SELECT c.catgroup, c.catname, CAST(year(s.saletime) AS INTEGER) AS year, CAST(month(s.saletime) AS INTEGER) AS month,
  count(*) AS sales, CAST(sum(s.qtysold) AS BIGINT) AS tickets,
  CAST(sum(s.pricepaid) AS DECIMAL(18,2)) AS revenue, CAST(sum(s.commission) AS DECIMAL(18,2)) AS commission
FROM {one_per_key("sales_stg", "salesid", ["eventid", "saletime", "qtysold", "pricepaid", "commission"])} s
LEFT JOIN {one_per_key("events_stg", "eventid", ["catid"])} e USING (eventid)
LEFT JOIN {one_per_key("category_stg", "catid", ["catgroup", "catname"])} c ON c.catid = e.catid
GROUP BY 1, 2, 3, 4
"""

TOP_EVENTS_BY_REVENUE_SQL = f"""
WITH per_event AS (
  SELECT eventid, CAST(coalesce(sum(pricepaid), 0) AS DECIMAL(18,2)) AS revenue, CAST(sum(qtysold) AS BIGINT) AS tickets
  FROM {one_per_key("sales_stg", "salesid", ["eventid", "qtysold", "pricepaid"])} GROUP BY eventid ORDER BY revenue DESC, eventid LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, eventid) AS INTEGER) AS rank, p.eventid, e.eventname, p.revenue, p.tickets
FROM per_event p LEFT JOIN {one_per_key("events_stg", "eventid", ["eventname"])} e USING (eventid)
"""

SELLER_COMMISSION_SUMMARY_SQL = f"""
SELECT sellerid, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
  CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue, CAST(sum(commission) AS DECIMAL(18,2)) AS commission,
  count(DISTINCT buyerid) AS buyers
FROM {one_per_key("sales_stg", "salesid", ["sellerid", "buyerid", "qtysold", "pricepaid", "commission"])} GROUP BY sellerid
"""

LISTING_SELL_THROUGH_SQL = f"""
WITH sold AS (SELECT listid, sum(qtysold) AS sold FROM {one_per_key("sales_stg", "salesid", ["listid", "qtysold"])} GROUP BY listid)
SELECT l.listid, l.eventid, l.numtickets AS listed, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
  CASE WHEN l.numtickets = 0 THEN NULL ELSE CAST(coalesce(s.sold, 0) AS DOUBLE) / l.numtickets END AS share,
  coalesce(s.sold, 0) > l.numtickets AS oversold
FROM {one_per_key("listings_stg", "listid", ["eventid", "numtickets"])} l LEFT JOIN sold s USING (listid)
"""

EVENT_FILL_RATE_SQL = f"""
WITH sold AS (SELECT eventid, sum(qtysold) AS sold FROM {one_per_key("sales_stg", "salesid", ["eventid", "qtysold"])} GROUP BY eventid)
SELECT e.eventid, e.venueid, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold, v.venueseats AS seats,
  CASE WHEN v.venueseats IS NULL OR v.venueseats = 0 THEN NULL
       ELSE CAST(coalesce(s.sold, 0) AS DOUBLE) / v.venueseats END AS fill
FROM {one_per_key("events_stg", "eventid", ["venueid"])} e
LEFT JOIN sold s USING (eventid)
LEFT JOIN {one_per_key("venue_stg", "venueid", ["venueseats"])} v ON v.venueid = e.venueid
"""

EVENT_DAILY_SALES_SQL = f"""
SELECT eventid, CAST(saletime AS DATE) AS day, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
  CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue, max(saletime) AS last_sale
FROM {one_per_key("sales_stg", "salesid", ["eventid", "saletime", "qtysold", "pricepaid"])} WHERE saletime IS NOT NULL GROUP BY 1, 2
"""

VENUE_EVENTS_LATERAL_SQL = """
SELECT v.venueid, v.venuename, e.eventid, e.eventname
FROM venue_stg v, LATERAL (SELECT eventid, eventname FROM events_stg x WHERE x.venueid = v.venueid) e
"""
