"""Jobs that load landed ticket files into typed staging and account for every line.

Each job takes a Spark session and the folder holding the tables (the
``ticket_lines`` table carries the landed files line by line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.plans import tickets
from stardeck.session import prepare, read_table, run_concurrently, run_dir, save
from stardeck.sources import delimited, landed


def ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "ticket_lines")


def load_dataset(spark: SparkSession, root: str, ds: landed.LandedDataset) -> DataFrame:
    """Write the typed staging rows of one dataset, with ``file_path`` and ``line_no``."""
    return save(landed.load(ticket_lines(spark, root), ds).loaded, run_dir(spark, ds.table))


def load_sales_files(spark: SparkSession, root: str) -> DataFrame:
    """Tab-delimited sales files to typed sales staging, skipping bad rows."""
    return load_dataset(spark, root, tickets.SALES)


def load_listings_files(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-delimited listing files to typed listing staging, skipping bad rows."""
    return load_dataset(spark, root, tickets.LISTINGS)


def load_users_files(spark: SparkSession, root: str) -> DataFrame:
    """User files to typed user staging, holding text to declared lengths."""
    return load_dataset(spark, root, tickets.USERS)


def load_events_files(spark: SparkSession, root: str) -> DataFrame:
    """Event files to typed event staging, leaving out files with any bad row."""
    return load_dataset(spark, root, tickets.EVENTS)


def load_venue_files(spark: SparkSession, root: str) -> DataFrame:
    return load_dataset(spark, root, tickets.VENUE)


def load_category_files(spark: SparkSession, root: str) -> DataFrame:
    return load_dataset(spark, root, tickets.CATEGORY)


def load_date_files(spark: SparkSession, root: str) -> DataFrame:
    return load_dataset(spark, root, tickets.DATE)


def all_rejects(lines: DataFrame) -> DataFrame:
    """Every data line the seven loads leave out, with dataset and reason."""
    out = None
    for ds in tickets.DATASETS:
        rejected = landed.load(lines, ds).rejected
        out = rejected if out is None else out.unionByName(rejected)
    return out


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines that the seven staging loads leave out to a quarantine table."""
    return save(all_rejects(ticket_lines(spark, root)), run_dir(spark, "rejects"))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per dataset and problem: which column failed which rule,
    how many lines and how many files it hit, to steer fixes at the source."""
    rejects = all_rejects(ticket_lines(spark, root))
    problem = F.regexp_replace("reason", r"^([a-z_]+): not a valid .*$", "$1: bad value")
    return rejects.groupBy("dataset", problem.alias("problem")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_path").alias("files"),
    )


def load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: selected files, data lines read, rows loaded, lines rejected,
    files skipped whole, and whether loaded plus rejected equals lines read.

    The lines read are counted apart from what became of them, so a loader that
    dropped or duplicated lines shows up as unbalanced. Every line is parsed once.
    """
    lines = ticket_lines(spark, root)
    out = None
    for ds in tickets.DATASETS:
        judged = landed.with_skipped_files(landed.parse_lines(lines, ds), ds)
        read = (
            landed.select_files(lines, ds)
            .where(F.col("line_no") > 1)
            .agg(F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines_read"))
        )
        sorted_out = judged.agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
            F.count("reason").alias("rejected"),
            F.countDistinct(F.when(F.col("reason") == landed.FILE_SKIPPED, F.col("file_path"))).alias("files_skipped"),
        )
        tag = F.lit(ds.name).alias("dataset")
        row = (
            read.select(tag, "*")
            .join(sorted_out.select(tag, "*"), "dataset")
            .withColumn("balanced", F.col("loaded") + F.col("rejected") == F.col("lines_read"))
        )
        out = row if out is None else out.unionByName(row)
    return out


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with dataset, lines, bytes, selection and landing date."""
    return landed.file_inventory(ticket_lines(spark, root))


def load_new_sales_files(
    spark: SparkSession, lines: DataFrame, loaded_files: DataFrame | None, force: bool = False
) -> DataFrame:
    """Sales rows from files not loaded before (all selected files with ``force``)."""
    prepare(spark)
    fresh = landed.not_yet_loaded(landed.select_files(lines, tickets.SALES), loaded_files, force)
    return landed.load(fresh, tickets.SALES).loaded


def record_loaded_files(loaded_files: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The registry of loaded file paths after a load that selected the files of ``lines``.

    Takes the selected lines and not the rows that came of them, so that a file
    without a good row counts as loaded too.
    """
    paths = lines.select("file_path").distinct()
    if loaded_files is None:
        return paths
    return loaded_files.select("file_path").unionByName(paths).distinct()


def land_staging_as_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven staging tables as gzip delimited files and check they load back.

    Each table goes to its own folder; sales is tab-delimited, the rest use
    ``|``. The files are read back, with line breaks inside their fields, and run
    through the matching loader, which writes what it loads. The result counts the
    data rows written per table.
    """
    prepare(spark)
    base = run_dir(spark, "landed-csv")

    def land(ds: landed.LandedDataset) -> DataFrame:
        delimited.write_delimited(read_table(spark, root, ds.table), f"{base}/{ds.name}", ds.delimiter)
        return judge_lines(delimited.read_lines(spark, f"{base}/{ds.name}", ds), ds, f"{base}/loaded/{ds.table}")

    judged = run_concurrently({ds.name: (lambda ds=ds: land(ds)) for ds in tickets.DATASETS})
    out = None
    for ds in tickets.DATASETS:
        row = judged[ds.name].agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(ds.table).alias("table_name"), "rows_written")
        out = row if out is None else out.unionByName(row)
    return out


def judge_lines(lines: DataFrame, ds: landed.LandedDataset, folder: str) -> DataFrame:
    """Parse the lines of a dataset once and write them, sorted out into loaded and ``rejected`` ones."""
    judged = landed.with_skipped_files(landed.parse_lines(lines, ds), ds).withColumn("rejected", F.col("reason").isNotNull())
    return save(judged, folder, partition_by="rejected")


def write_staging(spark: SparkSession, lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Load all seven datasets from ``lines`` into fresh staging folders.

    Each dataset is parsed once, and one write sorts its lines into loaded and
    rejected ones. The seven loads are independent and run concurrently. Returns
    the staging frames read back from the files.
    """

    def load_one(ds: landed.LandedDataset) -> DataFrame:
        return judge_lines(lines, ds, f"{folder}/{ds.table}").where("not rejected").select(*ds.columns)

    loaded = run_concurrently({ds.table: (lambda ds=ds: load_one(ds)) for ds in tickets.DATASETS})
    return {ds.table: loaded[ds.table] for ds in tickets.DATASETS}


# DuckDB statement of the inventory, used by the tests as an oracle.
LANDED_FILE_INVENTORY_SQL = """
SELECT file_path, nullif(regexp_extract(file_path, '^stage/tickets/([^/]+)/', 1), '') AS dataset,
  count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes,
  ends_with(file_path, '.csv.gz') AS selected,
  try_strptime(nullif(regexp_extract(file_path, '/([0-9]{8})/', 1), ''), '%Y%m%d')::DATE AS landed_date
FROM ticket_lines GROUP BY file_path
"""
