"""Write tables as gzip delimited files, and read landed files back as lines.

Values are rendered to text with Spark expressions first, so the file format
is fixed by this module rather than by writer defaults: NULL is an empty
field, an empty string is ``""``, text holding the delimiter, a quote or a
line break is enclosed in double quotes with quotes doubled, booleans are
``true``/``false`` and timestamps ``yyyy-MM-dd HH:mm:ss`` with a fraction only
when there is one. Every task writes files of its own, each with a header line. As one task
must read a gzip file whole, a file holds a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardeck.sources.landed import LandedDataset
from stardeck.sources.records import read_records


ROWS_PER_FILE = 500_000


def render(col: Column, dtype: T.DataType) -> Column:
    """Text of a value as written to a delimited file."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(col, "SSSSSS")
        return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def write_delimited(df: DataFrame, folder: str, delimiter: str) -> None:
    """Write ``df`` as gzip files with a header line under ``folder``."""
    texts = df.select(*[render(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    (
        texts.write.mode("errorifexists")
        .option("sep", delimiter)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(folder)
    )


def read_lines(spark: SparkSession, folder: str, ds: LandedDataset) -> DataFrame:
    """The records of the gzip files in ``folder`` as lines of files landed for a dataset.

    Returns ``(file_path, line_no, line)``, where a line is a whole record, line
    breaks inside its fields included.
    """
    name = folder.rstrip("/").rpartition("/")[2]
    records = read_records(spark, folder, name, ds.delimiter)
    path = F.concat(F.lit(ds.prefix), "file_path", F.lit(".gz"))
    return records.select(path.alias("file_path"), F.col("record_no").alias("line_no"), F.col("record").alias("line"))
