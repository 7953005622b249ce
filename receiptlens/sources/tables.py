"""Raw engagement tables stored as Parquet.

The raw receipts and opens are the data rows of CSV exports, text kept as
text, with ``src_file`` and ``src_row`` naming where each row came from.  The
readers only name the table; Catalyst pushes column pruning and filters down
to the Parquet scan of whatever a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECEIPT_COLUMNS = ("id", "date", "brand_id", "trans_amt", "email_address", "src_file", "src_row")
OPEN_COLUMNS = ("id", "date", "receipt_id", "headers", "src_file", "src_row")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan has fewer partitions than cores.

    Parsing raw text is the costliest per-row work.  A table stored as a few
    large row groups is scanned by a few tasks; a round-robin repartition then
    lets every core parse.  Large inputs already have more scan partitions than
    cores and are left alone, so they pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def raw_receipts(spark: SparkSession, data_dir: str, every_column: bool = False) -> DataFrame:
    """The raw receipts; loads read every column, questions the known ones."""
    return spread_if_narrow(read_table(spark, data_dir, "receipt_events").select(*(["*"] if every_column else RECEIPT_COLUMNS)))


def raw_opens(spark: SparkSession, data_dir: str, every_column: bool = False) -> DataFrame:
    return spread_if_narrow(read_table(spark, data_dir, "open_events").select(*(["*"] if every_column else OPEN_COLUMNS)))


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives").select("path", "arrived", "content")
