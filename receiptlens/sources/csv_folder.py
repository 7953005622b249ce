"""Loose CSV files of one family in a folder.

Files are parsed by Spark's CSV reader (header row, doubled-quote escaping,
quoted fields spanning lines), every column as text.  Files are grouped by
their header line so that columns align by name even when files order them
differently; each group is one scan and the groups are unioned by name.  A
file is never split in multi-line mode, so each file is read by one task in
order, which gives every row its 0-based position in the file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.cleaning import na_null
from receiptlens.session import ship_package
from receiptlens.sources.stores import open_file, store_settings


def _first_line(path: str, settings: dict[str, str]) -> str:
    with open_file(path, settings) as fh:
        head = bytearray()
        while chunk := fh.read(65536):
            head += chunk
            if b"\n" in chunk or b"\r" in chunk:
                break
    return head.replace(b"\r", b"\n").partition(b"\n")[0].decode("utf-8-sig", errors="replace")


def file_headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    ship_package(spark)
    settings = store_settings(spark, folder)

    def fn(batches):
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "header": [_first_line(p, settings) for p in pdf["path"]]})
    return files.mapInPandas(fn, "path STRING, header STRING")


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """One row per data row: ``src_file`` (file name), ``src_row`` and every column as text, NA tokens NULL."""
    groups: dict[str, list[str]] = {}
    for r in file_headers(spark, folder, pattern).collect():
        groups.setdefault(r["header"], []).append(r["path"])
    parts = []
    for _, paths in sorted(groups.items()):
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("quote", '"').option("inferSchema", False).option("mode", "FAILFAST").csv(paths))
        cols = df.columns
        df = df.select(F.col("_metadata.file_name").alias("src_file"), F.monotonically_increasing_id().alias("_seq"),
                       *[na_null(c).alias(c) for c in cols])
        w = Window.partitionBy("src_file").orderBy("_seq")
        parts.append(df.withColumn("src_row", (F.row_number().over(w) - 1).cast("bigint")).drop("_seq"))
    if not parts:
        return spark.createDataFrame([], "src_file STRING, src_row BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("src_file", "src_row", *[c for c in out.columns if c not in ("src_file", "src_row")])
