"""Load jobs: raw rows in, current and history tables out.

A load resolves versions once per family and writes current and superseded
rows in a single pass (one shuffle on the key, one write partitioned by kind).
Both families are fully written to new run folders before any catalog entry
changes, so an unreadable date in either family fails the job and leaves all
tables untouched.  Row counts come from the written files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.operators import engagement as E
from receiptlens.operators import families as FAM
from receiptlens.operators.families import quoted
from receiptlens.sinks.catalog import TableStore

CURRENT, HISTORY = "current", "history"
KIND = "_kind"

RECEIPT_SCHEMA = ("id BIGINT, date TIMESTAMP_NTZ, brand_id BIGINT, trans_amt DOUBLE, "
                  "email_address STRING, src_file STRING, src_row BIGINT")
OPEN_SCHEMA = "id BIGINT, date TIMESTAMP_NTZ, receipt_id BIGINT, headers STRING, src_file STRING, src_row BIGINT"

RECEIPTS_TABLE, OPENS_TABLE = "receipt_events", "open_events"
HISTORY_SUFFIX = "_historical"


@dataclass
class StagedFamily:
    table: str
    schema: str
    current_location: str
    history_location: str
    current_rows: int
    history_rows: int


def column_names(schema: str) -> list[str]:
    return T.StructType.fromDDL(schema).names


def stored_schema(ranked: DataFrame) -> str:
    """Columns of the tables that hold a ranked frame's rows."""
    fields = [T.StructField(f.name, f.dataType) for f in ranked.schema if f.name not in FAM.VERSION_COLUMNS]
    return T.StructType(fields).toDDL()


def _split_by_kind(ranked: DataFrame, columns: list[str], sources: Mapping[str, str]) -> DataFrame:
    return ranked.select(
        *[F.col(quoted(sources.get(c, c))).alias(c) for c in columns],
        F.when(F.col("rank") > 0, F.col("rank")).cast("bigint").alias("row_num"),
        F.when(F.col("rank") == 0, F.lit(CURRENT)).otherwise(F.lit(HISTORY)).alias(KIND))


def stage_family(store: TableStore, ranked: DataFrame, table: str, schema: str, run_id: str,
                 sources: Mapping[str, str] = {}) -> StagedFamily:
    """Write current and superseded rows of one family to a new run folder, in one pass.

    ``sources`` tells which columns of ``ranked`` hold those of the schema that have another name there.
    """
    columns = column_names(schema)
    base = store.new_run_dir(table, run_id)
    store.write_files(_split_by_kind(ranked, columns, sources), base, partition_by=KIND)
    current_loc, history_loc = f"{base}/{KIND}={CURRENT}", f"{base}/{KIND}={HISTORY}"
    spark = store.spark
    empty_schema = T.StructType.fromDDL(schema + ", row_num BIGINT")
    written = spark.read.schema(T.StructType.fromDDL(schema + f", row_num BIGINT, {KIND} STRING")).parquet(base)
    counts = {r[KIND]: r["n"] for r in written.groupBy(KIND).agg(F.count(F.lit(1)).alias("n")).collect()}
    for kind, loc in ((CURRENT, current_loc), (HISTORY, history_loc)):
        if counts.get(kind, 0) == 0:
            spark.createDataFrame([], empty_schema).write.mode("errorifexists").parquet(loc)
    return StagedFamily(table, schema, current_loc, history_loc,
                        int(counts.get(CURRENT, 0)), int(counts.get(HISTORY, 0)))


def publish_families(store: TableStore, staged: list[StagedFamily], label: str | None = None, histories: Collection[str] = ()) -> DataFrame:
    """Point the catalog at staged families; a history table only when it has rows, existed or belongs to a table in ``histories``."""
    locations, schemas, counts = {}, {}, []
    for s in staged:
        locations[s.table] = s.current_location
        schemas[s.table] = s.schema
        counts.append((s.table, s.current_rows))
        hist = s.table + HISTORY_SUFFIX
        if s.history_rows > 0 or s.table in histories or store.exists(hist):
            locations[hist] = s.history_location
            schemas[hist] = s.schema + ", row_num BIGINT"
            counts.append((hist, s.history_rows))
    store.publish(locations, schemas, label)
    return store.spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def load_families(spark: SparkSession, raw_receipts: DataFrame | None, raw_opens: DataFrame | None,
                  namespace: str, root: str | None = None, label: str | None = None, **rank_options) -> DataFrame:
    """Load receipts and/or opens into ``namespace``, as a version called ``label``; returns row counts per written table."""
    store = TableStore(spark, namespace, root)
    store.ensure_namespace()
    run_id = store.new_run_id()
    families = []
    if raw_opens is not None:
        families.append((OPENS_TABLE, FAM.ranked_opens(raw_opens, **rank_options)))
    if raw_receipts is not None:
        families.append((RECEIPTS_TABLE, FAM.ranked_receipts(raw_receipts, **rank_options)))
    return publish_families(store, [stage_family(store, ranked, table, stored_schema(ranked), run_id) for table, ranked in families], label)


def all_tables(store: TableStore) -> dict[str, DataFrame]:
    """Current and history tables of both families; a history that no load had to write is an empty table."""
    tables = {}
    for table in (RECEIPTS_TABLE, OPENS_TABLE):
        tables[table] = store.read(table)
        tables[table + HISTORY_SUFFIX] = (store.read(table + HISTORY_SUFFIX) if store.exists(table + HISTORY_SUFFIX) else
                                          tables[table].withColumn("row_num", F.lit(None).cast("bigint")).where(F.lit(False)))
    return tables


def load_and_count_opens(spark: SparkSession, raw_receipts: DataFrame, raw_opens: DataFrame, namespace: str) -> DataFrame:
    """Load both families, then give every current receipt, with all its columns, and its number of ``opens``."""
    load_families(spark, raw_receipts, raw_opens, namespace)
    store = TableStore(spark, namespace)
    receipts = store.read(RECEIPTS_TABLE)
    counted = E.with_open_counts(receipts, store.read(OPENS_TABLE))
    return counted.select(*map(quoted, receipts.columns), F.col("n_open_ids").alias("opens"))


def reconcile(spark: SparkSession, raw_receipts: DataFrame, raw_opens: DataFrame, namespace: str) -> DataFrame:
    """Compare the stored tables with the raw rows they were loaded from, per family and source file.

    A row is known by its file and its place in it.  Cleaned raw rows and stored
    rows are reduced to a hash of their columns and counted side by side, so
    every row is shuffled once, as a few numbers.
    """
    store = TableStore(spark, namespace)
    parts = []
    for family, table, cleaned in (("receipt", RECEIPTS_TABLE, FAM.finish_receipts(FAM.all_receipts(raw_receipts))),
                                   ("open", OPENS_TABLE, FAM.finish_opens(FAM.all_opens(raw_opens)))):
        sides = [("source", cleaned), (CURRENT, store.read(table))]
        if store.exists(table + HISTORY_SUFFIX):
            sides.append((HISTORY, store.read(table + HISTORY_SUFFIX)))
        # A NULL adds nothing to a hash, so the places of NULLs are hashed too.
        content = F.xxhash64(*[F.col(quoted(c)) for c in cleaned.columns], *[F.col(quoted(c)).isNull() for c in cleaned.columns])
        parts += [df.select(F.lit(family).alias("family"), "src_file", "src_row", F.lit(side).alias("side"), content.alias("content"))
                  for side, df in sides]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    source = F.col("side") == "source"
    of = lambda condition, value: F.when(condition, F.col(value))
    each = rows.groupBy("family", "src_file", "src_row").agg(
        F.count_if(source).alias("source"), F.count_if(F.col("side") == CURRENT).alias("current"),
        F.count_if(F.col("side") == HISTORY).alias("history"),
        (F.min(of(source, "content")) != F.min(of(~source, "content"))).alias("low_differs"),
        (F.max(of(source, "content")) != F.max(of(~source, "content"))).alias("high_differs"))
    beyond = F.col("current") + F.col("history") - F.col("source")
    return each.groupBy("family", "src_file").agg(
        F.sum("source").alias("source_rows"), F.sum("current").alias("current_rows"), F.sum("history").alias("history_rows"),
        F.sum(F.greatest(-beyond, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(beyond, F.lit(0))).alias("surplus_rows"),
        F.sum(F.when(F.col("low_differs") | F.col("high_differs"), F.col("source")).otherwise(0)).alias("altered_rows"))
