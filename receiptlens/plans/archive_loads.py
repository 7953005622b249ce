"""Loading ZIP exports, each archive as its own load run.

A run reads both CSV families of one archive, cleans them, resolves versions
within the archive and replaces the current and history tables.  A run fails
when the archive is damaged, a family has no member, or a non-missing date
can't be read; a failed run changes no table.  Columns that the library doesn't
know are kept as text whatever their names are, and so are keys that are no
integers.

All runs are computed together as one distributed job: rows carry their
archive ``path`` and versions are resolved per ``(path, id)``, so archives
never share rows and the work spreads over the cluster whatever the number of
archives.  Because every run replaces the tables completely, the tables after
a sequence of runs are those of the last loaded archive in arrival order; only
that run's tables are written.  ``resume_archive_loads`` processes archives in
arrival-ordered chunks with a durable run log, so a stopped job restarts where
it left off.  The chunks grow, so their number stays small.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions import cleaning as C
from receiptlens.operators import engagement as E
from receiptlens.operators import families as FAM
from receiptlens.operators import versions as V
from receiptlens.operators.median import amount_stats
from receiptlens.plans.load import (KIND, OPEN_SCHEMA, OPENS_TABLE, RECEIPT_SCHEMA, RECEIPTS_TABLE, StagedFamily, column_names,
                                    publish_families, stage_family)
from receiptlens.session import shared_dir
from receiptlens.sinks.catalog import TableStore
from receiptlens.sources import archives as ZA
from receiptlens.sources.tables import spread_if_narrow

RUN_KEY = ["path", "id"]
RUN_ORDER = ["member_index", "src_row"]
OUTCOME_SCHEMA = ("path STRING, status STRING, receipts_current BIGINT, receipts_history BIGINT, "
                  "opens_current BIGINT, opens_history BIGINT")
INTEGER_TEXT = r"^[+-]?\d+\z"


#: Columns that a scan adds to those of the members.
SCAN_COLUMNS = ["path", "arrived", "member", "member_index", "src_row"]
NEEDED_COLUMNS = ("id", "date", "brand_id", "trans_amt", "email_address", "receipt_id", "headers")


@dataclass
class StagedScan:
    """Archive rows and member headers, parsed once and written as Parquet.

    ZIP members are parsed by Python workers; writing the result once into the
    shared checkpoint folder cuts the lineage, so every later step (status,
    ranking, counts, final tables) reads columnar files instead of parsing the
    archives again.

    Members may call their own columns whatever they like.  ``rows`` has them
    under names made here; ``others`` gives the real ones, for each family.
    """
    rows: DataFrame
    headers: DataFrame
    others: dict[str, dict[str, str]]


def stage_scan(archives: DataFrame) -> StagedScan:
    spark = archives.sparkSession
    base = shared_dir(spark, "receiptlens", "archive-scans", uuid.uuid4().hex)
    ZA.list_headers(archives, skip_damaged=True).write.parquet(f"{base}/headers")
    headers = spark.read.parquet(f"{base}/headers")
    # The distinct header names: a short list.
    found = [(r["family"], r["column_name"]) for r in headers.select("family", "column_name").distinct().collect()]
    unknown = {name: f"_x{i}" for i, name in enumerate(sorted({name for _, name in found} - set(NEEDED_COLUMNS)))}
    ZA.scan_rows(archives, [*NEEDED_COLUMNS, *unknown], keep_arrived=True, skip_damaged=True,
                 names=[*NEEDED_COLUMNS, *unknown.values()]).write.parquet(f"{base}/rows")
    others = {family: {unknown[name]: name for name in unknown if (family, name) in found} for family, _ in ZA.FAMILY_TOKENS}
    return StagedScan(spread_if_narrow(spark.read.parquet(f"{base}/rows")), headers, others)


def free_names(others: Mapping[str, str], taken: Collection[str]) -> dict[str, str]:
    """The members' own columns under the names that tables give them: those that are taken, in any case, get underscores at the end."""
    used, named = {"", *(name.lower() for name in taken)}, {}
    for column, name in others.items():
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        named[column] = name
    return named


def run_status(archives: DataFrame, scan: StagedScan) -> DataFrame:
    """Per archive: whether its run loads ('loaded') or fails ('failed'), with arrival time and the type of its keys.

    A run fails when a family has no readable member (a member without even a
    header line counts as missing, and a damaged archive has none) or a present
    date can't be read.  Keys are integers if all of them are; otherwise those
    of this archive stay text.  Receipt ids and the opens' references to them
    share one type (``text_receipts``), open ids have their own (``text_opens``).
    """
    rows = scan.rows
    presence = (scan.headers.groupBy("path")
                .agg(F.count_distinct(F.when(F.col("family") == "receipt", F.col("member"))).alias("receipt_members"),
                     F.count_distinct(F.when(F.col("family") == "open", F.col("member"))).alias("open_members")))
    is_text = lambda c: F.col(c).isNotNull() & F.col(c).try_cast("bigint").isNull()
    of_open = F.col("family") == "open"
    content = rows.groupBy("path").agg(
        F.count_if(C.date_unreadable("date")).alias("bad_rows"),
        F.coalesce(F.bool_or(F.when(of_open, is_text("receipt_id")).otherwise(is_text("id"))), F.lit(False)).alias("text_receipts"),
        F.coalesce(F.bool_or(of_open & is_text("id")), F.lit(False)).alias("text_opens"))
    # One row per archive, used by every later step: written once to the shared
    # checkpoint folder rather than re-validating all dates for each use.
    return (archives.select("path", "arrived")
            .join(presence, "path", "left")
            .join(content, "path", "left")
            .select("path", "arrived",
                    F.when((F.coalesce("receipt_members", F.lit(0)) > 0) & (F.coalesce("open_members", F.lit(0)) > 0) &
                           (F.coalesce("bad_rows", F.lit(0)) == 0), F.lit("loaded"))
                    .otherwise(F.lit("failed")).alias("status"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("text_receipts", "text_opens")])
            .checkpoint(eager=True))


def run_rows(scan: StagedScan, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipts and opens of the runs in ``status`` that load, not yet cleaned.

    Keys are text, as archives can differ in their type; integers are written in one way, so that equal ones are equal texts.
    """
    runs = status.where(F.col("status") == "loaded").select("path", "text_receipts", "text_opens")
    rows = scan.rows.join(runs, "path")
    key = lambda c, as_text: F.when(F.col(as_text), F.col(c)).otherwise(F.col(c).try_cast("bigint").cast("string"))
    receipts = rows.where(F.col("family") == "receipt").withColumn("id", key("id", "text_receipts"))
    opens = rows.where(F.col("family") == "open").withColumns({"id": key("id", "text_opens"), "receipt_id": key("receipt_id", "text_receipts")})
    return (FAM.prepare_receipts(receipts, strict_dates=False, extra=[*SCAN_COLUMNS, *scan.others["receipt"]], text_keys=True),
            FAM.prepare_opens(opens, strict_dates=False, extra=[*SCAN_COLUMNS, *scan.others["open"]], text_keys=True))


def current_by_run(scan: StagedScan, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current receipts and opens of every loaded run (versions resolved per archive)."""
    receipts, opens = (V.current_versions(rows, key=RUN_KEY, tiebreak=RUN_ORDER) for rows in run_rows(scan, status))
    return FAM.finish_receipts(receipts), FAM.finish_opens(opens)


def run_outcomes(status: DataFrame, receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Outcome and table sizes of every run, counted by id without ranking any row."""
    def sizes(rows: DataFrame, prefix: str) -> DataFrame:
        return V.key_sizes(rows, RUN_KEY).groupBy("path").agg(
            F.count(F.lit(1)).alias(f"{prefix}_current"), (F.sum("versions") - F.count(F.lit(1))).alias(f"{prefix}_history"))
    out = status.join(sizes(receipts, "receipts"), "path", "left").join(sizes(opens, "opens"), "path", "left")
    return out.select(
        "path", "arrived", "status",
        *[F.when(F.col("status") == "loaded", F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
          for c in ("receipts_current", "receipts_history", "opens_current", "opens_history")]).checkpoint(eager=True)


def write_final_tables(store: TableStore, scan: StagedScan, status: DataFrame, run_id: str) -> list[StagedFamily]:
    """Stage the tables of the last loaded archive in arrival order (the state after all runs), if any was loaded."""
    last = (status.where(F.col("status") == "loaded").orderBy(F.col("arrived").desc(), F.col("path").desc()).first())
    if last is None:
        return []
    own = F.col("path") == last["path"]
    # The header names of one archive: a short list.
    named = {(r["family"], r["column_name"]) for r in scan.headers.where(own).select("family", "column_name").distinct().collect()}
    receipts, opens = run_rows(scan, status.where(own))
    texts = {"receipt": {"id": last["text_receipts"]}, "open": {"id": last["text_opens"], "receipt_id": last["text_receipts"]}}
    staged = []
    for rows, finish, table, schema, family in ((opens, FAM.finish_opens, OPENS_TABLE, OPEN_SCHEMA, "open"),
                                                (receipts, FAM.finish_receipts, RECEIPTS_TABLE, RECEIPT_SCHEMA, "receipt")):
        keys = texts[family]
        ranked = finish(V.ranked_versions(rows, key=RUN_KEY, tiebreak=RUN_ORDER)).withColumns(
            {c: F.col(c).cast("string" if as_text else "bigint") for c, as_text in keys.items()})
        fields = [T.StructField(f.name, T.StringType() if keys.get(f.name) else f.dataType) for f in T.StructType.fromDDL(schema)]
        own_columns = {c: name for c, name in scan.others[family].items() if (family, name) in named}
        stored = free_names(own_columns, [*column_names(schema), "row_num", KIND])
        fields += [T.StructField(name, T.StringType()) for name in stored.values()]
        staged.append(stage_family(store, ranked, table, T.StructType(fields).toDDL(), run_id,
                                   sources={"src_file": "member"} | {name: c for c, name in stored.items()}))
    return staged


def run_loads(store: TableStore, archives: DataFrame) -> tuple[StagedScan, DataFrame, DataFrame, list[StagedFamily]]:
    """Run every archive as its own load; returns the scan, the status and the outcome of each run, and the tables published."""
    scan = stage_scan(archives)
    status = run_status(archives, scan)
    outcomes = run_outcomes(status, *run_rows(scan, status))
    staged = write_final_tables(store, scan, status, store.new_run_id())
    if staged:
        # A run that had superseded rows made a history table, which later runs empty.
        most = outcomes.agg(F.max("receipts_history").alias(RECEIPTS_TABLE), F.max("opens_history").alias(OPENS_TABLE)).first()
        publish_families(store, staged, histories=[table for table, rows in most.asDict().items() if rows])
    return scan, status, outcomes, staged


def load_archives(spark: SparkSession, archives: DataFrame, namespace: str, root: str | None = None) -> DataFrame:
    """Run every archive as its own load; returns one outcome row per archive."""
    store = TableStore(spark, namespace, root)
    store.ensure_namespace()
    return run_loads(store, archives)[2].drop("arrived")


def load_and_count_archive_opens(spark: SparkSession, archives: DataFrame, namespace: str) -> DataFrame:
    """Load every archive, then give the current receipts of every run with all their columns and their number of ``opens``.

    Ids are text.  The run's path is in ``archive``.
    """
    store = TableStore(spark, namespace)
    store.ensure_namespace()
    scan, status, _, _ = run_loads(store, archives)
    receipts, opens = current_by_run(scan, status)
    known = ["id", "date", "brand_id", "trans_amt", "email_address"]
    named = free_names(scan.others["receipt"], ["archive", *known, "src_file", "src_row", "opens"])
    return E.with_open_counts(receipts, opens, ["path"]).select(
        F.col("path").alias("archive"), *known, F.col("member").alias("src_file"), "src_row",
        *[F.col(c).alias(name) for c, name in named.items()], F.col("n_open_ids").alias("opens"))


def archive_brand_interactions(archives: DataFrame) -> DataFrame:
    """Opens per brand within each loaded archive's own run."""
    scan = stage_scan(archives)
    r, o = current_by_run(scan, run_status(archives, scan))
    per = E.opens_by_receipt(o, ["path"]).select(
        F.col("path").alias("_opath"), "receipt_id", "n_opens")
    rec = r.select("path", "id", "brand_id")
    paired = rec.join(per, (F.col("path") == F.col("_opath")) & (F.col("id") == F.col("receipt_id")), "inner")
    return (paired.groupBy("path", "brand_id")
            .agg(F.sum("n_opens").cast("bigint").alias("interactions"))
            .select("path", "brand_id", "interactions"))


def archive_engagement_report(archives: DataFrame) -> DataFrame:
    """The engagement questions answered within each loaded archive's own run."""
    scan = stage_scan(archives)
    status = run_status(archives, scan)
    rec, opn = current_by_run(scan, status)
    g = ["path"]
    loaded = status.where(F.col("status") == "loaded").select("path")
    all_avg = E.avg_opens_all_receipts(rec, opn, g).withColumnRenamed("avg_opens", "avg_opens_all")
    opened_avg = E.avg_opens_opened_receipts(opn, g).withColumnRenamed("avg_opens", "avg_opens_opened")

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        s = amount_stats(df.select("path", "trans_amt"), "trans_amt", g)
        return s.select("path", F.col("avg").alias(f"{prefix}_avg"), F.col("median").alias(f"{prefix}_median"))

    opened = stats(E.opened_receipts(rec, opn, g), "opened")
    unopened = stats(E.unopened_receipts(rec, opn, g), "unopened")
    return (loaded.join(all_avg, "path", "left").join(opened_avg, "path", "left")
            .join(opened, "path", "left").join(unopened, "path", "left")
            .select("path", "avg_opens_all", "avg_opens_opened", "opened_avg", "opened_median",
                    "unopened_avg", "unopened_median"))


def loaded_rows(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The archives that can be merged (``path``), and all their cleaned receipts and opens.

    Tables over all exports have integer keys, so archives with text keys are left out.
    """
    scan = stage_scan(archives)
    status = run_status(archives, scan).where("status = 'loaded' AND NOT text_receipts AND NOT text_opens")
    merged = []
    for rows, finish, family in zip(run_rows(scan, status), (FAM.finish_receipts, FAM.finish_opens), ("receipt", "open")):
        cleaned = finish(rows)
        keys = [c for c in ("id", "receipt_id") if c in cleaned.columns]
        named = free_names(scan.others[family], [*cleaned.columns, *FAM.VERSION_COLUMNS])
        merged.append(cleaned.withColumns({c: F.col(c).cast("bigint") for c in keys}).withColumnsRenamed(named))
    return status.select("path"), *merged


# Resumable runs -----------------------------------------------------------------

def _chunk_name(paths: list[str]) -> str:
    return hashlib.sha1(json.dumps(paths).encode()).hexdigest()[:16]


def growing_chunks(paths: list[str], done: int, least: int = 1) -> Iterator[list[str]]:
    """Split ``paths`` in order; each chunk is as large as all that was done before it, and holds ``least`` paths at least."""
    start = 0
    while start < len(paths):
        chunk = paths[start:start + max(least, done + start)]
        yield chunk
        start += len(chunk)


def resume_archive_loads(spark: SparkSession, archives: DataFrame, namespace: str, state_dir: str,
                         root: str | None = None, chunk_size: int = 1) -> DataFrame:
    """Load archives in arrival order, chunk by chunk, resuming after the last completed chunk.

    Each completed chunk appends its outcome rows and the locations of the
    tables it published to the run log under ``state_dir`` (one file per chunk,
    written after the tables).  A restart reads the log, re-points the tables
    at the last completed chunk's files, skips the archives already done and
    redoes an interrupted chunk from its start.  Re-running a chunk gives the
    same outcome rows, so nothing is counted twice.  The runs of a chunk are
    computed together and end together.  A chunk is as large as all chunks before
    it (``chunk_size`` archives at least), so a stop never costs more work than was
    already logged, and many small archives don't need a job each.
    """
    store = TableStore(spark, namespace, root)
    store.ensure_namespace()
    log_dir = f"{state_dir.rstrip('/')}/run_log"
    done = _read_log(spark, log_dir)
    done_paths = {r["path"] for r in done.select("path").collect()} if done is not None else set()
    if done is not None:
        _restore_tables(store, done)
    # The archive list (path and arrival time only) is metadata: one short row per archive.
    order = [r["path"] for r in archives.select("path", "arrived").orderBy("arrived", "path").collect()]
    todo = [p for p in order if p not in done_paths]
    for chunk in growing_chunks(todo, len(done_paths), chunk_size):
        load_chunk(spark, store, archives.where(F.col("path").isin(chunk)), log_dir, _chunk_name(chunk))
    final = _read_log(spark, log_dir)
    if final is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return final.select(*[c.strip().split(" ")[0] for c in OUTCOME_SCHEMA.split(",")])


def load_chunk(spark: SparkSession, store: TableStore, part: DataFrame, log_dir: str, name: str) -> None:
    """Run the archives of ``part`` as load runs, publish the resulting tables, then log the outcomes."""
    _, _, outcomes, staged = run_loads(store, part)
    published = {s.table: [s.schema, s.current_location, s.history_location, s.history_rows] for s in staged}
    (outcomes.withColumn("tables", F.lit(json.dumps(published)))
     .coalesce(1).write.mode("overwrite").parquet(f"{log_dir}/chunk={name}"))


def read_outcomes(spark: SparkSession, log_dir: str) -> DataFrame:
    log = _read_log(spark, log_dir)
    if log is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return log.select(*[c.strip().split(" ")[0] for c in OUTCOME_SCHEMA.split(",")])


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    schema = OUTCOME_SCHEMA + ", arrived TIMESTAMP, tables STRING, chunk STRING"
    try:
        return spark.read.schema(schema).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _restore_tables(store: TableStore, log: DataFrame) -> None:
    """Point the tables at what the last completed chunk that loaded anything published."""
    last = (log.where(F.col("tables") != "{}").orderBy(F.col("arrived").desc(), F.col("path").desc())
            .limit(1).select("tables").collect())
    if not last:
        return
    tables = json.loads(last[0]["tables"])
    staged = [StagedFamily(table, schema, current, history, 0, int(history_rows))
              for table, (schema, current, history, history_rows) in tables.items()]
    publish_families(store, staged)


# Column types ---------------------------------------------------------------------

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def inferred_types(archives: DataFrame) -> DataFrame:
    """Type of every CSV column per archive and family, inferred from its values.

    'bigint' if every non-missing value is a 64-bit integer, else 'double' if
    every one is a decimal number, else 'boolean' if every one is true/false in
    any case, else 'string' (also when a column has no value at all).
    """
    headers = ZA.list_headers(archives)
    columns = ZA.discover_columns(headers)
    numbers = [f"_x{i}" for i in range(len(columns))]
    rows = ZA.scan_rows(archives, columns, names=numbers)
    name = F.element_at(F.array(*map(F.lit, columns)), F.substring("number", 3, 9).cast("int") + 1)
    cells = rows.unpivot(["path", "family"], numbers, "number", "value").withColumn("column_name", name)
    stats = cells.groupBy("path", "family", "column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").rlike(INTEGER_TEXT) & F.col("value").try_cast("bigint").isNotNull()).alias("ints"),
        F.count_if(F.col("value").rlike(DECIMAL_TEXT)).alias("decimals"),
        F.count_if(F.lower("value").isin("true", "false")).alias("bools"))
    names = headers.select("path", "family", "column_name").distinct()
    typed = names.join(stats, ["path", "family", "column_name"], "left").select(
        "path", "family", "column_name",
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("string"))
        .when(F.col("ints") == F.col("n"), F.lit("bigint"))
        .when(F.col("decimals") == F.col("n"), F.lit("double"))
        .when(F.col("bools") == F.col("n"), F.lit("boolean"))
        .otherwise(F.lit("string")).alias("inferred_type"))
    return typed
