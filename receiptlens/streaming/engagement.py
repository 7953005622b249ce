"""Structured Streaming jobs over arriving receipt and open rows and ZIP exports.

Raw rows arrive as files in a folder per family; both folders are read as one
stream (a ``family`` column tells them apart).  Every micro-batch is handed to
``foreachBatch``, which runs one committed round of the incremental
maintenance in ``receiptlens.plans.incremental``: rows are added, then the
maintained results (interaction counts, hourly counts, the denormalised opens
table) are updated from the round's changes and everything is committed
together.  Rows count however late they arrive, because versions are resolved
by event time, not arrival.

Exactly once: the stream's checkpoint records which files were consumed, and
a micro-batch that is replayed after a failure finds its rows already applied
(by source identity) and changes nothing, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import engagement as E
from receiptlens.operators import versions as V
from receiptlens.plans import incremental as INC

RAW_RECEIPT_SCHEMA = ("id BIGINT, date STRING, brand_id BIGINT, trans_amt STRING, email_address STRING, "
                      "src_file STRING, src_row BIGINT")
RAW_OPEN_SCHEMA = "id BIGINT, date STRING, receipt_id BIGINT, headers STRING, src_file STRING, src_row BIGINT"
RECEIPT_RAW_COLS = INC.columns_of(RAW_RECEIPT_SCHEMA)
OPEN_RAW_COLS = INC.columns_of(RAW_OPEN_SCHEMA)
STREAM_COLS = ["family", "id", "date", "brand_id", "trans_amt", "email_address", "receipt_id", "headers",
               "src_file", "src_row"]


def _normalise(df: DataFrame, family: str) -> DataFrame:
    return df.select(*[(F.lit(family) if c == "family" else F.col(c) if c in df.columns
                        else F.lit(None)).alias(c) for c in STREAM_COLS]).select(
        "family", F.col("id").cast("bigint"), F.col("date").cast("string"), F.col("brand_id").cast("bigint"),
        F.col("trans_amt").cast("string"), F.col("email_address").cast("string"),
        F.col("receipt_id").cast("bigint"), F.col("headers").cast("string"), "src_file",
        F.col("src_row").cast("bigint"))


def raw_stream(spark: SparkSession, receipts_folder: str | None = None, opens_folder: str | None = None,
               files_per_trigger: int = 8) -> DataFrame:
    """Raw rows of one or both families as one stream of Parquet files.

    A micro-batch takes ``files_per_trigger`` files of a folder, or half of its files if that is more: every
    micro-batch also reads rows stored before, so their number must not grow with the folder.
    """
    def files(folder: str, schema: str) -> DataFrame:
        half = -(-len(spark.read.schema(schema).parquet(folder).inputFiles()) // 2)
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max(files_per_trigger, half)).parquet(folder)

    parts = []
    if receipts_folder:
        parts.append(_normalise(files(receipts_folder, RAW_RECEIPT_SCHEMA), "receipt"))
    if opens_folder:
        parts.append(_normalise(files(opens_folder, RAW_OPEN_SCHEMA), "open"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _family_rows(batch: DataFrame, family: str) -> DataFrame | None:
    cols = RECEIPT_RAW_COLS if family == "receipt" else OPEN_RAW_COLS
    rows = batch.where(F.col("family") == family).select(*cols)
    return None if rows.isEmpty() else rows


def maintain(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str,
             count_keys: tuple[str, ...] = (), extras: tuple = (), fail_on_bad_date: bool = True) -> INC.StateStore:
    """Run the incremental maintenance on every micro-batch of ``stream``."""
    store = INC.StateStore(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        r, o = _family_rows(batch, "receipt"), _family_rows(batch, "open")
        if r is None and o is None:
            return
        INC.run_round(store, r, o, count_keys=count_keys, files=[f"epoch:{epoch}"],
                      fail_on_bad_date=fail_on_bad_date, extras=extras)

    drain(stream, handle, checkpoint)
    return store


# Maintained results beyond the versioned tables -------------------------------------

HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, receipt_id BIGINT, n BIGINT"


def hourly_changes(store: INC.StateStore, state: dict) -> None:
    """Add how the opens per (hour, receipt id) moved: one less in an open's old hour, one more in its new one."""
    moved = INC.changed_opens(store, state).where("date IS NOT NULL").groupBy(C.hour_start("date").alias("window_start"), "receipt_id")
    store.append(state, "hourly", moved.agg(F.sum("n").alias("n")).where("n != 0"), HOURLY_SCHEMA)


def hourly_of(store: INC.StateStore, state: dict) -> DataFrame:
    held = store.read_many(state.get("hourly", []), HOURLY_SCHEMA).groupBy("window_start", "receipt_id").agg(F.sum("n").alias("n")).where("n != 0")
    return held.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("opens"),
                                            F.count("receipt_id").cast("bigint").alias("receipts"))


ENRICHED_SCHEMA = ("open_id BIGINT, open_date TIMESTAMP_NTZ, receipt_id BIGINT, headers STRING, "
                   "receipt_date TIMESTAMP_NTZ, brand_id BIGINT, trans_amt DOUBLE, email_address STRING, "
                   "email_domain STRING, matched BOOLEAN, src_file STRING, src_row BIGINT, batch BIGINT")


def enriched_changes(store: INC.StateStore, state: dict) -> None:
    """Add the denormalised rows of opens that arrived or whose receipt changed; they replace earlier ones of the same row.

    All versions of an open are kept up to date, so that one shuffle by receipt is enough; the newest is picked on reading.
    """
    receipts = V.current_versions(INC.rows_of(store, state, "receipt"))
    fresh = E.enriched_opens(receipts, INC.rows_of(store, state, "open"), receipt_extra=("batch",), open_extra=("src_file", "src_row", "batch"))
    this_round = F.lit(state["round"]).cast("bigint")
    fresh = fresh.where((F.col("batch") == this_round) | (F.col("receipt_batch") == this_round))
    store.append(state, "enriched", fresh.withColumn("batch", this_round), ENRICHED_SCHEMA)


def enriched_of(store: INC.StateStore, state: dict) -> DataFrame:
    held = store.read_many(state.get("enriched", []), ENRICHED_SCHEMA).withColumn("_age", -F.col("batch"))
    newest = V.current_versions(held, "open_id", "open_date", (*V.DEFAULT_TIEBREAK, "_age"))
    return newest.drop("src_file", "src_row", "batch", "_age")


# Jobs ---------------------------------------------------------------------------

def stream_dedup(spark: SparkSession, family: str, folder: str, state_root: str, checkpoint: str) -> DataFrame:
    """Current table of a family maintained from a stream of raw rows (history appended per batch)."""
    stream = raw_stream(spark, folder if family == "receipt" else None, folder if family == "open" else None)
    store = maintain(spark, stream, state_root, checkpoint)
    _, state = store.latest()
    return INC.current_of(store, state, family)


def stream_interactions(spark: SparkSession, key: str, receipts_folder: str, opens_folder: str,
                        state_root: str, checkpoint: str) -> DataFrame:
    """Running opens-per-key counts (``brand_id`` or ``email_domain``) over both streams."""
    store = maintain(spark, raw_stream(spark, receipts_folder, opens_folder), state_root, checkpoint,
                     count_keys=(key,))
    _, state = store.latest()
    return INC.counts_of(store, state, key)


def stream_hourly_opens(spark: SparkSession, opens_folder: str, state_root: str, checkpoint: str) -> DataFrame:
    store = maintain(spark, raw_stream(spark, None, opens_folder), state_root, checkpoint, extras=(hourly_changes,))
    _, state = store.latest()
    return hourly_of(store, state)


def stream_enriched_opens(spark: SparkSession, receipts_folder: str, opens_folder: str, state_root: str,
                          checkpoint: str) -> DataFrame:
    store = maintain(spark, raw_stream(spark, receipts_folder, opens_folder), state_root, checkpoint,
                     extras=(enriched_changes,))
    _, state = store.latest()
    return enriched_of(store, state)
