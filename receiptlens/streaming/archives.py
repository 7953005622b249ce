"""Loading ZIP exports as they land in a folder.

The folder is read as a stream of files (``binaryFile``); every micro-batch of
new archives is loaded as load runs in arrival order (the file's modification
time), its tables published and its outcome rows logged.  The stream's
checkpoint remembers which files were taken, and archives already present in
the outcome log are skipped, so a restarted stream neither loses nor repeats a
run.  A failed archive is logged as failed and changes no table; the stream
goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.plans import archive_loads as AL
from receiptlens.sinks.catalog import TableStore
from receiptlens.streaming.engagement import drain

BINARY_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _root_prefix(folder: str) -> str:
    f = folder.rstrip("/")
    if f.startswith("/"):
        return "file:" + f + "/"
    return f + "/"


def stream_archive_ingest(spark: SparkSession, folder: str, namespace: str, state_root: str, checkpoint: str,
                          glob: str = "*.zip", archives_per_trigger: int = 64) -> DataFrame:
    """Load every new archive under ``folder`` exactly once; returns the outcome rows so far.

    Archives that wait already are loaded together, up to ``archives_per_trigger`` of them; one that lands alone is loaded at once.
    """
    stream = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", archives_per_trigger).load(folder))
    store = TableStore(spark, namespace)
    store.ensure_namespace()
    log_dir = f"{state_root.rstrip('/')}/run_log"
    prefix = _root_prefix(folder)

    def handle(batch: DataFrame, epoch: int) -> None:
        rel = F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(
            F.col("path"))
        arch = batch.select(rel.alias("path"), F.col("modificationTime").alias("arrived"), "content")
        done = AL.read_outcomes(spark, log_dir).select("path")
        arch = arch.join(done, "path", "left_anti")
        if arch.isEmpty():
            return
        AL.load_chunk(spark, store, arch, log_dir, f"epoch-{epoch:09d}")

    drain(stream, handle, checkpoint)
    return AL.read_outcomes(spark, log_dir)
