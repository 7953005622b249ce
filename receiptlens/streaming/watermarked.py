"""Open de-duplication with bounded state.

The newest version of each open id is held until the watermark (the newest event
time seen in earlier micro-batches, less the allowed delay) passes that version's
time plus the delay.  Then it is emitted and forgotten, so only ids seen within
the delay are held.  A version whose event time is already behind the watermark
when it arrives is dropped: this is the price of bounded state, traded against
``stream_dedup``, which keeps every id forever and never drops a late row.

Held versions are stored as files between micro-batches, so they take no memory.
Each micro-batch writes one part with those that it emits and those that it
still holds, and commits it with its number; a micro-batch that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.operators import families as FAM
from receiptlens.operators import versions as V
from receiptlens.plans.incremental import IDENTITY, StateStore, columns_of
from receiptlens.plans.load import OPEN_SCHEMA
from receiptlens.streaming.engagement import OPEN_RAW_COLS, drain, raw_stream

# ``due``: when the watermark passes this, the version is emitted.
PART_SCHEMA = OPEN_SCHEMA + ", due TIMESTAMP_NTZ, emitted BOOLEAN"


def _advance(store: StateStore, rows: DataFrame | None, epoch: int, delay: timedelta) -> None:
    """Merge arriving rows into the held versions and emit those that the watermark has passed."""
    number, state = store.latest()
    parts = state.get("parts", [])
    watermark = datetime.fromisoformat(state["newest"]) - delay if state.get("newest") else None
    passed = F.lit(watermark or datetime(1970, 1, 1)).cast("timestamp_ntz")
    held = store.read_many(parts[-1:], PART_SCHEMA).where("NOT emitted").drop("emitted")
    if rows is not None:
        # Opens without a date are held for the delay from now on.
        arrived = rows.withColumn("due", F.coalesce("date", passed) + F.make_dt_interval(secs=F.lit(delay.total_seconds())))
        if watermark:
            arrived = arrived.where(F.col("date").isNull() | (F.col("date") >= passed))
        held = V.current_versions(held.unionByName(arrived))
    part = store.write(held.withColumn("emitted", F.col("due") < passed).select(*columns_of(PART_SCHEMA)), "versions")
    newest = store.read(part, PART_SCHEMA).agg(F.max("date")).first()[0]
    known = [state["newest"]] if state.get("newest") else []
    state = {"epoch": epoch, "parts": [*parts, part], "newest": max([*known, *([newest.isoformat(timespec="microseconds")] if newest else [])], default=None)}
    store.commit(number + 1, state)


def stream_open_dedup_watermarked(spark: SparkSession, opens_folder: str, output: str, checkpoint: str,
                                  delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Emit the newest version of each open id once the watermark passes it; returns what was emitted."""
    store = StateStore(spark, output)

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch > store.latest()[1].get("epoch", -1):
            _advance(store, FAM.finish_opens(FAM.prepare_opens(batch.select(*OPEN_RAW_COLS), extra=IDENTITY)), epoch, delay)

    drain(raw_stream(spark, None, opens_folder), handle, checkpoint)
    state = store.latest()[1]
    if state:  # the last micro-batch has moved the watermark
        _advance(store, None, state["epoch"], delay)
    return store.read_many(store.latest()[1].get("parts", []), PART_SCHEMA).where("emitted").select(*columns_of(OPEN_SCHEMA))
