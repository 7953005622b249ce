"""Erasing people who ask for it from all stored tables.

A receipt goes with all its versions if any of them was sent to a listed
recipient, and all its opens go with it.  Rows are removed from the current and
history tables as they stand: nothing is ranked anew, so no superseded version
comes back.  The tables are switched together, and the files that held the
erased rows are deleted.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators.families import quoted
from receiptlens.operators.lookups import look_up
from receiptlens.plans.load import HISTORY_SUFFIX, OPENS_TABLE, RECEIPTS_TABLE
from receiptlens.session import ensure_checkpoint_dir
from receiptlens.sinks.catalog import TableStore

LOG = logging.getLogger(__name__)


def _marked(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: whether ``key`` is among the values of ``listed``, a frame of one column without repeats.

    Rows without a key stay where they are, and those of a key that very many share are not gathered in one task.
    """
    table = listed.toDF("_key").withColumn("_found", F.lit(True))
    found = look_up(rows.withColumn("_key", key), table, "_key")
    return found.withColumn("_erased", F.coalesce("_found", F.lit(False))).drop("_key", "_found")


def erase_recipients(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the ``recipient`` addresses in ``requests``, in any case, from receipts and opens and their histories.

    Returns the place of every erased row (table_name, src_file, src_row), and
    no address.  Receipts without an id are judged one by one.  Files of earlier
    runs are left to the operator; the log names their folders.
    """
    ensure_checkpoint_dir(store.spark)
    asked = requests.where("recipient IS NOT NULL").select(F.lower("recipient").alias("asked")).distinct()
    receipts = [t for t in (RECEIPTS_TABLE, RECEIPTS_TABLE + HISTORY_SUFFIX) if store.exists(t)]
    opens = [t for t in (OPENS_TABLE, OPENS_TABLE + HISTORY_SUFFIX) if store.exists(t)]
    listed = None
    for table in receipts:
        rows = store.read(table).select("id", C.recipient("email_address").alias("asked")).join(asked, "asked", "left_semi").select("id")
        listed = rows if listed is None else listed.unionByName(rows)
    # The rows that are kept and those that are logged must be judged by the same list.
    gone = listed.where("id IS NOT NULL").select(F.col("id").alias("gone_id")).distinct().checkpoint()
    log, marked = None, {}
    for table in receipts + opens:
        rows = store.read(table)
        if table in receipts:
            marked[table] = _marked(rows.where("id IS NOT NULL"), F.col("id"), gone).unionByName(
                _marked(rows.where("id IS NULL"), C.recipient("email_address"), asked))
        else:
            marked[table] = _marked(rows, F.col("receipt_id"), gone)
        places = marked[table].where("_erased").select(F.lit(table).alias("table_name"), "src_file", "src_row")
        log = places if log is None else log.unionByName(places)
    log = log.checkpoint()
    if log.isEmpty():
        return log
    run_id, locations, schemas = store.new_run_id(), {}, {}
    for table, rows in marked.items():
        before = store.read(table)
        locations[table], schemas[table] = store.new_run_dir(table, run_id), before.schema.toDDL()
        store.write_files(rows.where("NOT _erased").select(*map(quoted, before.columns)), locations[table])
    store.publish(locations, schemas)
    for folder in store.clear(versions=1):
        LOG.warning("files of an earlier run still hold erased rows; delete %s", folder)
    return log
