"""Merging what arrives in sendings into stored tables, and taking a sending's rows back.

A sending is an export file or archive, known by its name.  When one arrives
again under its old name, it replaces everything its earlier sending put into
the current and history tables: rows it no longer holds leave both, and a
superseded version from any other sending becomes current again once it is the
newest left.  So the tables only depend on the last sending under each name, not
on the order in which they came, and a sending repeated unchanged has no effect.

Kept rows and new ones are ranked together in one shuffle by id, and both tables
are switched at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import families as FAM
from receiptlens.operators import versions as V
from receiptlens.operators.families import quoted
from receiptlens.plans.archive_loads import loaded_rows
from receiptlens.plans.load import (HISTORY_SUFFIX, OPENS_TABLE, RECEIPTS_TABLE, StagedFamily, publish_families, stage_family,
                                    stored_schema)
from receiptlens.sinks.catalog import TableStore

ARCHIVE_ORDER = ("arrived", "path", "member_index", "src_row")


def stored_rows(store: TableStore, table: str) -> DataFrame | None:
    """All versions that a current table and its history hold, None if there is no such table."""
    if not store.exists(table):
        return None
    rows = store.read(table)
    if store.exists(table + HISTORY_SUFFIX):
        rows = rows.unionByName(store.read(table + HISTORY_SUFFIX).drop("row_num"), allowMissingColumns=True)
    return rows


def merged(store: TableStore, table: str, rows: DataFrame, names: DataFrame, order: Sequence[str], run_id: str) -> StagedFamily:
    """Write the tables as they are after the sendings in ``names``, whose cleaned rows are ``rows``.

    ``names`` has one column, by which stored rows are told apart too; ``order``
    breaks ties between versions of the same date.
    """
    stored = stored_rows(store, table)
    if stored is not None:
        rows = rows.unionByName(stored.join(names, names.columns, "left_anti"), allowMissingColumns=True)
    ranked = V.ranked_versions(rows, tiebreak=order)
    return stage_family(store, ranked, table, stored_schema(ranked), run_id)


def receive_files(store: TableStore, raw: DataFrame, family: str = "receipt") -> DataFrame:
    """Take in export files of one family; returns ``src_file`` and ``status`` ('loaded' or 'rejected') of each.

    A file with a date that cannot be read is rejected: it changes nothing, and
    a corrected one is taken in later like any other.
    """
    dates = raw.groupBy("src_file").agg(F.count_if(C.date_unreadable("date")).alias("unreadable"))
    status = dates.select("src_file", F.when(F.col("unreadable") > 0, "rejected").otherwise("loaded").alias("status")).checkpoint()
    names = status.where("status = 'loaded'").select("src_file")
    accepted = raw.join(names, "src_file", "left_semi").select(*map(quoted, raw.columns))
    table, rows = ((RECEIPTS_TABLE, FAM.finish_receipts(FAM.all_receipts(accepted))) if family == "receipt" else
                   (OPENS_TABLE, FAM.finish_opens(FAM.all_opens(accepted))))
    store.ensure_namespace()
    publish_families(store, [merged(store, table, rows, names, V.DEFAULT_TIEBREAK, store.new_run_id())])
    return status


def merge_archives(store: TableStore, archives: DataFrame, receipts: str = RECEIPTS_TABLE, opens: str | None = OPENS_TABLE) -> None:
    """Merge ZIP exports into lasting tables over all exports; those that cannot be loaded change nothing.

    Tables gain the extra columns that an export brings; earlier rows have NULL there.
    """
    names, receipt_rows, open_rows = loaded_rows(archives)
    store.ensure_namespace()
    run_id = store.new_run_id()
    families = [(receipts, receipt_rows), *([(opens, open_rows)] if opens else [])]
    publish_families(store, [merged(store, table, rows, names, ARCHIVE_ORDER, run_id) for table, rows in families])


def opens_with_receipt_fields(store: TableStore) -> DataFrame:
    """Every current open with the fields of its receipt, whichever export brought it; ``matched`` tells whether there is one."""
    receipts, opens = store.read(RECEIPTS_TABLE), store.read(OPENS_TABLE)
    fields = [F.col(c) if c in receipts.columns else F.lit(None).cast("string").alias(c) for c in ("brand_id", "trans_amt", "email_address", "channel")]
    known = receipts.where("id IS NOT NULL").select(F.col("id").alias("known_id"), *fields)
    found = opens.select(F.col("id").alias("open_id"), F.col("date").alias("open_date"), "receipt_id", "headers")
    return found.join(known, F.col("receipt_id") == F.col("known_id"), "left").select(
        *found.columns, "brand_id", "trans_amt", "email_address", "channel", F.col("known_id").isNotNull().alias("matched"))
