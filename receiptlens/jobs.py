"""Runnable jobs: each reads the raw tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
``receipt_events``, ``open_events`` and ``archives`` Parquet tables, and builds
its answer from those tables alone.  The heavy lifting lives in the operator
modules; the functions here only wire sources to operators.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import approx as A
from receiptlens.operators import audiences as AUD
from receiptlens.operators import engagement as E
from receiptlens.operators import families as FAM
from receiptlens.operators import month_ends as M
from receiptlens.operators import quality as Q
from receiptlens.operators import readings as READ
from receiptlens.operators import versions as V
from receiptlens.plans import archive_loads as AL
from receiptlens.plans import propensity as PROP
from receiptlens.plans import report as R
from receiptlens.plans import sendings as SEND
from receiptlens.plans.ledger import Ledger
from receiptlens.plans.ledger import receipt_change_feed as changes_of_receipts
from receiptlens.plans.load import OPENS_TABLE, RECEIPTS_TABLE, all_tables, load_families, reconcile
from receiptlens.plans.pseudonyms import write_pseudonymous_tables
from receiptlens.sinks import brand_archives as BRANDS
from receiptlens.sinks import jdbc as JDBC
from receiptlens.sinks.catalog import TableStore
from receiptlens.session import shared_dir
from receiptlens.sources import archives as ZA
from receiptlens.sources import tables as T


def current_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current receipts and current opens, resolved from the raw tables."""
    return (FAM.current_receipts(T.raw_receipts(spark, data_dir)),
            FAM.current_opens(T.raw_opens(spark, data_dir)))


# Row-level cleaning -------------------------------------------------------

def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    def rows(raw: DataFrame, family: str) -> DataFrame:
        return raw.select(F.lit(family).alias("family"), "src_file", "src_row",
                          F.col("date").alias("date_text"), C.parse_timestamp("date").alias("date"))
    return rows(T.raw_receipts(spark, data_dir), "receipt").unionByName(rows(T.raw_opens(spark, data_dir), "open"))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.raw_receipts(spark, data_dir).select(
        "src_file", "src_row", F.col("trans_amt").alias("trans_amt_text"), C.parse_amount("trans_amt").alias("trans_amt"))


def signed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.raw_receipts(spark, data_dir).select(
        "src_file", "src_row", C.signed_amount("trans_amt").alias("amount"), C.amount_currency("trans_amt").alias("currency"))


def extract_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.raw_receipts(spark, data_dir).select(
        "src_file", "src_row", "email_address", C.extract_mailbox("email_address").alias("mailbox"))


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    m = C.extract_mailbox("email_address")
    return T.raw_receipts(spark, data_dir).select(
        "src_file", "src_row", m.alias("mailbox")).withColumn("email_domain", C.email_domain("mailbox"))


def mailbox_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return (T.raw_receipts(spark, data_dir)
            .select("src_file", "src_row", C.extract_mailbox("email_address").alias("_m"))
            .select("src_file", "src_row", C.display_name("_m").alias("display_name"),
                    C.bare_address("_m").alias("address")))


# Versions ------------------------------------------------------------------

def current_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FAM.current_receipts(T.raw_receipts(spark, data_dir))


def current_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return FAM.current_opens(T.raw_opens(spark, data_dir))


def receipt_events_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.history_versions(FAM.ranked_receipts(T.raw_receipts(spark, data_dir)))


def open_events_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.history_versions(FAM.ranked_opens(T.raw_opens(spark, data_dir)))


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["family", "src_file", "src_row", "id", "rank", "versions"]
    r = V.ranked_versions(FAM.prepare_receipts(T.raw_receipts(spark, data_dir), extra=["src_file", "src_row"]))
    o = V.ranked_versions(FAM.prepare_opens(T.raw_opens(spark, data_dir), extra=["src_file", "src_row"]))
    return (r.withColumn("family", F.lit("receipt")).select(*cols)
            .unionByName(o.withColumn("family", F.lit("open")).select(*cols)))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return (V.duplicate_summary(T.raw_receipts(spark, data_dir), "receipt")
            .unionByName(V.duplicate_summary(T.raw_opens(spark, data_dir), "open")))


# Engagement questions -------------------------------------------------------

def avg_opens_all_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.avg_opens_all_receipts(*current_tables(spark, data_dir))


def avg_opens_opened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.avg_opens_opened_receipts(current_opens(spark, data_dir))


def opened_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opened_amount_stats(*current_tables(spark, data_dir))


def unopened_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unopened_amount_stats(*current_tables(spark, data_dir))


def brand_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.brand_interactions(*current_tables(spark, data_dir))


def domain_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.domain_interactions(*current_tables(spark, data_dir))


def opened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opened_receipts(*current_tables(spark, data_dir))


def unopened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unopened_receipts(*current_tables(spark, data_dir))


def distinct_opened_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_opened_ids(current_opens(spark, data_dir))


def opens_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opens_with_receipts(*current_tables(spark, data_dir))


def opens_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opens_per_receipt(*current_tables(spark, data_dir))


def opens_per_receipt_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opens_per_receipt_distribution(*current_tables(spark, data_dir))


def orphan_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.orphan_opens(*current_tables(spark, data_dir))


def amount_stats_by_open_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.amount_stats_by_open_status(*current_tables(spark, data_dir))


def brand_amount_stats_by_open_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.brand_amount_stats_by_open_status(*current_tables(spark, data_dir))


def brand_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.brand_open_rate(*current_tables(spark, data_dir))


def domain_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.domain_open_rate(*current_tables(spark, data_dir))


def opens_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opens_by_day(current_opens(spark, data_dir))


def first_open_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.first_open_delay(*current_tables(spark, data_dir))


def recipient_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recipient_engagement(*current_tables(spark, data_dir))


def recipient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return AUD.recipient_retention(*current_tables(spark, data_dir))


def brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return AUD.brand_audience_overlap(current_receipts(spark, data_dir))


def month_end_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.month_end_engagement(FAM.finish_receipts(FAM.all_receipts(T.raw_receipts(spark, data_dir))),
                                  FAM.finish_opens(FAM.all_opens(T.raw_opens(spark, data_dir))))


def recipient_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.recipient_domain_quality(T.raw_receipts(spark, data_dir))


def header_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.header_field_counts(current_opens(spark, data_dir))


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return READ.reading_sessions(current_opens(spark, data_dir))


def automatic_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return READ.automatic_opens(current_opens(spark, data_dir))


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.key_quality_report(T.raw_receipts(spark, data_dir), T.raw_opens(spark, data_dir))


# Approximate answers ---------------------------------------------------------

def approx_opened_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    r, o = current_tables(spark, data_dir)
    return A.approx_median(E.opened_receipts(r, o), "trans_amt")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_deciles(current_receipts(spark, data_dir), "trans_amt")


def approx_distinct_opened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct(current_opens(spark, data_dir), "receipt_id", "receipts")


def approx_distinct_recipients_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    r = current_receipts(spark, data_dir)
    return A.approx_distinct_per_group(r.select("brand_id", C.recipient("email_address").alias("recipient")),
                                       "brand_id", "recipient", "recipients")


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    r, o = current_tables(spark, data_dir)
    return A.approx_top_domains(r, o, k=20)


# Loads into catalog tables ---------------------------------------------------

NAMESPACE = "engagement"


def ingest_receipt_events(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Load the receipts family (current and history tables) and return the current table."""
    load_families(spark, T.raw_receipts(spark, data_dir, every_column=True), None, namespace)
    return TableStore(spark, namespace).read(RECEIPTS_TABLE)


def ingest_open_events(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    load_families(spark, None, T.raw_opens(spark, data_dir, every_column=True), namespace)
    return TableStore(spark, namespace).read(OPENS_TABLE)


def load_engagement_tables(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    return load_families(spark, T.raw_receipts(spark, data_dir, every_column=True), T.raw_opens(spark, data_dir, every_column=True), namespace)


def reconcile_load(spark: SparkSession, data_dir: str, namespace: str = "engagement_reconciled") -> DataFrame:
    """Load both families, then check file by file that every raw row arrived once and unaltered."""
    raw = T.raw_receipts(spark, data_dir, every_column=True), T.raw_opens(spark, data_dir, every_column=True)
    load_families(spark, *raw, namespace)
    return reconcile(spark, *raw, namespace)


def engagement_report(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    return R.engagement_report(spark, T.raw_receipts(spark, data_dir), T.raw_opens(spark, data_dir), namespace)


def enriched_opens(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    return R.write_enriched_opens(spark, *current_tables(spark, data_dir), namespace)


def pseudonymise_tables(spark: SparkSession, data_dir: str, secret: str | None = None, namespace: str = "engagement_shared") -> DataFrame:
    """Write copies of receipts and opens that do not tell who the recipients are; returns the receipts' copy.

    The secret behind the recipients' tokens comes from the argument or from
    ``RECEIPTLENS_TOKEN_SECRET``.  Without either a new one is drawn, and the
    tokens cannot be linked to those of any other run.
    """
    secret = secret or os.environ.get("RECEIPTLENS_TOKEN_SECRET") or secrets.token_hex(32)
    return write_pseudonymous_tables(TableStore(spark, namespace), *current_tables(spark, data_dir), secret)


def quarantine_bad_rows(spark: SparkSession, data_dir: str, namespace: str = "engagement_checked") -> DataFrame:
    return R.load_with_quarantine(spark, T.raw_receipts(spark, data_dir), T.raw_opens(spark, data_dir), namespace)


# ZIP exports -----------------------------------------------------------------

SCAN_COLUMNS = ("id", "date", "brand_id", "trans_amt", "email_address", "channel", "receipt_id", "headers")


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV rows of both families from every archive; archives lacking a family are reported in the log."""
    arch = T.archives(spark, data_dir)
    ZA.report_missing_families(arch, ZA.list_headers(arch))
    return ZA.scan_rows(arch, SCAN_COLUMNS).select("path", "member", "family", "src_row", *SCAN_COLUMNS)


def scan_file_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return ZA.list_members(T.archives(spark, data_dir)).select("path", "member", "family", "bytes")


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.inferred_types(T.archives(spark, data_dir))


def load_archive(spark: SparkSession, data_dir: str, namespace: str = "engagement_archive") -> DataFrame:
    return AL.load_archives(spark, T.archives(spark, data_dir), namespace)


def archive_brand_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.archive_brand_interactions(T.archives(spark, data_dir))


def archive_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.archive_engagement_report(T.archives(spark, data_dir))


def _own_namespace(namespace: str | None, job: str) -> str:
    """The given namespace, or a new one: jobs that merge would otherwise add to what an earlier call has left."""
    return namespace or f"{job}_{uuid.uuid4().hex[:12]}"


def merge_archive_receipts(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Merge the receipts of all archives into one lasting current table with a history; give a ``namespace`` to go on with its tables."""
    store = TableStore(spark, _own_namespace(namespace, "merged_receipts"))
    SEND.merge_archives(store, T.archives(spark, data_dir), opens=None)
    return store.read(RECEIPTS_TABLE).select("id", "date", "brand_id", "trans_amt", "email_address", "path", "member", "src_row")


def accumulate_archives(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Merge all archives into lasting receipts and opens tables, and give every open with its receipt's fields."""
    store = TableStore(spark, _own_namespace(namespace, "accumulated"))
    SEND.merge_archives(store, T.archives(spark, data_dir))
    return SEND.opens_with_receipt_fields(store)


def export_brand_archives(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each brand's receipts and their opens as a ZIP export of its own under ``root``, or in the shared checkpoint folder."""
    return BRANDS.export_brand_archives(*current_tables(spark, data_dir), root or _state_root(spark, "brand-archives", data_dir))


def resume_archive_loads(spark: SparkSession, data_dir: str, namespace: str = "engagement_resumed",
                         state_dir: str | None = None) -> DataFrame:
    """Resumable archive loads; the run log lives in the shared checkpoint folder unless given."""
    if state_dir is None:
        state_dir = _state_root(spark, "archive-loads", data_dir)
    return AL.resume_archive_loads(spark, T.archives(spark, data_dir), namespace, state_dir)


# Incremental maintenance -------------------------------------------------------

def _state_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh state folder for one run of a job, in the shared checkpoint folder.

    Each call starts from empty state; pass ``state_root`` explicitly to resume
    an earlier run after a stop.
    """
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return shared_dir(spark, "receiptlens", job, f"{tag}-{uuid.uuid4().hex}")


def _ledger(spark: SparkSession, data_dir: str, job: str, state_root: str | None) -> Ledger:
    return Ledger(spark, state_root or _state_root(spark, job, data_dir))


def upsert_receipt_batches(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Apply the receipt files one after another; the current table after the last one."""
    ledger = _ledger(spark, data_dir, "upsert_receipts", state_root)
    ledger.apply({"receipt": T.raw_receipts(spark, data_dir)})
    return ledger.current("receipt")


def upsert_open_batches(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    ledger = _ledger(spark, data_dir, "upsert_opens", state_root)
    ledger.apply({"open": T.raw_opens(spark, data_dir)})
    return ledger.current("open")


def incremental_brand_interactions(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Keep count of the opens per brand while the files of both families are applied one after another."""
    ledger = _ledger(spark, data_dir, "incremental_brands", state_root)
    ledger.apply({"receipt": T.raw_receipts(spark, data_dir), "open": T.raw_opens(spark, data_dir)}, count_by="brand_id")
    return ledger.interactions("brand_id")


def receipt_change_feed(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """What each receipt file changed in the current receipts."""
    ledger = _ledger(spark, data_dir, "receipt_changes", state_root)
    ledger.apply({"receipt": T.raw_receipts(spark, data_dir)})
    return changes_of_receipts(ledger)


# Models ------------------------------------------------------------------------

def open_propensity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of held-out receipts (id divisible by 5) from a model fitted on the rest; the model is saved."""
    path = model_path or _state_root(spark, "open_propensity_model", data_dir)
    return PROP.fit_and_score(*current_tables(spark, data_dir), path)


def export_jdbc(spark: SparkSession, data_dir: str, url: str | None = None, schema: str | None = None,
                user: str | None = None, password: str | None = None, namespace: str = "engagement_export"
                ) -> DataFrame:
    """Load both families, then replace the four tables in a database schema; returns counts read back.

    The connection comes from the arguments or the ``RECEIPTLENS_JDBC_*`` environment variables.
    """
    target = JDBC.JdbcTarget.from_env(url=url, schema=schema, user=user, password=password)
    load_families(spark, T.raw_receipts(spark, data_dir, every_column=True), T.raw_opens(spark, data_dir, every_column=True), namespace)
    return JDBC.export_tables(spark, all_tables(TableStore(spark, namespace)), target)


def opens_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.opens_by_hour(current_opens(spark, data_dir))


def brand_first_open_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.brand_first_open_delay(*current_tables(spark, data_dir))
