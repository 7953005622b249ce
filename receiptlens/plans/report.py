"""Jobs that load first and then answer from the written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import engagement as E
from receiptlens.operators.median import amount_stats
from receiptlens.operators.quality import quarantined_rows
from receiptlens.plans.load import OPENS_TABLE, RECEIPTS_TABLE, load_families
from receiptlens.sinks.catalog import TableStore


def _one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row frames (joined on a constant key)."""
    one = F.lit(0).alias("_one")
    out = frames[0].select("*", one)
    for f in frames[1:]:
        out = out.join(f.select("*", one), "_one", "left")
    return out.drop("_one")


def engagement_summary(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """All engagement questions on current tables, as one row.

    Opens are counted per receipt once and joined to the receipts once; both
    results are checkpointed, as every question reads them.
    """
    per_receipt = opens.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_opens"), F.count("id").alias("n_open_ids")).checkpoint()
    references = per_receipt.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("receipt_id").isNull()).alias("without_id")).first()
    counted = (receipts.select("id", "brand_id", "trans_amt", C.email_domain("email_address").alias("email_domain"))
               .join(per_receipt, F.col("id") == F.col("receipt_id"), "left").drop("receipt_id").checkpoint())
    # As in NOT IN, no receipt is known to be unopened if an open lacks its receipt id, nor is one without an id if there are opens.
    unopened = F.lit(references["without_id"] == 0) & (F.col("id").isNotNull() | F.lit(references["all"] == 0))
    kind = F.when(F.col("n_opens").isNotNull(), "opened").when(unopened, "unopened")
    amounts = amount_stats(counted.select(kind.alias("kind"), "trans_amt").where("kind IS NOT NULL"), "trans_amt", ["kind"])
    tops = [E.interactions_by(counted, key).limit(1).select(F.col(key).alias(name), F.col("interactions").alias(f"{top}_interactions"))
            for key, name, top in (("brand_id", "top_brand_id", "top_brand"), ("email_domain", "top_domain", "top_domain"))]
    return _one_row(
        counted.agg(F.avg(F.coalesce("n_open_ids", F.lit(0))).alias("avg_opens_all")),
        per_receipt.agg(F.avg("n_open_ids").alias("avg_opens_opened")),
        amounts.agg(*[F.max(F.when(F.col("kind") == of, F.col(value))).alias(f"{of}_{value}")
                      for of in ("opened", "unopened") for value in ("avg", "median")]),
        *tops)


def engagement_report(spark: SparkSession, raw_receipts: DataFrame, raw_opens: DataFrame,
                      namespace: str, root: str | None = None) -> DataFrame:
    """Load both families, then answer every engagement question from the written tables."""
    load_families(spark, raw_receipts, raw_opens, namespace, root)
    store = TableStore(spark, namespace, root)
    return engagement_summary(store.read(RECEIPTS_TABLE), store.read(OPENS_TABLE))


def write_enriched_opens(spark: SparkSession, receipts: DataFrame, opens: DataFrame,
                         namespace: str, root: str | None = None, table: str = "enriched_opens") -> DataFrame:
    """Replace the denormalised opens table and return it as written."""
    store = TableStore(spark, namespace, root)
    store.replace({table: E.enriched_opens(receipts, opens)})
    return store.read(table)


QUARANTINE_TABLE = "quarantine"


def load_with_quarantine(spark: SparkSession, raw_receipts: DataFrame, raw_opens: DataFrame,
                         namespace: str, root: str | None = None) -> DataFrame:
    """Set aside unreadable rows in a quarantine table and load everything else.

    Rows with an unreadable date are left out of the current and history
    tables; rows with an unreadable amount or address still load (with NULL).
    """
    store = TableStore(spark, namespace, root)
    store.ensure_namespace()
    q = quarantined_rows(raw_receipts, raw_opens)
    run_id = store.new_run_id()
    q_loc = store.new_run_dir(QUARANTINE_TABLE, run_id)
    store.write_files(q, q_loc)
    good_r = raw_receipts.where(~C.date_unreadable("date"))
    good_o = raw_opens.where(~C.date_unreadable("date"))
    load_families(spark, good_r, good_o, namespace, root)
    store.publish({QUARANTINE_TABLE: q_loc})
    return store.read(QUARANTINE_TABLE)
