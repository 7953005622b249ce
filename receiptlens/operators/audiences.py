"""Questions about the people behind the receipts, over current receipts and current opens.

A recipient is a bare address in lower case; receipts without an address are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C


def _with_recipient(receipts: DataFrame, *columns: str) -> DataFrame:
    return receipts.select(*columns, C.recipient("email_address").alias("recipient")).where(F.col("recipient").isNotNull())


def _month(date: str) -> Column:
    return F.trunc(F.col(date).cast("date"), "month")


def recipient_retention(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per month of first receipt and months since then: how many of those recipients opened a receipt.

    Opens are reduced to one row per receipt and month before the join, so a
    receipt with very many opens weighs no more than any other.
    """
    keyed = _with_recipient(receipts, "id", "date")
    cohorts = (keyed.groupBy("recipient").agg(F.min("date").alias("first"))
               .where(F.col("first").isNotNull()).select("recipient", _month("first").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("recipients"))
    months = (opens.where("receipt_id IS NOT NULL AND date IS NOT NULL")
              .select("receipt_id", _month("date").alias("month")).distinct())
    active = (keyed.select("id", "recipient").join(months, F.col("id") == F.col("receipt_id"))
              .select("recipient", "month").distinct().join(cohorts, "recipient"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return (active.groupBy("cohort_month", since.cast("bigint").alias("months_since"))
            .agg(F.count("*").alias("active_recipients")).join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "recipients", "active_recipients",
                    (F.col("active_recipients") / F.col("recipients")).alias("retention")))


def brand_audience_overlap(receipts: DataFrame) -> DataFrame:
    """Recipients that two brands share, for every pair of brands that share any.

    Recipients are first counted per set of brands, so pairs are formed once
    per distinct set and not per recipient.
    """
    audience = _with_recipient(receipts, "brand_id").where(F.col("brand_id").isNotNull()).distinct()
    sizes = audience.groupBy("brand_id").agg(F.count("*").alias("size"))
    sets = (audience.groupBy("recipient").agg(F.sort_array(F.collect_set("brand_id")).alias("brands"))
            .where(F.size("brands") > 1).groupBy("brands").agg(F.count("*").alias("n")))
    first = sets.select("n", "brands", F.posexplode("brands").alias("at", "brand_a"))
    pairs = first.select("n", "brand_a", F.explode(F.expr("slice(brands, at + 2, size(brands))")).alias("brand_b"))
    shared = pairs.groupBy("brand_a", "brand_b").agg(F.sum("n").alias("shared_recipients"))
    return (shared.join(sizes.select(F.col("brand_id").alias("brand_a"), F.col("size").alias("size_a")), "brand_a")
            .join(sizes.select(F.col("brand_id").alias("brand_b"), F.col("size").alias("size_b")), "brand_b")
            .select("brand_a", "brand_b", "shared_recipients",
                    (F.col("shared_recipients") / (F.col("size_a") + F.col("size_b") - F.col("shared_recipients"))).alias("overlap")))
