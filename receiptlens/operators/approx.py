"""Approximate answers with bounded memory per task.

These use Spark's sketch aggregates: quantile summaries (``percentile_approx``),
HyperLogLog++ (``approx_count_distinct``) and a frequent-items sketch
(``approx_top_k``).  Each merges fixed-size partial states, so no task holds
more than the sketch however large or skewed the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C

# Rank error of the quantile summaries is about 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.005
# Items tracked by the frequent-items sketch; the count error stays below
# a few parts in 10,000 of the total.
TOP_K_TRACKED = 10_000


def approx_median(df: DataFrame, value: str) -> DataFrame:
    """Exact count ``n`` of non-NULL values and an approximate median (rank error ~1e-4 n)."""
    return df.agg(F.count(value).cast("bigint").alias("n"),
                  F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).cast("double").alias(f"{value}_median"))


def approx_deciles(df: DataFrame, value: str) -> DataFrame:
    qs = [round(i / 10, 1) for i in range(1, 10)]
    arr = F.percentile_approx(value, qs, QUANTILE_ACCURACY)
    none = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), len(qs))
    return (df.agg(F.coalesce(arr, none).alias("_v"))
            .select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))))
            .select(F.col("col.q").cast("double").alias("q"), F.col("col.v").cast("double").alias(value)))


def approx_distinct(df: DataFrame, value: str, out: str) -> DataFrame:
    return df.agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("bigint").alias(out))


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("bigint").alias(out))


def approx_top_domains(receipts: DataFrame, opens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with most paired opens and their estimated counts, from one sketch pass."""
    doms = receipts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_rid"), C.email_domain("email_address").alias("email_domain"))
    paired = opens.where(F.col("receipt_id").isNotNull()).join(
        doms, F.col("receipt_id") == F.col("_rid"), "inner").select("email_domain")
    top = paired.agg(F.expr(f"approx_top_k(email_domain, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return (top.select(F.explode("_top").alias("t"))
            .select(F.col("t.item").alias("email_domain"), F.col("t.count").cast("bigint").alias("interactions")))
