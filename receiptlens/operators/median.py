"""Exact grouped mean and median that scale with distinct values, not rows.

The median is the middle value, or the mean of the two middle values when the
count is even; it is never approximated here.

Plan:

1. ``groupBy(group, value).count()``: partial aggregation folds repeated values
   (a value or group holding a third of all rows becomes a handful of rows per
   map task).
2. The distinct values are cut into value slices on a logarithmic scale
   (``SLICES_PER_E`` slices per factor e of magnitude, negative values
   mirrored), which keeps slices in value order without a sampling pass.
   Cumulative counts are computed per (group, slice), so one group with many
   distinct values is spread over many tasks instead of one.
3. A small table of per-(group, slice) totals turns slice-local cumulative
   counts into group-wide ranks; the rows holding the middle ranks give the
   median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES_PER_E = 16


def value_slice(v, per_e: int = SLICES_PER_E):
    """Slice number that never decreases as ``v`` grows: log scale, negatives mirrored below zero."""
    pos = F.floor(F.log1p(F.abs(v)) * per_e)
    return F.when(v >= 0, pos).otherwise(-pos - 1).cast("bigint")


def amount_stats(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                 slices_per_e: int = SLICES_PER_E) -> DataFrame:
    """Per group: ``rows``, ``amounts`` (non-NULL values), ``avg`` and exact ``median`` of ``value``.

    Groups are those present in ``df``; NULL group keys form their own groups.
    ``avg`` and ``median`` are NULL for a group without values.
    """
    g = list(group_cols)
    # The value counts feed three branches below.  They are small (distinct
    # values per group), so they are written once to the shared checkpoint
    # folder instead of recomputing the whole upstream plan for every branch.
    counted = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)
    totals = counted.groupBy(*g).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("amounts"),
        (F.sum(F.col(value) * F.col("_c")) / F.sum(F.when(F.col(value).isNotNull(), F.col("_c")))).alias("avg"),
    )
    values = counted.where(F.col(value).isNotNull())
    slice_col = value_slice(F.col(value).cast("double"), slices_per_e) if slices_per_e > 0 else F.lit(0)
    sliced = values.withColumn("_slice", slice_col)
    local_w = (Window.partitionBy(*g, "_slice").orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_local_cum", F.sum("_c").over(local_w))
    per_slice = local.groupBy(*g, "_slice").agg(F.sum("_c").alias("_slice_n"))
    before_w = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(g)], F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_slice_n").over(before_w), F.lit(0)).alias("_offset"),
        F.sum("_slice_n").over(Window.partitionBy(*g)).alias("_n"))
    cond = [F.col("_slice") == F.col("_o_slice")] + [F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(g)]
    joined = local.join(offsets, on=cond, how="inner")
    cum_end = F.col("_offset") + F.col("_local_cum")
    cum_start = cum_end - F.col("_c")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = (joined
              .withColumn("_has_lo", (cum_start < lo) & (lo <= cum_end))
              .withColumn("_has_hi", (cum_start < hi) & (hi <= cum_end))
              .where(F.col("_has_lo") | F.col("_has_hi"))
              .groupBy(*g)
              .agg(((F.max(F.when(F.col("_has_lo"), F.col(value))) +
                     F.max(F.when(F.col("_has_hi"), F.col(value)))) / 2).alias("median")))
    if g:
        middle = middle.select(*[F.col(c).alias(f"_m_{i}") for i, c in enumerate(g)], "median")
        cond = [F.col(c).eqNullSafe(F.col(f"_m_{i}")) for i, c in enumerate(g)]
        return totals.join(middle, on=cond, how="left").select(*g, "rows", "amounts", "avg", "median")
    # Both sides hold exactly one row; the constant key keeps this an equi-join.
    one = F.lit(0).alias("_one")
    return (totals.select("*", one).join(middle.select("*", one), on="_one", how="left")
            .select("rows", "amounts", "avg", "median"))
