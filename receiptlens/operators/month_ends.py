"""Engagement as the tables stood at the end of each month.

A version of a record counts from the month of its date until the month of the
next version.  Versions become such spans of months, spans are counted per
first and last month, and only these few counts are spread over the months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.operators.versions import current_versions


def _spans(rows: DataFrame) -> DataFrame:
    """The newest version of every id in every month, with the months ``since`` and ``until`` (exclusive; NULL: still current)."""
    dated = rows.where("date IS NOT NULL").withColumn("since", F.trunc(F.to_date("date"), "month"))
    newest = current_versions(dated, key=["id", "since"])
    return newest.withColumn("until", F.lead("since").over(Window.partitionBy("id").orderBy("since")))


def month_end_engagement(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts, opens, mean opens per receipt and mean amount at the end of every month that has a dated row.

    Takes all versions of both families, cleaned.  Rows without a date are left out.
    """
    r, o = _spans(receipts), _spans(opens.select("id", "date", "receipt_id", "src_file", "src_row"))
    first = r.where("id IS NOT NULL").groupBy("id").agg(F.min("since").alias("first"))
    pairs = (o.groupBy("receipt_id", "since", "until").agg(F.count("id").alias("pairs"))
             .join(first, F.col("receipt_id") == F.col("id"))
             .select(F.greatest("since", "first").alias("since"), "until", "pairs")
             .where("until IS NULL OR since < until"))
    counts = (r.groupBy("since", "until").agg(F.count("*").alias("receipts"), F.sum("trans_amt").alias("amount"),
                                              F.count("trans_amt").alias("amounts"))
              .unionByName(o.groupBy("since", "until").agg(F.count("*").alias("opens")), allowMissingColumns=True)
              .unionByName(pairs.groupBy("since", "until").agg(F.sum("pairs").alias("pairs")), allowMissingColumns=True))
    months = r.select("since").unionByName(o.select("since")).distinct().withColumnRenamed("since", "month")
    latest = months.agg(F.max("month")).first()[0]
    last = F.coalesce(F.add_months("until", -1), F.lit(latest).cast("date"))
    spread = counts.withColumn("month", F.explode(F.sequence("since", last, F.expr("interval 1 month"))))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return spread.join(months, "month").groupBy("month").agg(
        total("receipts").alias("receipts"), total("opens").alias("opens"),
        F.try_divide(total("pairs").cast("double"), total("receipts")).alias("avg_opens"),
        F.try_divide(F.sum("amount"), total("amounts")).alias("trans_amt_avg"))
