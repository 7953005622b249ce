"""What opens tell about attention: repeated opens joined into readings, and opens made by machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.operators.engagement import header_field
from receiptlens.operators.lookups import look_up

#: Value of the ``client`` header of proxies that fetch a message's images before anybody reads it.
PROXY = "proxy"


def reading_sessions(opens: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Readings of every receipt: an open belongs to the reading of the one before it if at most ``gap_seconds`` lie between.

    Opens without a receipt or a date are left out.  Opens within one slot of
    ``gap_seconds`` always belong together, so they are summed up before the
    shuffle: a receipt then has at most one row per slot, however often it was
    opened.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    day_seconds = F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date")
    seconds = F.unix_date(F.to_date("date")).cast("long") * 86400 + day_seconds
    slots = (opens.where(F.col("receipt_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("receipt_id", F.floor(seconds / gap_seconds).alias("slot"))
             .agg(F.min("date").alias("started"), F.max("date").alias("ended"), F.count(F.lit(1)).alias("opens")))
    in_order = Window.partitionBy("receipt_id").orderBy("slot")
    pause = F.col("started") - F.lag("ended").over(in_order)
    begins = F.coalesce(pause > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True))
    return (slots.withColumn("begins", begins.cast("long"))
            .withColumn("reading_no", F.sum("begins").over(in_order))
            .groupBy("receipt_id", "reading_no")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("opens").alias("opens")))


def automatic_opens(opens: DataFrame) -> DataFrame:
    """Whether a machine made each open, and the ``basis`` of that answer.

    An open that names its client is judged by it ('client').  Others take after
    the opens of the same receipt that name one ('receipt'): they are automatic
    if more than half of those are.  Without any, an open counts as a person's ('none').
    """
    named = opens.select(F.col("id").alias("open_id"), "receipt_id", header_field("headers", "client").alias("client"))
    own = named.where(F.col("client").isNotNull())
    mostly = (own.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id")
              .agg((F.count_if(F.col("client") == PROXY) * 2 > F.count(F.lit(1))).alias("mostly")))
    others = look_up(named.where(F.col("client").isNull()), mostly, "receipt_id")
    return own.select("open_id", "receipt_id", (F.col("client") == PROXY).alias("automatic"), F.lit("client").alias("basis")).unionByName(
        others.select("open_id", "receipt_id", F.coalesce("mostly", F.lit(False)).alias("automatic"),
                      F.when(F.col("mostly").isNotNull(), "receipt").otherwise("none").alias("basis")))
