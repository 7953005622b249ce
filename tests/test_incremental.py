import pytest
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.streaming import engagement as SE

from conftest import rows, same_rows
from test_loads import O_SCHEMA, OPENS, R_SCHEMA, RECEIPTS


def test_stream_dedup_matches_batch(spark, tmp_path):
    r = spark.createDataFrame(RECEIPTS, R_SCHEMA)
    folder = str(tmp_path / "in")
    r.repartition(3).write.parquet(folder)
    out = SE.stream_dedup(spark, "receipt", folder, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    from receiptlens.operators import families as FAM
    assert same_rows(rows(out), rows(FAM.current_receipts(r)))
    # A restarted stream with nothing new changes nothing.
    again = SE.stream_dedup(spark, "receipt", folder, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    assert same_rows(rows(again), rows(out))


def test_stream_hourly_and_enriched_match_batch(spark, tmp_path):
    r = spark.createDataFrame(RECEIPTS, R_SCHEMA)
    o = spark.createDataFrame(OPENS, O_SCHEMA)
    rf, of = str(tmp_path / "r"), str(tmp_path / "o")
    r.repartition(2).write.parquet(rf)
    o.repartition(3).write.parquet(of)
    from receiptlens.operators import engagement as E
    from receiptlens.operators import families as FAM
    hourly = SE.stream_hourly_opens(spark, of, str(tmp_path / "hs"), str(tmp_path / "hc"))
    cur_o = FAM.current_opens(o)
    want = (cur_o.where(F.col("date").isNotNull())
            .groupBy(C.hour_start("date").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("opens"), F.count_distinct("receipt_id").alias("receipts")))
    assert same_rows(rows(hourly), rows(want))
    enriched = SE.stream_enriched_opens(spark, rf, of, str(tmp_path / "es"), str(tmp_path / "ec"))
    assert same_rows(rows(enriched), rows(E.enriched_opens(FAM.current_receipts(r), cur_o)))


def part_sizes(store, state, table):
    return [store.spark.read.parquet(part).count() for part in state[table]]
