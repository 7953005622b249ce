"""Edge cases of parsing, ranking and publishing.  All values are made up for the tests."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import approx, engagement
from receiptlens.operators.versions import ranked_versions
from receiptlens.sinks.catalog import TableStore
from receiptlens.sources import archives as ZA
from receiptlens.sources.csv_folder import read_csv_folder


def test_ranking_split_ids_loses_no_row(spark):
    rows = spark.range(0, 600_000, 1, 8).select(
        (F.col("id") % 400).alias("id"), F.timestamp_seconds((F.col("id") * 7919) % 100_003).alias("date"),
        F.lit("f").alias("src_file"), F.col("id").alias("src_row"), F.repeat(F.col("id").cast("string"), 5).alias("text"))
    got = ranked_versions(rows, hot_key_rows=1000).groupBy("id").agg(
        F.count("*").alias("n"), F.count_distinct("rank").alias("ranks"), F.max("rank").alias("last"), F.max("versions").alias("v"))
    assert got.where("n = 1500 AND ranks = 1500 AND last = 1499 AND v = 1500").count() == 400


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "v string").select(column.alias("r")).first()["r"]


def test_text_after_the_value_is_not_ignored(spark):
    for text in ("2024-03-01 10:00:60", "2024-03-01 10:00:00\n", "03/01/2024 09:00\n"):
        assert one(spark, text, C.try_parse_timestamp("v")) is None
    assert one(spark, "12\n", C.signed_amount("v")) is None
    assert one(spark, "12345678901234567890 EUR", C.amount_currency("v")) is None
    assert one(spark, '" Ann " <ann@shop.example>', C.display_name("v")) == " Ann "
    assert one(spark, '{"client":"web"} garbage', engagement.header_field("v", "client")) is None
    assert one(spark, '{"client":"web"}', engagement.header_field("v", "client")) == "web"


def test_deciles_without_amounts(spark):
    assert [r.a for r in approx.approx_deciles(spark.createDataFrame([], "a double"), "a").collect()] == [None] * 9


def test_blank_lines_and_long_fields_in_archives(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("open_events_1.csv", "id,headers\n1,a\n\n2," + "x" * 200_000 + "\n\n")
    table = spark.createDataFrame([("p", bytearray(packed.getvalue()))], "path string, content binary")
    rows = ZA.scan_rows(table, ["id", "headers"]).orderBy("src_row").collect()
    assert [(r.src_row, r.id, len(r.headers)) for r in rows] == [(0, "1", 1), (1, "2", 200_000)]


def test_failed_publishing_changes_no_table(spark, tmp_path):
    store = TableStore(spark, "edges", str(tmp_path))
    store.replace({"first": spark.range(3), "second": spark.range(4)})
    spark.range(9).write.parquet(str(tmp_path / "new"))
    with pytest.raises(Exception):
        store.publish({"first": str(tmp_path / "new"), "second": str(tmp_path / "missing"), "third": str(tmp_path / "new")},
                      {"second": "no such type"})
    assert (store.read("first").count(), store.read("second").count(), store.exists("third")) == (3, 4, False)


def test_headers_that_differ_late_are_told_apart(spark, tmp_path):
    wide = "w" * 70_000
    (tmp_path / "a.csv").write_text(f"{wide},x,y\n0,1,2\n")
    (tmp_path / "b.csv").write_text(f"{wide},y,x\n0,2,1\n")
    assert [tuple(r) for r in read_csv_folder(spark, str(tmp_path)).select("x", "y").collect()] == [("1", "2")] * 2
