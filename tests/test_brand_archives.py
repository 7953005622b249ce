import datetime as dt

from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.operators import engagement as E
from receiptlens.plans import archive_loads as AL
from receiptlens.sinks.brand_archives import export_brand_archives
from receiptlens.sources.stores import locate, store_settings

from conftest import rows, same_rows

RECEIPT, OPEN = ["id", "date", "brand_id", "trans_amt", "email_address"], ["id", "date", "receipt_id", "headers"]


def test_brand_archives_load_as_the_rows_they_were_made_of(spark, odd_dir, tmp_path):
    receipts, opens = jobs.current_tables(spark, odd_dir)
    day = dt.datetime(2024, 5, 1, 9, 30, 0, 123456)
    # Made-up rows: very large and small amounts, a quoted name, a brand without opens, and headers that need quoting.
    receipts = receipts.select(RECEIPT).unionByName(spark.createDataFrame(
        [(-1, day, -7, 1.5e300, '"Lee, \\"Bo\\"" <bo@b.example>'), (-2, None, -7, 1.25e-9, None), (-3, day, -8, 20.0, "é@b.example")],
        receipts.select(RECEIPT).schema)).checkpoint()
    opens = opens.select(OPEN).unionByName(spark.createDataFrame(
        [(-1, day, -1, 'a "b",\r\n\n"'), (-2, day, -1, " \\ "), (-3, None, -2, "\u2028é\t"), (-4, day, -99, "x")], opens.select(OPEN).schema)).checkpoint()
    root = str(tmp_path / "brands")
    found = export_brand_archives(receipts, opens, root, member_bytes=2_000).collect()

    interactions = {r.brand_id: r.interactions for r in E.brand_interactions(receipts, opens).collect()}
    sizes = {r.brand_id: r["count"] for r in receipts.groupBy("brand_id").count().collect()}
    assert {r.brand_id: (r.receipts, r.opens) for r in found} == {b: (n, interactions.get(b, 0)) for b, n in sizes.items()}
    assert len({r.path for r in found}) == len(found) and not list((tmp_path / "brands").glob("*.part"))

    files = spark.read.format("binaryFile").load(root).select("path", F.col("modificationTime").alias("arrived"), "content")
    scan = AL.stage_scan(files)
    assert scan.headers.select("path", "member").distinct().count() > 2 * len(found)
    status = AL.run_status(files, scan)
    assert {r.status for r in status.collect()} == {"loaded"}
    again = AL.current_by_run(scan, status)
    assert all(r.receipts_history == r.opens_history == 0 for r in AL.run_outcomes(status, *AL.run_rows(scan, status)).collect())
    paired = opens.join(receipts.select(F.col("id").alias("receipt_id")), "receipt_id", "left_semi")
    text = lambda df, columns: df.select([F.col(c).cast("string") if c.endswith("id") else c for c in columns])
    assert same_rows(rows(text(again[0], RECEIPT), 400), rows(text(receipts, RECEIPT), 400))
    assert same_rows(rows(text(again[1], OPEN)), rows(text(paired, OPEN)))


def test_stores_are_reached_with_the_settings_of_the_session(spark):
    # Made-up credentials.
    settings = {"fs.s3a.access.key": "general", "fs.s3a.secret.key": "s", "fs.s3a.bucket.own.access.key": "special",
                "fs.s3a.endpoint": "http://store.example:9000", "fs.s3a.endpoint.region": "here"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        own, other = store_settings(spark, "s3a://own/landing"), store_settings(spark, "s3a://other/landing")
        assert own == {"access_key": "special", "secret_key": "s", "endpoint_override": "store.example:9000", "scheme": "http", "region": "here"}
        assert other["access_key"] == "general" and store_settings(spark, "/landing") == {}
        store, inner = locate("s3a://own/landing/a.zip", own)
        assert (store.region, inner) == ("here", "own/landing/a.zip")
    finally:
        for key in settings:
            spark.conf.unset(key)
