"""Corrections, erasure and taking loads back on stored tables.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from receiptlens.plans import erasure
from receiptlens.plans.erasure import erase_recipients
from receiptlens.plans.load import load_families
from receiptlens.plans.sendings import receive_files
from receiptlens.sinks.catalog import TableStore

from conftest import rows, same_rows
from test_loads import O_SCHEMA, OPENS, R_SCHEMA, RECEIPTS

TABLES = ("receipt_events", "receipt_events_historical", "open_events", "open_events_historical")


def everything(store, tables=TABLES[:2]):
    return {t: sorted(rows(store.read(t)), key=repr) for t in tables if store.exists(t)}


def test_a_file_sent_again_replaces_its_first_sending(spark):
    first = spark.createDataFrame(RECEIPTS, R_SCHEMA)
    # The correction moves receipt 1 back in time, drops receipt 6 and brings a new one.
    again = spark.createDataFrame([(1, "2021-02-01 09:00:00", 10, "$11.00", "ann@a.example", "r2.csv", 0),
                                   (None, "2021-02-01 09:00:00", 10, "$1.00", "x@a.example", "r2.csv", 1),
                                   (8, "2021-02-01 10:00:00", 20, "$2.50", "di@A.example", "r2.csv", 2)], R_SCHEMA)
    corrected, plain = TableStore(spark, "corrected"), TableStore(spark, "never_wrong")
    receive_files(corrected, first)
    receive_files(corrected, again)
    receive_files(plain, first.where("src_file = 'r1.csv'").unionByName(again))
    assert everything(corrected) == everything(plain)
    assert corrected.read("receipt_events").where("id = 1").first()["src_file"] == "r1.csv"
    before = everything(corrected)
    receive_files(corrected, again)
    assert everything(corrected) == before


def test_a_rejected_file_can_be_corrected(spark):
    good = spark.createDataFrame(RECEIPTS, R_SCHEMA)
    bad = good.withColumn("date", F.when(F.col("id") == 4, "2021-02-30 10:00:00").otherwise(F.col("date")))
    store, plain = TableStore(spark, "rejected_first"), TableStore(spark, "accepted_first")
    assert {r.src_file: r.status for r in receive_files(store, bad).collect()} == {"r1.csv": "loaded", "r2.csv": "rejected"}
    assert store.read("receipt_events").count() == 3
    receive_files(store, good.where("src_file = 'r2.csv'"))
    receive_files(plain, good)
    assert everything(store) == everything(plain)


def files_of(store):
    """The bytes of every file below the namespace's tables."""
    for folder, _, names in os.walk(f"{store.root.removeprefix('file:')}/{store.namespace}.db"):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                yield file.read()


def test_erased_people_are_in_no_table_and_no_file(spark):
    moved = (2, "2021-04-01 10:00:00", 10, "$20.00", "someone@else.example", "r3.csv", 0)
    without_id = [(None, f"2021-04-0{i} 10:00:00", 10, "$20.00", who, "r3.csv", i) for i, who in enumerate(("bo@b.example", "eve@b.example"), 1)]
    raw = spark.createDataFrame([*RECEIPTS, moved, *without_id], R_SCHEMA), spark.createDataFrame(OPENS, O_SCHEMA)
    load_families(spark, *raw, "erased")
    store = TableStore(spark, "erased")
    before = everything(store, TABLES)
    assert any(b"bo@b.example" in data for data in files_of(store))
    log = erase_recipients(store, spark.createDataFrame([("BO@b.example",), (None,)], "recipient string"))
    # Receipt 2 goes with both versions and its open; of the rows without id, one.
    gone = {("receipt_events", "r3.csv", 0), ("receipt_events_historical", "r1.csv", 1), ("receipt_events_historical", "r3.csv", 1),
            ("open_events", "o1.csv", 2)}
    assert {tuple(r) for r in log.collect()} == gone
    place = {t: [store.read(t).columns.index(c) for c in ("src_file", "src_row")] for t in TABLES}
    assert everything(store, TABLES) == {t: [r for r in held if (t, *(r[i] for i in place[t])) not in gone] for t, held in before.items()}
    assert not any(b"bo@b.example" in data.lower() for data in files_of(store))
    assert erase_recipients(store, spark.createDataFrame([("bo@b.example",)], "recipient string")).count() == 0


def test_rows_without_a_listed_key_are_not_gathered_in_one_task(spark):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id", "CAST(NULL AS STRING) AS address")
    marked = erasure._marked(rows, F.col("address"), spark.createDataFrame([("bo@b.example",)], "asked string"))
    spread = marked.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in spread) == 4000 and max(r["count"] for r in spread) == 1000


def test_a_load_is_taken_back_and_old_versions_are_cleared(spark):
    raw = spark.createDataFrame(RECEIPTS, R_SCHEMA), spark.createDataFrame(OPENS, O_SCHEMA)
    held = []
    for n in (2, 3, 5):
        load_families(spark, raw[0].where(f"id < {n}"), raw[1], "taken_back", label=str(n))
        held.append(everything(TableStore(spark, "taken_back"), TABLES))
    store = TableStore(spark, "taken_back")
    store.undo()
    assert everything(store, TABLES) == held[1]
    assert same_rows(rows(spark.table("taken_back.receipt_events")), held[1]["receipt_events"])
    assert store.clear() == []
    assert [v["label"] for v in store.readable()] == ["3", "2"]
    assert same_rows(rows(store.read("receipt_events", store.readable()[1])), held[0]["receipt_events"])
    store.undo()
    with pytest.raises(ValueError):
        store.undo()


def test_a_killed_job_leaves_all_tables_as_they_were(spark, monkeypatch):
    raw = spark.createDataFrame(RECEIPTS, R_SCHEMA), spark.createDataFrame(OPENS, O_SCHEMA)
    load_families(spark, *raw, "killed")
    store = TableStore(spark, "killed")
    before = everything(store, TABLES)

    def killed(self, version):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableStore, "_commit", lambda *a: killed(*a[:2]))
        load_families(spark, raw[0].limit(2), raw[1].limit(1), "killed")
    assert everything(store, TABLES) == before
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableStore, "point", lambda *a: killed(*a[:2]))
        load_families(spark, raw[0].where("id = 3"), raw[1].where("id = 101"), "killed")
    # The switch had happened; the catalog follows when the namespace is opened again.
    assert store.read("receipt_events").count() == store.read("open_events").count() == 1
    store.ensure_namespace()
    assert spark.table("killed.receipt_events").count() == spark.table("killed.open_events").count() == 1
