"""Files applied one after another against answers from all rows so far."""

import os

import pytest
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.operators import engagement as E
from receiptlens.operators import families as FAM
from receiptlens.plans import ledger as L

from conftest import rows, same_rows
from test_loads import O_SCHEMA, OPENS, R_SCHEMA, RECEIPTS


def test_current_and_history_equal_a_load(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/receipt_events.parquet")
    files = sorted(x[0] for x in raw.select("src_file").distinct().collect())
    L.Ledger(spark, str(tmp_path)).apply({"receipt": raw.where(F.col("src_file").isin(files[: len(files) // 2]))})
    # Applied again from the start, by a job that finds the state of the first.
    ledger = L.Ledger(spark, str(tmp_path))
    ledger.apply({"receipt": raw})
    assert same_rows(rows(ledger.current("receipt")), rows(jobs.current_receipts(spark, sf0001)))
    assert same_rows(rows(ledger.history("receipt")), rows(jobs.receipt_events_history(spark, sf0001)))
    assert ledger.files().count() == len(files)


@pytest.mark.parametrize("key,question", [("brand_id", E.brand_interactions), ("email_domain", E.domain_interactions)])
def test_counts_are_right_after_every_file(spark, tmp_path, key, question):
    # Opens come before their receipts, and later files move receipts to other brands and opens to other receipts.
    moved = [(1, "2021-03-05 09:00:00", 77, "$1.00", "ann@z.example", "r9.csv", 0), (1, "2021-03-05 10:00:00", 78, "$1.00", "x@y.example", "r8.csv", 0),
             (99, "2021-03-05 10:00:00", None, "$1.00", None, "r9.csv", 1)]
    late = [(101, "2021-04-03 08:00:00", 3, None, "s1.csv", 0), (102, "2021-01-03 08:00:00", 3, None, "s1.csv", 1), (105, "2021-04-03 08:00:00", None, None, "s2.csv", 0)]
    receipts, opens = spark.createDataFrame(RECEIPTS + moved, R_SCHEMA), spark.createDataFrame(OPENS + late, O_SCHEMA)
    ledger = L.Ledger(spark, str(tmp_path))
    ledger.apply({"receipt": receipts.where("src_file < 'r5'"), "open": opens.where("src_file < 'p'")}, count_by=key)
    ledger.apply({"receipt": receipts, "open": opens}, count_by=key)
    done = {"receipt": [], "open": []}
    for file in sorted(ledger.files().collect(), key=lambda f: f.batch):
        done[file.family].append(file.src_file)
        now = (FAM.current_receipts(receipts.where(F.col("src_file").isin(done["receipt"]))), FAM.current_opens(opens.where(F.col("src_file").isin(done["open"]))))
        assert same_rows(rows(ledger.interactions(key, file.batch)), rows(question(*now))), file


def test_changes_lead_from_one_current_table_to_the_next(spark, odd_dir, tmp_path):
    ledger = L.Ledger(spark, str(tmp_path))
    ledger.apply({"receipt": spark.read.parquet(f"{odd_dir}/receipt_events.parquet")})
    fed = L.receipt_change_feed(ledger).collect()
    copy = {}
    for row in sorted(fed, key=lambda r: r.src_file):
        old = copy.get(row.id)
        assert row.change == ("update" if old else "insert")
        assert (row.old_brand_id, row.old_trans_amt) == ((old.brand_id, old.trans_amt) if old else (None, None))
        copy[row.id] = row
    current = {r.id: (r.date, r.src_file, r.src_row) for r in jobs.current_receipts(spark, odd_dir).collect()}
    assert {i: (r.date, r.src_file, r.src_row) for i, r in copy.items()} == current


def test_small_batches_leave_stored_parts_alone(spark, tmp_path, monkeypatch):
    receipts = spark.createDataFrame(RECEIPTS, R_SCHEMA)
    ledger = L.Ledger(spark, str(tmp_path))
    ledger.apply({"receipt": receipts.where("src_file = 'r1.csv'")})
    files = {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(tmp_path) for n in names}
    bad = spark.createDataFrame([(9, "yesterday", 1, "$1.00", "x@y.z", "r3.csv", 0)], R_SCHEMA)
    ledger.apply({"receipt": receipts.unionByName(bad)})
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    assert ledger.current("receipt").where("id = 9").count() == 0 and ledger.files().where("rejected").count() == 1
    monkeypatch.setattr(L, "PARTS", 2)
    ledger.apply({"receipt": bad.withColumn("date", F.lit("2024-02-01 10:00:00"))})
    assert len(ledger.state["receipt"]) == 1 and ledger.current("receipt").where("id = 9").count() == 1
    assert same_rows(rows(ledger.current("receipt").where("id != 9")), rows(FAM.current_receipts(receipts)))
