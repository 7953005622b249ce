import pytest
from pyspark.sql import functions as F

from receiptlens.plans.load import all_tables, load_families
from receiptlens.plans.report import engagement_report, load_with_quarantine
from receiptlens.sinks.catalog import TableStore

from conftest import rows, same_rows

R_SCHEMA = "id BIGINT, date STRING, brand_id BIGINT, trans_amt STRING, email_address STRING, src_file STRING, src_row BIGINT"
O_SCHEMA = "id BIGINT, date STRING, receipt_id BIGINT, headers STRING, src_file STRING, src_row BIGINT"

# Made-up receipts and opens for the test; includes a repeated line, a NULL id and NA tokens.
RECEIPTS = [
    (1, "2021-03-01 09:00:00", 10, "$5.00", "ann@a.example", "r1.csv", 0),
    (2, "2021-03-01 10:00:00", 10, "$20.00", "Bo Lee <bo@b.example>", "r1.csv", 1),
    (3, "2021-03-01 11:00:00", 20, "-30.50", "cy@a.example", "r1.csv", 2),
    (1, "2021-03-02 09:00:00", 10, "$10.00", "ann@a.example", "r2.csv", 0),
    (4, "2021-03-02 10:00:00", 20, "$1,234.50", "di@A.example", "r2.csv", 1),
    (5, "2021-03-02 11:00:00", 30, "12", "no address", "r2.csv", 2),
    (6, "2021-03-02 12:00:00", 30, "$60.00", "eve@b.example", "r2.csv", 3),
]
OPENS = [
    (101, "2021-03-03 08:00:00", 1, '{"agent": "mail", "n": 1}', "o1.csv", 0),
    (102, "2021-03-03 09:00:00", 1, None, "o1.csv", 1),
    (103, "2021-03-03 10:00:00", 2, "NA", "o1.csv", 2),
    (104, "2021-03-03 11:00:00", 3, "{}", "o1.csv", 3),
    (104, "2021-03-04 11:00:00", 1, None, "o2.csv", 0),
    (105, "2021-03-04 12:00:00", 5, None, "o2.csv", 1),
    (106, "2021-03-04 13:00:00", 99, None, "o2.csv", 2),
    (107, "2021-03-04 14:00:00", 4, None, "o2.csv", 3),
]


def raw(spark):
    return spark.createDataFrame(RECEIPTS, R_SCHEMA), spark.createDataFrame(OPENS, O_SCHEMA)


def test_load_counts_and_tables(spark):
    r, o = raw(spark)
    counts = dict(rows(load_families(spark, r, o, "load_t1")))
    assert counts == {"receipt_events": 6, "receipt_events_historical": 1,
                      "open_events": 7, "open_events_historical": 1}
    store = TableStore(spark, "load_t1")
    hist = store.read("receipt_events_historical").collect()
    assert [(h["id"], h["src_file"], h["row_num"]) for h in hist] == [(1, "r1.csv", 1)]
    assert store.read("open_events").where("id = 104").collect()[0]["receipt_id"] == 1


def test_clean_first_load_writes_no_history_then_rerun_is_idempotent(spark):
    r, o = raw(spark)
    r1 = r.where("src_file = 'r2.csv'")
    counts = dict(rows(load_families(spark, r1, None, "load_t2")))
    assert counts == {"receipt_events": 4}
    assert not TableStore(spark, "load_t2").exists("receipt_events_historical")
    first = rows(TableStore(spark, "load_t2").read("receipt_events"))
    load_families(spark, r1, None, "load_t2")
    assert same_rows(first, rows(TableStore(spark, "load_t2").read("receipt_events")))


def test_existing_history_is_replaced_even_when_empty(spark):
    r, o = raw(spark)
    load_families(spark, r, None, "load_t3")
    counts = dict(rows(load_families(spark, r.where("src_file = 'r2.csv'"), None, "load_t3")))
    assert counts["receipt_events_historical"] == 0
    assert TableStore(spark, "load_t3").read("receipt_events_historical").count() == 0


def test_unreadable_date_changes_no_table(spark):
    r, o = raw(spark)
    load_families(spark, r, o, "load_t4")
    store = TableStore(spark, "load_t4")
    before = {t: rows(store.read(t)) for t in ("receipt_events", "open_events")}
    bad_r = r.union(spark.createDataFrame([(9, "2024-02-30 10:00:00", 1, "$1.00", "x@y.z", "r3.csv", 0)], R_SCHEMA))
    with pytest.raises(Exception, match="unreadable date"):
        load_families(spark, bad_r, o.where("id < 105"), "load_t4")
    after = {t: rows(store.read(t)) for t in ("receipt_events", "open_events")}
    assert after == before


def test_report_from_written_tables(spark):
    r, o = raw(spark)
    rep = engagement_report(spark, r, o, "load_t5").collect()[0]
    assert rep["avg_opens_all"] == pytest.approx(1.0)
    assert rep["avg_opens_opened"] == pytest.approx(1.4)
    assert rep["opened_avg"] == pytest.approx(88.1667, abs=1e-4) and rep["opened_median"] == 20.0
    assert rep["unopened_avg"] == pytest.approx(45.25) and rep["unopened_median"] == 45.25
    assert (rep["top_brand_id"], rep["top_brand_interactions"]) == (10, 4)
    assert (rep["top_domain"], rep["top_domain_interactions"]) == ("a.example", 3)


def test_quarantine_sets_aside_bad_rows(spark):
    r, o = raw(spark)
    bad_r = r.union(spark.createDataFrame([(9, "yesterday", 1, "abc", "junk", "r3.csv", 0)], R_SCHEMA))
    q = load_with_quarantine(spark, bad_r, o, "load_t6")
    got = sorted((x["src_file"], x["reason"]) for x in q.collect())
    assert ("r3.csv", "bad_date") in got and ("r3.csv", "bad_amount") in got and ("r3.csv", "bad_mailbox") in got
    assert ("r2.csv", "bad_amount") in got
    store = TableStore(spark, "load_t6")
    assert store.read("receipt_events").where(F.col("id") == 9).count() == 0


def test_questions_without_any_open(spark):
    from receiptlens.operators import engagement as E
    from receiptlens.operators import families as FAM
    r = spark.createDataFrame(RECEIPTS + [(None, "2021-03-05 09:00:00", 40, "$7.00", "x@y.example", "r3.csv", 0)],
                              R_SCHEMA)
    receipts = FAM.current_receipts(r)
    opens = FAM.current_opens(spark.createDataFrame([], O_SCHEMA))
    assert E.avg_opens_all_receipts(receipts, opens).collect()[0][0] == 0.0
    assert E.avg_opens_opened_receipts(opens).collect()[0][0] is None
    assert tuple(E.opened_amount_stats(receipts, opens).collect()[0]) == (None, None)
    unopened = E.unopened_receipts(receipts, opens)
    assert unopened.count() == receipts.count() == 7
    assert unopened.where("id IS NULL").count() == 1
    assert E.brand_interactions(receipts, opens).count() == 0


def test_all_tables_has_a_history_even_if_none_was_written(spark):
    receipts, opens = raw(spark)
    load_families(spark, receipts.where("src_file = 'r1.csv'"), opens, "load_all")
    tables = all_tables(TableStore(spark, "load_all"))
    assert {name: df.count() for name, df in tables.items()} == {
        "receipt_events": 3, "receipt_events_historical": 0, "open_events": 7, "open_events_historical": 1}
    assert tables["receipt_events_historical"].columns == [*tables["receipt_events"].columns, "row_num"]
