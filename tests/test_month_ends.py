import datetime as dt
import random

import pytest

from receiptlens.operators.month_ends import month_end_engagement
from receiptlens.plans.load import load_and_count_opens, load_families, reconcile
from receiptlens.sinks.catalog import TableStore

from conftest import rows

R_SCHEMA = "id BIGINT, date TIMESTAMP_NTZ, trans_amt DOUBLE, src_file STRING, src_row BIGINT"
O_SCHEMA = "id BIGINT, date TIMESTAMP_NTZ, receipt_id BIGINT, src_file STRING, src_row BIGINT"


def state_at(versions, end):
    """Newest row of every id dated before ``end``; rows are (id, date, value, file, row)."""
    newest = {}
    for row in sorted((v for v in versions if v[1] and v[1] < end), key=lambda v: (-v[1].timestamp(), v[3], v[4])):
        newest.setdefault(row[0], row)
    return newest.values()


def test_month_ends_equal_the_state_rebuilt_for_each_month(spark):
    # Made-up versions: few ids, so most have several; some ids, dates and values are missing.
    pick = random.Random(3)
    date = lambda: pick.choice([None] + [dt.datetime(2021, pick.choice([1, 2, 4, 7]), pick.randint(1, 28)) for _ in range(9)])
    some = lambda n: pick.choice([None, *range(n)])
    receipts = [(some(12), date(), pick.choice([None, 1.5, 20.0]), "f", i) for i in range(60)]
    opens = [(some(30), date(), some(15), "f", i) for i in range(90)]
    expected = []
    for month in sorted({v[1].replace(day=1) for v in receipts + opens if v[1]}):
        end = (month + dt.timedelta(days=32)).replace(day=1)
        r, o = state_at(receipts, end), state_at(opens, end)
        ids = {v[0] for v in r} - {None}
        amounts = [v[2] for v in r if v[2] is not None]
        expected.append((month.date(), len(r), len(o),
                         round(sum(v[0] is not None and v[2] in ids for v in o) / len(r), 4) if r else None,
                         round(sum(amounts) / len(amounts), 4) if amounts else None))
    made = month_end_engagement(spark.createDataFrame(receipts, R_SCHEMA), spark.createDataFrame(opens, O_SCHEMA))
    assert sorted(rows(made)) == expected


def test_text_keys_and_unknown_columns_are_kept_and_reconciled(spark):
    # Made-up exports with text keys that differ in case only, and a column no loader knows.
    receipts = spark.createDataFrame(
        [("a1", "2021-01-01 00:00:00", 1, "$5.00", "x@a.example", "web", "r", 0), ("A1", "2021-01-01 00:00:00", 1, "$6.00", None, "NA", "r", 1),
         ("a1", "2021-01-02 00:00:00", 1, "$7.00", "x@a.example", "app", "r", 2)],
        "id STRING, date STRING, brand_id BIGINT, trans_amt STRING, email_address STRING, `sales.channel` STRING, src_file STRING, src_row BIGINT")
    opens = spark.createDataFrame(
        [("o1", "2021-01-03 00:00:00", "a1", None, "o", 0), ("o2", "2021-01-03 00:00:00", "a1", None, "o", 1)],
        "id STRING, date STRING, receipt_id STRING, headers STRING, src_file STRING, src_row BIGINT")
    loaded = load_and_count_opens(spark, receipts, opens, "text_keys")
    assert sorted((r["id"], r["trans_amt"], r["sales.channel"], r["opens"]) for r in loaded.collect()) == [("A1", 6.0, None, 0), ("a1", 7.0, "app", 2)]
    assert sorted(rows(reconcile(spark, receipts, opens, "text_keys"))) == [("open", "o", 2, 2, 0, 0, 0, 0), ("receipt", "r", 3, 2, 1, 0, 0, 0)]

    # Compared with other raw rows, the same tables lack one row, hold one too many and one that differs.
    other = spark.createDataFrame(
        [("a1", "2021-01-01 00:00:00", 1, "$5.00", "x@a.example", "web", "r", 0), ("A1", "2021-01-01 00:00:00", 1, "$9.00", None, "NA", "r", 1),
         ("a3", "2021-01-02 00:00:00", 1, "$7.00", None, None, "r", 3)], receipts.schema)
    assert ("receipt", "r", 3, 2, 1, 1, 1, 1) in rows(reconcile(spark, other, opens, "text_keys"))


def test_unknown_columns_may_not_hide_version_columns(spark):
    receipts = spark.createDataFrame([], "id BIGINT, date STRING, brand_id BIGINT, trans_amt STRING, email_address STRING, "
                                         "src_file STRING, src_row BIGINT, rank INT")
    with pytest.raises(ValueError, match="rank"):
        load_families(spark, receipts, None, "clash")
    assert not TableStore(spark, "clash").exists("receipt_events")
