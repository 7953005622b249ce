import datetime as dt

import pytest

from receiptlens import jobs
from receiptlens.operators import audiences

# Made-up receipts and opens for the test.
RECEIPTS = [(1, dt.datetime(2024, 1, 5), 10, "Ann <ann@a.example>"), (2, dt.datetime(2024, 3, 1), 20, "ANN@a.example"),
            (3, dt.datetime(2024, 1, 31, 23), 10, "bo@b.example"), (4, None, 20, "cy@a.example"), (None, None, 30, "bo@b.example"),
            (5, dt.datetime(2024, 2, 1), 20, "di@a.example"), (6, dt.datetime(2024, 2, 1), 20, None), (7, None, None, "di@a.example")]
OPENS = [(1, dt.datetime(2024, 1, 6)), (1, dt.datetime(2024, 1, 7)), (2, dt.datetime(2024, 3, 2)), (3, dt.datetime(2023, 12, 31)),
         (4, dt.datetime(2024, 3, 2)), (5, None), (None, dt.datetime(2024, 3, 2)), (6, dt.datetime(2024, 3, 2)), (99, dt.datetime(2024, 3, 2))]


@pytest.fixture(scope="module")
def receipts(spark):
    return spark.createDataFrame(RECEIPTS, "id bigint, date timestamp_ntz, brand_id bigint, email_address string")


def test_recipient_retention(spark, receipts):
    opens = spark.createDataFrame(OPENS, "receipt_id bigint, date timestamp_ntz")
    january = dt.date(2024, 1, 1)
    found = sorted(map(tuple, audiences.recipient_retention(receipts, opens).collect()))
    assert found == [(january, -1, 2, 1, 0.5), (january, 0, 2, 1, 0.5), (january, 2, 2, 1, 0.5)]


def test_brand_audience_overlap(receipts):
    found = sorted(map(tuple, audiences.brand_audience_overlap(receipts).collect()))
    assert found == [(10, 20, 1, 0.25), (10, 30, 1, 0.5)]


def test_brand_audience_overlap_equals_pairwise_sets(spark, sf0001):
    audience = {}
    for r in audiences._with_recipient(jobs.current_receipts(spark, sf0001), "brand_id").where("brand_id IS NOT NULL").collect():
        audience.setdefault(r["brand_id"], set()).add(r["recipient"])
    expected = {(a, b): len(audience[a] & audience[b]) for a in audience for b in audience if a < b and audience[a] & audience[b]}
    assert {(r[0], r[1]): r[2] for r in jobs.brand_audience_overlap(spark, sf0001).collect()} == expected
