import datetime as dt
import random
import hashlib
import hmac

import pytest

from receiptlens.operators import engagement as E
from receiptlens.operators.lookups import look_up
from receiptlens.operators.readings import automatic_opens, reading_sessions
from receiptlens.plans.pseudonyms import pseudonymous_receipts, write_pseudonymous_tables
from receiptlens.sinks.catalog import TableStore

from conftest import rows, same_rows

OPENS = "id BIGINT, date TIMESTAMP_NTZ, receipt_id BIGINT, headers STRING"


def test_readings_equal_those_found_open_by_open(spark):
    # Made-up opens around midnight, many of them exactly a gap apart, equal, or without a date or receipt.
    pick, start, gap = random.Random(5), dt.datetime(1969, 12, 31, 22, 0), 600
    steps = [0, 1, 599, 600, 600.000001, 601, 5000]
    opens = [(None, start, None, None), (None, None, 1, None)]
    for receipt in range(20):
        at = start
        for _ in range(30):
            at += dt.timedelta(seconds=pick.choice(steps))
            opens.append((None, at, receipt, None))
    expected = []
    for receipt in range(20):
        for at in sorted(o[1] for o in opens if o[2] == receipt and o[1]):
            if expected and expected[-1][0] == receipt and at - expected[-1][3] <= dt.timedelta(seconds=gap):
                expected[-1][3:] = [at, expected[-1][4] + 1]
            else:
                number = expected[-1][1] + 1 if expected and expected[-1][0] == receipt else 1
                expected.append([receipt, number, at, at, 1])
    pick.shuffle(opens)
    found = reading_sessions(spark.createDataFrame(opens, OPENS).repartition(7), gap)
    assert sorted(rows(found)) == sorted(map(tuple, expected))
    assert reading_sessions(spark.createDataFrame([], OPENS)).count() == 0
    with pytest.raises(ValueError):
        reading_sessions(found, 0)


def test_opens_without_a_client_take_after_their_receipt(spark):
    # Made-up headers: a half is no majority, and unreadable or other values count for nothing.
    proxy, mail = '{"client": "proxy"}', '{"client": "mail"}'
    opens = [(1, None, 1, proxy), (2, None, 1, proxy), (3, None, 1, mail), (4, None, 1, None), (5, None, 2, proxy), (6, None, 2, mail),
             (7, None, 2, '{"client": "pro'), (8, None, 3, '{"client": 5}'), (9, None, None, proxy), (10, None, None, "{}"), (None, None, 3, '{"client": "Proxy"}')]
    found = {r.open_id: (r.automatic, r.basis) for r in automatic_opens(spark.createDataFrame(opens, OPENS)).collect()}
    assert found == {1: (True, "client"), 2: (True, "client"), 3: (False, "client"), 4: (True, "receipt"), 5: (True, "client"),
                     6: (False, "client"), 7: (False, "receipt"), 8: (False, "receipt"), 9: (True, "client"), 10: (False, "none"),
                     None: (False, "client")}


@pytest.mark.parametrize("hot_key_rows", [3, 1000])
def test_lookup_gives_the_same_rows_however_keys_are_spread(spark, hot_key_rows):
    left = [(k, i) for i, k in enumerate([1] * 9 + [2] * 5 + [3, 4, None, None] + [7] * 6)]
    right = {1: "a", 2: None, 3: "c", 9: "z", None: "n"}
    found = look_up(spark.createDataFrame(left, "k INT, i INT"), spark.createDataFrame(list(right.items()), "k INT, v STRING"), "k", hot_key_rows)
    assert same_rows(rows(found), [(k, i, right.get(k) if k is not None else None) for k, i in left])


def test_shared_copies_hide_recipients_but_keep_the_answers(spark):
    # Made-up recipients: five at one domain, one of them in two spellings, and one alone at another.
    addresses = [f"p{i}@big.example" for i in range(5)] + ["P1 <P1@BIG.example>", '"x@y"@small.example', None]
    date = dt.datetime(2021, 1, 1)
    receipts = spark.createDataFrame([(i, date, i % 2, 1.5, a) for i, a in enumerate(addresses)],
                                     "id BIGINT, date TIMESTAMP_NTZ, brand_id BIGINT, trans_amt DOUBLE, email_address STRING")
    opens = spark.createDataFrame([(i, date, i % 9, '{"client": "mail", "to": "p1@big.example"}') for i in range(30)], OPENS)
    store = TableStore(spark, "shared_copies")
    found = {r.id: r for r in write_pseudonymous_tables(store, receipts, opens, "made-up secret").collect()}
    assert found[1].recipient_token == found[5].recipient_token == hmac.new(b"made-up secret", b"p1@big.example", hashlib.sha256).hexdigest()
    assert len({r.recipient_token for r in found.values()}) == 7 and found[7].recipient_token is None
    assert [found[i].email_domain for i in range(8)] == ["big.example"] * 6 + [None] * 2
    copied = store.read("open_events")
    assert copied.columns == ["id", "date", "receipt_id", "client", "user_agent"]
    assert rows(E.brand_interactions(store.read("receipt_events"), copied)) == rows(E.brand_interactions(receipts, opens))
    with pytest.raises(ValueError):
        write_pseudonymous_tables(store, receipts, opens, "")


def test_recipients_are_worked_out_once(spark):
    # Made-up receipts.
    receipts = spark.createDataFrame([(1, None, 1, 2.0, "ann@a.example")], "id long, date timestamp_ntz, brand_id long, trans_amt double, email_address string")
    shared = pseudonymous_receipts(receipts, "made-up secret", least_recipients=1)
    assert shared.first().email_domain == "a.example"
    files = shared.inputFiles()
    assert files and not any(b"ann@" in open(f.removeprefix("file://"), "rb").read() for f in files)
