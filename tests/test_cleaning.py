import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C

# Made-up address texts for the test: (raw text, expected mailbox, expected domain).
MAILBOXES = [
    ("ann@a.com", "ann@a.com", "a.com"),
    ("Ann Lee <ann@a.com>", "Ann Lee <ann@a.com>", "a.com"),
    ('"Lee, Ann" <ann@a.com>', '"Lee, Ann" <ann@a.com>', "a.com"),
    ("Lee, Ann <ann@a.com>", "Ann <ann@a.com>", "a.com"),
    ("ann@a.com, bo@b.org", "ann@a.com", "a.com"),
    ("mailto:ann@a.com", "ann@a.com", "a.com"),
    ("ann@A.COM", "ann@A.COM", "A.COM"),
    ("ann@host", "ann@host", "host"),
    ("ann@[10.0.0.1]", "ann@[10.0.0.1]", "[10.0.0.1]"),
    ("ann@a.com (Ann)", "ann@a.com", "a.com"),
    ('"x@y" <ann@a.com>', '"x@y" <ann@a.com>', 'y" <ann@a.com'),
    ('"x>y" <ann@a.com>', '"x>y" <ann@a.com>', ""),
    ("team: ann@a.com;", "ann@a.com", "a.com"),
    ("team:;", None, None),
    ("ann @ a.com", None, None),
    ("no address", None, None),
    ("NA", None, None),
    ("", None, None),
    (None, None, None),
    ("  bo@b.test ", "bo@b.test", "b.test"),
    ("Ærin Ash <ae@x.test>", "Ærin Ash <ae@x.test>", "x.test"),
    # A made-up address buried after a long junk prefix: only the first 998 characters are searched.
    ("z" * 1200 + " far@away.test", None, None),
    ("near@here.test " + "z" * 20000, "near@here.test", "here.test"),
]


def test_mailbox_and_domain(spark):
    df = spark.createDataFrame([(m[0],) for m in MAILBOXES], "e string")
    got = df.select(C.extract_mailbox("e").alias("m")).withColumn("d", C.email_domain("m")).collect()
    for (text, mailbox, domain), row in zip(MAILBOXES, got):
        assert (row["m"], row["d"]) == (mailbox, domain), text


def test_display_name_and_address(spark):
    cases = [("Ann Lee <ann@a.com>", "Ann Lee", "ann@a.com"),
             ('"Lee, Ann" <ann@a.com>', "Lee, Ann", "ann@a.com"),
             ('"Esc \\"q\\"" <a@b.test>', 'Esc "q"', "a@b.test"),
             ("ann@a.com", None, "ann@a.com"),
             (None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "m string")
    got = df.select(C.display_name("m"), C.bare_address("m"), C.recipient("m")).collect()
    for (m, name, addr), row in zip(cases, got):
        assert (row[0], row[1]) == (name, addr), m
        assert row[2] == (addr.lower() if addr else None)


def test_amounts(spark):
    # Made-up amount texts for the test: (raw text, lossy amount, signed amount, currency).
    cases = [("$12.50", 12.5, Decimal("12.50"), "USD"), ("-3.25", 3.25, Decimal("-3.25"), None),
             ("1,234.56", 234.56, Decimal("1234.56"), None), ("12", None, Decimal("12.00"), None),
             (".5", None, None, None), (".50", None, Decimal("0.50"), None), (None, None, None, None),
             (" $12.50 ", 12.5, Decimal("12.50"), "USD"), ("USD 12.50", 12.5, Decimal("12.50"), "USD"),
             ("12.50 EUR", 12.5, Decimal("12.50"), "EUR"), ("NaN", None, None, None),
             ("$1,234.56", 234.56, Decimal("1234.56"), "USD"), ("12,34.5", 34.5, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(C.parse_amount("t"), C.signed_amount("t"), C.amount_currency("t")).collect()
    for (t, amt, signed, cur), row in zip(cases, got):
        assert tuple(row) == (amt, signed, cur), t


def test_timestamps(spark):
    cases = [("2024-03-01 09:00:00", dt.datetime(2024, 3, 1, 9)),
             ("2024-03-01 09:00:00.123", dt.datetime(2024, 3, 1, 9, 0, 0, 123000)),
             ("2024-03-01T10:00:00+02:00", dt.datetime(2024, 3, 1, 8)),
             ("2024-03-01T01:00:00-03:30", dt.datetime(2024, 3, 1, 4, 30)),
             ("03/01/2024 09:00", dt.datetime(2024, 3, 1, 9)),
             ("NA", None), (None, None), ("", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(C.parse_timestamp("t").alias("ts")).collect()
    assert [r["ts"] for r in got] == [c[1] for c in cases]
    assert df.select(C.parse_timestamp("t")).schema[0].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize("bad", ["2024-02-30 10:00:00", "yesterday", "2024-03-01 25:00:00", "2024-03-01"])
def test_unreadable_date_fails(spark, bad):
    df = spark.createDataFrame([("2024-03-01 09:00:00",), (bad,)], "t string")
    assert df.select(C.date_unreadable("t")).collect()[1][0] is True
    with pytest.raises(Exception, match="unreadable date"):
        df.select(C.parse_timestamp("t")).collect()


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame([("2024-03-01T10:00:00+02:00",), ("2024-03-01 09:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(C.try_parse_timestamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1, 9)]


def test_no_python_in_cleaning_plan(spark):
    df = spark.createDataFrame([("x@y.z", "$1.00", "2024-03-01 09:00:00")], "e string, a string, d string")
    plan = df.select(C.extract_mailbox("e"), C.parse_amount("a"), C.parse_timestamp("d"),
                     C.email_domain(C.extract_mailbox("e")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_arithmetic_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 03:45:10.5")], "a string, b string").select(
        C.parse_timestamp("a").alias("a"), C.parse_timestamp("b").alias("b"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(C.seconds_between("a", "b"), C.hour_start("b")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == 8110.5 and got[1] == dt.datetime(2024, 3, 10, 3)
