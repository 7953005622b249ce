import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from receiptlens.operators import versions as V

from conftest import rows, same_rows

SCHEMA = "id BIGINT, date TIMESTAMP_NTZ, src_file STRING, src_row BIGINT, v STRING"


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = pd.Timestamp("2024-01-01")
    out = []
    for i in range(n):
        key = rnd.choice([None, 1, 1, 1, 1, 2, 3, 4, 5])  # key 1 is hot, NULL keys form one group
        day = rnd.choice([None, 0, 1, 1, 2])  # ties on date and NULL dates on purpose
        date = None if day is None else (base + pd.Timedelta(days=day)).to_pydatetime()
        out.append((key, date, f"f{rnd.randint(0, 3)}", i, f"v{i}"))
    return out


def brute_force(data):
    """Rank by sorting in Python: newest date first, NULL last, then src_file, src_row."""
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    out = []
    for key, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r[1] is None, -(r[1].timestamp()) if r[1] else 0, r[2], r[3]))
        out += [(r[0], r[1], r[2], r[3], r[4], i, len(rs)) for i, r in enumerate(rs)]
    return out


@pytest.mark.parametrize("hot_key_rows", [10**9, 5])
def test_ranked_versions_matches_brute_force(spark, hot_key_rows):
    data = make_rows()
    df = spark.createDataFrame(data, SCHEMA)
    got = rows(V.ranked_versions(df, hot_key_rows=hot_key_rows, slices=5)
               .select("id", "date", "src_file", "src_row", "v", "rank", "versions"))
    assert same_rows(got, brute_force(data))


def test_hot_key_path_is_used(spark):
    df = spark.createDataFrame(make_rows(), SCHEMA)
    plan = V.ranked_versions(df, hot_key_rows=5, slices=5)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "_slice" in plan  # the stored range slices


def test_current_versions_is_rank_zero_with_group_limit(spark):
    data = make_rows()
    df = spark.createDataFrame(data, SCHEMA)
    cur = V.current_versions(df)
    expected = [r[:5] for r in brute_force(data) if r[5] == 0]
    assert same_rows(rows(cur), expected)
    assert "WindowGroupLimit" in cur._jdf.queryExecution().executedPlan().toString()


def test_history_plus_current_is_input(spark):
    data = make_rows()
    df = spark.createDataFrame(data, SCHEMA)
    ranked = V.ranked_versions(df)
    hist = V.history_versions(ranked).drop("row_num")
    cur = V.current_versions(df)
    assert same_rows(rows(hist.unionByName(cur)), rows(df))
    assert V.history_versions(ranked).agg(F.min("row_num")).collect()[0][0] == 1


def test_duplicate_summary(spark):
    data = make_rows()
    df = spark.createDataFrame(data, SCHEMA)
    r = V.duplicate_summary(df, "receipt").collect()[0]
    keys = {d[0] for d in data}
    sizes = pd.Series([d[0] for d in data]).value_counts(dropna=False)
    assert r["input_rows"] == len(data) and r["current_rows"] == len(keys)
    assert r["history_rows"] == len(data) - len(keys)
    assert r["repeated_ids"] == int((sizes > 1).sum()) and r["has_history"] is True


def test_repartitioning_changes_nothing(spark):
    df = spark.createDataFrame(make_rows(), SCHEMA)
    a = rows(V.ranked_versions(df))
    b = rows(V.ranked_versions(df.repartition(7)))
    assert same_rows(a, b)
