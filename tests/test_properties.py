import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from receiptlens.operators import versions as V

from conftest import rows, same_rows

SCHEMA = "id BIGINT, date TIMESTAMP_NTZ, src_file STRING, src_row BIGINT"

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
dates = st.one_of(st.none(), st.integers(min_value=0, max_value=3).map(
    lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(hours=d)))
tables = st.lists(st.tuples(keys, dates, st.sampled_from(["a.csv", "b.csv"])), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data):
    # Source identity (src_file, src_row) is unique, as in real exports.
    return spark.createDataFrame([(k, d, f, i) for i, (k, d, f) in enumerate(data)], SCHEMA)


@SETTINGS
@given(tables)
def test_current_plus_history_is_the_input(spark, data):
    df = frame(spark, data)
    ranked = V.ranked_versions(df, hot_key_rows=3, slices=3)
    current = V.current_versions(df)
    history = V.history_versions(ranked).drop("row_num")
    assert same_rows(rows(current.unionByName(history)), rows(df))
    ids = [r[0] for r in rows(current)]
    assert len(ids) == len(set(ids))


@SETTINGS
@given(tables)
def test_ranks_are_contiguous_and_partitioning_free(spark, data):
    df = frame(spark, data)
    a = V.ranked_versions(df, hot_key_rows=3, slices=3)
    b = V.ranked_versions(df.repartition(5), hot_key_rows=10**9)
    assert same_rows(rows(a), rows(b))
    check = a.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"),
                                F.countDistinct("rank").alias("distinct_ranks"), F.min("versions").alias("v"))
    for r in check.collect():
        assert r["top"] == r["n"] - 1 == r["distinct_ranks"] - 1 and r["v"] == r["n"]
