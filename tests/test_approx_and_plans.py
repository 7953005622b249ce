import math

from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.operators import families as FAM
from receiptlens.sources import tables as T


def test_approx_answers_within_bounds(spark, data_root):
    d = str(data_root / "sf0.01")
    r, o = jobs.current_tables(spark, d)
    exact_ids = o.where(F.col("receipt_id").isNotNull()).select("receipt_id").distinct().count()
    approx_ids = jobs.approx_distinct_opened_receipts(spark, d).collect()[0]["receipts"]
    assert abs(approx_ids - exact_ids) <= 0.02 * exact_ids

    amounts = sorted(x[0] for x in r.where(F.col("trans_amt").isNotNull()).select("trans_amt").collect())
    n = len(amounts)
    for row in jobs.approx_amount_quantiles(spark, d).collect():
        lo = max(1, math.ceil(row["q"] * n - 0.01 * n))
        hi = min(n, math.floor(row["q"] * n + 0.01 * n) + 1)
        assert amounts[lo - 1] <= row["trans_amt"] <= amounts[hi - 1]

    top = {x["email_domain"]: x["interactions"] for x in jobs.approx_top_domains(spark, d).collect()}
    exact = {x["email_domain"]: x["interactions"] for x in jobs.domain_interactions(spark, d).collect()}
    total = sum(exact.values())
    assert len(top) <= 20
    for dom, est in top.items():
        assert abs(est - exact[dom]) <= 0.005 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for dom, cnt in exact.items():
        if cnt > twentieth + 0.005 * total:
            assert dom in top


def test_scans_prune_columns_and_current_rows_use_group_limit(spark, sf0001):
    q = FAM.current_receipts(T.raw_receipts(spark, sf0001)).select("id", "brand_id")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "email_address" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_brand_question_pre_aggregates_opens(spark, sf0001):
    plan = jobs.brand_interactions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # Opens are counted per receipt before the join: an aggregate sits below the join.
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [receipt_id" in plan[join_at:]


def test_not_in_does_not_force_a_broadcast(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.unopened_receipts(spark, sf0001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "Broadcast" not in plan and "NullAware" not in plan
