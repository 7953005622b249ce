import json

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.functions import cleaning as C
from receiptlens.operators import engagement as E
from receiptlens.plans import propensity as P
from receiptlens.plans.report import engagement_summary
from receiptlens.sources import tables as T


def test_propensity_held_out_accuracy_and_saved_model(spark, data_root, tmp_path):
    d = str(data_root / "sf0.01")
    r, o = jobs.current_tables(spark, d)
    scores = P.fit_and_score(r, o, str(tmp_path / "model"))
    labels = E.with_open_counts(r.where(F.col("id").isNotNull()), o).select(
        "id", F.col("opened").cast("double").alias("label"))
    assert scores.inputFiles() and not any(d in f for f in scores.inputFiles())  # features are worked out once and kept
    held = scores.join(labels, "id")
    assert held.count() >= 1000
    assert held.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert held.where(F.pmod("id", F.lit(5)) != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    means = held.agg(F.avg("score").alias("s"), F.avg("label").alias("l")).collect()[0]
    assert auc >= 0.60 and abs(means["s"] - means["l"]) <= 0.05
    reloaded = P.score(PipelineModel.load(str(tmp_path / "model")), r.limit(5))
    assert reloaded.count() == 5


def test_key_quality_report_matches_pandas(spark, sf0001):
    r = T.raw_receipts(spark, sf0001)
    o = T.raw_opens(spark, sf0001)
    got = {(x["family"], x["check_name"]): x["row_count"] for x in jobs.key_quality_report(spark, sf0001).collect()}
    cleaned = r.select(C.try_parse_timestamp("date").alias("d"), C.parse_amount("trans_amt").alias("a"),
                       C.extract_mailbox("email_address").alias("m"), "id", "brand_id").toPandas()
    raw_r = pd.read_parquet(f"{sf0001}/receipt_events.parquet")
    raw_o = pd.read_parquet(f"{sf0001}/open_events.parquet")
    na = set(C.NA_TOKENS)
    key_r = ["id", "date", "brand_id", "trans_amt", "email_address"]
    key_o = ["id", "date", "receipt_id", "headers"]
    receipt_ids = set(raw_r["id"].dropna())
    opens_dates = o.select(C.try_parse_timestamp("date").alias("d")).toPandas()
    want = {
        ("receipt", "null_id"): int(raw_r["id"].isna().sum()),
        ("receipt", "null_date"): int(cleaned["d"].isna().sum()),
        ("receipt", "null_brand_id"): int(raw_r["brand_id"].isna().sum()),
        ("receipt", "null_amount"): int(cleaned["a"].isna().sum()),
        ("receipt", "null_mailbox"): int(cleaned["m"].isna().sum()),
        ("receipt", "repeated_line"): int(len(raw_r) - len(raw_r[key_r].drop_duplicates())),
        ("open", "null_id"): int(raw_o["id"].isna().sum()),
        ("open", "null_date"): int(opens_dates["d"].isna().sum()),
        ("open", "null_receipt_id"): int(raw_o["receipt_id"].isna().sum()),
        ("open", "orphan_receipt_id"): int((raw_o["receipt_id"].notna() & ~raw_o["receipt_id"].isin(receipt_ids)).sum()),
        ("open", "null_headers"): int(raw_o["headers"].map(lambda h: h is None or h in na).sum()),
        ("open", "repeated_line"): int(len(raw_o) - len(raw_o[key_o].drop_duplicates())),
    }
    assert got == want


def test_header_fields_keep_only_string_values(spark):
    # Made-up request headers for the test, including truncated and non-object JSON.
    rows = [(1, 9, '{"client": "web", "user_agent": "A/1"}'), (2, 9, '{"client": "web", "user_agent": "A/1"'),
            (3, 9, "{}"), (4, 9, None), (5, 9, '{"client": 5, "user_agent": "B/2"}'), (6, 9, "[1]")]
    opens = spark.createDataFrame(rows, "id bigint, receipt_id bigint, headers string")
    got = {(r["client"], r["user_agent"]): r["opens"] for r in E.header_field_counts(opens).collect()}
    assert got == {("web", "A/1"): 1, (None, None): 4, (None, "B/2"): 1}
    expected = {}
    for _, _, h in rows:
        try:
            obj = json.loads(h) if h else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        key = tuple(v if isinstance(v, str) else None for v in (obj.get("client"), obj.get("user_agent")))
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_summary_equals_the_single_questions(spark, sf0001):
    receipts, opens = (df.checkpoint() for df in jobs.current_tables(spark, sf0001))
    whole = receipts.unionByName(receipts.limit(1).withColumn("id", F.lit(None).cast("long")))
    keyed = opens.where("receipt_id IS NOT NULL")
    parts = [E.avg_opens_all_receipts(whole, keyed), E.avg_opens_opened_receipts(keyed), E.opened_amount_stats(whole, keyed),
             E.unopened_amount_stats(whole, keyed), E.brand_interactions(whole, keyed), E.domain_interactions(whole, keyed)]
    assert list(engagement_summary(whole, keyed).first()) == pytest.approx([value for part in parts for value in part.first()])
    # An open without a receipt id leaves no receipt that is known to be unopened.
    unsure = engagement_summary(whole, keyed.unionByName(keyed.limit(1).withColumn("receipt_id", F.lit(None).cast("long")))).first()
    assert (unsure.unopened_avg, unsure.unopened_median) == (None, None) and unsure.opened_avg is not None
