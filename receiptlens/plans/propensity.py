"""How likely a receipt is to be opened, learned from past receipts.

Features come from the receipt alone (never from its opens): brand, send hour
and weekday, amount (log-scaled, with a missing flag) and recipient domain.
Brand and domain are one-hot encoded by frequency rank (unseen values share one
slot).  A logistic regression is fitted with Spark MLlib, so training is
distributed like any other job, and its predicted probability is the score.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import engagement as E
from receiptlens.session import shared_dir

FEATURES = ("f_brand", "f_domain", "f_hour", "f_weekday", "f_log_amount", "f_amount_missing")


def labelled_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Current receipts with a non-NULL id, their features and ``label`` (1.0 when opened)."""
    flagged = E.with_open_counts(receipts.where(F.col("id").isNotNull()), opens)
    return feature_columns(flagged).withColumn("label", F.col("opened").cast("double"))


def feature_columns(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "*",
        F.coalesce(F.col("brand_id").cast("string"), F.lit("missing")).alias("f_brand"),
        F.coalesce(C.email_domain("email_address"), F.lit("missing")).alias("f_domain"),
        (F.coalesce(F.hour("date"), F.lit(-1)) + 1).cast("double").alias("f_hour"),
        F.coalesce(F.dayofweek("date"), F.lit(0)).cast("double").alias("f_weekday"),
        F.log1p(F.coalesce(F.col("trans_amt"), F.lit(0.0))).alias("f_log_amount"),
        F.col("trans_amt").isNull().cast("double").alias("f_amount_missing"),
    )


def propensity_pipeline(reg: float = 0.01, max_iter: int = 100) -> Pipeline:
    index = StringIndexer(inputCols=["f_brand", "f_domain"], outputCols=["i_brand", "i_domain"],
                          handleInvalid="keep", stringOrderType="frequencyDesc")
    onehot = OneHotEncoder(inputCols=["i_brand", "i_domain", "f_hour", "f_weekday"],
                           outputCols=["v_brand", "v_domain", "v_hour", "v_weekday"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["v_brand", "v_domain", "v_hour", "v_weekday", "f_log_amount",
                                          "f_amount_missing"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[index, onehot, assemble, model])


def fit_and_score(receipts: DataFrame, opens: DataFrame, model_path: str, holdout_every: int = 5) -> DataFrame:
    """Fit on receipts whose id is not a multiple of ``holdout_every``, save the model, score the others."""
    # Indexing, fitting and scoring each read the features, which are therefore worked out once.
    folder = shared_dir(receipts.sparkSession, "receiptlens", "propensity", uuid.uuid4().hex)
    labelled_receipts(receipts, opens).select("id", *FEATURES, "label").write.parquet(folder)
    data = receipts.sparkSession.read.parquet(folder)
    held = F.pmod(F.col("id"), F.lit(holdout_every)) == 0
    model = propensity_pipeline().fit(data.where(~held))
    model.write().overwrite().save(model_path)
    return score(PipelineModel.load(model_path), data.where(held))


def score(model: PipelineModel, receipts: DataFrame) -> DataFrame:
    """Score receipts with a fitted model: one row per receipt, ``score`` in [0, 1]."""
    scored = model.transform(feature_columns(receipts) if "f_brand" not in receipts.columns else receipts)
    return scored.select("id", vector_to_array("probability").getItem(1).alias("score"))
