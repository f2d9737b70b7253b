"""Win-likelihood scoring of open booking deals with Spark ML.

The model learns from closed booking deals (label: won) using only what is
known before a deal closes: its amount and currency, type, lead source, push
count, the time from creation to the planned close, the close month, and the
customer's industry, size and revenue. Stage, probability and forecast
category are excluded, since they encode the outcome.

Quality is measured out of time: a model fit only on deals that closed before
the holdout date scores the deals that closed on or after it, and the area
under the ROC curve of those scores is stored with the final model (fit on
all closed deals), which then scores every open deal.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.plans.star import Star
from closeloop.session import checkpoint_dir

HOLDOUT_FROM = dt.date(2025, 1, 1)
CATEGORICAL = ["currency_iso_code", "opportunity_type", "lead_source", "industry"]
NUMERIC = ["amount_signed_log", "amount_missing", "push_count", "days_open", "close_month",
           "revenue_log", "employees_log"]


def deal_features(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """One feature row per deal (pre-close information only)."""
    acc = accounts.select(
        F.col("account_id").alias("_aid"), "industry", "annual_revenue", "number_of_employees"
    )
    d = deals.join(acc, deals["account_id"] == acc["_aid"], "left")
    amount = F.col("amount").cast("double")
    return d.select(
        "opportunity_id", "is_closed", "is_won", "close_date",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("amount_signed_log"),
        F.when(amount.isNull() | (amount == 0), 1.0).otherwise(0.0).alias("amount_missing"),
        F.col("push_count").cast("double").alias("push_count"),
        F.datediff("close_date", F.to_date("created_date")).cast("double").alias("days_open"),
        F.month("close_date").cast("double").alias("close_month"),
        F.log1p(F.col("annual_revenue").cast("double")).alias("revenue_log"),
        F.log1p(F.col("number_of_employees").cast("double")).alias("employees_log"),
    )


def _fitted(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """A model of labelled deals. Numeric features without any value are left out."""
    counts = labelled.agg(*(F.count(c).alias(c) for c in NUMERIC)).first()
    numeric = [c for c in NUMERIC if counts[c]]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=numeric, outputCols=[f"{c}_im" for c in numeric], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_im" for c in numeric],
                          outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[*idx, enc, imp, vec, gbt]).fit(labelled)


def _labelled(features: DataFrame) -> DataFrame:
    return features.where((F.col("is_closed") == F.lit(True)) & F.col("is_won").isNotNull()).withColumn(
        "label", F.col("is_won").cast("double")
    )


def _win_probability() -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def holdout_auc(features: DataFrame, holdout_from: dt.date = HOLDOUT_FROM) -> tuple[float | None, int]:
    """AUC on deals closing on or after ``holdout_from`` of a model fit on
    the deals that closed before it; also the holdout size."""
    labelled = _labelled(features)
    train = labelled.where(F.col("close_date") < F.lit(holdout_from))
    test = labelled.where(F.col("close_date") >= F.lit(holdout_from))
    n_test = test.count()
    if n_test == 0 or train.select("label").distinct().count() < 2:
        return None, n_test
    model = _fitted(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return float(auc), n_test


def train_and_score(star: Star, model_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Fit, evaluate out of time, store the model and its score, and score
    open deals. Returns (scores, metadata). Where all closed deals ended alike,
    nothing can be learned: open deals get that outcome, or a half without any."""
    spark = star.spark
    features = deal_features(star.stg_opportunity, star.stg_account).persist()
    open_deals = features.where(F.col("is_closed") == F.lit(False))
    labelled = _labelled(features)
    outcomes = [r["label"] for r in labelled.select("label").distinct().collect()]  # two at most
    if len(outcomes) < 2:
        score = F.lit(outcomes[0] if outcomes else 0.5)
        return open_deals.select("opportunity_id", score.alias("win_score")), {"holdout_auc": None, "holdout_deals": 0, "model_path": None}
    auc, n_holdout = holdout_auc(features)
    model = _fitted(labelled)
    target = model_dir or f"{checkpoint_dir(spark).rstrip('/')}/closeloop-models/win-{uuid.uuid4().hex[:12]}"
    model.write().overwrite().save(f"{target}/model")
    meta = {"holdout_from": HOLDOUT_FROM.isoformat(), "holdout_auc": auc, "holdout_deals": n_holdout}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{target}/meta")
    scored = model.transform(open_deals).select(
        "opportunity_id", _win_probability().alias("win_score")
    )
    return scored, {**meta, "model_path": f"{target}/model"}


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def deal_win_scoring(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = train_and_score(Star.at(spark, root))
    return scores
