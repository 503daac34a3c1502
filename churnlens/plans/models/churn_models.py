"""Models learned from the snapshot with Spark ML.

Training and scoring run as distributed Spark ML stages (indexers, imputers,
logistic regression, k-means); nothing is collected to the driver apart from
fitted coefficients and evaluation metrics.
"""

from __future__ import annotations

import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.rules import weighted_risk_rules
from churnlens.operators.spread import spread

# Descriptive columns a model may learn from; status, category and reason would leak the label.
CATEGORICAL_FEATURES = ["gender", "married", "city", "offer", "phone_service", "internet_service",
                        "internet_type", "premium_tech_support", "contract", "payment_method"]
NUMERIC_FEATURES = ["age", "number_of_dependents", "number_of_referrals", "tenure_in_months",
                    "monthly_charge", "total_revenue"]


def labelled_rows(subscribers: DataFrame) -> DataFrame:
    """Churned (label 1) and stayed (label 0) rows; other statuses do not train."""
    status = F.col("customer_status")
    return (subscribers.where(status.isin("Churned", "Stayed"))
            .withColumn("label", (status == "Churned").cast("double")))


def _numeric_inputs(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC_FEATURES:
        out = (out.withColumn(f"{c}__num", F.col(c).cast("double"))
               .withColumn(f"{c}__missing", F.col(c).isNull().cast("double")))
    return out


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot the categories (NULL a category), impute numbers, fit a logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES,
                            outputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}__vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    imputer = Imputer(strategy="median", inputCols=[f"{c}__num" for c in NUMERIC_FEATURES],
                      outputCols=[f"{c}__imp" for c in NUMERIC_FEATURES])
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in CATEGORICAL_FEATURES] + [f"{c}__imp" for c in NUMERIC_FEATURES]
        + [f"{c}__missing" for c in NUMERIC_FEATURES], outputCol="__raw")
    scaler = StandardScaler(inputCol="__raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=50, tol=1e-6)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, scaler, model])


def split_rows(rows: DataFrame, columns: list[str], holdout: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows), drawn by a seeded hash of ``columns``: nothing is sorted, and copies stay on one side."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1_000_000)) < holdout * 1_000_000
    return rows.where(~drawn), rows.where(drawn)


def fit_propensity(subscribers: DataFrame, *, seed: int = 42, holdout: float = 0.2) -> tuple[PipelineModel, dict]:
    """Fit on a seeded share of labelled rows; report held-out AUC and calibration."""
    rows = _numeric_inputs(labelled_rows(subscribers))
    train, test = split_rows(rows, subscribers.columns, holdout, seed)
    model = propensity_pipeline().fit(train)
    scored = model.transform(test).withColumn("__p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    calib = scored.agg(F.avg("__p").alias("mean_p"), F.avg("label").alias("share")).first()
    return model, {"holdout_auc": float(auc), "holdout_mean_probability": float(calib.mean_p or 0.0),
                   "holdout_churn_share": float(calib.share or 0.0)}


def score_active(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Churn probability of every row with status exactly 'Stayed'."""
    active = _numeric_inputs(subscribers.where(F.col("customer_status") == "Stayed"))
    return model.transform(active).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_propensity_model(subscribers: DataFrame, out: str, *, seed: int = 42) -> DataFrame:
    """Fit, store the model and its held-out metrics under ``out``, and score active customers."""
    model, metrics = fit_propensity(subscribers, seed=seed)
    model.write().overwrite().save(os.path.join(out, "model"))
    spark = subscribers.sparkSession
    (spark.createDataFrame([metrics]).coalesce(1).write.mode("overwrite")
     .json(os.path.join(out, "metrics")))
    return score_active(PipelineModel.load(os.path.join(out, "model")), subscribers)


# -- behavioural segments ---------------------------------------------------------

SEGMENT_FEATURES = ["tenure_in_months", "monthly_charge", "total_revenue", "number_of_referrals"]
SERVICE_FLAGS = ["phone_service", "internet_service", "premium_tech_support"]


def customer_segmentation(subscribers: DataFrame, *, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign every row to one of ``k`` behavioural segments (k-means on scaled features).

    Features are tenure, monthly charge, lifetime revenue, referrals, the
    number of services taken and whether the contract is month-to-month;
    missing numbers take the median.  Each row keeps its ID and status, its
    segment and the segment's size and churn rate, so retention teams can
    pick segments and the customers in them.
    """
    df = subscribers
    for c in SEGMENT_FEATURES:
        df = df.withColumn(f"{c}__num", F.col(c).cast("double"))
    services = sum(F.coalesce((F.col(s) == "Yes").cast("double"), F.lit(0.0)) for s in SERVICE_FLAGS)
    df = (df.withColumn("services__num", services)
          .withColumn("monthly__num", F.coalesce((F.col("contract") == "Month-to-Month").cast("double"),
                                                 F.lit(0.0))))
    imputer = Imputer(strategy="median", inputCols=[f"{c}__num" for c in SEGMENT_FEATURES],
                      outputCols=[f"{c}__imp" for c in SEGMENT_FEATURES])
    assembler = VectorAssembler(inputCols=[f"{c}__imp" for c in SEGMENT_FEATURES]
                                + ["services__num", "monthly__num"], outputCol="__raw")
    scaler = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)
    # K-means keeps its input in memory, so each task gets a share that fits.
    inputs = [c for c in df.columns if c.endswith("__num")]
    model = Pipeline(stages=[imputer, assembler, scaler, kmeans]).fit(spread(df.select(*inputs), *inputs))
    assigned = model.transform(df).select("customer_id", "customer_status", "segment")
    profile = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_rows"),
        F.avg((F.col("customer_status") == "Churned").cast("double")).alias("segment_churn_rate"))
    return assigned.join(F.broadcast(profile), "segment").select(
        "customer_id", "customer_status", F.col("segment").cast("int").alias("segment"),
        "segment_rows", "segment_churn_rate")


# -- refitted risk weights --------------------------------------------------------

RISK_CONDITION_NAMES = ["month_to_month_contract", "monthly_charge_over_80", "tenure_under_12_months",
                        "fiber_optic_internet", "no_premium_tech_support", "electronic_check_payment"]


def risk_weight_fit(subscribers: DataFrame, *, reg_param: float = 0.0) -> DataFrame:
    """Refit the six risk-card conditions to observed churn with a logistic regression.

    Rows with status 'Stayed' or 'Churned' train; each condition is a 0/1
    feature (a NULL input does not meet it).  ``fitted_weight`` rescales the
    positive coefficients so that they total the hand card's 11 points,
    making the two cards comparable; a condition that lowers churn gets a
    negative weight.
    """
    rules = weighted_risk_rules()
    df = labelled_rows(subscribers)
    for name, (predicate, _) in zip(RISK_CONDITION_NAMES, rules):
        df = df.withColumn(name, F.coalesce(predicate.cast("double"), F.lit(0.0)))
    features = VectorAssembler(inputCols=RISK_CONDITION_NAMES, outputCol="features").transform(df)
    fitted = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                maxIter=100).fit(features)
    coefficients = [float(c) for c in fitted.coefficients]
    positive = sum(c for c in coefficients if c > 0) or 1.0
    hand_total = sum(w for _, w in rules)
    rows = [(name, int(weight), coef, round(coef * hand_total / positive, 2), math.exp(coef))
            for name, (_, weight), coef in zip(RISK_CONDITION_NAMES, rules, coefficients)]
    spark = subscribers.sparkSession
    return spark.createDataFrame(
        rows, "condition string, hand_weight int, coefficient double, fitted_weight double, odds_ratio double")
