"""Charge-off risk: learn from finished loans, score loans still being repaid.

A Spark ML pipeline (distributed fitting, no data on the driver): application
attributes one-hot encoded, measures imputed, logistic regression. Finished
loans ('Fully Paid' or 'Charged Off', exact text) are the training set; the
label is 'Charged Off'. Loans whose status is exactly 'Current' are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.loans import live

CATEGORICAL = ("grade", "sub_grade", "term", "purpose", "emp_length", "home_ownership",
               "verification_status")
NUMERIC = ("annual_income", "dti", "int_rate", "loan_amount", "installment", "total_acc")
FINISHED = ("Fully Paid", "Charged Off")


def training_rows(staged: DataFrame) -> DataFrame:
    """Finished live loans with a 0/1 ``label`` (1 = charged off)."""
    return (live(staged).where(F.col("loan_status").isin(*FINISHED))
            .withColumn("label", (F.col("loan_status") == "Charged Off").cast("double")))


def pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, standardization=True),
    ]
    return Pipeline(stages=stages)


def _features(rows: DataFrame) -> DataFrame:
    return rows.select(*CATEGORICAL, *[F.col(c).cast("double") for c in NUMERIC], "label")


def fit(staged: DataFrame, model_path: str) -> PipelineModel:
    """Fit the pipeline on the finished live loans of a staged table.

    The fitted model is saved to ``model_path`` (a shared folder) and read
    back; the stored model is what scores loans. Besides keeping the model, this
    leaves out the in-memory training summary, which would otherwise be
    shipped with every scoring task.
    """
    return _fit_rows(training_rows(staged), model_path)


def _fit_rows(rows: DataFrame, model_path: str) -> PipelineModel:
    pipeline().fit(_features(rows)).write().save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """loan_id, member_id, source_system and the probability of charge-off."""
    scored = model.transform(rows)
    return scored.select("loan_id", "member_id", "source_system",
                         vector_to_array("probability")[1].alias("p_charged_off"))


def score_current_loans(staged: DataFrame, model_path: str) -> DataFrame:
    """Fit on finished loans and score the live loans still being repaid."""
    model = fit(staged, model_path)
    current = live(staged).where(F.col("loan_status") == "Current")
    return score(model, current)


def held_out_auc(staged: DataFrame, model_path: str, test_fraction: float = 0.3,
                 seed: int = 7) -> float:
    """Area under the ROC curve on a held-out share of the finished loans."""
    rows = training_rows(staged)
    # All loans of a member, and a loan's rows from both feeds, fall on one side.
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("member_id", "loan_id")), F.lit(10_000)) / 10_000
    train, test = rows.where(draw >= test_fraction), rows.where(draw < test_fraction)
    model = _fit_rows(train, model_path)
    predictions = model.transform(test)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(predictions))
