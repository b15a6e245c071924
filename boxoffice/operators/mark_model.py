"""Predicting a review's mark from its text.

A Spark ML pipeline: Unicode-aware tokenising (Cyrillic and Latin letters),
hashed term frequencies weighted by IDF, and a linear regression with
elastic-net regularisation.  Training data are the reviews with a mark in
range and a text; a deterministic hash of each review row puts about a fifth
of them in a held-out test split.  Every step is a distributed Spark ML
stage, so training and scoring scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens are runs of letters or digits in any script.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def with_split(reviews: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Adds ``split`` (``train`` or ``test``) from a hash of the review row."""
    bucket = F.pmod(F.xxhash64("id_customer", "id_film", "mark", "review"), F.lit(1000))
    return reviews.withColumn("split", F.when(bucket < int(test_share * 1000), "test").otherwise("train"))


def trainable(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("mark").between(0, 10) & F.col("review").isNotNull())


def pipeline(features: int = 1 << 18, reg: float = 0.05, elastic: float = 0.0) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="review", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True, minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=elastic, maxIter=30),
        ]
    )


def fit(train: DataFrame, regs: tuple[float, ...] = (0.1, 1.0, 10.0), **params) -> PipelineModel:
    """Fits the pipeline, choosing the regularisation on a validation share of ``train``.

    With little signal in the text a strong penalty wins and predictions
    stay near the mean mark instead of fitting noise.
    """
    base = pipeline(**params)
    regression = base.getStages()[-1]
    grid = ParamGridBuilder().addGrid(regression.regParam, list(regs)).build()
    search = TrainValidationSplit(
        estimator=base,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", metricName="mae"),
        trainRatio=0.8,
        seed=17,
    )
    return search.fit(train.withColumn("label", F.col("mark").cast("double"))).bestModel


def review_mark_prediction(reviews: DataFrame, **params) -> DataFrame:
    """Every review row with a text, its predicted mark (clipped to 0..10) and its split.

    The model is trained on the ``train`` split of in-range reviews only.
    """
    split = with_split(reviews.filter(F.col("review").isNotNull()))
    model = fit(trainable(split).filter(F.col("split") == "train"), **params)
    scored = model.transform(split.withColumn("label", F.col("mark").cast("double")))
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    return scored.select("id_customer", "id_film", "mark", predicted.alias("predicted_mark"), "split")


def heldout_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the training mean on the in-range test rows."""
    valid = predictions.filter(F.col("mark").between(0, 10))
    mean = valid.filter(F.col("split") == "train").agg(F.avg("mark")).scalar()
    test = valid.filter(F.col("split") == "test")
    return test.agg(
        F.avg(F.abs(F.col("predicted_mark") - F.col("mark"))).alias("model_mae"),
        F.avg(F.abs(mean - F.col("mark"))).alias("mean_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
