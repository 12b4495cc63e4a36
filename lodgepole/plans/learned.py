"""Learned nightly-price model: a data-driven alternative to the segment-mean benchmark.

The model is a log-linear regression fitted with Spark ML on listings with a positive
price: log(base_price) against one-hot property type (trimmed and lower-cased, so spelling
variants share a level), one-hot destination, one-hot bedrooms, and bathrooms and guest
capacity as numbers.  Prices are multiplicative in type, place and size, so the log scale
fits them with few parameters, and the Huber loss keeps the rare absurd prices from
pulling the fit.  Training and scoring are distributed Spark ML jobs; the fitted model is a
few hundred coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["property_type", "destination_id", "bedrooms", "bathrooms", "max_guests"]


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_type": F.coalesce(F.lower(F.trim(F.col("property_type"))), F.lit("")),
            "_place": F.col("destination_id").cast("string"),
            "_rooms": F.col("bedrooms").cast("string"),
            "_baths": F.col("bathrooms").cast("double"),
            "_guests": F.col("max_guests").cast("double"),
        }
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose five model features are all present."""
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_price_model(silver_properties_df: DataFrame, max_iter: int = 100, reg_param: float = 0.001) -> PipelineModel:
    """Fit the log-price model on listings with a positive price and complete features."""
    train = _features(training_rows(silver_properties_df)).withColumn(
        "_label", F.log(F.col("base_price"))
    )
    stages = [
        StringIndexer(inputCols=["_type", "_place", "_rooms"], outputCols=["_type_i", "_place_i", "_rooms_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_i", "_place_i", "_rooms_i"], outputCols=["_type_v", "_place_v", "_rooms_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_type_v", "_place_v", "_rooms_v", "_baths", "_guests"], outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="_label", predictionCol="_log_price", loss="huber", maxIter=max_iter, regParam=reg_param),
    ]
    return Pipeline(stages=stages).fit(train)


def score_prices(model: PipelineModel, silver_properties_df: DataFrame) -> DataFrame:
    """property_id, actual_price and learned_price for every row with complete features."""
    scored = model.transform(_features(complete_rows(silver_properties_df)))
    return scored.select(
        "property_id",
        F.col("base_price").alias("actual_price"),
        F.exp(F.col("_log_price")).alias("learned_price"),
    )


def training_rows(silver_properties_df: DataFrame) -> DataFrame:
    """Listings the model learns from: complete features and a positive price."""
    return complete_rows(silver_properties_df).where(F.col("base_price") > 0)


def learned_price_model(silver_properties_df: DataFrame) -> DataFrame:
    """Fit on the listings and score every listing with complete attributes.

    With nothing to learn from (no complete listing with a positive price) there is no
    model, and no listing gets a learned price.
    """
    if training_rows(silver_properties_df).isEmpty():
        return silver_properties_df.sparkSession.createDataFrame(
            [], "property_id bigint, actual_price double, learned_price double"
        )
    return score_prices(fit_price_model(silver_properties_df), silver_properties_df)


def median_relative_error(predictions: DataFrame, predicted: str, actual: str = "actual_price") -> DataFrame:
    """Median of |predicted - actual| / actual over rows with a positive actual price."""
    err = F.abs(F.col(predicted) - F.col(actual)) / F.col(actual)
    return predictions.where(F.col(actual) > 0).agg(F.median(err).alias("median_relative_error"))
