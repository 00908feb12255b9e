"""Linear models fitted with MLlib, saved as a weights table and applied as a column expression.

This keeps scoring within whole-stage codegen and lets any SQL engine read the saved model.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.arrivals import lookback_start
from racklake.schemas import to_ddl
from racklake.sources.files import join_path
from racklake.sources.tables import literal_table
from racklake.sources.workspace import materialize

HOLDOUT_DAYS = 2

Features = Mapping[str, Column]

_INTERCEPT = "(intercept)"
_WEIGHTS_SCHEMA = {"feature": "string", "weight": "double"}


def holdout_start(readings: DataFrame) -> Column:
    """Return the train/test cutoff: UTC midnight two days before the latest arrival date."""
    return lookback_start(readings, HOLDOUT_DAYS)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so outliers cannot dominate a fit. Null is treated as 0."""
    return F.greatest(F.least(F.zeroifnull(value), F.lit(high)), F.lit(low))


def train(
    estimator: Estimator,
    df: DataFrame,
    features: Features,
    label: Column,
    model_dir: str,
) -> None:
    """Fit a linear model and save its weights. All weights are zero if the input is empty."""
    feature_cols = (
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    )
    train_df = materialize(
        df.select(*feature_cols, label.cast("double").alias("label"))
    )
    weights = dict.fromkeys([_INTERCEPT, *features], 0.0)
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        weights = dict(
            zip(weights, [model.intercept, *model.coefficients.toArray().tolist()])
        )
    weights_df = literal_table(df.sparkSession, _WEIGHTS_SCHEMA, list(weights.items()))
    weights_df.hint("rebalance").write.parquet(_weights_path(model_dir))


def predict(spark: SparkSession, features: Features, model_dir: str) -> Column:
    """Return the saved model's prediction: the intercept plus the weighted sum of the features."""
    weights_df = spark.read.schema(to_ddl(_WEIGHTS_SCHEMA)).parquet(
        _weights_path(model_dir)
    )
    weights = dict(weights_df.collect())
    terms = (
        F.zeroifnull(value.cast("double")) * weights[name]
        for name, value in features.items()
    )
    return sum(terms, F.lit(weights[_INTERCEPT]))


def predict_probability(
    spark: SparkSession, features: Features, model_dir: str
) -> Column:
    """Return the saved logistic model's predicted probability, from 0 to 1."""
    return 1 / (1 + F.exp(-predict(spark, features, model_dir)))


def _weights_path(model_dir: str) -> str:
    return join_path(model_dir, "weights")
