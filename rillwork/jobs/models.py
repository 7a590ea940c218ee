"""Jobs that train and score forecasting models on stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.operators.forecasting import Model, fit, with_lag_features
from rillwork.operators.readings import measured, filter_timed_readings
from rillwork.plans.lineage import materialize
from rillwork.plans.slices import SlicePlan
from rillwork.sources.tables import READINGS_SCHEMA, read_parquet


def _build_lag_features(spark: SparkSession, source: str, lags: int) -> DataFrame:
    source_df = read_parquet(spark, source, READINGS_SCHEMA)
    readings = filter_timed_readings(measured(source_df))
    slices = SlicePlan.plan(readings, ["id"], ["epoch_s", "seq"], source_df.count())
    return with_lag_features(readings, slices, "temperature", lags)


def _predict(features_df: DataFrame, model: Model) -> DataFrame:
    return features_df.select(
        "seq", "id", "temperature", model.prediction().alias("predicted")
    )


def train_forecast(
    spark: SparkSession, source: str, model: str, lags: int = 6
) -> DataFrame:
    """Train a model to predict a sensor's next temperature, save it to ``model``, and score the holdout set.

    The last 20% of each sensor's readings is held out from training and scored with the saved model.
    """
    features_df = materialize(
        _build_lag_features(spark, source, lags).drop("epoch_s"), "examples"
    )
    fit(features_df.filter("NOT held_out"), "temperature", lags).save(spark, model)
    return _predict(features_df.filter("held_out"), Model.load(spark, model))


def score_forecast(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Write a saved model's prediction for every reading except each sensor's first."""
    loaded_model = Model.load(spark, model)
    features_df = _build_lag_features(spark, source, len(loaded_model.weights)).filter(
        "anchor IS NOT NULL"
    )
    _predict(features_df, loaded_model).write.parquet(output)
    return spark.read.parquet(output)
