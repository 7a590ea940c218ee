"""Validity filters for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import is_finite
from rillwork.functions.times import event_time, is_valid_epoch


def filter_non_null_ids(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("id").isNotNull())


def measured(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null id and a finite temperature."""
    return filter_non_null_ids(readings).filter(is_finite("temperature"))


def filter_timed_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null id and a valid ``epoch_s``."""
    return filter_non_null_ids(readings).filter(is_valid_epoch("epoch_s"))


def with_event_time(readings: DataFrame, replace: bool = False) -> DataFrame:
    """Keep readings with a valid ``epoch_s`` and add it as the timestamp ``ts``, dropping ``epoch_s`` if ``replace``."""
    timestamped = readings.filter(is_valid_epoch("epoch_s")).withColumn(
        "ts", event_time("epoch_s")
    )
    return timestamped.drop("epoch_s") if replace else timestamped
