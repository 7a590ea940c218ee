"""Publish records to a Kafka topic, or to a directory used in place of a broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.sources.topics import format_bootstrap_servers


def to_topic_records(
    df: DataFrame, topic: str, value: Column, key: Column | None = None
) -> DataFrame:
    """Add a ``topic`` column, and the UTF-8 encoded ``key`` and ``value`` as ``msg_key`` and ``msg_value``."""
    if not topic:
        raise ValueError("the topic needs a name")
    key = F.lit(None) if key is None else key
    return df.withColumns(
        {
            "topic": F.lit(topic),
            "msg_key": key.cast("binary"),
            "msg_value": value.cast("binary"),
        }
    )


def to_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    return records_df.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def producer_options(brokers: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": format_bootstrap_servers(brokers),
        "kafka.acks": "all",
    }


def send(records_df: DataFrame, brokers: str) -> None:
    """Write records to Kafka. Delivery is at-least-once: a retried task may send duplicates."""
    to_kafka_records(records_df).write.format("kafka").options(
        **producer_options(brokers)
    ).save()
