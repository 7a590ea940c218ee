"""Read topic records from Kafka, or from a Parquet table used in place of a broker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.sources.tables import RECORDS_SCHEMA, stream_parquet


def format_bootstrap_servers(brokers: str | None) -> str:
    servers = [
        broker.strip() for broker in (brokers or "").split(",") if broker.strip()
    ]
    if not servers:
        raise ValueError("the broker list is empty")
    return ",".join(servers)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert the output of Spark's Kafka source to ``RECORDS_SCHEMA``."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class Subscription:
    """A subscription to one topic, read from either Kafka ``brokers`` or the Parquet table at ``records``."""

    topic: str
    brokers: str | None = None
    group: str | None = None
    records: str | None = None

    def __post_init__(self):
        if (self.brokers is None) == (self.records is None):
            raise ValueError("give either brokers or stored records")
        if self.brokers is not None:
            format_bootstrap_servers(self.brokers)

    @property
    def redelivers(self) -> bool:
        """Whether duplicates are possible. Spark reads each Kafka offset once, but stored records may repeat a message."""
        return self.records is not None

    def consumer_options(
        self, tasks: int, messages_per_batch: int | None = None
    ) -> dict[str, str]:
        """Return Kafka source options that divide each batch evenly into about ``tasks`` tasks.

        Skewed partitions are split by offset range.
        """
        options = {
            "kafka.bootstrap.servers": format_bootstrap_servers(self.brokers),
            "kafka.group.id": self.group,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": tasks,
            "maxOffsetsPerTrigger": messages_per_batch,
        }
        return {name: str(value) for name, value in options.items() if value}

    def stream(
        self,
        spark: SparkSession,
        files_per_batch: int | None = None,
        messages_per_batch: int | None = None,
    ) -> DataFrame:
        if self.records is not None:
            return stream_parquet(
                spark, self.records, RECORDS_SCHEMA, files_per_batch
            ).filter(F.col("topic") == self.topic)
        options = self.consumer_options(
            int(spark.conf.get("spark.sql.shuffle.partitions")), messages_per_batch
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
