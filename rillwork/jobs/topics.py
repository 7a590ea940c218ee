"""Jobs that consume from and publish to message topics.

A consumer reads from ``brokers``, or from ``records``, a Parquet table of stored records that may
contain duplicates. A publisher sends to ``brokers`` with at-least-once delivery or, if no brokers are
given, appends exactly once to ``records`` under its output directory. Rerunning a job resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import decode_utf8
from rillwork.functions.times import TEN_MINUTES, window_end_s
from rillwork.operators.offsets import POSITION_COLUMNS
from rillwork.operators.parsing import accepted, check_lines, parse_lines, rejected
from rillwork.operators.readings import filter_timed_readings
from rillwork.operators.replay import get_latest_per_key
from rillwork.operators.words import word_counts
from rillwork.sinks.tables import BATCH
from rillwork.sinks.topics import to_topic_records, send
from rillwork.sources.lines import stream_lines
from rillwork.sources.topics import Subscription, format_bootstrap_servers
from rillwork.streaming.intake import ingest_lines, ingest_messages
from rillwork.streaming.keyed import update_running_counts
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob


def _create_consumer_job(
    spark: SparkSession,
    output: str,
    name: str,
    subscription: Subscription,
    pace: Pace,
    **settings,
) -> StreamJob:
    subscription_settings = {
        key: value for key, value in asdict(subscription).items() if key != "brokers"
    }
    return StreamJob(spark, output, name, pace, **subscription_settings, **settings)


def _consume(
    job: StreamJob,
    subscription: Subscription,
    step: Callable[[MicroBatch, DataFrame], None],
) -> None:
    """Call ``step`` with each batch's new messages, adding the decoded value as a ``line`` column."""

    def on_batch(batch: MicroBatch, records: DataFrame) -> None:
        step(
            batch,
            ingest_messages(batch, subscription, records).withColumn(
                "line", decode_utf8("msg_value")
            ),
        )

    stream_df = subscription.stream(
        job.spark, job.pace.files_per_batch, job.pace.messages_per_batch
    )
    job.run(stream_df.select(*POSITION_COLUMNS, "msg_value"), on_batch)


def _publish(batch: MicroBatch, records: DataFrame, brokers: str | None) -> None:
    if brokers is None:
        batch.append(batch.job.table("records"), records)
    else:
        batch.later(lambda: send(records, brokers))


def consume_text(
    spark: SparkSession,
    output: str,
    topic: str,
    brokers: str | None = None,
    group: str | None = None,
    records: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Decode each message value as text and append it to ``messages``."""
    subscription = Subscription(topic, brokers, group, records)
    job = _create_consumer_job(spark, output, "consume_text", subscription, pace)

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        batch.append(
            job.table("messages"),
            messages.select(*POSITION_COLUMNS, F.col("line").alias("message")),
        )

    _consume(job, subscription, process_batch)
    return job.table("messages").read()


def publish_lines(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str,
    brokers: str | None = None,
    input_format: str = "text",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Publish each incoming line as one message without a key."""
    brokers = None if brokers is None else format_bootstrap_servers(brokers)
    job = StreamJob(
        spark,
        output,
        "publish_lines",
        pace,
        source=source,
        topic=topic,
        to_broker=brokers is not None,
    )

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        messages = to_topic_records(
            ingest_lines(batch, lines, ordered=False), topic, F.col("line")
        )
        _publish(
            batch, messages.select("line_id", "topic", "msg_key", "msg_value"), brokers
        )

    job.run(
        stream_lines(spark, source, input_format, pace.files_per_batch), process_batch
    )
    return job.table("records").read()


def ingest_readings(
    spark: SparkSession,
    output: str,
    topic: str,
    brokers: str | None = None,
    group: str | None = None,
    records: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Append valid sensor messages to ``readings`` and the raw bytes of invalid ones to ``quarantine``."""
    subscription = Subscription(topic, brokers, group, records)
    job = _create_consumer_job(spark, output, "ingest_readings", subscription, pace)

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        validated_df = batch.keep(check_lines(messages).drop("line"))
        batch.append(job.table("readings"), accepted(validated_df, *POSITION_COLUMNS))
        batch.append(job.table("quarantine"), rejected(validated_df))

    _consume(job, subscription, process_batch)
    return job.table("readings").read()


def total_words(
    spark: SparkSession,
    output: str,
    topic: str,
    brokers: str | None = None,
    group: str | None = None,
    records: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Maintain running word counts for the topic's messages in ``totals``."""
    subscription = Subscription(topic, brokers, group, records)
    job = _create_consumer_job(spark, output, "total_words", subscription, pace)
    totals = job.keyed_table("totals", ["word"])
    _consume(
        job,
        subscription,
        lambda batch, messages: update_running_counts(
            batch, totals, word_counts(messages)
        ),
    )
    return totals.read()


def relay_window_counts(
    spark: SparkSession,
    output: str,
    topic: str,
    to_topic: str,
    brokers: str | None = None,
    group: str | None = None,
    records: str | None = None,
    size_s: int = TEN_MINUTES,
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Count a topic's sensor lines per id and window, and publish each count whenever it changes.

    The key is ``id,end`` and the value is ``id,count,end``, so a compacted topic retains the latest count
    for each window. If no brokers are given, returns the latest record per key.
    """
    subscription = Subscription(topic, brokers, group, records)
    job = _create_consumer_job(
        spark,
        output,
        "relay_window_counts",
        subscription,
        pace,
        to_topic=to_topic,
        size_s=size_s,
    )
    counts_state = job.keyed_state("counts", ["id", "end_s"])

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        readings = filter_timed_readings(parse_lines(messages.select("line")))
        counts = readings.groupBy(
            "id", window_end_s("epoch_s", size_s).alias("end_s")
        ).agg(F.count("*").alias("cnt"))
        value = F.concat_ws(",", "id", "cnt", "end_s")
        key = F.concat_ws(",", "id", "end_s")
        updated_counts = update_running_counts(batch, counts_state, counts)
        _publish(
            batch,
            to_topic_records(updated_counts, to_topic, value, key).drop(
                *updated_counts.columns
            ),
            brokers,
        )

    _consume(job, subscription, process_batch)
    records_table = job.table("records")
    if not records_table.versions():
        return None
    return get_latest_per_key(
        records_table.read_batches(), ["topic", "msg_key"], [BATCH]
    ).drop(BATCH)
