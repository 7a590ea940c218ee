"""Word counts over files, sockets and streams of lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import words
from rillwork.operators.tumbling import aggregate_tumbling_windows
from rillwork.operators.words import (
    update_lossy_counts,
    count_tokens,
    compute_running_word_counts,
    word_counts,
)
from rillwork.plans.joins import union_by_name
from rillwork.sources.lines import read_lines, stream_lines, stream_socket
from rillwork.sources.tables import SENT_LINES_SCHEMA, stream_parquet
from rillwork.streaming.intake import ingest_lines
from rillwork.streaming.native import upsert_updated_groups
from rillwork.streaming.runner import MicroBatch, Pace, StreamJob


def count_words(
    spark: SparkSession, source: str, output: str, input_format: str = "text"
) -> DataFrame:
    """Count the words in a set of files and write the counts to a new directory."""
    counts = count_tokens(read_lines(spark, source, input_format).select("line"))
    counts.write.parquet(output)
    return spark.read.schema(counts.schema).parquet(output)


def write_running_counts(job: StreamJob, lines: DataFrame) -> DataFrame | None:
    """Append the running count to ``totals`` for every word occurrence in a stream of lines.

    Totals are held in Spark's keyed state store, which receives one partial count per word and task. Each batch
    contains its lines and the totals for only their words, so its cost is independent of the vocabulary size.
    """

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        totals = batch.keep(batch_df).filter("word IS NOT NULL").select("word", "cnt")
        new_lines = ingest_lines(
            batch, batch_df.filter("word IS NULL").drop("word", "cnt")
        )
        batch.append(
            job.table("totals"),
            compute_running_word_counts(
                new_lines, totals if batch.number else None, batch.keep
            ),
        )

    job.run(
        union_by_name(lines, word_counts(lines)), process_batch, output_mode="update"
    )
    return job.table("totals").read()


def count_words_running(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "text",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Maintain a running count per word over incoming files and append every update to ``totals``."""
    job = StreamJob(spark, output, "count_words_running", pace, source=source)
    return write_running_counts(
        job, stream_lines(spark, source, input_format, pace.files_per_batch)
    )


def count_socket_words(
    spark: SparkSession, host: str, port: int, output: str, interval: str = "1 second"
) -> DataFrame | None:
    """Maintain a running count per word over lines read from a TCP socket, until stopped.

    A socket source is not replayable, so a stopped run cannot be resumed; use a new output directory.
    """
    lines = stream_socket(spark, host, port)
    job = StreamJob(
        spark,
        output,
        "count_socket_words",
        Pace(interval=interval),
        host=host,
        port=port,
    )
    if job.marks:
        raise FileExistsError(f"{output} holds the counts of an earlier connection")
    return write_running_counts(job, lines)


def keep_word_totals(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "text",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Upsert each word's latest count into ``totals``, for consumers that don't need intermediate updates."""
    job = StreamJob(spark, output, "keep_word_totals", pace, source=source)
    totals = job.keyed_table("totals", ["word"])
    upsert_updated_groups(
        job,
        word_counts(stream_lines(spark, source, input_format, pace.files_per_batch)),
        totals,
    )
    return totals.read()


def count_words_per_window(
    spark: SparkSession,
    source: str,
    output: str,
    size: str = "10 minutes",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Upsert counts per word and ``sent_at`` window into ``counts``. Late lines are included."""
    job = StreamJob(
        spark, output, "count_words_per_window", pace, source=source, size=size
    )
    lines = stream_parquet(
        spark, source, SENT_LINES_SCHEMA, pace.files_per_batch
    ).filter(F.col("sent_at").isNotNull())
    occurrences = lines.select("sent_at", F.explode(words("line")).alias("word"))
    counts = aggregate_tumbling_windows(
        occurrences, ["word"], "sent_at", size, F.count("*").alias("cnt")
    )
    target = job.keyed_table("counts", ["window_end", "word"])
    upsert_updated_groups(job, counts.select("window_end", "word", "cnt"), target)
    return target.read()


def find_frequent_words(
    spark: SparkSession,
    source: str,
    output: str,
    share: float = 0.001,
    error: float = 0.0001,
    input_format: str = "text",
    pace: Pace = Pace(),
) -> DataFrame | None:
    """Maintain in ``frequent`` the words with a relative frequency of at least ``share`` in an unbounded stream.

    Uses lossy counting, so there are no false negatives. Counts are underestimated by at most ``error`` times
    the total word count, so words with a frequency as low as ``share - error`` may also be reported. The
    state does not grow with the vocabulary.
    """
    if not 0 < error < share <= 1:
        raise ValueError(f"need 0 < error < share <= 1, not {error} and {share}")
    job = StreamJob(
        spark,
        output,
        "find_frequent_words",
        pace,
        source=source,
        share=share,
        error=error,
    )
    summary_state = job.state("summary")
    frequent_table = job.table("frequent")

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        counts = batch.keep(word_counts(lines))
        previous_total = batch.marks.get("words", 0)
        total = batch.marks["words"] = previous_total + (
            batch.measure(counts, words=F.sum("cnt"))["words"] or 0
        )
        candidates = update_lossy_counts(
            counts,
            batch.stored(summary_state),
            previous_total,
            total,
            math.ceil(1 / error),
        )
        frequent_df = candidates.filter(F.col("cnt") + F.col("missed") >= share * total)
        batch.replace(summary_state, candidates)
        batch.replace(
            frequent_table,
            frequent_df.selectExpr(
                "word", "cnt AS est_cnt", f"{total}L AS total_words"
            ),
        )

    job.run(
        stream_lines(spark, source, input_format, pace.files_per_batch).select("line"),
        process_batch,
    )
    return frequent_table.read()
