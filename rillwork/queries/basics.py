"""Minimal example queries for views, projections, tokenization, string functions and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.printing import format_changelog_row, format_row
from rillwork.functions.text import explode_split, pieces, scaled_hash, utf16_length
from rillwork.functions.times import is_valid_epoch
from rillwork.jobs.sensor_streams import EXPORT_SCHEMA
from rillwork.jobs.statements import run_sql
from rillwork.operators.changelog import max_changelog
from rillwork.operators.parsing import check_lines, parse_lines
from rillwork.operators.readings import filter_non_null_ids, with_event_time
from rillwork.operators.words import explode_words
from rillwork.plans.slices import SlicePlan
from rillwork.queries import inputs
from rillwork.queries.inputs import (
    IS_TIMED_SQL,
    PARSED_SQL,
    TIMED_PARSED_SQL,
    union_with_labels,
    materialize_parsed_readings,
    read_parsed_readings,
    run_job_on_table,
    stored_readings,
    read_sensor_lines,
    read_text_lines,
    table_path,
)
from rillwork.queries.words import OCCURRENCES_SQL
from rillwork.session import new_scratch_path
from rillwork.sinks.csv import CsvTable
from rillwork.sinks.topics import to_topic_records, to_kafka_records
from rillwork.sources.csv import register_csv_view
from rillwork.sources.lines import stream_lines
from rillwork.streaming.native import append_files, fan_out
from rillwork.streaming.runner import StreamJob


def _create_parsed_stream(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[StreamJob, DataFrame]:
    lines = stream_lines(spark, table_path(data_dir, "sensor_lines"), "parquet").drop(
        "file_name"
    )
    return StreamJob(spark, new_scratch_path(spark, name), name), parse_lines(lines)


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid stored sensor lines into typed readings."""
    return read_parsed_readings(spark, data_dir)


TYPED_READINGS_SQL = f"SELECT * FROM {PARSED_SQL}"


def declared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sensor lines as a CSV view with custom column names and read the view by name."""
    register_csv_view(
        read_sensor_lines(spark, data_dir),
        "probes",
        "probe STRING, taken_s BIGINT, celsius DOUBLE",
    )
    return spark.table("probes")


DECLARED_CSV_SQL = (
    f"SELECT id AS probe, epoch_s AS taken_s, temperature AS celsius FROM {PARSED_SQL}"
)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reading's id and temperature to a new CSV table and read them back."""
    target = CsvTable(spark, new_scratch_path(spark, "temperatures"), EXPORT_SCHEMA)
    target.insert(stored_readings(spark, data_dir).select("id", "temperature"))
    return target.read()


CSV_ROUND_TRIP_SQL = "SELECT id, temperature FROM sensor_readings"


def outgoing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text lines to Kafka sink records keyed by sender."""
    return to_kafka_records(
        to_topic_records(
            read_text_lines(spark, data_dir), "words", F.col("line"), F.col("sender")
        )
    )


OUTGOING_RECORDS_SQL = "SELECT 'words' AS topic, encode(sender) AS key, encode(line) AS value FROM text_lines"


def printed_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the changelog of each sensor's maximum as labelled lines, such as ``max> (true,sensor_1,35.8)``."""
    readings = materialize_parsed_readings(spark, data_dir)
    changes = max_changelog(
        readings,
        SlicePlan.plan(readings, ["id"], ["line_id"]),
        "temperature",
        "max_temp",
    )
    line = format_changelog_row(changes, ["id", "max_temp"], "max", nested=False)
    return changes.select("line_id", "step", line.alias("line"))


def renamed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, reorder and rename columns of the readings stream."""
    job, readings = _create_parsed_stream(spark, data_dir, "renamed")
    return append_files(
        job,
        readings.selectExpr("temperature AS celsius", "id AS sensor", "line_id"),
        "rows",
    )


RENAMED_STREAM_SQL = (
    f"SELECT temperature AS celsius, id AS sensor, line_id FROM {PARSED_SQL}"
)


def append_only_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an append-only SQL query on a streaming temp view, writing each result row once."""
    job, readings = _create_parsed_stream(spark, data_dir, "appended")
    readings.createOrReplaceTempView("arriving_readings")
    return append_files(
        job,
        spark.sql(
            "SELECT id, temperature FROM arriving_readings WHERE temperature < 0"
        ),
        "rows",
    )


APPENDED_STREAM_SQL = f"SELECT id, temperature FROM {PARSED_SQL} WHERE temperature < 0"


def branched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the stream once, then fan it out to two outputs."""
    job, readings = _create_parsed_stream(spark, data_dir, "branched")
    branches = {
        "freezing": lambda df: df.filter("temperature < 0"),
        "untimed": lambda df: df.filter(~is_valid_epoch("epoch_s")),
    }
    return union_with_labels(fan_out(job, readings, branches), "branch")


BRANCHED_STREAM_SQL = f"""
    SELECT 'freezing' AS branch, * FROM {PARSED_SQL} WHERE temperature < 0
    UNION ALL SELECT 'untimed', * FROM {PARSED_SQL} WHERE NOT {IS_TIMED_SQL}"""


def select_all_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``SELECT *`` on the readings stream. The result is append-only, so its changelog has only inserts."""
    changes = run_job_on_table(
        run_sql, spark, data_dir, "sensor_readings", statement="SELECT * FROM readings"
    )
    return changes.drop("step", "batch")


WHOLE_STREAM_SQL = f"""
    SELECT true AS is_add, seq, id, epoch_s, temperature, CASE WHEN {IS_TIMED_SQL} THEN to_timestamp(epoch_s) END AS ts
    FROM sensor_readings"""


def readings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings with a non-null id as a temp view and read the view by name."""
    filter_non_null_ids(stored_readings(spark, data_dir)).createOrReplaceTempView(
        "identified_readings"
    )
    return spark.table("identified_readings")


NAMED_READINGS_SQL = (
    "SELECT seq, id, epoch_s, temperature FROM sensor_readings WHERE id IS NOT NULL"
)


def temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select id and temperature. The other columns are pruned from the scan."""
    return stored_readings(spark, data_dir).select("id", "temperature")


TEMPERATURES_SQL = "SELECT id, temperature FROM sensor_readings"


def one_sensor(
    spark: SparkSession, data_dir: str, sensor: str = "sensor_1"
) -> DataFrame:
    """Filter the readings to one sensor. The predicate is pushed down to the Parquet scan."""
    return stored_readings(spark, data_dir).filter(F.col("id") == sensor)


ONE_SENSOR_SQL = (
    "SELECT seq, id, epoch_s, temperature FROM sensor_readings WHERE id = 'sensor_1'"
)


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines on single spaces into one row per token, keeping leading and interior empty tokens."""
    return explode_split(read_text_lines(spark, data_dir), "line", " ").selectExpr(
        "line_id", "piece AS word"
    )


TOKENS_SQL = f"SELECT line_id, unnest({inputs.split_tokens_sql('line', ' ')}) AS word FROM text_lines"


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty word, with its position in the line."""
    return explode_words(read_text_lines(spark, data_dir))


PLACED_WORDS_SQL = f"SELECT line_id, pos, word FROM {OCCURRENCES_SQL}"


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to a ``(word, 1)`` pair for a word count."""
    return word_positions(spark, data_dir).select("word", F.lit(1).alias("n"))


WORD_PAIRS_SQL = f"SELECT word, 1 AS n FROM {OCCURRENCES_SQL}"


def id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading's id on underscores and return the token count and the first two tokens."""
    split_df = stored_readings(spark, data_dir).select(
        "seq", pieces("id", "_").alias("pieces")
    )
    return split_df.selectExpr(
        "seq",
        "array_size(pieces) AS pieces",
        "get(pieces, 0) AS kind",
        "get(pieces, 1) AS number",
    )


ID_PARTS_SQL = f"""
    SELECT seq, len(parts)::INT AS pieces, parts[1] AS kind, parts[2] AS number
    FROM (SELECT seq, {inputs.split_tokens_sql("id", "_")} AS parts FROM sensor_readings)"""


def line_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor line's ``epoch_s`` and ``temperature``, or nulls if the line is invalid."""
    return check_lines(read_sensor_lines(spark, data_dir)).select(
        "line_id", "epoch_s", "temperature"
    )


LINE_NUMBERS_SQL = f"SELECT line_id, epoch_s, temperature FROM sensor_lines LEFT JOIN {PARSED_SQL} USING (line_id)"


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each text line's sender and length in UTF-16 code units as a labelled string."""
    lengths_df = read_text_lines(spark, data_dir).withColumn(
        "units", utf16_length("line")
    )
    return lengths_df.select(
        "line_id",
        "units",
        format_row(lengths_df, ["sender", "units"], "length").alias("label"),
    )


LINE_LENGTHS_SQL = f"""
    SELECT line_id, len({inputs.code_units_sql("line")})::INT AS units,
        'length> ' || coalesce(sender, 'null') || ',' || units AS label
    FROM text_lines"""


def reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event time as both epoch seconds and a timestamp."""
    return with_event_time(stored_readings(spark, data_dir)).select(
        "seq", "epoch_s", "ts"
    )


READING_TIMES_SQL = f"SELECT seq, epoch_s, to_timestamp(epoch_s) AS ts FROM sensor_readings WHERE {IS_TIMED_SQL}"


def readings_in_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed readings with ``epoch_s`` replaced by an event-time timestamp."""
    return with_event_time(read_parsed_readings(spark, data_dir), replace=True)


READINGS_IN_EVENT_TIME_SQL = (
    f"SELECT line_id, id, temperature, ts FROM {TIMED_PARSED_SQL}"
)


def line_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled hash of each text line."""
    return read_text_lines(spark, data_dir).select(
        "line_id", scaled_hash("line").alias("line_hash")
    )


LINE_HASHES_SQL = (
    f"SELECT line_id, {inputs.scaled_hash_sql('line')} AS line_hash FROM text_lines"
)
