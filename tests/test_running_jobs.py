"""Tests for streaming job validation, failure recovery and entry points."""

from __future__ import annotations

import inspect
import threading
import time

import pytest

from rillwork import cli
from rillwork.jobs import readings, sensor_streams, topics, windows, words
from rillwork.queries.sensor_lines import MEAN_CHANGES_SQL
from rillwork.sinks.tables import KeyedTable, Table, read_table
from rillwork.sinks.topics import producer_options
from rillwork.sources.lines import from_connection
from rillwork.sources.topics import Subscription, from_kafka_records
from rillwork.streaming.runner import OutOfOrderInput, Pace, StreamClosed
from tests import dirty_tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.streams import add_text_file


def _write_input(tmp_path, *rows) -> tuple[str, str]:
    dirty_tables.deliver(tmp_path / "in", "sensor_readings", list(rows))
    return str(tmp_path / "in"), str(tmp_path / "out")


def test_rejects_existing_output_unless_from_same_run(spark, tmp_path):
    source = str(tmp_path / "in")
    add_text_file(tmp_path / "in", ["sensor_1,1,2"])
    with pytest.raises(FileExistsError, match="not a run"):
        sensor_streams.export_sensor(spark, source, source)
    for _ in range(2):
        assert_rows_equal(
            sensor_streams.export_sensor(spark, source, str(tmp_path / "out")),
            [("sensor_1", 2.0)],
        )
    with pytest.raises(FileExistsError, match="another run"):
        sensor_streams.export_sensor(
            spark, source, str(tmp_path / "out"), sensor="sensor_2"
        )


@pytest.mark.parametrize(
    "job",
    [readings.track_maxima, windows.window_statistics, readings.drop_retransmissions],
)
def test_out_of_order_input_fails_job(spark, tmp_path, job):
    job(spark, *_write_input(tmp_path, (5, "a", 9000, 1.0)))
    with pytest.raises(OutOfOrderInput, match="seq 4"):
        job(spark, *_write_input(tmp_path, (4, "a", 0, 9.0)))


def test_deduplication_keeps_row_with_lowest_seq(spark, tmp_path):
    readings.drop_retransmissions(
        spark, *_write_input(tmp_path, (7, "a", 0, 1.0), (5, "a", 0, 1.0))
    )
    result_df = readings.drop_retransmissions(
        spark, *_write_input(tmp_path, (8, "a", 0, 1.0), (9, "b", 0, 1.0))
    )
    assert_rows_equal(result_df, [(5, "a", 0, 1.0), (9, "b", 0, 1.0)])
    with pytest.raises(OutOfOrderInput, match="seq 3"):
        readings.drop_retransmissions(spark, *_write_input(tmp_path, (3, "a", 0, 1.0)))


def test_excludes_words_below_frequency_threshold_in_short_stream(spark, tmp_path):
    add_text_file(tmp_path / "in", ["common " * 1897, "twice once twice"])
    result_df = words.find_frequent_words(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows_equal(result_df, [("common", 1897, 1900), ("twice", 2, 1900)])


def test_watermark_emits_idle_sensor_and_closed_stream_rejects_input(spark, tmp_path):
    assert windows.stream_mean_by_time(
        spark, *_write_input(tmp_path, (1, "quiet", 100, 1.0))
    ).isEmpty()
    paths = _write_input(tmp_path, (2, "busy", 102, 2.0))
    assert [row.id for row in windows.stream_mean_by_time(spark, *paths).collect()] == [
        "quiet"
    ]
    for _ in range(2):
        assert (
            windows.stream_mean_by_time(spark, *paths, end_of_input=True).count() == 2
        )
    with pytest.raises(StreamClosed):
        windows.stream_mean_by_time(
            spark, *_write_input(tmp_path, (3, "busy", 103, 3.0))
        )


@pytest.mark.parametrize(
    ("victim", "method"),
    [(Table, "append"), (KeyedTable, "upsert")],
    ids=["output lost", "state lost"],
)
def test_recovers_from_crash_between_output_and_state_writes(
    spark, dirty_dir, tmp_path, monkeypatch, victim, method
):
    def run_job():
        return sensor_streams.track_means(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), "parquet"
        )

    def fail_write(*args):
        raise OSError("disk gone")

    first, second, third = dirty_tables.split_into_parts(
        dirty_tables.generate_table_rows("sensor_lines")
    )
    dirty_tables.deliver(tmp_path / "in", "sensor_lines", first)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(victim, method, fail_write)
        run_job()
    dirty_tables.deliver(tmp_path / "in", "sensor_lines", second + third)
    assert_matches_sql(run_job(), dirty_dir, MEAN_CHANGES_SQL)


@pytest.mark.parametrize("from_socket", [False, True])
def test_job_with_trigger_interval_runs_until_stopped(
    spark, tmp_path, monkeypatch, from_socket
):
    """A file stream replaces the socket source, so no port is opened."""
    session = spark.newSession()
    output_dir = tmp_path / "out"
    (tmp_path / "in").mkdir()
    lines_df = session.readStream.text(str(tmp_path / "in"))
    monkeypatch.setattr(
        words,
        "stream_socket",
        lambda _, host, port: from_connection(lines_df, f"{host}:{port}"),
    )
    if from_socket:
        job = words.count_socket_words
        args = ("example.invalid", 7, str(output_dir), "100 milliseconds")
    else:
        trigger = Pace(interval="100 milliseconds")
        job = words.count_words_running
        args = (str(tmp_path / "in"), str(output_dir), "text", trigger)
    job_thread = threading.Thread(target=job, args=(session, *args))
    job_thread.start()
    try:
        for batch_id in range(2):
            add_text_file(tmp_path / "drafts", ["again"], f"{batch_id}.txt")
            (tmp_path / "drafts" / f"{batch_id}.txt").rename(
                tmp_path / "in" / f"{batch_id}.txt"
            )
            deadline = time.monotonic() + 120
            commit_path = (
                output_dir / "_checkpoint" / "stream" / "commits" / str(batch_id)
            )
            while not commit_path.exists() and time.monotonic() < deadline:
                time.sleep(0.1)
    finally:
        for query in session.streams.active:
            query.stop()
        job_thread.join()
    assert_rows_equal(
        read_table(spark, str(output_dir / "totals")),
        [(1, 1, "again", 1), (2, 1, "again", 2)],
    )


def test_job_does_not_leak_session_config_or_cached_data(spark, tmp_path):
    session = spark.newSession()
    session.catalog.clearCache()
    original_conf = session.conf.getAll
    readings.keep_maxima(session, *_write_input(tmp_path, (1, "a", 0, 1.0)))
    assert session.conf.getAll == original_conf
    assert session._jsparkSession.sharedState().cacheManager().isEmpty()


def test_builds_and_validates_kafka_options():
    subscription = Subscription(
        "words", brokers=" one:9092, two:9092,", group="counters"
    )
    assert subscription.consumer_options(tasks=64, messages_per_batch=1000) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "counters",
        "subscribe": "words",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "1000",
    }
    assert not {"kafka.group.id", "maxOffsetsPerTrigger"} & set(
        Subscription("words", "one:9092").consumer_options(8)
    )
    assert producer_options("one:9092")["kafka.bootstrap.servers"] == "one:9092"
    for invalid_kwargs in (
        {},
        {"brokers": " , "},
        {"brokers": "one:9092", "records": "folder"},
    ):
        with pytest.raises(ValueError):
            Subscription("words", **invalid_kwargs)


def test_publish_rejects_empty_broker_list(spark, tmp_path):
    with pytest.raises(ValueError, match="broker list is empty"):
        topics.publish_lines(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), "lines", brokers=""
        )
    assert not (tmp_path / "out").exists()


def test_kafka_relay_publishes_updated_count_for_late_reading(
    spark, tmp_path, monkeypatch
):
    """Kafka is mocked: the source reads Parquet files with the Kafka schema and the sink captures records."""
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    sent = []
    monkeypatch.setattr(
        Subscription,
        "stream",
        lambda self, session, *_: from_kafka_records(
            session.readStream.schema(kafka_schema).parquet(str(tmp_path / "in"))
        ),
    )
    monkeypatch.setattr(
        topics,
        "send",
        lambda records, brokers: sent.append(
            (brokers, sorted(map(tuple, records.collect())))
        ),
    )
    for offset, values in ((0, [b"a,10,1", b"a,700,1"]), (2, [b"a,20,1"])):
        messages = [
            (None, value, "in", 0, offset + index, None)
            for index, value in enumerate(values)
        ]
        spark.createDataFrame(messages, kafka_schema).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        topics.relay_window_counts(
            spark, str(tmp_path / "out"), "in", "counts", brokers="one:9092"
        )
    assert sent == [
        (
            "one:9092",
            [("counts", b"a,1200", b"a,1,1200"), ("counts", b"a,600", b"a,1,600")],
        ),
        ("one:9092", [("counts", b"a,600", b"a,2,600")]),
    ]


def test_quarantines_malformed_messages_with_raw_bytes(spark, tmp_path):
    # Synthetic payloads: one valid and two malformed.
    values = [b"a,1,2", None, b"\xff,1"]
    dirty_tables.deliver(
        tmp_path / "in",
        "topic_messages",
        [(offset, "t", 0, None, None, value) for offset, value in enumerate(values)]
        * 2,
    )
    topics.ingest_readings(
        spark, str(tmp_path / "out"), "t", records=str(tmp_path / "in")
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "out" / "quarantine")),
        [(0, 1, None, "no_value"), (0, 2, b"\xff,1", "too_few_fields")],
    )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_cli_exposes_every_job_with_required_arguments(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    required_params = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    assert all(
        f"--{name.replace('_', '-')}" in help_text for name in required_params[1:]
    )


def test_cli_runs_job(spark, tmp_path, capsys, caplog, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    add_text_file(tmp_path / "in", ["a-b,1,2"])
    path_args = ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    cli.main(
        [
            "split-ids",
            *path_args,
            "--separator",
            "-",
            "--strict",
            "--files-per-batch",
            "1",
            "--show",
            "5",
        ]
    )
    assert "word_splitb" in capsys.readouterr().out
    assert "batch 0 took" in caplog.text
