"""Test sketches, models and other results that are checked against error bounds and invariants, not exact values."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from rillwork.jobs import models, windows, words
from rillwork.operators.clustering import cluster_values
from rillwork.operators.forecasting import Model
from rillwork.operators.outliers import compute_clipped_mean
from rillwork.plans.slices import MIN_ROWS_SETTING
from rillwork.queries import aggregates
from rillwork.queries.inputs import (
    TIMED_AND_MEASURED_SQL,
    TIMED_SQL,
    with_watermark_sql,
    window_end_sql,
)
from rillwork.sinks.tables import read_table
from rillwork.streaming.runner import Pace
from tests import brute_force, dirty_tables
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.streams import add_text_file, delete_last_commit

READINGS = dirty_tables.generate_table_rows("sensor_readings")


def _load_shared_readings(shared_tables) -> list[tuple]:
    return collect_rows(
        run_sql(
            shared_tables / "sf0.01",
            "SELECT seq, id, epoch_s, temperature FROM sensor_readings",
        )
    )


def _high_capacity_session(spark):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "2000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    return session


def _expected_clipped_stats(readings) -> list[tuple]:
    return [
        (sensor, *brute_force.sigma_clipped_stats([row[3] for row in rows]))
        for sensor, rows in brute_force.group_by_sensor(readings).items()
    ]


def test_sigma_clipping_with_key_too_large_for_one_task(spark, dirty_dir):
    assert len(
        {row[3] for row in brute_force.group_by_sensor(READINGS)["sensor_1"]}
    ) > 4 * int(spark.conf.get(MIN_ROWS_SETTING))
    assert_rows_equal(
        aggregates.clipped_means(spark, str(dirty_dir)),
        _expected_clipped_stats(READINGS),
    )


def test_sigma_clipping_on_shared_tables(spark, shared_tables):
    assert_rows_equal(
        aggregates.clipped_means(
            _high_capacity_session(spark), str(shared_tables / "sf0.01")
        ),
        _expected_clipped_stats(_load_shared_readings(shared_tables)),
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [0.0] * 20 + [10.0**power for power in range(1, 60)]
    df = _high_capacity_session(spark).createDataFrame(
        [("a", value) for value in values], "key STRING, value DOUBLE"
    )
    assert_rows_equal(
        compute_clipped_mean(df, ["key"], "value"), [("a", 20, 59, 0.0, 59)]
    )


def test_quantiles_are_within_rank_error(spark, shared_tables):
    readings_by_sensor = brute_force.group_by_sensor(
        _load_shared_readings(shared_tables)
    )
    actual = aggregates.temperature_quantiles(
        spark, str(shared_tables / "sf0.01")
    ).collect()
    assert {row.id for row in actual} == set(readings_by_sensor)
    for row in actual:
        values = sorted(reading[3] for reading in readings_by_sensor[row.id])
        assert row.cnt == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (
                estimate
                in values[
                    max(math.floor((quantile - 0.005) * row.cnt), 1)
                    - 1 : math.ceil((quantile + 0.005) * row.cnt)
                ]
            )


def _sample_distributions() -> dict[str, list[float]]:
    rng = random.Random(0)
    return {
        "regimes": [
            rng.gauss(rng.choice([-18, 4, 21, 22, 70]), 1.5) for _ in range(120)
        ],
        "even": [rng.uniform(0, 1000) for _ in range(120)],
        "far outlier": [rng.gauss(20, 3) for _ in range(100)] + [1.7e12],
        "heavy tail": [2.0**power for power in range(30)],
        "three values": [1.0, 1.0, 2.0, 7.0],
        "a hair apart": [20 + step * 2.0**-48 for step in range(7)],
        "one value": [4.0],
    }


@pytest.mark.parametrize("name", _sample_distributions())
def test_clustering_is_near_optimal(spark, name):
    values = _sample_distributions()[name]
    actual = cluster_values(
        spark.createDataFrame([(value,) for value in values], "value DOUBLE"),
        "value",
        5,
    ).collect()
    values_by_cluster = defaultdict(list)
    for row in actual:
        values_by_cluster[row.cluster, row.centre].append(row.value)
    cluster_ids, centroids = zip(*sorted(values_by_cluster))

    assert sorted(row.value for row in actual) == sorted(values)
    assert list(cluster_ids) == list(range(1, min(5, len(set(values))) + 1)) and list(
        centroids
    ) == sorted(centroids)
    assert all(
        abs(centroid - math.fsum(members) / len(members)) < 0.01
        for (_, centroid), members in values_by_cluster.items()
    )
    assert all(
        abs(row.value - row.centre)
        <= min(abs(row.value - centroid) for centroid in centroids) + 0.01
        for row in actual
    )
    assert (
        sum((row.value - row.centre) ** 2 for row in actual)
        <= 1.1 * brute_force.optimal_kmeans_cost(values, 5) + 0.01
    )


def test_sensors_are_clustered_by_mean_temperature(spark, dirty_dir):
    expected_means = [
        (sensor, math.fsum(row[3] for row in rows) / len(rows))
        for sensor, rows in brute_force.group_by_sensor(READINGS).items()
    ]
    regimes_df = aggregates.temperature_regimes(spark, str(dirty_dir))
    assert_rows_equal(regimes_df.select("id", "avg_temp"), expected_means)
    assert {row.cluster for row in regimes_df.collect()} == {1, 2, 3, 4, 5}


def _holdout_baselines(readings) -> dict[int, tuple[float, float]]:
    """Map the seq of each holdout reading to its temperature and the mean of the previous three readings."""
    baselines = {}
    for rows in brute_force.group_by_sensor(readings).values():
        rows = sorted(
            (row for row in rows if brute_force.is_valid_epoch(row[2])),
            key=lambda row: (row[2], row[0]),
        )
        for index in range(len(rows) - len(rows) // 5, len(rows)):
            baselines[rows[index][0]] = (
                rows[index][3],
                sum(row[3] for row in rows[index - 3 : index]) / 3,
            )
    return baselines


def test_forecast_beats_moving_average_on_holdout(spark, shared_tables):
    holdout = _holdout_baselines(_load_shared_readings(shared_tables))
    forecasts = aggregates.temperature_forecasts(
        _high_capacity_session(spark), str(shared_tables / "sf0.01")
    ).collect()
    assert {row.seq: row.temperature for row in forecasts} == {
        seq: actual for seq, (actual, _) in holdout.items()
    }
    assert sum(abs(row.predicted - row.temperature) for row in forecasts) < 0.95 * sum(
        abs(actual - mean) for actual, mean in holdout.values()
    )


def test_holdout_does_not_leak_into_forecast_training(spark, tmp_path):
    holdout = _holdout_baselines(READINGS)
    altered_readings = [
        (*row[:3], 500.0) if row[0] in holdout else row for row in READINGS
    ]
    predictions = {}
    for name, rows in (("true", READINGS), ("altered", altered_readings)):
        dirty_tables.deliver(tmp_path / name, "sensor_readings", rows)
        predictions[name] = {
            row.seq: row
            for row in models.train_forecast(
                spark, str(tmp_path / name), str(tmp_path / f"{name}-model")
            ).collect()
        }
    assert Model.load(spark, str(tmp_path / "true-model")) == Model.load(
        spark, str(tmp_path / "altered-model")
    )
    assert set(predictions["true"]) == set(holdout)

    # Each sensor's first holdout reading is preceded only by unaltered readings, so its prediction must not change.
    epoch_by_seq = {row[0]: row[2] for row in READINGS}
    first_holdout_seqs = {
        predictions["true"][seq].id: seq
        for seq in sorted(
            holdout, key=lambda seq: (epoch_by_seq[seq], seq), reverse=True
        )
    }
    assert all(
        predictions["true"][seq].predicted == predictions["altered"][seq].predicted
        for seq in first_holdout_seqs.values()
    )

    scored_df = models.score_forecast(
        spark,
        str(tmp_path / "true"),
        str(tmp_path / "true-model"),
        str(tmp_path / "scored"),
    )
    assert {
        row.seq: row for row in scored_df.collect() if row.seq in holdout
    } == predictions["true"]


def test_frequent_words_stay_within_error_bounds_with_small_state(spark, tmp_path):
    rng, exact_counts = random.Random(0), Counter()
    input_path = str(tmp_path / "in")
    output_path = tmp_path / "out"
    for batch_index in range(4):
        # "rising" starts out too rare to be tracked but ends up frequent; most words occur only once.
        tokens = (
            ["steady"] * 60
            + ["rising"] * (4, 4, 70, 30)[batch_index]
            + ["fading"] * (50, 0, 0, 0)[batch_index]
            + ["rare"] * 9
        )
        tokens += [f"code-{batch_index}-{i}" for i in range(500 - len(tokens))]
        rng.shuffle(tokens)
        exact_counts.update(tokens)
        add_text_file(
            tmp_path / "in",
            [" ".join(tokens[start : start + 10]) for start in range(0, 500, 10)],
        )
        if batch_index % 2:
            actual = words.find_frequent_words(
                spark,
                input_path,
                str(output_path),
                share=0.05,
                error=0.01,
                pace=Pace(files_per_batch=1),
            ).collect()
            delete_last_commit(output_path)
    assert {row.word for row in actual} == {"steady", "rising"}
    assert all(
        row.total_words == 2000 and 0 <= exact_counts[row.word] - row.est_cnt <= 20
        for row in actual
    )
    assert (
        read_table(
            spark, str(output_path / "_checkpoint" / "state" / "summary")
        ).count()
        <= 4
    )


def _run_with_restart(job, spark, tmp_path, rows, **restart_options):
    first_batch, second_batch = dirty_tables.split_into_parts(rows, 2)
    dirty_tables.deliver(
        tmp_path / "sensor_readings.parquet", "sensor_readings", first_batch
    )
    job(spark, str(tmp_path / "sensor_readings.parquet"), str(tmp_path / "out"))
    delete_last_commit(tmp_path / "out")
    dirty_tables.deliver(
        tmp_path / "sensor_readings.parquet", "sensor_readings", second_batch
    )
    return job(
        spark,
        str(tmp_path / "sensor_readings.parquet"),
        str(tmp_path / "out"),
        **restart_options,
    )


def test_approx_distinct_sensor_count_is_within_tolerance(spark, tmp_path):
    high_cardinality_rows = [
        (10**6 + i, f"s{i % 9000}", dirty_tables.START_S + i % 1200, None)
        for i in range(20_000)
    ]
    estimates_df = _run_with_restart(
        windows.estimate_active_sensors,
        spark,
        tmp_path,
        READINGS + high_cardinality_rows,
    )
    grain_queries = [
        f"""SELECT '{grain}', to_timestamp({window_end_sql(size_s)}), count(*), count(DISTINCT id)
        FROM {TIMED_SQL} GROUP BY ALL"""
        for grain, size_s in (("10m", 600), ("1d", 86_400))
    ]
    exact_counts = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(tmp_path, " UNION ALL ".join(grain_queries)))
    }
    estimates = {row[:3]: row[3] for row in collect_rows(estimates_df)}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[window] >= 1
        and abs(estimates[window] - sensor_count) <= 0.03 * sensor_count
        for window, sensor_count in exact_counts.items()
    )


def test_window_statistics_drop_only_late_readings(spark, tmp_path):
    actual = collect_rows(
        _run_with_restart(
            windows.window_statistics, spark, tmp_path, READINGS, end_of_input=True
        )
    )
    on_time_filter = "FILTER (watermark_s IS NULL OR epoch_s >= watermark_s)"
    statement = f"""
        SELECT id, to_timestamp({window_end_sql(600)}), count(*) {on_time_filter}, count(*), min(temperature),
            max(temperature), avg(temperature)
        FROM {with_watermark_sql(TIMED_AND_MEASURED_SQL, "seq")} GROUP BY ALL"""
    bounds = {row[:2]: row[2:] for row in collect_rows(run_sql(tmp_path, statement))}

    assert len({row[:2] for row in actual}) == len(actual)
    assert {row[:2] for row in actual} >= {
        window for window, (on_time_count, *_) in bounds.items() if on_time_count
    }
    for sensor, window_end, count, min_temp, max_temp, mean in actual:
        on_time_count, full_count, full_min, full_max, full_mean = bounds[
            sensor, window_end
        ]
        assert (
            on_time_count <= count <= full_count
            and full_min <= min_temp <= mean <= max_temp <= full_max
        )
        assert count < full_count or (min_temp, max_temp, mean) == (
            full_min,
            full_max,
            pytest.approx(full_mean),
        )
    assert sum(row[2] for row in actual) < sum(
        full_count for _, full_count, *_ in bounds.values()
    )


def test_repair_backfills_counts_and_is_idempotent(spark, dirty_dir, tmp_path):
    input_path = str(dirty_dir / "sensor_readings.parquet")
    counts_path = str(tmp_path / "counts")
    windows.count_on_time(spark, input_path, counts_path)
    assert (
        windows.repair_counts(spark, input_path, counts_path)
        .filter("streamed_cnt = 0")
        .count()
        > 0
    )
    assert windows.repair_counts(spark, input_path, counts_path).isEmpty()
    expected_sql = f"SELECT id, to_timestamp({window_end_sql(600)}), count(*) FROM {TIMED_SQL} GROUP BY ALL"
    assert_rows_equal(read_table(spark, counts_path), run_sql(dirty_dir, expected_sql))
