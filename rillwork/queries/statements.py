"""Queries that run user-supplied SQL statements on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs import statements as jobs
from rillwork.jobs.inserts import run_inserts
from rillwork.plans.joins import union_by_name
from rillwork.plans.lineage import materialize
from rillwork.queries.inputs import (
    FINITE_SQL,
    IS_TIMED_SQL,
    MEASURED_SQL,
    ON_TIME_SQL,
    TIMED_PARSED_SQL,
    TIMED_SQL,
    union_with_labels,
    with_watermark_sql,
    max_changes_sql,
    run_job_on_table,
    window_end_sql,
)
from rillwork.sources.tables import READINGS_SCHEMA, SENT_LINES_SCHEMA

_FINITE_TEMPERATURE = "CASE WHEN abs(temperature) < double('inf') THEN temperature END"

TEN_SECOND_COUNTS = """
    SELECT id, window.end AS window_end, count(*) AS cnt FROM readings GROUP BY id, window(ts, '10 seconds')"""

THREE_ROW_FRAMES = f"""
    SELECT seq, id, ts, count(*) OVER w AS cnt, avg({_FINITE_TEMPERATURE}) OVER w AS avg_temp, max({_FINITE_TEMPERATURE}) OVER w AS max_temp
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

MINUTE_FRAMES = f"""
    SELECT seq, id, ts, count(*) OVER w AS cnt, max({_FINITE_TEMPERATURE}) OVER w - min({_FINITE_TEMPERATURE}) OVER w AS swing
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW)"""

SENSOR_SUMMARIES = f"""
    SELECT id, count({_FINITE_TEMPERATURE}) AS cnt, min({_FINITE_TEMPERATURE}) AS min_temp, max({_FINITE_TEMPERATURE}) AS max_temp,
        sum({_FINITE_TEMPERATURE}) AS sum_temp, avg({_FINITE_TEMPERATURE}) AS avg_temp
    FROM readings WHERE id IS NOT NULL GROUP BY id"""

COOL_SENSORS = f"""
    SELECT id, max({_FINITE_TEMPERATURE}) AS max_temp FROM readings WHERE id IS NOT NULL GROUP BY id HAVING max_temp < 30"""

HOURLY_SPREADS = f"""
    SELECT timestamp_seconds(epoch_s - epoch_s % 3600) AS hour_start, count(DISTINCT id) AS sensors,
        count({_FINITE_TEMPERATURE}) AS cnt, stddev({_FINITE_TEMPERATURE}) AS stddev_temp
    FROM readings WHERE ts IS NOT NULL GROUP BY hour_start"""

SENSOR_DRIFTS = """
    SELECT id, count(*) AS cnt, 3600 * regr_slope(temperature, epoch_s) AS drift_per_hour,
        corr(temperature, epoch_s) AS correlation
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND abs(temperature) < double('inf') GROUP BY id"""

SENSOR_MEDIANS = f"""
    SELECT id, median({_FINITE_TEMPERATURE}) AS median_temp
    FROM readings WHERE id IS NOT NULL GROUP BY id HAVING median_temp IS NOT NULL"""

MOVING_QUARTILES = f"""
    SELECT seq, id, ts, percentile({_FINITE_TEMPERATURE}, 0.25) OVER w AS lower_quartile,
        percentile({_FINITE_TEMPERATURE}, 0.5) OVER w AS median_temp, percentile({_FINITE_TEMPERATURE}, 0.75) OVER w AS upper_quartile
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts RANGE INTERVAL 10 MINUTES PRECEDING)"""

HOURLY_PERCENTILES = f"""
    SELECT id, window.end AS window_end, count(*) AS cnt,
        median({_FINITE_TEMPERATURE}) AS median_temp, percentile({_FINITE_TEMPERATURE}, 0.95) AS p95_temp
    FROM readings GROUP BY id, window(ts, '1 hour')"""

_TUMBLING_WINDOW_TEMPLATE = "SELECT id, window.end AS ts, count(*) AS cnt FROM readings GROUP BY id, window(ts, '{}')"
_MOVING_WINDOW_TEMPLATE = """
    SELECT id, ts, line_id, count(*) OVER w AS cnt, avg(temperature) OVER w AS value
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts ROWS {} PRECEDING)"""

WINDOWS_FRAMES_AND_MAXIMA = {
    "tumble_10m": _TUMBLING_WINDOW_TEMPLATE.format("10 minutes"),
    "tumble_10s": _TUMBLING_WINDOW_TEMPLATE.format("10 seconds"),
    "over_3": _MOVING_WINDOW_TEMPLATE.format(2),
    "over_all": _MOVING_WINDOW_TEMPLATE.format("UNBOUNDED"),
    "max": "SELECT id, max(temperature) AS value FROM readings GROUP BY id",
}
BRANCH_COLUMNS = (
    "branch",
    "coalesce(is_add, true) AS is_add",
    "id",
    "ts",
    "line_id",
    "cnt",
    "value",
)

SENDER_TOTALS = """
    SELECT line_id, sender, sent_at,
        count(*) OVER to_row AS rows_cnt, sum(octet_length(line)) OVER to_row AS rows_bytes,
        count(*) OVER to_time AS range_cnt, sum(octet_length(line)) OVER to_time AS range_bytes
    FROM lines
    WINDOW to_row AS (PARTITION BY sender ORDER BY sent_at ROWS UNBOUNDED PRECEDING),
        to_time AS (PARTITION BY sender ORDER BY sent_at RANGE UNBOUNDED PRECEDING)"""

BANDS_OF_MAXIMA = {
    "maxima": f"""
        SELECT id, max(temperature) AS high FROM readings WHERE id IS NOT NULL AND {_FINITE_TEMPERATURE} IS NOT NULL GROUP BY id""",
    "bands": """
        SELECT high - high % 10 - if(high % 10 < 0, 10, 0) AS band_low, count(*) AS sensors, min(high) AS lowest_max
        FROM maxima GROUP BY band_low""",
}

EXPORT_THEN_AGGREGATE = (
    "INSERT INTO exported SELECT id, temperature FROM readings WHERE id = 'sensor_1'",
    "INSERT INTO exported SELECT id, temperature FROM stored_readings WHERE id IS DISTINCT FROM 'sensor_1'",
    f"INSERT OVERWRITE exported SELECT id, max({_FINITE_TEMPERATURE}) FROM exported GROUP BY id",
)


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor and 10-second window, emitting each window once when the watermark closes it."""
    options = {"statement": TEN_SECOND_COUNTS, "end_of_input": True}
    return run_job_on_table(
        jobs.run_sql_windows, spark, data_dir, "sensor_readings", **options
    )


WINDOW_COUNTS_SQL = f"""
    SELECT id, to_timestamp({window_end_sql(10)}) AS window_end, count(*) AS cnt FROM {with_watermark_sql(TIMED_SQL, "seq")}
    WHERE watermark_s IS NULL OR {window_end_sql(10)} > watermark_s GROUP BY ALL"""


def three_row_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and maximum per sensor over each on-time reading and the two preceding rows."""
    options = {"statement": THREE_ROW_FRAMES, "end_of_input": True}
    return run_job_on_table(
        jobs.run_sql_frames, spark, data_dir, "sensor_readings", **options
    )


THREE_ROW_FRAMES_SQL = f"""
    SELECT seq, id, to_timestamp(epoch_s) AS ts, count(*) OVER w AS cnt, avg({FINITE_SQL}) OVER w AS avg_temp,
        max({FINITE_SQL}) OVER w AS max_temp
    FROM {ON_TIME_SQL} WINDOW w AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)"""


def one_minute_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each on-time reading, compute the sensor's temperature range (max - min) over the preceding minute."""
    return run_job_on_table(
        jobs.run_sql_frames,
        spark,
        data_dir,
        "sensor_readings",
        statement=MINUTE_FRAMES,
        end_of_input=True,
    )


MINUTE_FRAMES_SQL = f"""
    SELECT seq, id, to_timestamp(epoch_s) AS ts, count(*) OVER w AS cnt,
        max({FINITE_SQL}) OVER w - min({FINITE_SQL}) OVER w AS swing
    FROM {ON_TIME_SQL} WINDOW w AS (PARTITION BY id ORDER BY epoch_s RANGE 60 PRECEDING)"""


def _changelog_sql(agg_struct: str, change_field: str, condition: str = "true") -> str:
    """Build SQL for the changelog of a struct of running aggregates over the per-sensor window ``w``.

    ``change_field`` must change exactly when the struct does. Comparing DuckDB's sums would not detect
    changes reliably, because their floating-point rounding varies.
    """
    return f"""
        WITH steps AS (
            SELECT seq, id, CASE WHEN {condition} THEN {agg_struct} END AS new
            FROM (SELECT seq, id, {FINITE_SQL} AS t FROM sensor_readings WHERE id IS NOT NULL)
            WINDOW w AS (PARTITION BY id ORDER BY seq)),
        changed AS (
            SELECT * FROM (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY seq) AS old FROM steps)
            WHERE old.{change_field} IS DISTINCT FROM new.{change_field})
        SELECT seq, 1 AS step, false AS is_add, id, old.* FROM changed WHERE old IS NOT NULL
        UNION ALL SELECT seq, 1 + (old IS NOT NULL)::INT, true, id, new.* FROM changed WHERE new IS NOT NULL"""


def group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelog of each sensor's count, minimum, maximum, sum and mean."""
    return run_job_on_table(
        jobs.track_sql_groups,
        spark,
        data_dir,
        "sensor_readings",
        statement=SENSOR_SUMMARIES,
    )


GROUP_CHANGES_SQL = _changelog_sql(
    """{cnt: count(t) OVER w, min_temp: min(t) OVER w, max_temp: max(t) OVER w,
        sum_temp: sum(t) OVER w, avg_temp: avg(t) OVER w}""",
    "cnt",
)


def cool_sensor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of sensors whose maximum is below 30 degrees. A sensor is retracted once it reaches 30."""
    return run_job_on_table(
        jobs.track_sql_groups,
        spark,
        data_dir,
        "sensor_readings",
        statement=COOL_SENSORS,
    )


COOL_SENSOR_CHANGES_SQL = _changelog_sql(
    "{max_temp: max(t) OVER w}", "max_temp", "max(t) OVER w < 30"
)


def hourly_spread_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelog of each hour's distinct sensor count, reading count and standard deviation."""
    return run_job_on_table(
        jobs.track_sql_groups,
        spark,
        data_dir,
        "sensor_readings",
        statement=HOURLY_SPREADS,
    )


HOURLY_SPREAD_CHANGES_SQL = f"""
    WITH hours AS (
        SELECT seq, to_timestamp(epoch_s // 3600 * 3600) AS hour_start, {FINITE_SQL} AS t,
            id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY epoch_s // 3600, id) AS is_new
        FROM sensor_readings WHERE {IS_TIMED_SQL}),
    steps AS (
        SELECT seq, hour_start,
            {{sensors: count(*) FILTER (is_new) OVER w, cnt: count(t) OVER w, stddev_temp: stddev(t) OVER w}} AS new
        FROM hours WINDOW w AS (PARTITION BY hour_start ORDER BY seq)
        QUALIFY is_new OR t IS NOT NULL OR row_number() OVER w = 1),
    changed AS (SELECT *, lag(new) OVER (PARTITION BY hour_start ORDER BY seq) AS old FROM steps)
    SELECT seq, 1 AS step, false AS is_add, hour_start, old.* FROM changed WHERE old IS NOT NULL
    UNION ALL SELECT seq, 1 + (old IS NOT NULL)::INT, true, hour_start, new.* FROM changed"""


def drift_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelog of each sensor's drift: regression slope in degrees per hour, and correlation."""
    return run_job_on_table(
        jobs.track_sql_groups,
        spark,
        data_dir,
        "sensor_readings",
        statement=SENSOR_DRIFTS,
    )


DRIFT_CHANGES_SQL = f"""
    WITH points AS (
        SELECT seq, id, temperature AS t, epoch_s - first(epoch_s) OVER (PARTITION BY id ORDER BY seq) AS s
        FROM sensor_readings WHERE id IS NOT NULL AND {IS_TIMED_SQL} AND isfinite(temperature)),
    steps AS (
        SELECT seq, id, {{
            cnt: count(*) OVER w,
            drift_per_hour: if(min(s) OVER w < max(s) OVER w, 3600 * regr_slope(t, s) OVER w, NULL),
            correlation: if(min(s) OVER w < max(s) OVER w AND min(t) OVER w < max(t) OVER w, corr(t, s) OVER w, NULL)
        }} AS new
        FROM points WINDOW w AS (PARTITION BY id ORDER BY seq)),
    changed AS (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY seq) AS old FROM steps)
    SELECT seq, 1 AS step, false AS is_add, id, old.* FROM changed WHERE old IS NOT NULL
    UNION ALL SELECT seq, 1 + (old IS NOT NULL)::INT, true, id, new.* FROM changed"""


def median_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's exact median, which unlike the mean is robust to spikes and error sentinels."""
    return run_job_on_table(
        jobs.track_sql_groups,
        spark,
        data_dir,
        "sensor_readings",
        statement=SENSOR_MEDIANS,
    )


MEDIAN_CHANGES_SQL = _changelog_sql(
    "{median_temp: quantile_disc(t, 0.5) OVER w / 2 - quantile_disc(-t, 0.5) OVER w / 2}",
    "median_temp",
    "count(t) OVER w > 0",
)


def moving_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each on-time reading, compute the sensor's rolling 10-minute quartiles as an outlier-resistant baseline."""
    options = {"statement": MOVING_QUARTILES, "end_of_input": True}
    return run_job_on_table(
        jobs.run_sql_frames, spark, data_dir, "sensor_readings", **options
    )


MOVING_QUARTILES_SQL = f"""
    SELECT seq, id, to_timestamp(epoch_s) AS ts, quantile_cont({FINITE_SQL}, 0.25) OVER w AS lower_quartile,
        median({FINITE_SQL}) OVER w AS median_temp, quantile_cont({FINITE_SQL}, 0.75) OVER w AS upper_quartile
    FROM {ON_TIME_SQL} WINDOW w AS (PARTITION BY id ORDER BY epoch_s RANGE 600 PRECEDING)"""


def hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact hourly median and 95th percentile, emitted when the watermark closes the window."""
    options = {"statement": HOURLY_PERCENTILES, "end_of_input": True}
    return run_job_on_table(
        jobs.run_sql_windows, spark, data_dir, "sensor_readings", **options
    )


HOURLY_PERCENTILES_SQL = f"""
    SELECT id, to_timestamp({window_end_sql(3600)}) AS window_end, count(*) AS cnt,
        median({FINITE_SQL}) AS median_temp, quantile_cont({FINITE_SQL}, 0.95) AS p95_temp
    FROM {with_watermark_sql(TIMED_SQL, "seq")}
    WHERE watermark_s IS NULL OR {window_end_sql(3600)} > watermark_s GROUP BY ALL"""


def statement_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two tumbling window counts, two moving averages and a max changelog in one scan of the raw sensor lines."""
    options = {
        "statements": WINDOWS_FRAMES_AND_MAXIMA,
        "input_format": "parquet",
        "end_of_input": True,
    }
    outputs = run_job_on_table(
        jobs.run_sql_on_lines, spark, data_dir, "sensor_lines", **options
    )
    return union_with_labels(outputs, "branch").selectExpr(*BRANCH_COLUMNS)


def _tumbling_window_branch_sql(branch: str, size_s: int) -> str:
    return f"""
        SELECT '{branch}', true, id, to_timestamp({window_end_sql(size_s)}), NULL, count(*), NULL FROM marked
        WHERE watermark_s IS NULL OR {window_end_sql(size_s)} > watermark_s GROUP BY ALL"""


def _over_window_branch_sql(branch: str, preceding: str) -> str:
    return f"""(
        SELECT '{branch}' AS branch, true AS is_add, id, ts, line_id,
            count(*) OVER {branch} AS cnt, avg(temperature) OVER {branch} AS value
        FROM marked WHERE watermark_s IS NULL OR epoch_s >= watermark_s
        WINDOW {branch} AS (PARTITION BY id ORDER BY epoch_s, line_id ROWS {preceding} PRECEDING))"""


STATEMENT_SET_SQL = f"""
    WITH marked AS {with_watermark_sql(TIMED_PARSED_SQL, "line_id")}
    {_over_window_branch_sql("over_3", "2")} UNION ALL {_over_window_branch_sql("over_all", "UNBOUNDED")}
    UNION ALL {_tumbling_window_branch_sql("tumble_10m", 600)} UNION ALL {_tumbling_window_branch_sql("tumble_10s", 10)}
    UNION ALL SELECT 'max', is_add, id, NULL, line_id, NULL, max_temp FROM {max_changes_sql("marked", "line_id")}"""


def sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and byte size of each sender's on-time lines, over both ROWS and RANGE frames."""
    options = {
        "name": "lines",
        "order": "line_id",
        "time": "sent_at",
        "schema": SENT_LINES_SCHEMA,
        "end_of_input": True,
    }
    statements = {"totals": SENDER_TOTALS}
    return run_job_on_table(
        jobs.run_sql_on_table,
        spark,
        data_dir,
        "text_lines",
        statements=statements,
        **options,
    )["totals"]


SENDER_TOTALS_SQL = """
    WITH on_time AS (
        SELECT * FROM text_lines WHERE sent_at IS NOT NULL
        QUALIFY epoch_us(sent_at) >= max(epoch_us(sent_at)) OVER (ORDER BY line_id) - 1000000)
    SELECT line_id, sender, sent_at,
        count(*) OVER to_row AS rows_cnt, (sum(strlen(line)) OVER to_row)::BIGINT AS rows_bytes,
        count(*) OVER to_time AS range_cnt, (sum(strlen(line)) OVER to_time)::BIGINT AS range_bytes
    FROM on_time
    WINDOW to_row AS (PARTITION BY sender ORDER BY sent_at, line_id),
        to_time AS (PARTITION BY sender ORDER BY sent_at)"""


def band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-reading changelog of a chained aggregation that counts sensors per 10-degree band of running maximum."""
    options = {
        "name": "readings",
        "order": "seq",
        "schema": READINGS_SCHEMA,
        "statements": BANDS_OF_MAXIMA,
    }
    return run_job_on_table(
        jobs.run_sql_on_table, spark, data_dir, "sensor_readings", **options
    )["bands"]


BAND_CHANGES_SQL = f"""
    WITH held AS (
        SELECT seq, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS until, max_temp,
            floor(max_temp / 10) * 10 + 0 AS band_low
        FROM {max_changes_sql(MEASURED_SQL, "seq")} WHERE is_add),
    touched AS (SELECT seq, band_low FROM held UNION SELECT until, band_low FROM held WHERE until IS NOT NULL),
    steps AS (
        SELECT t.seq, t.band_low,
            CASE WHEN count(h.seq) > 0 THEN {{sensors: count(h.seq), lowest_max: min(max_temp)}} END AS new
        FROM touched t LEFT JOIN held h ON h.band_low = t.band_low AND h.seq <= t.seq AND t.seq < coalesce(until, 9e18)
        GROUP BY t.seq, t.band_low),
    changed AS (
        SELECT *, lag(new) OVER (PARTITION BY band_low ORDER BY seq) AS old FROM steps
        QUALIFY old IS DISTINCT FROM new),
    changes AS (
        SELECT seq, false AS is_add, band_low, old.* FROM changed WHERE old IS NOT NULL
        UNION ALL SELECT seq, true, band_low, new.* FROM changed WHERE new IS NOT NULL)
    SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY is_add, band_low))::INT AS step, * EXCLUDE (seq)
    FROM changes"""


def named_table_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of a declared CSV table after a streaming insert, a batch insert and an overwrite with its maxima."""
    snapshots = []

    def capture_snapshot(statement_no: int) -> None:
        counts_sql = f"SELECT {statement_no} AS statement_no, id, temperature, count(*) AS copies FROM exported GROUP BY 2, 3"
        snapshots.append(materialize(spark.sql(counts_sql), "contents"))

    options = {
        "table": "exported",
        "schema": "id STRING, temperature DOUBLE",
        "statements": EXPORT_THEN_AGGREGATE,
    }
    run_job_on_table(
        run_inserts,
        spark,
        data_dir,
        "sensor_readings",
        after_each=capture_snapshot,
        **options,
    )
    return union_by_name(*snapshots)


NAMED_TABLE_CONTENTS_SQL = f"""
    SELECT 1 AS statement_no, id, temperature, count(*) AS copies
    FROM sensor_readings WHERE id = 'sensor_1' GROUP BY ALL
    UNION ALL SELECT 2, id, temperature, count(*) FROM sensor_readings GROUP BY ALL
    UNION ALL SELECT 3, id, max({FINITE_SQL}), 1 FROM sensor_readings GROUP BY id"""
