"""Queries on a changelog of ``(id, temperature)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs import changelogs as jobs
from rillwork.queries.inputs import run_job_on_table, table_path
from rillwork.session import new_scratch_path
from rillwork.sources.tables import read_parquet

# For each change, `live` is the number of live copies of its row afterwards and `effect` is the delta in that count.
_EFFECTS_SQL = """(
    SELECT *, live - coalesce(lag(live) OVER w, 0) AS effect FROM (
        SELECT *, net - least(min(net) OVER w, 0) AS live FROM (
            SELECT *, sum(if(is_add, 1, -1)) OVER w AS net FROM temp_changes
            WINDOW w AS (PARTITION BY id, temperature ORDER BY seq))
        WINDOW w AS (PARTITION BY id, temperature ORDER BY seq))
    WINDOW w AS (PARTITION BY id, temperature ORDER BY seq))"""


def inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the changelog to inserts only."""
    return run_job_on_table(jobs.forward_inserts, spark, data_dir, "temp_changes")


INSERTS_SQL = "SELECT seq, is_add, id, temperature FROM temp_changes WHERE is_add"


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the changelog into its final table state."""
    return run_job_on_table(jobs.materialize, spark, data_dir, "temp_changes")


LIVE_ROWS_SQL = f"""
    SELECT id, temperature, sum(effect)::BIGINT AS copies FROM {_EFFECTS_SQL} GROUP BY ALL HAVING copies > 0"""


def upserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog to the sensor snapshot as upserts and deletes keyed by id."""
    snapshot = table_path(data_dir, "sensor_snapshot")
    return run_job_on_table(
        jobs.apply_upserts, spark, data_dir, "temp_changes", snapshot=snapshot
    )


UPSERTED_ROWS_SQL = """
    SELECT id, temperature, seq AS last_seq FROM (
        SELECT seq, is_add, id, temperature FROM temp_changes WHERE id IS NOT NULL
        UNION ALL SELECT NULL, true, id, temperature FROM sensor_snapshot)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND is_add"""


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval (``from_seq`` to ``to_seq``) of each inserted row."""
    return run_job_on_table(jobs.write_history, spark, data_dir, "temp_changes")


ROW_HISTORY_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id, temperature, effect ORDER BY seq) AS place FROM {_EFFECTS_SQL})
    SELECT i.seq AS from_seq, i.id, i.temperature, d.seq AS to_seq
    FROM (SELECT * FROM numbered WHERE effect = 1) i LEFT JOIN (SELECT * FROM numbered WHERE effect = -1) d
        ON i.id IS NOT DISTINCT FROM d.id AND i.temperature IS NOT DISTINCT FROM d.temperature AND i.place = d.place"""


def quarter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snapshots from the history table as of the end of each quarter of the changelog's ``seq`` range."""
    source_path = table_path(data_dir, "temp_changes")
    history_path = new_scratch_path(spark, "history")
    min_seq, max_seq = (
        read_parquet(spark, source_path).selectExpr("min(seq)", "max(seq)").first()
    )
    jobs.write_history(spark, source_path, history_path)
    return jobs.read_history(
        spark,
        history_path,
        (
            []
            if min_seq is None
            else [min_seq + k * (max_seq - min_seq) // 4 for k in range(1, 5)]
        ),
    )


ROWS_AT_QUARTERS_SQL = f"""
    SELECT as_of_seq, history.* FROM ({ROW_HISTORY_SQL}) history JOIN (
        SELECT DISTINCT (low + k * (high::HUGEINT - low) // 4)::BIGINT AS as_of_seq
        FROM (SELECT min(seq) AS low, max(seq) AS high FROM temp_changes), range(1, 5) quarters(k))
    ON from_seq <= as_of_seq AND coalesce(to_seq > as_of_seq, true)"""


def changelog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each id has no orphan deletes and at most one live row at any point."""
    return run_job_on_table(jobs.audit, spark, data_dir, "temp_changes")


SOUNDNESS_SQL = f"""
    SELECT id, count(*) FILTER (is_add) AS inserts, count(*) FILTER (NOT is_add) AS deletes,
        count(*) FILTER (effect = 0) AS orphan_deletes, max(rows_live)::BIGINT AS max_live,
        orphan_deletes = 0 AND max_live <= 1 AS is_sound
    FROM (SELECT *, sum(effect) OVER (PARTITION BY id ORDER BY seq) AS rows_live FROM {_EFFECTS_SQL}) GROUP BY id"""


def band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each change, return the running net row count of its 10-degree temperature bucket."""
    return run_job_on_table(jobs.total_bands, spark, data_dir, "temp_changes")


BAND_TOTALS_SQL = """
    SELECT seq, floor(temperature / 10) * 10 + 0 AS band_low,
        sum(if(is_add, 1, -1)) OVER (PARTITION BY floor(temperature / 10) + 0 ORDER BY seq)::BIGINT AS net_rows
    FROM temp_changes WHERE isfinite(temperature)"""
