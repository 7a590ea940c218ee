"""Join and partitioning helpers that keep tasks small regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.session import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_GROUPS_PER_PARTITION = 4
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 32
_BITMAP_WORDS = 1 << 19
_SAMPLES_PER_RANGE = 16


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession) -> int:
    """Return how many groups to split work into so that they hash evenly across the shuffle partitions."""
    return _GROUPS_PER_PARTITION * partition_count(spark)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and read them back, so that they survive executor loss.

    The job's shuffle files are not needed afterwards, so Spark is told to clean them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``other``, which is not.

    Rows with hot keys are salted by ``salt_columns``, and matching rows of ``other`` are replicated per
    salt. Only a list of at most 4,096 hot keys is broadcast; no other key holds more than 1/4,096 of
    the rows. Pass ``weights``, with one (key, row count) row per key, to avoid recomputing the counts.
    """
    weights = (rows.groupBy(key).count() if weights is None else weights).toDF(
        key, "_weight"
    )
    hot_key_salts = F.least(
        F.ceil(F.col("_weight") / _ROWS_PER_SALT), F.lit(group_count(rows.sparkSession))
    )
    hot_keys = (
        weights.filter(F.col("_weight") > _ROWS_PER_SALT)
        .orderBy(F.desc("_weight"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(hot_keys.select(key, hot_key_salts.alias("_salts")))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), num_salts)
    )
    replicated = other.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def bitmap_semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``other``, plus a few false positives, without shuffling ``rows``.

    Use this to prefilter an exact join. The keys are hashed into a fixed-size bitmap, and only that is broadcast.
    """
    return _join_to_bitmap(rows, other, key, "semi")


def bitmap_anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bitmap_semi_join`` drops. None of their keys are in ``other``."""
    return _join_to_bitmap(rows, other, key, "anti")


def _join_to_bitmap(rows: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def with_shuffled_offsets(
    rows: DataFrame,
    key: str,
    size: Column,
    order: Sequence[str],
    name: str,
    seed: int = 0,
) -> DataFrame:
    """Order each key's rows by a seeded hash and add column ``name``, the total ``size`` of the preceding rows.

    Rows are bucketed by the hash's leading bits, and each bucket starts at the total of the earlier ones.
    No task holds all of a key's rows, and the result doesn't depend on the number of buckets.
    """
    bucket_bits = (group_count(rows.sparkSession) // 2).bit_length()
    sort_key = F.xxhash64(*order, F.lit(seed))
    bucketed = rows.withColumns(
        {"_lane": F.shiftright(sort_key, 64 - bucket_bits), "_size": size}
    )
    across_buckets = (
        Window.partitionBy(key)
        .orderBy("_lane")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_totals = bucketed.groupBy(key, "_lane").agg(F.sum("_size").alias("_total"))
    bucket_offsets = bucket_totals.select(
        key,
        "_lane",
        (F.sum("_total").over(across_buckets) - F.col("_total")).alias("_base"),
    )
    within_bucket = (
        Window.partitionBy(key, "_lane")
        .orderBy(sort_key, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_base") + F.sum("_size").over(within_bucket) - F.col("_size")
    return (
        bucketed.join(bucket_offsets, [key, "_lane"])
        .withColumn(name, offset)
        .drop("_lane", "_size", "_base")
    )


def sample_range_bounds(rows: DataFrame, column: str) -> list:
    """Return ascending values of ``column`` that split the rows into ranges of roughly equal size.

    The sample size scales with the shuffle partition count, not the data, and only affects the range boundaries.
    """
    sample_size = _SAMPLES_PER_RANGE * group_count(rows.sparkSession)
    sample = (
        rows.select(column)
        .sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)
        .collect()
    )
    return sorted(
        set(
            sorted(value for (value,) in sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        )
    )


def range_index(value: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Count the ``bounds`` that are at most ``value``. Bounds must be ascending integers or strings without commas."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",")
    bounds_array = (
        bounds_array
        if isinstance(bounds[0], str)
        else bounds_array.cast("array<bigint>")
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            strides,
            F.lit(0),
            lambda acc, stride: F.when(
                F.get(bounds_array, acc + stride - 1) <= target, acc + stride
            ).otherwise(acc),
        )

    return let(value, binary_search)
