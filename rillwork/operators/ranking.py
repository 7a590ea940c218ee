"""Top-k rows and values per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import MIN_DOUBLE, rankable_or_null

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, sorted by ``order_by``, with a 1-based ``rank``.

    Spark's window group limit keeps only ``k`` rows per group in each input partition before the
    shuffle, which mitigates skew from hot groups. It only applies up to a threshold on ``k``. Above
    that, each group is first ranked within each input partition, which has the same effect.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = _rank_and_limit(
            with_partition_id, [*group_cols, "_part"], order_by, k
        ).drop("_part", "rank")
    return _rank_and_limit(df, group_cols, order_by, k)


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_values(
    df: DataFrame, group_cols: Sequence[str], value: str, k: int = 2, pad: bool = True
) -> DataFrame:
    """Return each group's ``k`` highest values as ``(group_cols, rank, value)``. Ties get consecutive ranks.

    Null, NaN and negative infinity are never ranked. With ``pad``, every group has exactly ``k``
    rows, and missing ranks are filled with ``MIN_DOUBLE``.
    """
    top_df = top_k(
        df.select(*group_cols, rankable_or_null(value).alias(value)),
        group_cols,
        [F.desc_nulls_last(value)],
        k,
    )
    if not pad:
        return top_df.filter(F.col(value).isNotNull()).select(
            *group_cols, "rank", value
        )
    collected = top_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(value), asc=False).alias("_best")
    )
    ranked = collected.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
    padded_value = F.coalesce(
        F.try_element_at("_best", F.col("rank")), F.lit(MIN_DOUBLE)
    )
    return ranked.select(*group_cols, "rank", padded_value.alias(value))
