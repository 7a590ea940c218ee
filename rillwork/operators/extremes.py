"""Running minimum or maximum of each key's live values under inserts and deletes, parallelized within a key.

Min and max aren't invertible, so handling a delete requires knowing the other live values. Each slice
is seeded with only the counts of the values it modifies and the extreme of those that stay live throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.operators.scans import so_far, with_unbounded_frame
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SLICE, SlicePlan

_NO_RANK = np.iinfo(np.int64).max


def _argmin_covering(ranks: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """For each row, return the index of the row with the lowest rank whose interval covers it, or null if none does.

    Row ``i`` covers ``[i, i + lengths[i])``. This is a reverse sparse table: each interval is split into two
    overlapping spans of the same power-of-two length, and minima are pushed down from longer spans to shorter ones.
    """
    indices = np.arange(len(ranks))
    levels = np.frexp(lengths)[1] - 1
    min_keys = np.full(len(ranks), _NO_RANK)
    for level in reversed(range(levels.max() + 1)):
        level_rows = np.flatnonzero(levels == level)
        width = 1 << level
        min_keys[width:] = np.minimum(
            min_keys[width:], min_keys[: len(min_keys) - width]
        )
        for start in (level_rows, level_rows + lengths[level_rows] - width):
            np.minimum.at(
                min_keys,
                start,
                ranks[level_rows].astype(np.int64) * len(indices) + level_rows,
            )
    return pa.array(min_keys % len(indices), mask=min_keys == _NO_RANK)


def rebatch_by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no slice is split. ``_place`` is the 1-based row number within a slice."""
    buffer = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(batch["_place"].to_numpy() == 1).max(initial=-1)
        if last_start > 0 or (last_start == 0 and buffer):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_extreme_value(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_slice(batches):
        extremes = table["_value"].take(
            _argmin_covering(table["_rank"].to_numpy(), table["_reach"].to_numpy())
        )
        yield from table.drop_columns(
            ["_value", "_place", "_rank", "_reach"]
        ).append_column("best", extremes).to_batches()


def _build_slice_seed_inserts(
    changes_df: DataFrame, slices: SlicePlan, use_max: bool
) -> DataFrame:
    """Build inserts that seed each slice with the state left by earlier changes. Slice -1 is the initial state."""
    keys = slices.keys
    value_window = Window.partitionBy(*slices.keys, "_value").orderBy(SLICE)
    net_changes_df = changes_df.groupBy(*slices.groups, "_value").agg(
        F.sum("_copies").alias("_copies")
    )
    live_df = net_changes_df.withColumns(
        {
            "_copies": F.sum("_copies").over(so_far(value_window)),
            "_next": F.lead(SLICE).over(value_window),
        }
    )
    live_df = live_df.filter("_copies > 0").withColumn(
        "_until", F.coalesce("_next", slices.last + 1)
    )
    carryover_df = live_df.filter("_next IS NOT NULL").select(
        *keys, "_value", "_copies", F.col("_next").alias(SLICE)
    )

    # Cover the slices where a value stays live and unchanged with aligned blocks, at most two per size,
    # as in a segment tree. Keeping only each block's extreme limits the number of seed rows.
    blocks_sql = f"""flatten(transform(sequence(0, {slices.most_per_key.bit_length() - 1}), level -> filter(
        array(named_struct('_level', level, '_block', shiftright({SLICE}, level) + 1),
              named_struct('_level', level, '_block', shiftright(_until, level) - 1)),
        unused -> shiftright({SLICE}, level) + 1 < shiftright(_until, level))))"""
    grouped_by_block = live_df.select(
        *keys, "_value", F.inline(F.expr(blocks_sql))
    ).groupBy(*keys, "_level", "_block")
    block_extremes_df = grouped_by_block.agg(
        (F.max if use_max else F.min)("_value").alias("_value"),
        F.lit(1).alias("_copies"),
    )
    covered_slices = F.explode(
        F.expr("sequence(shiftleft(_block, _level), shiftleft(_block + 1, _level) - 1)")
    )
    return union_by_name(
        carryover_df,
        block_extremes_df.select(
            *keys, "_value", "_copies", covered_slices.alias(SLICE)
        ),
    )


def compute_running_extremes(
    changes_df: DataFrame,
    slices: SlicePlan,
    value: str,
    delta_col: str,
    use_max: bool,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Return the keys, order columns and running extreme ``best`` for each change with a non-null ``value``.

    ``best`` is the maximum live value if ``use_max`` is set, otherwise the minimum, and null if no value is live.
    ``delta_col`` is positive for an insert and negative for a delete, which must match earlier inserts.
    ``state_df`` summarizes all earlier changes and has the same columns except for the order columns.
    """
    change_cols = [
        F.col(value).alias("_value"),
        F.col(delta_col).cast("long").alias("_copies"),
    ]
    sliced_df = slices.assign(
        changes_df.filter(F.isnotnull(value)).select(
            *slices.keys, *slices.order, *change_cols
        )
    )
    if slices.cuts or state_df is not None:
        initial_df = (
            None
            if state_df is None
            else state_df.select(*slices.keys, *change_cols, F.lit(-1).alias(SLICE))
        )
        all_changes_df = union_by_name(sliced_df, initial_df).filter(
            "_value IS NOT NULL"
        )
        sliced_df = union_by_name(
            sliced_df, _build_slice_seed_inserts(all_changes_df, slices, use_max)
        )

    rank_window = Window.partitionBy(*slices.groups).orderBy(
        F.desc("_value") if use_max else "_value"
    )
    value_window = Window.partitionBy(*slices.groups, "_rank").orderBy("_place")
    position_cols = {
        "_place": F.row_number().over(slices.window),
        "_size": F.count("*").over(with_unbounded_frame(slices.window)),
    }
    ranked_df = sliced_df.withColumns(position_cols).withColumn(
        "_rank", F.dense_rank().over(rank_window)
    )
    interval_end = F.coalesce(F.lead("_place").over(value_window), F.col("_size") + 1)
    interval_length = F.when(
        F.sum("_copies").over(so_far(value_window)) > 0, interval_end - F.col("_place")
    ).otherwise(0)
    sorted_df = ranked_df.withColumn("_reach", interval_length).sortWithinPartitions(
        *slices.groups, "_place"
    )
    schema = sliced_df.select(
        *slices.keys, *slices.order, F.col("_value").alias("best")
    ).schema.toNullable()
    projected_df = sorted_df.select(
        *slices.keys, *slices.order, "_value", "_place", "_rank", "_reach"
    )
    return projected_df.mapInArrow(_with_extreme_value, schema).filter(
        F.isnotnull(slices.order[0])
    )
