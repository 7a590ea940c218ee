"""Mitigate data skew by splitting hot keys into slices of consecutive rows.

A window partitioned by key sends all of a key's rows to one task, and one key may hold a third of
the data. Ordered operators therefore partition by ``(key, slice)``. Sampling identifies the hot keys
and their slice boundaries. All other keys remain unsplit in slice 0.

The sample only affects the boundaries, never the results. The boundaries are embedded in the plan as
constants, so a retried task assigns every row to the same slice. The sample size and the number of
boundaries are both bounded by the session's shuffle partition count, regardless of data size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rillwork.functions.sql import quoted
from rillwork.plans.search import array_sql, is_in_sql, look_up

SLICE = "_slice"

MIN_ROWS_SETTING = "spark.rillwork.minSliceRows"
DEFAULT_MIN_ROWS = 32_768

# Slices are hash-partitioned, so having several per partition balances the load.
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 32
_MIN_LONG = -(2**63)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def _select_slice_boundaries(sample: np.ndarray, stride: int) -> list[tuple[int, ...]]:
    """Sort the ``(key hash, order values...)`` rows and select every ``stride``-th one after each key's first."""
    sorted_sample = sample[np.lexsort(sample.T[::-1])]
    index_in_key = np.arange(len(sorted_sample)) - np.searchsorted(
        sorted_sample[:, 0], sorted_sample[:, 0]
    )
    return sorted(
        set(
            map(
                tuple,
                sorted_sample[
                    (index_in_key > 0) & (index_in_key % stride == 0)
                ].tolist(),
            )
        )
    )


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for a table's hot keys.

    ``cuts`` holds ``(key hash, order values...)`` for the first row of every slice except a key's
    first, in ascending order. Hash collisions are harmless: colliding keys just share boundaries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_rows: int = 0,
        max_rows: float = math.inf,
    ) -> SlicePlan:
        """Sample ``df`` and choose the slice boundaries. ``order`` must name integer columns without nulls.

        Pass ``row_count`` to skip a count. A close upper bound is enough, such as the size of the
        unfiltered table, which is available from Parquet metadata. ``min_rows`` raises the target slice
        size. ``max_rows`` caps it, provided that 65,536 slices of that size can hold all rows.
        """
        for name in order:
            if not isinstance(df.schema[name].dataType, IntegralType):
                raise TypeError(
                    f"order column {name!r} must be an integer; convert times with unix_micros"
                )
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        max_slices = min(
            _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICES,
        )
        rows_per_slice = max(
            min_rows, get_min_slice_rows(spark), math.ceil(row_count / max_slices)
        )
        rows_per_slice = min(
            rows_per_slice, max(max_rows, math.ceil(row_count / _MAX_SLICES))
        )
        if row_count <= rows_per_slice:
            return cls(tuple(keys), tuple(order))

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sort_exprs = [
            _key_hash_sql(keys),
            *[f"bigint({quoted(name)})" for name in order],
        ]
        sample = (
            df.sample(stride / rows_per_slice, seed=0).selectExpr(*sort_exprs).toArrow()
        )
        if any(column.null_count for column in sample.columns):
            raise ValueError(f"the order columns {list(order)} hold nulls")
        boundaries = _select_slice_boundaries(
            np.column_stack([column.to_numpy() for column in sample.columns]), stride
        )
        return cls(tuple(keys), tuple(order), tuple(boundaries))

    @property
    def groups(self) -> list[str]:
        """The columns that identify one slice of one key."""
        return [*self.keys, SLICE]

    @property
    def uncut(self) -> SlicePlan:
        """A plan with the same keys and order but no boundaries, for tables with only a few rows per slice."""
        return SlicePlan(self.keys, self.order)

    @cached_property
    def window(self) -> WindowSpec:
        """An ordered window over the rows of one slice, with nulls first."""
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    @cached_property
    def across(self) -> WindowSpec:
        """An ordered window over the slices of one key; only for tables with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    @cached_property
    def is_cut(self) -> Column:
        """Whether the row's key has more than one slice."""
        return F.expr(self._is_cut_sql)

    @property
    def is_near_cut(self) -> Column:
        """Whether the row shares its key and first order value with a boundary. False positives are possible."""
        return self.is_cut & F.expr(
            is_in_sql(quoted(self.order[0]), [boundary[1] for boundary in self.cuts])
        )

    @cached_property
    def last(self) -> Column:
        """The index of the last slice of the row's key."""
        key_hashes = list(self._cuts_per_key)
        boundary_counts = list(self._cuts_per_key.values())
        index_sql = f"int(array_position({array_sql(key_hashes, 'bigint')}, {_key_hash_sql(self.keys)})) - 1"
        return F.expr(
            f"if({self._is_cut_sql}, get({array_sql(boundary_counts, 'int')}, {index_sql}), 0)"
        )

    @property
    def most_per_key(self) -> int:
        return max(self._cuts_per_key.values(), default=0) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the 0-based slice index within each key."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(0))
        lower_bounds, slice_indices = [], [0]
        for boundary in self.cuts:
            if not lower_bounds or lower_bounds[-1][0] != boundary[0]:
                lower_bounds.append((boundary[0], *[_MIN_LONG] * len(self.order)))
                slice_indices.append(0)
            lower_bounds.append(boundary)
            slice_indices.append(slice_indices[-1] + 1)
        sort_exprs = [
            _key_hash_sql(self.keys),
            *[f"coalesce({quoted(name)}, {_MIN_LONG}L)" for name in self.order],
        ]
        return look_up(
            df,
            SLICE,
            sort_exprs,
            lower_bounds,
            "bigint",
            slice_indices,
            only_if=self._is_cut_sql,
        )

    def spread(self, per_key_df: DataFrame) -> DataFrame:
        """Replicate each key's row once per slice, so it can be joined on ``groups`` without skew."""
        return per_key_df.withColumn(SLICE, F.explode(F.sequence(F.lit(0), self.last)))

    @cached_property
    def _cuts_per_key(self) -> Counter:
        return Counter(boundary[0] for boundary in self.cuts)

    @cached_property
    def _is_cut_sql(self) -> str:
        return is_in_sql(_key_hash_sql(self.keys), self._cuts_per_key)
