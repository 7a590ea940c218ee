"""Forecast a key's next value from its previous values.

The baseline (``anchor``) is the median of the last three values, which is robust to a single spike.
The prediction adds a weighted sum of each recent value's deviation from that median, ignoring
outliers. The weights are fitted to minimise the absolute error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.operators.frames import IS_CONTEXT, add_context_rows, drop_context_rows
from rillwork.operators.scans import so_far, with_unbounded_frame
from rillwork.plans.joins import join_on
from rillwork.plans.slices import SlicePlan
from rillwork.sinks.folders import Folder

_MODEL_FILE = "model.json"

# Lower bound on residuals during fitting, so that an exact prediction doesn't get infinite weight.
_MIN_RESIDUAL = 0.1
_RIDGE_PENALTY = 1e-3

# Distributed floating-point sums vary in their last bits between runs. Rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class Model:
    weights: tuple[float, ...]
    believed_distance: float = 3.0

    def inputs_sql(self) -> list[str]:
        """Return SQL expressions for the model's features, using the columns that ``with_lag_features`` adds."""
        deviations = [
            f"(lag_{lag} - anchor)" for lag in range(1, len(self.weights) + 1)
        ]
        return [
            f"if(abs({deviation}) <= {self.believed_distance!r}D, {deviation}, 0D)"
            for deviation in deviations
        ]

    def weighted_sql(self, features: Sequence[str]) -> str:
        return " + ".join(
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, features)
        )

    def prediction(self) -> Column:
        return F.expr(f"anchor + {self.weighted_sql(self.inputs_sql())}")

    def save(self, spark: SparkSession, path: str) -> None:
        if not Folder(spark, path).publish_json(_MODEL_FILE, asdict(self)):
            raise FileExistsError(f"{path} already holds a model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        params = Folder(spark, path).read_json(_MODEL_FILE)
        if params is None:
            raise FileNotFoundError(f"no model has been saved to {path}")
        return cls(
            tuple(map(float, params["weights"])), float(params["believed_distance"])
        )


def with_lag_features(
    df: DataFrame,
    slices: SlicePlan,
    value: str,
    num_lags: int,
    holdout_divisor: int = 5,
) -> DataFrame:
    """Add the key's lagged values (``lag_1``, ...), their ``anchor`` baseline, and a ``held_out`` flag.

    The last ``n // holdout_divisor`` of a key's ``n`` rows are held out. A key's first row has no anchor.
    """
    non_context_marker = F.when(~F.col(IS_CONTEXT), 1)
    count_columns = {
        "_place": F.count(non_context_marker).over(so_far(slices.window)),
        "_size": F.count(non_context_marker).over(with_unbounded_frame(slices.window)),
    }
    lag_columns = {
        f"lag_{lag}": F.lag(value, lag).over(slices.window)
        for lag in range(1, max(num_lags, 3) + 1)
    }
    windowed_df = add_context_rows(df, slices, len(lag_columns)).withColumns(
        {**lag_columns, **count_columns}
    )
    if slices.cuts:
        slice_sizes = (
            slices.assign(df)
            .filter(slices.is_cut)
            .groupBy(*slices.groups)
            .agg(F.count("*").alias("_rows"))
        )
        offsets = slice_sizes.select(
            *slices.groups,
            (F.sum("_rows").over(so_far(slices.across)) - F.col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(with_unbounded_frame(slices.across)).alias("_all"),
        )
        # Safe to broadcast: one row per slice of a split key, bounded by the session config regardless of data size.
        windowed_df = join_on(
            windowed_df, F.broadcast(offsets), slices.groups, "left"
        ).withColumns(
            {
                "_place": F.col("_place") + F.coalesce("_before", F.lit(0)),
                "_size": F.coalesce("_all", "_size"),
            }
        )
    median = F.greatest(
        F.least("lag_1", "lag_2"), F.least(F.greatest("lag_1", "lag_2"), "lag_3")
    )
    anchor = F.when(F.col("lag_3").isNull(), F.col("lag_1")).otherwise(median)
    is_held_out = F.col("_place") > F.col("_size") - F.expr(
        f"_size div {holdout_divisor}"
    )
    return drop_context_rows(windowed_df).select(
        *df.columns, *lag_columns, anchor.alias("anchor"), is_held_out.alias("held_out")
    )


def fit(
    training_df: DataFrame, value: str, num_lags: int, num_iterations: int = 4
) -> Model:
    """Minimise the absolute error by iteratively reweighted least squares, with one small aggregation per iteration."""
    model = Model((0.0,) * num_lags)
    feature_names = [f"x{index}" for index in range(num_lags)]
    feature_exprs = [
        f"{expr} AS {name}" for name, expr in zip(feature_names, model.inputs_sql())
    ]
    design_df = training_df.filter("anchor IS NOT NULL").selectExpr(
        *feature_exprs, f"{quoted(value)} - anchor AS y"
    )
    index_pairs = list(combinations_with_replacement(range(num_lags), 2))
    sum_exprs = [f"sum(w * x{row} * x{column})" for row, column in index_pairs] + [
        f"sum(w * y * {name})" for name in feature_names
    ]
    for _ in range(num_iterations):
        residual_sql = f"abs(y - ({model.weighted_sql(feature_names)}))"
        weighted_df = design_df.selectExpr(
            "*", f"1 / greatest({residual_sql}, {_MIN_RESIDUAL}D) AS w"
        )
        totals = np.nan_to_num(
            np.array(weighted_df.selectExpr(*sum_exprs).collect()[0], dtype=float)
        )
        gram = np.zeros((num_lags, num_lags))
        for (row, column), total in zip(index_pairs, totals):
            gram[row, column] = gram[column, row] = total
        weights = np.linalg.solve(
            gram + _RIDGE_PENALTY * np.eye(num_lags), totals[len(index_pairs) :]
        )
        model = Model(tuple(weights.round(_WEIGHT_DECIMALS).tolist()))
    return model
