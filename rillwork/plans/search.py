"""Codegen-friendly lookups against a short sorted list embedded in the query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def array_sql(numbers: Sequence[float], element_type: str) -> str:
    """Build a SQL array as a single constant, rather than one expression per element."""
    return f"from_json('{json.dumps(list(numbers))}', 'array<{element_type}>')"


def is_in_sql(value: str, numbers: Iterable[int]) -> str:
    literals = ", ".join(f"{number}L" for number in sorted(set(numbers)))
    return f"({value} IN ({literals}))" if literals else "false"


def look_up(
    df: DataFrame,
    name: str,
    probe_exprs: Sequence[str],
    bounds: Sequence[Sequence[float]],
    element_type: str,
    lookup_values: Sequence[int] | None = None,
    only_if: str = "true",
) -> DataFrame:
    """Add column ``name`` with the number of ``bounds`` at or below the probe, or that entry of ``lookup_values``.

    ``bounds`` must be sorted ascending. ``probe_exprs`` is a tuple of SQL expressions, compared
    lexicographically with each bound. Rows that don't satisfy ``only_if`` are treated as below all
    bounds. The binary search is unrolled into one projection per step, because a loop would be
    interpreted and many times slower.
    """
    depth = len(bounds).bit_length()
    temp_cols = {f"_probe_{i}": expr for i, expr in enumerate(probe_exprs)}
    temp_cols["_below_0"] = f"if({only_if}, 0, NULL)"
    for level in range(depth):
        stride = 1 << (depth - level - 1)
        pivots = [
            f"get({array_sql(values, element_type)}, _below_{level})"
            for values in zip(*bounds[stride - 1 :: 2 * stride])
        ]
        comparison_sql = f"_probe_{len(probe_exprs) - 1} >= {pivots[-1]}"
        for i in reversed(range(len(probe_exprs) - 1)):
            comparison_sql = f"if(_probe_{i} = {pivots[i]}, {comparison_sql}, _probe_{i} > {pivots[i]})"
        temp_cols[f"_below_{level + 1}"] = (
            f"2 * _below_{level} + if({comparison_sql}, 1, 0)"
        )
    result_sql = f"coalesce(_below_{depth}, 0)"
    result_sql = (
        result_sql
        if lookup_values is None
        else f"get({array_sql(lookup_values, 'int')}, {result_sql})"
    )
    search_df = df.selectExpr(
        "*", *[f"{expr} AS {alias}" for alias, expr in temp_cols.items()]
    )
    # Emit the result through a generator, so predicate pushdown doesn't inline a copy of the search into filters.
    return search_df.selectExpr("*", f"explode(array({result_sql})) AS {name}").drop(
        *temp_cols
    )
