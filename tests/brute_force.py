"""Brute-force reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_valid_epoch(epoch_s: int | None) -> bool:
    return epoch_s is not None and 0 <= epoch_s <= 4_000_000_000


def group_by_sensor(readings: list[tuple]) -> dict[str, list[tuple]]:
    """Group readings by sensor in arrival order, dropping those without an ID or a finite temperature."""
    grouped = defaultdict(list)
    for row in sorted(readings, key=lambda row: row[0]):
        if row[1] is not None and is_finite(row[3]):
            grouped[row[1]].append(row)
    return grouped


def double_text(value: float | None) -> str:
    if value is None:
        return "null"
    if not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    sign, digits, exponent = Decimal(repr(value)).normalize().as_tuple()
    return f"{'-' * sign}{digits[0]}.{''.join(map(str, digits[1:])) or 0}E{exponent + len(digits) - 1}"


def format_timestamp(epoch_s: int | None) -> str:
    return (
        f"{dt.datetime.fromtimestamp(epoch_s, dt.timezone.utc):%Y-%m-%d %H:%M:%S}.0"
        if is_valid_epoch(epoch_s)
        else "null"
    )


def sigma_clipped_stats(
    values: list[float], sigmas: float = 3.0
) -> tuple[int, int, float, int]:
    remaining, iterations = values, 0
    while True:
        mean = math.fsum(remaining) / len(remaining)
        threshold = (
            sigmas
            * math.sqrt(
                math.fsum((value - mean) ** 2 for value in remaining) / len(remaining)
            )
            + 1e-6
        )
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), mean, iterations
        remaining, iterations = inliers, iterations + 1


def optimal_kmeans_cost(values: list[float], k: int) -> float:
    """Return the minimum sum of squared errors over all splits of the sorted values into ``k`` contiguous clusters."""
    values = sorted(values)

    def compute_sse(start: int, end: int) -> float:
        mean = math.fsum(values[start:end]) / (end - start)
        return math.fsum((value - mean) ** 2 for value in values[start:end])

    cluster_costs = {
        (start, end): compute_sse(start, end)
        for end in range(1, len(values) + 1)
        for start in range(end)
    }
    min_costs = [0.0] + [math.inf] * len(values)
    for _ in range(k):
        min_costs = [0.0] + [
            min(min_costs[start] + cluster_costs[start, end] for start in range(end))
            for end in range(1, len(values) + 1)
        ]
    return min_costs[-1]
