"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.layout import salted_join, stored

_EDGE_SCHEMA = "low BIGINT, high BIGINT"


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each component to a star, with an edge from its smallest node to each of its other nodes."""
    nodes, endpoints = np.unique(
        [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"low": nodes[root[leaves]], "high": nodes[leaves]})


def _contract_edges(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_at_once:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node is both the ``high`` endpoint of one edge and an endpoint of another."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each parent edge to the grandparent, and every other edge to the parents of its endpoints.

    A node's parent is the minimum of its smaller neighbours. This preserves components and halves path lengths.
    """
    parents = edges.groupBy("high").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )
    low_parents = parents.select(
        F.col("high").alias("low"), F.col("parent").alias("above")
    )
    with_parents = salted_join(
        edges, parents.drop("degree"), "high", ["low"], weights=parents.drop("parent")
    )
    with_parents = salted_join(
        with_parents, low_parents, "low", ["high"], "left", edges.groupBy("low").count()
    )
    src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "low")
    redirected = with_parents.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return redirected.filter("low < high").distinct()


def connected_components(edges: DataFrame, edges_at_once: int = 1 << 20) -> DataFrame:
    """Return edges from each component's smallest node to its other nodes, given ``(low, high)`` with ``low < high``.

    ``edges`` is evaluated once and may contain duplicates. Each task first contracts its own edges to
    stars, in batches of about ``edges_at_once``. Iterative joins then merge the stars that share nodes.
    """
    rebalanced = edges.select("low", "high").hint("rebalance", "high")
    edges = stored(
        rebalanced.mapInArrow(partial(_contract_edges, edges_at_once), _EDGE_SCHEMA),
        "components",
    )
    while not _is_star_forest(edges):
        edges = stored(_shortcut_edges(edges), "components")
    return edges
