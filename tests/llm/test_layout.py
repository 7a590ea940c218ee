from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from rillwork.llm.components import connected_components
from rillwork.llm.layout import (
    range_index,
    with_shuffled_offsets,
    bitmap_semi_join,
    salted_join,
    bitmap_anti_join,
)
from tests.comparing import assert_rows_equal


def _make_skewed_df(session, n: int):
    return session.range(n).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )


def test_salted_join_matches_plain_join(session):
    left_df = _make_skewed_df(session, 3000)
    right_df = session.range(-1, 300).select(
        F.col("id").alias("key"), F.lit("x").alias("v")
    )
    for how in ("inner", "left"):
        assert_rows_equal(
            salted_join(left_df, right_df, "key", ["id"], how),
            left_df.join(right_df, "key", how),
        )


def test_hot_key_is_distributed_across_partitions(spark):
    wide_session = spark.newSession()
    wide_session.conf.set("spark.sql.shuffle.partitions", "24")
    wide_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    wide_session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = _make_skewed_df(wide_session, 30_000)
    joined_df = salted_join(
        skewed_df, wide_session.range(-1, 500).toDF("key"), "key", ["id"]
    )
    for result_df in (
        joined_df,
        with_shuffled_offsets(skewed_df, "key", F.lit(1), ["id"], "rank").filter(
            "rank >= 0"
        ),
    ):
        assert (
            result_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 30_000 / 8
        )


def test_shuffled_offsets_are_contiguous_and_independent_of_partitioning(session):
    wide_session = session.newSession()
    wide_session.conf.set("spark.sql.shuffle.partitions", "17")
    results = [
        with_shuffled_offsets(
            _make_skewed_df(spark, 900), "key", F.col("id") % 4 + 1, ["id"], "at"
        )
        for spark in (session, wide_session)
    ]
    assert_rows_equal(*results)
    end_offsets = {}
    for row in results[0].orderBy("at").collect():
        assert row.at == end_offsets.get(row.key, 0)
        end_offsets[row.key] = row.at + row.id % 4 + 1


def test_bitmap_semi_join_keeps_all_matches_with_few_false_positives(session):
    matched_ids = {
        row.id
        for row in bitmap_semi_join(
            session.range(5000), session.range(0, 5000, 50), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 5000, 50)) and len(matched_ids) < 110


def test_bitmap_semi_and_anti_joins_are_complementary(session):
    df = session.range(3000).select(F.nullif(F.col("id") % 1000, F.lit(7)).alias("key"))
    for keys_df in (
        session.range(0, 1000, 3).toDF("key"),
        session.range(0).toDF("key"),
    ):
        unmatched_df = bitmap_anti_join(df, keys_df, "key")
        assert_rows_equal(
            unmatched_df.unionByName(bitmap_semi_join(df, keys_df, "key")), df
        )
        assert unmatched_df.join(keys_df, "key").isEmpty()


def test_range_index_matches_bisect_right(session):
    for boundaries in ([], [3], [-5, 0, 1, 7, 8, 20]):
        actual_df = session.range(-8, 25).select(
            "id", range_index(F.col("id"), boundaries)
        )
        assert_rows_equal(
            actual_df,
            [(value, bisect_right(boundaries, value)) for value in range(-8, 25)],
        )


def test_connected_components_of_chains_stars_and_cycles(session):
    nodes = list(range(100, 160))
    random.Random(1).shuffle(nodes)
    edges = [
        *zip(nodes, nodes[1:]),
        *((leaf, 999) for leaf in range(300, 400)),
        (1, 2),
        (2, 3),
        (1, 3),
    ]
    components_df = connected_components(
        session.createDataFrame(list(map(sorted, edges)), "low LONG, high LONG")
    )
    expected = [(100, node) for node in range(101, 160)] + [
        (300, node) for node in (*range(301, 400), 999)
    ]
    assert_rows_equal(components_df, [*expected, (1, 2), (1, 3)])


@pytest.mark.parametrize("edges_at_once", [1, 10_000])
def test_connected_components_are_independent_of_contraction_batch_size(
    session, edges_at_once
):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(-300, 300), 2) for _ in range(320)),
    ]
    edges = [sorted(edge) for edge in edges + edges[::7]]
    rng.shuffle(edges)
    labels = {node: node for edge in edges for node in edge}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    components_df = connected_components(
        session.createDataFrame(edges, "low LONG, high LONG"), edges_at_once
    )
    assert_rows_equal(
        components_df,
        [(label, node) for node, label in labels.items() if label != node],
    )
