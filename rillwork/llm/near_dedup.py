"""Near-duplicate detection using MinHash LSH, Bayesian pruning, exact verification and connected components.

Documents with identical shingle sets are first collapsed into one equivalence class. Classes that share
an LSH bucket are candidates, but the pairs in a bucket are never fully materialized:

1. Each member is compared only with the bucket's pivot, its smallest id. This connects a cluster of
   near duplicates in time linear in its size.
2. The remaining candidates are members of the same bucket that are still in different components. They
   are compared in tiles of bounded size, skipping pairs within the bucket's largest component. A tile with
   pairs left after pruning receives each of their texts once and verifies them locally, so pairs never become rows.
3. A skewed bucket with many members outside its largest component, such as pages built from one template,
   would need quadratically many tiles. Its members go through an exact prefix filter first (``prefix_filter``).

A candidate pair is skipped only if its endpoints are already connected or cannot be similar, so the
components are the same as if every pair had been compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.arrays import (
    CHUNK_BYTES,
    list_array,
    binary_to_matrix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_by_size,
)
from rillwork.llm.components import connected_components
from rillwork.llm.corpus import select_texts
from rillwork.llm.layout import bitmap_semi_join, salted_join, stored
from rillwork.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity
from rillwork.llm.prefix_filter import generate_candidates

_PAIRS = "low BIGINT, high BIGINT"
_SURVIVORS = "tile BIGINT, doc_id BIGINT, component BIGINT, partners ARRAY<BIGINT>"
_TILE_SIDE = 256
_CROWDED_OUTSIDERS = 64
_PAIRS_AT_ONCE = 1 << 17


def _prune_pairs(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        signatures = np.concatenate(
            [
                binary_to_matrix(batch[f"{side}_signature"], np.uint8)
                for side in ("low", "high")
            ]
        )
        sizes = np.concatenate(
            [batch[f"{side}_n_shingles"].to_numpy() for side in ("low", "high")]
        )
        rows = np.arange(len(batch))
        yield batch.select(["low", "high"]).take(
            similarity.plausible(signatures, sizes, rows, rows + len(batch))
        )


def _prune_tiles(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's left members with its right members from other components, using their signatures.

    Yields every member of a pair that passes pruning; left members list their matches in ``partners``.
    A pair that shares several buckets is only compared in the first of them.
    """
    for batch in filter(len, batches):
        members, tile_idx = batch["members"].flatten(), parent_indices(
            pc.list_value_length(batch["members"]).to_numpy()
        )
        doc_id, component, sizes, is_row, is_left, is_right = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in (
                "doc_id",
                "component",
                "n_shingles",
                "is_row",
                "is_left",
                "is_right",
            )
        )
        signatures = binary_to_matrix(members.field("signature"), np.uint8)
        buckets = (
            members.field("buckets").flatten().to_numpy().reshape(len(members), -1)
        )
        band = (buckets == batch["bucket"].to_numpy()[tile_idx, None]).argmax(axis=1)
        left_members = np.flatnonzero(is_left)
        right_members = np.flatnonzero(is_right)
        right_counts = np.bincount(tile_idx[right_members], minlength=len(batch))
        starts = lengths_to_offsets(right_counts)[tile_idx[left_members]]
        n_pairs = right_counts[tile_idx[left_members]]
        for chunk in split_by_size(n_pairs, _PAIRS_AT_ONCE):
            left = np.repeat(left_members[chunk], n_pairs[chunk])
            right = right_members[concat_ranges(starts[chunk], n_pairs[chunk])]
            is_candidate = (component[left] != component[right]) & (
                ~is_row[right] | (doc_id[left] < doc_id[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            for prior_band in range(band[left].max(initial=0)):
                is_new = (band[left] <= prior_band) | (
                    buckets[left, prior_band] != buckets[right, prior_band]
                )
                left, right = left[is_new], right[is_new]
            passed = similarity.plausible(signatures, sizes, left, right)
            endpoints = np.union1d(left[passed], right[passed])
            partner_lists = list_array(
                doc_id[right[passed]],
                np.append(np.searchsorted(left[passed], endpoints), len(passed)),
            )
            yield pa.record_batch(
                [
                    batch["tile"].take(tile_idx[endpoints]),
                    doc_id[endpoints],
                    component[endpoints],
                    partner_lists,
                ],
                ["tile", "doc_id", "component", "partners"],
            )


def _verify_pairs(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.add(
            pc.binary_length(batch["low_text"]), pc.binary_length(batch["high_text"])
        ).to_numpy()
        for pairs in map(batch.__getitem__, split_by_size(sizes, CHUNK_BYTES)):
            texts = pa.concat_arrays(
                [pairs["low_text"], pairs["high_text"]]
            ).dictionary_encode()
            is_similar = similarity.confirmed(
                texts.dictionary, *texts.indices.to_numpy().reshape(2, -1)
            )
            yield pairs.select(["low", "high"]).filter(is_similar)


def _verify_tiles(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each batch of tiles and yield the distinct edges between their components."""
    for batch in filter(len, batches):
        members = batch["members"].flatten()
        doc_id = members.field("doc_id").to_numpy()
        component = members.field("component").to_numpy()
        partner_lists, (unique_ids, first_idx) = members.field("partners"), np.unique(
            doc_id, return_index=True
        )
        left = parent_indices(pc.list_value_length(partner_lists).to_numpy())
        right = first_idx[
            np.searchsorted(unique_ids, partner_lists.flatten().to_numpy())
        ]
        texts = members.field("text").dictionary_encode()
        text_idx = texts.indices.to_numpy()
        is_similar = similarity.confirmed(
            texts.dictionary, text_idx[left], text_idx[right]
        )
        low, high = np.unique(
            np.sort(
                [component[left[is_similar]], component[right[is_similar]]], axis=0
            ),
            axis=1,
        )
        yield pa.record_batch({"low": low, "high": high})


def _join_pair_endpoints(pairs: DataFrame, doc_attributes: DataFrame) -> DataFrame:
    """Join the columns of ``doc_attributes`` to both endpoints of each pair, as ``low_*`` and ``high_*``.

    Only the ``low`` join is salted: a pivot can have any number of members, but a member has at most one
    pivot per band.
    """

    def attributes_for(side: str) -> DataFrame:
        prefixed = doc_attributes.toDF(
            side, *[f"{side}_{name}" for name in doc_attributes.columns[1:]]
        )
        return bitmap_semi_join(prefixed, pairs, side)

    return salted_join(pairs, attributes_for("low"), "low", ["high"]).join(
        attributes_for("high"), "high"
    )


def _edges_from_pairs(
    pairs: DataFrame,
    classes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    with_signatures = _join_pair_endpoints(
        pairs, classes.select("doc_id", "n_shingles", "signature")
    )
    pairs = stored(
        with_signatures.mapInArrow(partial(_prune_pairs, similarity), _PAIRS),
        "plausible-pairs",
    )
    return _join_pair_endpoints(pairs, texts).mapInArrow(
        partial(_verify_pairs, similarity), _PAIRS
    )


def _edges_from_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    candidates = stored(
        tiles.mapInArrow(partial(_prune_tiles, similarity), _SURVIVORS), "survivors"
    )
    members = salted_join(
        candidates, bitmap_semi_join(texts, candidates, "doc_id"), "doc_id", ["tile"]
    )
    member = F.struct("doc_id", "component", "partners", "text")
    tiles_with_text = (
        members.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list(member).alias("members"))
    )
    return tiles_with_text.mapInArrow(partial(_verify_tiles, similarity), _PAIRS)


def _with_component(rows: DataFrame, star_edges: DataFrame) -> DataFrame:
    component_lookup = star_edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component")
    )
    return rows.join(component_lookup, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _find_unresolved_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the buckets that span multiple components, and their members.

    Every pair still to be compared has at least one endpoint with ``is_row`` set.
    """
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = component_sizes.agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    buckets = buckets.selectExpr(
        "bucket",
        "size",
        "size - largest.count AS in_rows",
        "largest.component AS largest",
    )
    buckets = stored(buckets.filter("in_rows > 0"), "open-buckets")
    unresolved = bitmap_semi_join(members, buckets, "bucket")
    unresolved = salted_join(
        unresolved,
        buckets,
        "bucket",
        ["doc_id"],
        weights=buckets.select("bucket", "size"),
    )
    return buckets, unresolved.withColumn(
        "is_row", F.expr("component != largest")
    ).drop("largest")


def _apply_prefix_filter(
    buckets: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Reduce the comparisons in skewed buckets with the prefix filter.

    The filter's leaders replace a bucket's ``is_row`` members if there are fewer of them. Each candidate
    pair from the filter becomes a two-member bucket.
    """
    is_skewed = F.col("in_rows") > _CROWDED_OUTSIDERS
    if buckets.filter(is_skewed).isEmpty():
        return members
    members = stored(members, "open-members")
    skewed_docs = members.filter(is_skewed).select("doc_id", "component").distinct()
    pairs, leaders = generate_candidates(
        bitmap_semi_join(texts, skewed_docs, "doc_id").join(skewed_docs, "doc_id"),
        similarity,
    )

    skewed = members.filter(is_skewed).join(
        leaders.withColumn("leads", F.lit(True)), "doc_id", "left"
    )
    leader_counts = skewed.groupBy("bucket").agg(F.count("leads").alias("leaders"))
    skewed = salted_join(
        skewed,
        leader_counts,
        "bucket",
        ["doc_id"],
        weights=buckets.select("bucket", "size"),
    )
    updates = {
        "is_row": "if(leaders < in_rows, leads IS TRUE, is_row)",
        "in_rows": "least(leaders, in_rows)",
    }
    skewed = skewed.filter("leaders > 0").withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )
    pair_buckets = pairs.selectExpr(
        "xxhash64(pair) AS bucket",
        "inline(pair)",
        "2 AS size",
        "2 AS in_rows",
        "true AS is_row",
    )
    return (
        members.filter(~is_skewed)
        .unionByName(skewed.select(*members.columns))
        .unionByName(pair_buckets)
    )


def _build_tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Tile each bucket by hashing its ``is_row`` members into row blocks and all its members into column blocks."""

    def assign_blocks(size: Column) -> tuple[Column, Column]:
        return F.ceil(size / _TILE_SIDE), F.pmod(
            F.xxhash64("doc_id"), F.ceil(size / _TILE_SIDE)
        )

    (n_rows, row), (n_columns, column), is_row = (
        assign_blocks(F.col("in_rows")),
        assign_blocks(F.col("size")),
        F.col("is_row"),
    )
    column_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    exploded = members.join(classes, "doc_id").withColumn(
        "tile",
        F.explode(
            F.when(is_row, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    member = F.struct(
        *("doc_id", "component", "n_shingles", "signature", "buckets", "is_row"),
        (is_row & (F.floor(F.col("tile") / n_columns) == row)).alias("is_left"),
        (F.col("tile") % n_columns == column).alias("is_right"),
    )
    tiles = exploded.select(
        "bucket", F.xxhash64("bucket", "tile").alias("tile"), member.alias("member")
    )
    return (
        tiles.repartition("tile")
        .groupBy("bucket", "tile")
        .agg(F.collect_list("member").alias("members"))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and any ``carried`` columns for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if their full
    shingle sets are similar. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. There are no false positive edges; ``JaccardSimilarity`` sets the
    probability of a false negative.

    A text shorter than the shingle width is one shingle. A text that is null or has no words has no shingles
    and matches nothing. Very long texts are not truncated. Rows with a null id are dropped. Rows with duplicate
    ids each get a result based on their own text. Other columns are ignored. Empty input produces no rows.
    """
    texts = select_texts(docs)
    inputs = select_texts(docs, *carried)
    schema = f"{inputs.drop('text').schema.toDDL()}, {SKETCH_SCHEMA}"
    sketches = stored(inputs.mapInArrow(similarity.sketch, schema), "sketches")
    classes = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")],
    )
    classes = stored(classes, "shingle-classes")

    doc_buckets = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    shared_buckets = stored(shared_buckets.filter("size > 1"), "shared-buckets")
    members = salted_join(
        bitmap_semi_join(doc_buckets, shared_buckets, "bucket"),
        shared_buckets,
        "bucket",
        ["doc_id"],
        weights=shared_buckets.drop("pivot"),
    )
    members = stored(members.filter("doc_id > pivot"), "bucket-members")

    pivot_pairs = members.select(
        F.col("pivot").alias("low"), F.col("doc_id").alias("high")
    ).distinct()
    star_edges = connected_components(
        _edges_from_pairs(pivot_pairs, classes, texts, similarity)
    )
    remaining = _with_component(
        members.filter("size > 2").select("bucket", "doc_id"), star_edges
    )
    tiles = _build_tiles(
        _apply_prefix_filter(*_find_unresolved_buckets(remaining), texts, similarity),
        classes,
    )
    star_edges = connected_components(
        star_edges.unionByName(_edges_from_tiles(tiles, texts, similarity))
    )

    components = _with_component(
        classes.select("set_digest", "doc_id"), star_edges
    ).select("set_digest", "component")
    rows = sketches.select("doc_id", "n_shingles", "set_digest", *carried)
    rows = salted_join(
        rows,
        components,
        "set_digest",
        ["doc_id"],
        weights=classes.select("set_digest", "copies"),
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
        *carried,
    )
