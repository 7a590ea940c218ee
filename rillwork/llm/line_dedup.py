"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

Exact tables record which documents contain each line and each line's document count. Lines that reach
the threshold are also stored in sharded cuckoo filters, at two to three bytes per line, which are
broadcast to executors. Only lines that match a filter are shuffled and verified against the exact counts.
When a deletion takes a line below the threshold, it is removed from the filter and is no longer dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm import cuckoo
from rillwork.llm.arrays import iter_chunks, binary_to_matrix, matrix_to_binary
from rillwork.llm.corpus import select_texts, variant
from rillwork.llm.layout import group_count, let, salted_join, stored

_TABLE_SCHEMAS = {
    "holders": "doc_id BIGINT, digest BINARY",
    "counts": "digest BINARY, refs BIGINT",
    "filters": "shard BIGINT, tags BINARY",
}
_LINE_SCHEMA = "doc_id BIGINT, variant INT, line INT, digest BINARY"


def _filter_shards_and_keys(
    digests: pa.Array, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's shard, from its first four bytes, and its cuckoo filter key, from its last eight."""
    return (
        binary_to_matrix(digests, ">u4")[:, 0].astype(np.int64) % shards,
        binary_to_matrix(digests, np.int64)[:, 1],
    )


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashed_lines = [
            (row_index, line_number, blake2b(key, digest_size=16).digest())
            for row_index, text in enumerate(
                chunk["text"].cast(pa.binary()).to_pylist()
            )
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            )
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ]
        if hashed_lines:
            row_indices, line_numbers, digests = zip(*hashed_lines)
            lines = chunk.select(["doc_id", "variant"]).take(list(row_indices))
            digests = matrix_to_binary(
                np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 16)
            )
            yield lines.append_column(
                "line", pa.array(line_numbers, pa.int32())
            ).append_column("digest", digests)


def _find_candidate_lines(
    min_length: int, shards: int, filters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in _hash_lines(min_length, batches):
        yield lines.filter(
            cuckoo.might_contain(
                filters.value, *_filter_shards_and_keys(lines["digest"], shards)
            )
        )


def _update_shard_filter(lines: pa.Table, previous: pa.Table) -> pa.Table:
    """Update one shard's filter from its previously or currently frequent lines, rebuilding it if it is full."""
    if not len(lines):
        return previous
    _, keys = _filter_shards_and_keys(lines["digest"].combine_chunks(), 1)
    was_frequent = lines["was"].to_numpy()
    is_frequent = lines["now"].to_numpy()
    table = (
        cuckoo.from_bytes(previous["tags"][0].as_py())
        if len(previous)
        else cuckoo.build_filter(keys[:0])
    )
    cuckoo.delete(table, keys[was_frequent & ~is_frequent])
    if not cuckoo.insert(table, keys[is_frequent & ~was_frequent]):
        table = cuckoo.build_filter(keys[is_frequent])
    return pa.table({"shard": lines["shard"][:1], "tags": [table.tobytes()]})


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines that occur in at least ``min_documents`` of the inserted documents.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than
    ``min_length`` code points are never counted or removed. Keys are compared by their 128-bit
    BLAKE2 digests. The index is immutable: ``insert`` and ``delete`` return a new index, and the
    old one remains valid.

    A null text is treated as one empty line, and rows with a null id are dropped. Rows that share an
    id form one document, so inserts are idempotent. Deleting an unknown document is a no-op.
    """

    min_documents: int
    min_length: int
    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        min_length: int = 1,
        shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index.

        Each shard is updated by a single task, so choose ``shards`` to give each at most a few million frequent lines.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(min_documents, min_length, shards or group_count(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**spark.read.parquet(f"{path}/settings").first().asDict(), **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial index can't be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [
            F.lit(getattr(self, name)).alias(name)
            for name in ("min_documents", "min_length", "shards")
        ]
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        lines = (
            select_texts(docs)
            .select("*", variant())
            .mapInArrow(partial(_hash_lines, self.min_length), _LINE_SCHEMA)
        )
        postings = lines.select("doc_id", "digest").distinct()
        new_postings = stored(
            postings.join(self.holders, ["doc_id", "digest"], "anti"), "line-holders"
        )
        return self._recounted(self.holders.unionByName(new_postings), new_postings, 1)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents listed in the ``doc_id`` column. Their texts aren't required."""
        doc_ids = doc_ids.select("doc_id")
        remaining = stored(self.holders.join(doc_ids, "doc_id", "anti"), "line-holders")
        return self._recounted(
            remaining, self.holders.join(doc_ids, "doc_id", "semi"), -1
        )

    def clean(self, docs: DataFrame, max_filter_bytes: int = 64 << 20) -> DataFrame:
        """Return ``doc_id``, ``text`` with frequent lines removed, the original ``n_lines`` and ``n_dropped`` per row.

        At most ``max_filter_bytes`` of filters are broadcast. Lines in the remaining shards are all
        checked against the exact counts, which gives the same result.
        """
        texts = select_texts(docs).select("*", variant())
        find_candidates = partial(
            _find_candidate_lines,
            self.min_length,
            self.shards,
            self._broadcast_filters(max_filter_bytes),
        )
        frequent = self.counts.filter(F.col("refs") >= self.min_documents)
        confirmed = salted_join(
            texts.mapInArrow(find_candidates, _LINE_SCHEMA),
            frequent.select("digest"),
            "digest",
            ["doc_id", "line"],
            weights=frequent,
        )
        lines_to_drop = confirmed.groupBy("doc_id", "variant").agg(
            F.collect_set("line").alias("dropped")
        )
        dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))

        def rebuild_text(lines):
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
            )
            text = F.array_join(
                F.transform(kept_indices, lambda index: lines[index]), "\n"
            )
            return F.struct(
                text.alias("text"), F.size(lines).cast("long").alias("n_lines")
            )

        return texts.join(lines_to_drop, ["doc_id", "variant"], "left").select(
            "doc_id",
            F.inline(F.array(let(F.split("text", "\n"), rebuild_text))),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
        )

    def _recounted(
        self, postings: DataFrame, changed_postings: DataFrame, sign: int
    ) -> LineIndex:
        deltas = changed_postings.select(
            "digest", F.lit(sign).cast("long").alias("refs"), F.lit(0).alias("before")
        )
        totals = (
            self.counts.withColumn("before", F.col("refs"))
            .unionByName(deltas)
            .groupBy("digest")
        )
        totals = stored(
            totals.agg(F.sum("refs").alias("refs"), F.sum("before").alias("before")),
            "line-counts",
        )
        lines = totals.select(
            (
                F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
                % self.shards
            ).alias("shard"),
            "digest",
            (F.col("before") >= self.min_documents).alias("was"),
            (F.col("refs") >= self.min_documents).alias("now"),
        ).filter("was OR now")
        cogrouped = lines.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return replace(
            self,
            holders=postings,
            counts=totals.filter("refs > 0").select("digest", "refs"),
            filters=stored(
                cogrouped.applyInArrow(_update_shard_filter, _TABLE_SCHEMAS["filters"]),
                "line-filters",
            ),
        )

    def _broadcast_filters(self, max_bytes: int) -> Broadcast:
        shard_sizes = sorted(self.filters.select("shard", F.length("tags")).collect())
        cumulative_sizes = np.cumsum([size for _, size in shard_sizes])
        skipped_shards = [
            shard
            for (shard, _), total in zip(shard_sizes, cumulative_sizes)
            if total > max_bytes
        ]
        loaded_filters = self.filters.filter(
            F.col("shard") < min(skipped_shards, default=self.shards)
        ).collect()
        tables = dict.fromkeys(skipped_shards) | {
            shard: cuckoo.from_bytes(data) for shard, data in loaded_filters
        }
        return self.filters.sparkSession.sparkContext.broadcast(
            cuckoo.concat_filters(self.shards, tables)
        )


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Index ``docs`` and remove their frequent lines in a single call; see ``LineIndex``.

    Long texts and lines are processed in full, and other columns are ignored. Empty input returns no rows.
    """
    return (
        LineIndex.empty(docs.sparkSession, min_documents, min_length)
        .insert(docs)
        .clean(docs)
    )
