"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables,
and processes the full output of the previous stage. All but the last return the columns of ``docs``.
Null and empty texts, ties and empty tables are handled as documented by each operator. Extra columns
are passed through regardless of their names, and rows without an id are dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.corpus import filter_documents
from rillwork.llm.exact_dedup import find_exact_duplicates
from rillwork.llm.layout import stored
from rillwork.llm.minhash import JaccardSimilarity
from rillwork.llm.near_dedup import find_near_duplicates
from rillwork.llm.packing import pack_pieces
from rillwork.llm.quality import train_quality_model
from rillwork.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    read_table,
    weighted_mix,
)
from rillwork.llm.tokens import tokenize_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as low quality or abusive by a classifier co-trained from the ``labels`` table."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return filter_documents(docs, find_exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return filter_documents(
        docs,
        partial(
            find_near_duplicates, similarity=JaccardSimilarity(width=5, percent=80)
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per contiguous word span sampled from a document in each pass, as ``text``. Ids may repeat."""
    mixed_df = weighted_mix(docs).documents(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids, ``sequence_id`` and ``offset``. ``example`` distinguishes repeated ids."""
    examples_df = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("example")
    )
    return pack_pieces(
        tokenize_documents(
            examples_df, SEQUENCE_LENGTH, END_OF_DOCUMENT, carried=["example"]
        ),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
