"""Named SQL UDFs. Their bodies are SQL, so Catalyst inlines them and no Python code runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rillwork.functions.sql import quoted
from rillwork.functions.text import (
    DEFAULT_HASH_FACTOR,
    LENGTH_LABEL,
    WORD_LABEL,
    split_sql,
    scaled_hash_sql,
    utf16_length_sql,
)


def register_scaled_hash(
    spark: SparkSession, name: str = "scaled_hash", factor: float = DEFAULT_HASH_FACTOR
) -> None:
    """Register ``name(text)`` as a temporary scalar function."""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(text STRING) RETURNS INT
        RETURN {scaled_hash_sql("text", factor)}"""
    )


def register_split_udtf(
    spark: SparkSession, name: str = "split_pieces", separator: str = "_"
) -> None:
    """Register a table function for ``LATERAL name(text)`` that returns ``(pos, piece, word, length)`` per token."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(text STRING)
        RETURNS TABLE (pos INT, piece STRING, word STRING, length STRING)
        RETURN SELECT place + 1, part, concat('{WORD_LABEL}', part),
            concat('{LENGTH_LABEL}', {utf16_length_sql("part")})
        FROM posexplode({split_sql("text", separator)}) AS parts(place, part)""")
