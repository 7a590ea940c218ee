"""String expressions.

Split, length and hash follow JVM string semantics, so results match those of other JVM systems on
the same data. Each is defined once, as SQL parameterized by its argument names, and is shared by
the DataFrame API and the registered SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted, string_literal

DEFAULT_HASH_FACTOR = 1.23

# Prefixes for the ``word`` and ``length`` outputs of the split UDTF.
WORD_LABEL = "word_split"
LENGTH_LABEL = "word_length="


def split_sql(text: str, separator: str) -> str:
    return f"transform(array(split({text}, {string_literal(separator)})), cut -> {_drop_trailing_empty_sql(text, 'cut')})[0]"


def _drop_trailing_empty_sql(text: str, tokens: str) -> str:
    non_empty = f"array_remove({tokens}, '')"
    trailing_empty_count = (
        f"array_position(reverse({tokens}), try_element_at({non_empty}, -1)) - 1"
    )
    return f"""CASE
        WHEN {text} = '' OR element_at({tokens}, -1) != '' THEN {tokens}
        ELSE slice({tokens}, 1, coalesce(size({tokens}) - ({trailing_empty_count}), 0))
    END"""


def pieces(text: str, separator: str) -> Column:
    """Split the named column on a regular expression.

    Leading and inner empty tokens are kept and trailing ones are dropped. An empty string yields
    one empty token, and a string of only separators yields none.
    """
    return F.expr(split_sql(quoted(text), separator))


def explode_split(df: DataFrame, text: str, separator: str) -> DataFrame:
    """Explode the result of ``pieces`` into one row per token, as ``piece``, with its zero-based index ``pos``.

    The split is projected first, so that it is evaluated once and stays in generated code.
    """
    split_df = df.withColumn("_cut", F.split(F.col(quoted(text)), separator))
    return split_df.selectExpr(
        "*",
        f"posexplode({_drop_trailing_empty_sql(quoted(text), '_cut')}) AS (pos, piece)",
    ).drop("_cut")


def words(text: str, also_between: str = "") -> Column:
    """Split the named column on spaces and on any character in ``also_between``, dropping empty tokens."""
    normalized = quoted(text)
    for delimiter in also_between:
        normalized = f"replace({normalized}, {string_literal(delimiter)}, ' ')"
    return F.expr(f"array_remove(split({normalized}, ' '), '')")


def utf16_length_sql(text: str) -> str:
    return f"""CASE
        WHEN octet_length({text}) = length({text}) THEN octet_length({text})
        ELSE cast(octet_length(encode({text}, 'UTF-16BE')) div 2 AS INT)
    END"""


def utf16_length(text: str) -> Column:
    """Return the length of the named column in UTF-16 code units. Most emoji count as 2."""
    return F.expr(utf16_length_sql(quoted(text)))


def scaled_hash_sql(text: str, factor: float) -> str:
    if not math.isfinite(factor):
        raise ValueError(f"the hash factor must be finite, not {factor}")
    # A character outside the Basic Multilingual Plane is a surrogate pair: 0xD7C0 + high bits and 0xDC00 + low bits.
    unsigned = f"""aggregate(split({text}, ''), 0L, (h, c) -> 4294967295L & CASE
        WHEN octet_length(c) < 4 THEN 31 * h + ascii(c)
        ELSE 961 * h + 31 * (55232 + shiftright(ascii(c), 10)) + 56320 + (ascii(c) & 1023)
    END)"""
    signed = f"shiftright(shiftleft({unsigned}, 32), 32)"
    clamped = (
        f"least(greatest({signed} * {float(factor)!r}D, -2147483648D), 2147483647D)"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN cast({clamped} AS INT) END"


def scaled_hash(text: str, factor: float = DEFAULT_HASH_FACTOR) -> Column:
    """Return the scaled 32-bit polynomial hash (base 31, over UTF-16 code units) of the named column.

    The product with ``factor`` is truncated toward zero and clamped to the 32-bit range.
    """
    return F.expr(scaled_hash_sql(quoted(text), factor))


def decode_utf8(name: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.expr(f"make_valid_utf8(string({quoted(name)}))")
