"""Lateral joins with table functions. Input rows for which the function returns no rows are dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.udtf import UserDefinedTableFunction

from rillwork.functions.sql import quoted
from rillwork.functions.text import (
    LENGTH_LABEL,
    WORD_LABEL,
    explode_split,
    utf16_length,
)

TableFunction = str | UserDefinedTableFunction | Callable[[Column], Column]


def join_lateral(df: DataFrame, function: TableFunction, column: str) -> DataFrame:
    """Apply a table function to ``column`` of a batch or streaming DataFrame.

    ``function`` is the name of a registered table function, a Python ``udtf``, or a callable that maps
    a column to an array of structs. Only the ``udtf`` runs outside the JVM.
    """
    if isinstance(function, str):
        call_sql = f"{quoted(function)}(source.{quoted(column)})".replace(
            "{", "{{"
        ).replace("}", "}}")
        return df.sparkSession.sql(
            f"SELECT * FROM {{rows}} AS source, LATERAL {call_sql}", rows=df.select("*")
        )
    if isinstance(function, UserDefinedTableFunction):
        return df.lateralJoin(function(F.col(column).outer()))
    return df.select("*", F.inline(function(F.col(column))))


def explode_tokens(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Split ``column`` into one row per token (``piece``), with its 1-based ``pos`` and labelled ``word`` and ``length``."""
    return explode_split(df, column, separator).withColumns(
        {
            "pos": F.col("pos") + 1,
            "word": F.concat(F.lit(WORD_LABEL), "piece"),
            "length": F.concat(
                F.lit(LENGTH_LABEL), utf16_length("piece").cast("string")
            ),
        }
    )
