"""Expose headerless, unquoted CSV files as a typed temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rillwork.operators.parsing import READING_SCHEMA, parse_lines


def register_csv_view(
    lines_df: DataFrame,
    name: str,
    schema: StructType | str = READING_SCHEMA,
    strict: bool = False,
) -> None:
    """Parse ``lines_df``, batch or streaming, and register its valid records as the temporary view ``name``.

    Spark's CSV reader is not used because it validates only the fields a query selects, reads empty
    fields as null, and accepts ``NaN`` or ``1d`` as numbers. See ``operators.parsing`` for the rules.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parse_lines(
        lines_df.select("line"), schema=schema, strict=strict
    ).createOrReplaceTempView(name)
