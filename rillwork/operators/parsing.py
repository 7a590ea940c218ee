"""Comma-separated lines as typed records; by default sensor readings, ``id,epoch_s,temperature``.

A line is cut at every comma. There is no header and no quoting, so quotes and spaces belong to a
text field, and fields beyond the declared ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rillwork.functions.numbers import is_finite_sql
from rillwork.functions.sql import quoted, string_literal

STATUS_OK = "ok"
IS_OK_SQL = f"status = '{STATUS_OK}'"

READING_SCHEMA = (
    StructType().add("id", "string").add("epoch_s", "long").add("temperature", "double")
)

# Stricter than Spark's casts, which also accept spaces around an integer, "inf", "NaN" or "1d".
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


class InvalidLineError(ValueError):
    """Raised in strict mode when a line does not match the declared schema."""


def _cast_field_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return column
    if not isinstance(field.dataType, (IntegralType, DoubleType)):
        raise TypeError(
            f"a field must be a string, an integer or a double, not {field.dataType.simpleString()}"
        )
    pattern = (
        _DECIMAL_PATTERN if isinstance(field.dataType, DoubleType) else _INTEGER_PATTERN
    )
    return f"if({column} RLIKE {string_literal(pattern)}, try_cast({column} AS {field.dataType.simpleString()}), NULL)"


def _status_sql(line_sql: str, schema: StructType) -> str:
    error_conditions = {"no_value": f"{line_sql} IS NULL"}
    if len(schema) > 1:
        error_conditions["too_few_fields"] = (
            f"substring_index({line_sql}, ',', {len(schema) - 1}) = {line_sql}"
        )
    for field in schema:
        column = quoted(field.name)
        is_double = isinstance(field.dataType, DoubleType)
        is_valid = is_finite_sql(column) if is_double else f"({column} IS NOT NULL)"
        error_conditions[f"bad_{field.name.removesuffix('_s')}"] = (
            f"{is_valid} IS NOT TRUE"
        )
    cases = " ".join(
        f"WHEN {condition} THEN {string_literal(status)}"
        for status, condition in error_conditions.items()
    )
    return f"CASE {cases} ELSE '{STATUS_OK}' END"


def check_lines(
    lines: DataFrame, column: str = "line", schema: StructType = READING_SCHEMA
) -> DataFrame:
    """Validate each line, adding ``status`` and the schema's fields, which are null unless the status is ``ok``.

    An invalid line gets the first matching status: ``no_value`` (null), ``too_few_fields``, or ``bad_``
    plus the field name without its unit suffix, such as ``bad_epoch`` or ``bad_temperature``. Integers
    must fit their type, and decimals must round to a finite double.
    """
    line_sql = quoted(column)
    raw_fields = {
        name: F.expr(
            f"substring_index(substring_index({line_sql}, ',', {position}), ',', -1)"
        )
        for position, name in enumerate(schema.names, start=1)
    }
    return (
        lines.withColumns(raw_fields)
        .withColumns({field.name: F.expr(_cast_field_sql(field)) for field in schema})
        .withColumn("status", F.expr(_status_sql(line_sql, schema)))
        .withColumns(
            {
                name: F.expr(f"if({IS_OK_SQL}, {quoted(name)}, NULL)")
                for name in schema.names
            }
        )
    )


def accepted(
    checked_df: DataFrame, *columns: str, schema: StructType = READING_SCHEMA
) -> DataFrame:
    """Return the valid records from ``check_lines``, selecting ``columns`` followed by the schema's fields."""
    return checked_df.filter(IS_OK_SQL).select(*columns, *schema.names)


def rejected(checked_df: DataFrame, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Return the invalid lines from ``check_lines`` in their raw form, with their status."""
    return checked_df.filter(f"NOT {IS_OK_SQL}").drop(*schema.names)


def parse_lines(
    lines: DataFrame,
    column: str = "line",
    schema: StructType = READING_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Replace the line column with its parsed fields. Invalid lines are dropped, or fail the query if ``strict``.

    All fields are validated, regardless of which ones a downstream step selects or filters on.
    """
    record = F.when(F.expr(IS_OK_SQL), F.array(F.struct(*schema.names)))
    if strict:
        record = record.otherwise(
            F.raise_error(F.concat_ws(": ", F.lit("invalid line"), "status", column))
        )
    other_cols = [name for name in lines.columns if name != column]
    # Use a generator instead of a filter: Catalyst would duplicate the parsing expressions in a filter, or prune them.
    return check_lines(lines, column, schema).select(*other_cols, F.inline(record))
