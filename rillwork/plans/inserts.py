"""Parse a user's INSERT statement into its target table and source query, using Spark's SQL parser."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.plans.statements import (
    UnsupportedStatement,
    kind_of,
    listed,
    rows_of_plan,
    with_children,
)


class Insert(NamedTuple):
    """A parsed INSERT of ``rows`` into ``table``. Columns are matched by position, or by name if ``by_name``."""

    table: str
    rows: DataFrame
    overwrites: bool
    by_name: bool

    @classmethod
    def parse(cls, spark: SparkSession, statement: str) -> Insert:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        insert = plan.child() if kind_of(plan) == "UnresolvedWith" else plan
        if (
            kind_of(insert) != "InsertIntoStatement"
            or insert.partitionSpec().nonEmpty()
        ):
            raise UnsupportedStatement(
                "expected INSERT INTO or INSERT OVERWRITE a table, without PARTITION"
            )
        source_df = rows_of_plan(
            spark,
            (
                insert.query()
                if insert is plan
                else with_children(spark, plan, [insert.query()])
            ),
        )
        columns = listed(insert.userSpecifiedCols())
        renamed_df = source_df.toDF(*columns) if columns else source_df
        table = ".".join(listed(insert.table().multipartIdentifier()))
        return cls(
            table, renamed_df, insert.overwrite(), bool(columns) or insert.byName()
        )

    def in_order_of(self, target_cols: list[str]) -> DataFrame:
        """Align the rows to ``target_cols``. By name, missing columns become null and unknown ones are appended."""
        if not self.by_name:
            return self.rows
        source_cols = {name.lower(): F.col(quoted(name)) for name in self.rows.columns}
        return self.rows.select(
            *[source_cols.pop(name.lower(), F.lit(None)) for name in target_cols],
            *source_cols.values(),
        )
