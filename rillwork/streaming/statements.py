"""Run multiple SQL statements over a single read of a stream, with a shared watermark and commit.

Each statement has its own output table and state, both named after it. A batch commits once all
outputs are written, and a replayed batch writes only the missing ones.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from rillwork.functions.exact import exponents
from rillwork.functions.sql import quoted
from rillwork.functions.times import window_end_sql
from rillwork.operators.framed import TIME, FramedRows
from rillwork.operators.grouped import (
    ORDER,
    SIGN,
    STEP,
    GroupedChanges,
    compute_net_changes,
)
from rillwork.operators.partials import Partials, can_merge
from rillwork.operators.quantiles import build_distributions
from rillwork.plans.joins import union_by_name
from rillwork.plans.statements import (
    COUNT_OF_ROWS,
    Kind,
    Statement,
    UnsupportedStatement,
    columns_of,
)
from rillwork.streaming.event_time import StatefulFrames, Progress
from rillwork.streaming.keyed import CarriedScanner
from rillwork.streaming.runner import MicroBatch

MICROS_PER_SECOND = 1_000_000

_WINDOW_END_COL = "_window_end"
_MEMBERS_COL = "_members"
# Non-mergeable aggregates whose result is unaffected by duplicate values.
_SET_AGGREGATES = ("CollectSet", "HyperLogLogPlusPlus")


@dataclass(frozen=True)
class NamedStream:
    """A stream as exposed to SQL: its view ``name``, unique integer arrival ``order`` column and event ``time`` column.

    The watermark is the maximum event time minus ``delay_s``. ``seconds`` optionally names a column
    with the event time in epoch seconds, which can also be used to order window frames.
    """

    name: str
    order: str
    time: str | None = None
    delay_s: float = 1
    seconds: str | None = None

    @property
    def clocks(self) -> dict[str, int]:
        """The event-time columns, each mapped to the number of microseconds per unit of a frame bound."""
        return {
            name: unit
            for name, unit in ((self.time, 1), (self.seconds, MICROS_PER_SECOND))
            if name
        }

    def check(self, schema: StructType) -> None:
        for name, expected_type in (
            (self.order, IntegralType),
            (self.time, TimestampType),
        ):
            if name and not (
                name in schema.names
                and isinstance(schema[name].dataType, expected_type)
            ):
                raise TypeError(
                    f"{self.name} needs {name!r} as {expected_type.__name__}, but is {schema.simpleString()}"
                )
        if self.delay_s < 0:
            raise ValueError(f"the delay can't be negative: {self.delay_s}")

    def stamped(self, rows: DataFrame) -> DataFrame:
        """Add the ``ORDER`` and ``TIME`` columns, aliasing source columns by position to avoid name collisions."""
        source_exprs = [
            f"{quoted(name)} AS _column{index}"
            for index, name in enumerate(rows.columns)
        ]
        time_exprs = (
            [f"unix_micros({quoted(self.time)}) AS {TIME}"] if self.time else []
        )
        return rows.selectExpr(
            *source_exprs, f"bigint({quoted(self.order)}) AS {ORDER}", *time_exprs
        )


class _PrecomputedExponentScanner(CarriedScanner):
    """Scanner that derives the bins for sums from exponents in the batch ``metrics``, avoiding an extra pass."""

    def __init__(self, batch: MicroBatch, name: str, metrics: dict):
        super().__init__(batch, name)
        self._found = metrics

    def bins(self, rows, values):
        if any(f"{self.name}-{name}" not in self._found for name in values):
            return super().bins(rows, values)
        return {
            name: self._widen(name, self._found[f"{self.name}-{name}"])
            for name in values
        }


class _ClosedWindows:
    """Tumbling window aggregation whose state is one row of partial aggregates per open group.

    Percentile, set and DISTINCT aggregates need one state row per distinct value. Only the remaining
    non-mergeable aggregates, such as ``collect_list``, need one per input row.
    """

    def __init__(self, statement: Statement, stream: NamedStream, rows: DataFrame):
        time_col, self._size = statement.window
        if time_col is None or time_col != stream.time:
            raise UnsupportedStatement(
                f"a window must be made from the event time of {stream.name}, {stream.time}"
            )
        self._statement = statement
        self._types = statement.inputs(stream.stamped(rows)).schema
        non_mergeable = {
            name: call for name, call in statement.calls.items() if not can_merge(call)
        }
        self._wholes = {
            name: call for name, call in non_mergeable.items() if not call.fractions
        }
        self._split = {
            name: call for name, call in statement.calls.items() if can_merge(call)
        }
        self._groups = [*statement.keys, _WINDOW_END_COL]
        self._ranked = build_distributions(non_mergeable)
        if self._ranked or not self._split:
            self._split[_MEMBERS_COL] = COUNT_OF_ROWS
        needs_row_state = not all(
            call.distinct or call.function in _SET_AGGREGATES
            for call in self._wholes.values()
        )
        self._held_by = list(
            dict.fromkeys(
                [
                    *self._groups,
                    *columns_of(non_mergeable.values()),
                    *[ORDER] * needs_row_state,
                ]
            )
        )

    def of(self, event_batch: Progress) -> DataFrame:
        state = event_batch.state("windows")
        is_open = f"{_WINDOW_END_COL} > {event_batch.watermark}"
        input_df = None
        if event_batch.arrivals:
            input_df = self._statement.inputs(
                event_batch.arrivals.in_open_windows(self._size), ORDER, TIME
            )
            input_df = input_df.withColumn(
                _WINDOW_END_COL, F.expr(window_end_sql(TIME, self._size))
            )
        get_bins = partial(
            CarriedScanner(event_batch.batch, event_batch.name).bins, input_df
        )
        partials = Partials(self._split, self._types, [ORDER], get_bins)
        batch_partials_df = (
            None if input_df is None else partials.of(input_df, *self._held_by)
        )
        merged_df = partials.summarise(
            union_by_name(
                batch_partials_df, partials.unpacked(event_batch.batch.stored(state))
            ),
            self._held_by,
            (),
        )
        closed_df = event_batch.remember(
            state, merged_df, is_open, partials.packed
        ).filter(f"NOT {is_open}")
        result_cols = partials.results()
        final_aggs = [call.whole.alias(name) for name, call in self._wholes.items()]
        for distribution in self._ranked:
            percentiles = F.percentile(
                F.expr(distribution.value_sql),
                distribution.fractions,
                frequency=result_cols[_MEMBERS_COL],
            )
            final_aggs.append(percentiles.alias(distribution.name))
            result_cols |= distribution.results(F.col(distribution.name))
        if final_aggs:
            closed_df = closed_df.groupBy(*self._groups).agg(
                *partials.aggregates(), *final_aggs
            )
        return self._statement.result(closed_df.withColumns(result_cols))


class StatementSet:
    """Named SQL statements over ``rows``, exposed as ``stream`` and validated before execution.

    A statement can reference an earlier row-level or non-windowed GROUP BY statement by name.
    Such a GROUP BY statement, and any statement downstream of it, outputs a changelog ``(order, step,
    is_add, columns...)``. All others are append-only. Windows and frames skip rows with a null event time.
    """

    def __init__(
        self, rows: DataFrame, stream: NamedStream, statements: Mapping[str, str]
    ):
        stream.check(rows.schema)
        names = [name.lower() for name in (stream.name, *statements)]
        if (
            not statements
            or len(set(names)) < len(names)
            or not all(re.fullmatch("[a-z][a-z0-9_]*", n) for n in names)
        ):
            raise ValueError(
                "expected statements, named unlike each other and the stream by letters, digits and _"
            )
        self.stream = stream
        self._rows = rows
        spark = rows.sparkSession
        self.statements: dict[str, Statement] = {}
        self._updating: dict[str, GroupedChanges | None] = {}
        self._timed: dict[str, _ClosedWindows | FramedRows] = {}
        rows.createOrReplaceTempView(quoted(stream.name))
        temp_views = []
        try:
            for name, sql in statements.items():
                result_df = self._add(name, spark.sql(sql))
                if len(self.statements) < len(statements):
                    result_df.createTempView(quoted(name))
                    temp_views.append(name)
        finally:
            for name in temp_views:
                spark.catalog.dropTempView(name)

    def _add(self, name: str, result_df: DataFrame) -> DataFrame:
        """Validate and register a statement, and return the DataFrame to expose to later statements."""
        self.statements[name] = statement = Statement(
            result_df, [self.stream.name, *self._updating]
        )
        reads_changelog = statement.table in self._updating
        if reads_changelog and not statement.is_repeatable():
            raise UnsupportedStatement(
                f"{name} couldn't undo rows that it took by chance or by the clock"
            )
        if statement.kind in (Kind.WINDOWS, Kind.FRAMES):
            if reads_changelog:
                raise UnsupportedStatement(
                    f"{name} has final rows, so it can't read the updating {statement.table}"
                )
            if statement.kind is Kind.WINDOWS:
                self._timed[name] = _ClosedWindows(statement, self.stream, self._rows)
            else:
                self._timed[name] = FramedRows(
                    statement, self.stream.clocks, self.stream.order
                )
        elif reads_changelog or statement.kind is Kind.GROUPS:
            if conflicts := {self.stream.order.lower(), "step", "is_add"} & set(
                map(str.lower, result_df.columns)
            ):
                raise UnsupportedStatement(
                    f"the changelog of {name} needs the names {sorted(conflicts)} for itself"
                )
            if "map<" in result_df.schema.simpleString():
                raise UnsupportedStatement(
                    f"rows of {name} can't be compared, since they hold a map"
                )
            self._updating[name] = (
                GroupedChanges(statement, reads_changelog)
                if statement.kind is Kind.GROUPS
                else None
            )
            return result_df.sparkSession.createDataFrame(
                [], result_df.schema.toNullable()
            )
        return result_df

    def pruned(self, rows: DataFrame) -> DataFrame:
        """Replace columns that no statement uses with nulls, so they are pruned from the source scan."""
        required_cols = {self.stream.order, self.stream.time if self._timed else None}
        for statement in self.statements.values():
            required_cols |= (
                statement.columns_read()
                if statement.table == self.stream.name
                else set()
            )
        unused_fields = [
            field for field in rows.schema if field.name not in required_cols
        ]
        return rows.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in unused_fields}
        )

    def deliver(self, batch: MicroBatch, rows: DataFrame) -> None:
        """Process a batch's ``rows`` and append each statement's output to its table."""
        self._deliver_timed(self._take(batch, rows))

    def close(self, batch: MicroBatch, final_df: DataFrame | None = None) -> None:
        """Close all windows and frames at the end of the input."""
        final_batch = None if final_df is None else self._take(batch, final_df)
        self._deliver_timed(
            Progress.end(batch, ORDER, final_batch and final_batch.arrivals, TIME)
        )

    def _kept(self, batch: MicroBatch, rows: DataFrame) -> DataFrame:
        """Apply ``NamedStream.stamped`` and cache the result, without caching unused or duplicate order columns."""
        stamped_df = self.stream.stamped(rows)
        aliases = dict(zip(rows.columns, stamped_df.columns))
        used_cols = set().union(
            *[
                stmt.columns_read()
                for stmt in self.statements.values()
                if stmt.table == self.stream.name
            ]
        )
        uncached_cols = {
            alias: F.lit(None)
            for name, alias in aliases.items()
            if name not in used_cols
        }
        uncached_cols[aliases[self.stream.order]] = F.col(ORDER)
        cached_df = batch.keep(
            stamped_df.drop(*uncached_cols, *[TIME] * (not self._timed))
        )
        restored_df = cached_df.withColumns(
            {
                name: value.cast(stamped_df.schema[name].dataType)
                for name, value in uncached_cols.items()
            }
        )
        return restored_df.select(
            *[name for name in stamped_df.columns if name in restored_df.columns]
        )

    def _take(self, batch: MicroBatch, rows: DataFrame) -> Progress | None:
        """Read the batch once and run the statements that don't depend on the watermark."""
        stream, rows = self.stream, self._kept(batch, rows)
        agg_exprs = {
            "unordered": F.count_if(F.isnull(ORDER)),
            **(Progress.measures(TIME) if self._timed else {}),
        }
        operands_df = rows
        for name, aggregation in self._updating.items():
            operands_df = (
                aggregation.with_numbers(operands_df, f"{name}-")
                if aggregation
                else operands_df
            )
        agg_exprs |= {
            column: exponents(quoted(column))
            for column in operands_df.columns
            if column not in rows.columns
        }
        metrics = batch.measure(
            operands_df, first=F.min(ORDER), last=F.max(ORDER), **agg_exprs
        )
        if metrics["unordered"]:
            raise ValueError(
                f"{metrics['unordered']} rows of {stream.name} have no {stream.order}"
            )
        batch.follow(stream.order, metrics["first"], metrics["last"], mark="delivered")
        self._deliver_untimed(batch, rows, metrics)
        if not self._timed:
            return None
        delay_us = round(stream.delay_s * MICROS_PER_SECOND)
        return Progress.measured(
            batch, rows.filter(F.isnotnull(TIME)), ORDER, delay_us, metrics, TIME
        )

    def _deliver_timed(self, shared_batch: Progress | None) -> None:
        for name, operator in self._timed.items():
            event_batch = replace(shared_batch, name=name)
            if isinstance(operator, FramedRows):
                result_df = operator.of(
                    event_batch.released(operator.inputs),
                    StatefulFrames(event_batch, name),
                )
            else:
                result_df = operator.of(event_batch)
            event_batch.batch.append(event_batch.batch.job.table(name), result_df)

    def _deliver_untimed(
        self, batch: MicroBatch, rows: DataFrame, metrics: dict
    ) -> None:
        tables = {self.stream.name: rows}
        referenced_tables = {statement.table for statement in self.statements.values()}
        for name, statement in self.statements.items():
            source_df = tables[statement.table]
            if name in self._updating:
                if aggregation := self._updating[name]:
                    changes_df = aggregation.of(
                        source_df,
                        metrics["rows"],
                        _PrecomputedExponentScanner(batch, name, metrics),
                    )
                else:
                    row_struct = F.struct(*map(quoted, statement.schema.names)).alias(
                        "_row"
                    )
                    changes_df = compute_net_changes(
                        statement.inputs(source_df, ORDER, SIGN).select(
                            ORDER, SIGN, row_struct
                        )
                    )
                if name in referenced_tables:
                    field_exprs = [
                        f"_row.{quoted(field)} AS _column{i}"
                        for i, field in enumerate(statement.schema.names)
                    ]
                    changes_df = batch.settle(changes_df)
                    tables[name] = changes_df.selectExpr(
                        *field_exprs, ORDER, STEP, SIGN
                    )
                metadata_exprs = [
                    f"{ORDER} AS {quoted(self.stream.order)}",
                    f"{STEP} AS step",
                    f"{SIGN} > 0 AS is_add",
                ]
                batch.append(
                    batch.job.table(name),
                    changes_df.selectExpr(*metadata_exprs, "_row.*"),
                )
            elif statement.kind is Kind.ROWS:
                batch.append(batch.job.table(name), statement.inputs(source_df))
