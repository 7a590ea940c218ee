"""Compute a grouped SQL statement's result after every input row, as a changelog of deletes and inserts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.operators.extremes import compute_running_extremes
from rillwork.operators.partials import (
    ADDEND,
    Partials,
    AdditiveAccumulator,
    can_merge,
    can_retract,
    is_additive,
)
from rillwork.operators.quantiles import (
    COPIES,
    QUANTILES,
    VALUE,
    Distribution,
    build_distributions,
    compute_running_quantiles,
)
from rillwork.operators.running_sums import RunningSums
from rillwork.operators.scans import Scanner, sums
from rillwork.plans.joins import union_by_name
from rillwork.plans.slices import SlicePlan
from rillwork.plans.statements import (
    COUNT_OF_ROWS,
    Kind,
    Statement,
    UnsupportedStatement,
)

# Arrival order and, for a changelog, the position within an arrival and the sign (1 for insert, -1 for delete).
ORDER, STEP, SIGN = "_order", "_step", "_sign"

_MEMBERS = "_members"


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Drop ``(ORDER, SIGN, _row)`` changes that cancel within an arrival, and add ``STEP``: deletes first, then by value."""
    net_counts = (
        changes.repartition(ORDER).groupBy(ORDER, "_row").agg(F.sum(SIGN).alias("_net"))
    )
    exploded_df = net_counts.selectExpr(
        ORDER,
        "_row",
        f"explode(array_repeat(int(sign(_net)), int(abs(_net)))) AS {SIGN}",
    )
    return exploded_df.withColumn(
        STEP, F.row_number().over(Window.partitionBy(ORDER).orderBy(SIGN, "_row"))
    )


class GroupedChanges:
    """Computes a grouped statement's changelog from append-only input or, with ``retracts``, from another changelog.

    Counts, sums, means, variances, standard deviations, covariances, ``corr``, ``regr_slope`` and
    ``regr_intercept`` may be DISTINCT; a correlation with a constant is null. Also supported are exact medians
    and percentiles, ``min``, ``max``, ``min_by``, ``max_by``, ``bool_and`` and ``bool_or``, and for append-only input
    ``first``, ``last`` and the bitwise aggregates. All may have a FILTER and be part of any expression.

    An arrival that leaves a group's result unchanged emits nothing. A group is inserted when it first
    satisfies HAVING, and deleted when it no longer does or its last row is retracted.
    """

    def __init__(self, statement: Statement, retracts: bool = False):
        if statement.kind is not Kind.GROUPS:
            raise UnsupportedStatement(f"expected {Kind.GROUPS.value}")
        self._split = {
            name: call for name, call in statement.calls.items() if not call.fractions
        }
        self._ranked = build_distributions(statement.calls)
        for call in self._split.values():
            if not (
                can_retract(call) if retracts else is_additive(call) or can_merge(call)
            ):
                mode = "through deletes" if retracts else "row by row"
                raise UnsupportedStatement(f"{call.function} can't be followed {mode}")
        self._statement = statement
        self._retracts = retracts
        self._keys = statement.keys
        self._order = [ORDER, STEP] if retracts else [ORDER]
        self._shown = {prefix: self._row(prefix) for prefix in ("previous_", "")}

    def with_numbers(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add each exact sum's input as a column named ``prefix`` + accumulator name, if it can be computed in place.

        Any full scan of ``df`` can then also determine the sums' bins.
        """
        inputs = None if self._retracts else self._statement.inputs_in_place(df)
        if inputs is None:
            return df
        accumulators = Partials(
            self._split, inputs.schema, self._order, partial(Scanner().bins, None)
        ).tallies
        sum_input_exprs = [
            f"{accumulator.number_sql} AS {quoted(prefix + accumulator.name)}"
            for accumulator in accumulators
            if accumulator.exact
        ]
        return inputs.selectExpr(*map(quoted, df.columns), *sum_input_exprs)

    def of(
        self, df: DataFrame, row_count: int | None = None, scanner: Scanner = Scanner()
    ) -> DataFrame:
        """Return the changelog: ``ORDER``, ``STEP``, ``SIGN`` and the result columns in the ``_row`` struct.

        ``df`` must have the table's columns and ``ORDER``, plus ``STEP`` and ``SIGN`` if it is a changelog.
        """
        inputs = self._statement.inputs(df, *self._order, *[SIGN] * self._retracts)
        if has_multi_row_arrivals := self._retracts or self._statement.multiplies_rows:
            row_count = scanner.keep(inputs).count()
        calls = {**self._split, _MEMBERS: COUNT_OF_ROWS}
        quantile_combiners = {distribution.name: F.max for distribution in self._ranked}
        partials = Partials(
            calls,
            inputs.schema,
            self._order,
            partial(scanner.bins, inputs),
            **quantile_combiners,
        )
        weighted_df = partials.weighed(inputs, SIGN if self._retracts else "1")
        for accumulator in (
            accumulator for accumulator in partials.tallies if accumulator.distinct
        ):
            weighted_df = self._once_per_value(
                weighted_df, accumulator, row_count, scanner.within(accumulator.name)
            )
        if ADDEND in weighted_df.columns and row_count:
            scanner.expect(
                row_count
                * (1 + sum(accumulator.distinct for accumulator in partials.tallies))
            )
        use_narrow_rows = (
            partials.rounded and not has_multi_row_arrivals and not self._ranked
        )
        partials_df = (
            weighted_df
            if use_narrow_rows
            else partials.of(
                weighted_df, *self._keys, *self._order, *[SIGN] * self._retracts
            )
        )
        slices = SlicePlan.plan(inputs, self._keys, [ORDER], row_count)
        if self._retracts:
            partials_df = self._with_live_extremes(
                partials_df, slices, partials, scanner
            )
        partials_df = union_by_name(
            partials_df,
            *[
                self._stamped_quantiles(inputs, slices, distribution, scanner)
                for distribution in self._ranked
            ],
        )
        if has_multi_row_arrivals or self._ranked:
            # An arrival has few partial rows, so a map-side combine would only add a sort of whole input splits.
            arrival_keys = [*self._keys, ORDER]
            partials_df = scanner.settle(
                partials.summarise(
                    partials_df.repartition(*arrival_keys), arrival_keys, ()
                )
            )
        scan = RunningSums(partials) if partials.rounded else partials
        changes = self._changes(scanner.running(partials_df, slices, scan), partials)
        return compute_net_changes(changes) if has_multi_row_arrivals else changes

    def _once_per_value(
        self,
        df: DataFrame,
        accumulator: AdditiveAccumulator,
        row_count: int | None,
        scanner: Scanner,
    ) -> DataFrame:
        """Apply DISTINCT by weighting only the rows that add a value to a group or remove its last occurrence.

        Without deletes, that is the value's first occurrence, which an aggregation finds. Its weight is added as an
        ``ADDEND`` row, so the input rows aren't shuffled. Only an exact sum needs the weight on the row holding the value.
        """
        distinct_keys = list(dict.fromkeys([*self._keys, *accumulator.arguments]))
        # Exclude zero-weight rows from the shuffle and the state.
        contributing_df = df.filter(f"{accumulator.weight} != 0").withColumn(
            "copies", F.col(accumulator.weight).cast("long")
        )
        if not self._retracts and not accumulator.exact:
            first_occurrences = contributing_df.groupBy(*distinct_keys).agg(
                F.min(ORDER).alias(ORDER), F.sum("copies").alias("copies")
            )
            unsplit_plan = SlicePlan(tuple(distinct_keys), (ORDER,))
            running_counts = scanner.running(
                scanner.keep(first_occurrences),
                unsplit_plan,
                sums("copies"),
                one_per_key=True,
            )
            new_values = scanner.settle(
                running_counts.filter("previous_copies IS NULL").select(
                    *distinct_keys, ORDER
                )
            )
            addends = new_values.withColumns(
                {accumulator.weight: F.lit(1), ADDEND: F.lit(True)}
            )
            return union_by_name(df.withColumn(accumulator.weight, F.lit(0)), addends)
        running_counts = scanner.running(
            contributing_df,
            SlicePlan.plan(contributing_df, distinct_keys, self._order, row_count),
            sums("copies"),
        )
        weight = F.expr("int(copies > 0) - int(coalesce(previous_copies, 0) > 0)")
        weighted_df = running_counts.withColumn(accumulator.weight, weight).select(
            *df.columns
        )
        return scanner.settle(
            union_by_name(
                weighted_df, df.filter(f"coalesce({accumulator.weight}, 0) = 0")
            )
        )

    def _with_live_extremes(
        self,
        partials_df: DataFrame,
        slices: SlicePlan,
        partials: Partials,
        scanner: Scanner,
    ) -> DataFrame:
        """Replace min/max inputs with the running extreme of unretracted values, versioned so ``max`` picks the latest."""
        step_slices = replace(
            slices,
            order=(ORDER, STEP),
            cuts=tuple((*boundary, 0) for boundary in slices.cuts),
        )
        versioned_dfs = []
        for name in partials.unsummed:
            live_values = scanner.within(name).live_values(
                partials_df.select(*self._keys, name, SIGN), self._keys, name, SIGN
            )
            extremes_df = compute_running_extremes(
                partials_df,
                step_slices,
                name,
                SIGN,
                partials.combiners[name] is F.max,
                live_values,
            )
            versioned_dfs.append(
                extremes_df.select(
                    *self._keys, ORDER, F.struct(ORDER, STEP, "best").alias(name)
                )
            )
            partials.combiners[name] = F.max
        return union_by_name(partials_df.drop(*partials.unsummed), *versioned_dfs)

    def _stamped_quantiles(
        self,
        df: DataFrame,
        slices: SlicePlan,
        distribution: Distribution,
        scanner: Scanner,
    ) -> DataFrame:
        """Return the percentiles after each arrival that adds or removes a value, versioned so ``max`` picks the latest."""
        change_exprs = [
            f"{distribution.value_sql} AS {VALUE}",
            f"bigint({SIGN if self._retracts else 1}) AS {COPIES}",
        ]
        changes = df.selectExpr(*self._keys, ORDER, *change_exprs).filter(
            F.isnotnull(VALUE)
        )
        live_values = scanner.within(distribution.name).live_values(
            changes.drop(ORDER), self._keys, VALUE, COPIES
        )
        quantiles_df = compute_running_quantiles(
            changes, slices, distribution.fractions, live_values, scanner
        )
        return quantiles_df.select(
            *self._keys, ORDER, F.struct(ORDER, QUANTILES).alias(distribution.name)
        )

    def _row(self, prefix: str) -> Column:
        """Return the group's result as a struct, or null if it has none."""
        exists_sql = (
            f"{prefix}{_MEMBERS} > 0"
            if self._statement.is_grouped
            else f"_{prefix}begun"
        )
        row = F.when(
            self._statement.passes(prefix), F.struct(*self._statement.outputs(prefix))
        )
        return F.when(F.expr(exists_sql), row)

    def _changes(self, running_df: DataFrame, partials: Partials) -> DataFrame:
        """Emit deletes and inserts. The state is exact, so each deleted row is bit-identical to the one inserted earlier."""
        had_rows = F.isnotnull(f"previous_{partials.tallies[0].name}_count")
        running_df = running_df.withColumns(
            {"_begun": F.lit(True), "_previous_begun": had_rows}
        )
        if self._retracts:
            versioned_columns = [
                prefix + name for prefix in self._shown for name in partials.unsummed
            ]
            running_df = running_df.withColumns(
                {name: F.col(f"{name}.best") for name in versioned_columns}
            )
        results = [
            (prefix, partials.results(prefix, is_rounded=True))
            for prefix in self._shown
        ]
        for distribution in self._ranked:
            results += [
                (
                    prefix,
                    distribution.results(F.col(prefix + distribution.name)[QUANTILES]),
                )
                for prefix in self._shown
            ]
        running_df = running_df.withColumns(
            {
                prefix + name: columns[name]
                for prefix, columns in results
                for name in columns
            }
        )
        before_after_df = running_df.select(
            ORDER, self._shown["previous_"].alias("_old"), self._shown[""].alias("_new")
        )
        changes_sql = f"""if(_old <=> _new, array(), array(
            named_struct('{STEP}', 1, '{SIGN}', -1, '_row', _old),
            named_struct('{STEP}', if(_old IS NULL, 1, 2), '{SIGN}', 1, '_row', _new)))"""
        return before_after_df.selectExpr(ORDER, f"inline({changes_sql})").filter(
            "_row IS NOT NULL"
        )
