"""Micro-batch ingestion: assign line ids, quarantine invalid lines and deduplicate redelivered messages."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.operators import offsets
from rillwork.operators.parsing import (
    STATUS_OK,
    InvalidLineError,
    accepted,
    check_lines,
    rejected,
)
from rillwork.sources.lines import BLOCK_END_COL, has_line_ids, assign_line_ids
from rillwork.sources.topics import Subscription
from rillwork.streaming.keyed import load_prior_state
from rillwork.streaming.reorder import OVERDUE_TABLE, ReorderBuffer
from rillwork.streaming.runner import MicroBatch

_log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected"


def _assign_batch_line_ids(
    batch: MicroBatch, lines_df: DataFrame, mark_ends: bool = False
) -> DataFrame:
    return assign_line_ids(lines_df, batch.marks.get("reached", 0), mark_ends)


def ingest_lines(
    batch: MicroBatch, lines_df: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return the batch's lines with ids. If ``ordered``, require existing ids to follow those of earlier batches."""
    numbered_df = (
        lines_df
        if has_line_ids(lines_df)
        else batch.keep(_assign_batch_line_ids(batch, lines_df))
    )
    if ordered or not has_line_ids(lines_df):
        batch.measure(numbered_df, "line_id")
    return numbered_df


def ingest_readings(
    batch: MicroBatch,
    lines_df: DataFrame,
    strict: bool,
    ordered: bool = True,
    reorder_buffer: ReorderBuffer | None = None,
    predicate: Column | None = None,
) -> tuple[DataFrame, int | None]:
    """Parse the batch's lines and return the valid readings and their count.

    Invalid lines are written to the job's ``rejected`` table. In ``strict`` mode the first one fails
    the job instead, before any of its batch is written. With a ``reorder_buffer``, input files may
    overlap; only the readings released by the buffer are returned, and the count is None.

    Jobs that don't depend on order can filter the readings with ``predicate``; the count is then also None.
    All lines are still validated, but non-matching valid lines are dropped before the batch is cached.
    """
    if predicate is not None and (ordered or reorder_buffer):
        raise ValueError("the order of lines can't be followed once some are dropped")
    if reorder_buffer:
        lines_df = reorder_buffer.judged(batch, batch.keep(lines_df))
        ordered = False
    parsed_df = check_lines(
        _assign_batch_line_ids(batch, lines_df, mark_ends=predicate is not None)
    )
    is_invalid = F.col("status") != STATUS_OK
    if predicate is not None:
        # Keep the last line of each block, because the next batch's ids continue from the highest one.
        is_block_end = F.lit(False) if has_line_ids(lines_df) else F.col(BLOCK_END_COL)
        # Filter with a generator, because Catalyst would duplicate the parsing expressions in a regular filter.
        parsed_df = parsed_df.select(
            F.inline(
                F.when(is_invalid | predicate | is_block_end, F.array(F.struct("*")))
            )
        ).drop(BLOCK_END_COL)
    # Only rejected lines need their raw text and file name, so null these out for valid lines before caching.
    parsed_df = batch.keep(
        parsed_df.withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in ("file_name", "line")}
        )
    )
    metrics = batch.measure(
        parsed_df,
        "line_id" if ordered or not has_line_ids(lines_df) else None,
        bad=F.count_if(is_invalid),
        first_bad=F.min(F.when(is_invalid, F.col("line_id"))),
    )
    if strict and metrics["bad"]:
        invalid_row = parsed_df.filter(F.col("line_id") == metrics["first_bad"]).first()
        raise InvalidLineError(
            f"line {invalid_row.line_id} of {invalid_row.file_name} is invalid ({invalid_row.status}): {invalid_row.line!r}"
        )
    if metrics["bad"]:
        _log.info("%s: %d lines are rejected", batch.job.folder.path, metrics["bad"])
    batch.append(
        batch.job.table(REJECTED_TABLE), rejected(parsed_df).drop(OVERDUE_TABLE)
    )
    if reorder_buffer:
        return (
            reorder_buffer.released(
                batch, accepted(parsed_df, "line_id", OVERDUE_TABLE)
            ),
            None,
        )
    if predicate is not None:
        return accepted(parsed_df, "line_id").filter(predicate), None
    return accepted(parsed_df, "line_id"), metrics["rows"] - metrics["bad"]


def ingest_messages(
    batch: MicroBatch, subscription: Subscription, records_df: DataFrame
) -> DataFrame:
    """Return ``(partition_no, msg_offset, msg_value)`` for the batch's messages, deduplicated across batches."""
    records_df = records_df.select(*offsets.POSITION_COLUMNS, "msg_value")
    if not subscription.redelivers:
        return batch.keep(records_df)
    state_table = batch.job.keyed_state("offsets", offsets.BLOCK_COLUMNS)
    seen_offsets_df = load_prior_state(
        batch, state_table, offsets.to_offset_blocks(records_df)
    )
    batch.upsert(state_table, offsets.merge_seen_offsets(records_df, seen_offsets_df))
    return offsets.deduplicate_messages(records_df, seen_offsets_df)
