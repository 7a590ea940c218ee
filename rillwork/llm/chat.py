"""Render chat logs for training, dropping conversations that are prefixes of longer ones.

A service that logs the whole conversation after every turn also stores all of its prefixes. Each
turn gets a cumulative hash of the conversation so far. A conversation whose final hash matches an
earlier hash of another one is a prefix, and an anti-join removes it without pairwise comparisons.

Deduplication uses only digests, and long conversations are split into slices that carry running
state forward. Texts are then shuffled once, by turn, so no task ever holds a whole conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.layout import bitmap_semi_join, salted_join, stored
from rillwork.operators.scans import TotalsScan, running, sums
from rillwork.plans.slices import SlicePlan

_DIGEST_BYTES = 16
_HASH_COLUMNS = ("hash_a", "hash_b")
_TURN_KEY_COLUMNS = ("conv_id", "turn", "digest")
_SORT_COLUMNS = ("turn", "role_start", "tie")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text, and the role to train on. Defaults to ChatML.

    Any ``markers`` inside a turn are escaped with a space after the first character, so text cannot inject a turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learnt_role: str = "assistant"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def opening(self, role: Column) -> Column:
        escaped_role = F.replace(
            self._defused(role), F.lit(self.after_role), F.lit(" ")
        )
        return F.concat(F.lit(self.before_role), escaped_role, F.lit(self.after_role))

    def rendered(self, role: Column, text: Column) -> Column:
        return F.concat(self.opening(role), self._defused(text), F.lit(self.after_text))

    def _defused(self, text: Column) -> Column:
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def _normalize_turns(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.hex(role), F.lit(":"), text), 256))
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.substring(digest, 1, _DIGEST_BYTES).alias("digest"),
        role.alias("role"),
        template.rendered(role, text).alias("text"),
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its 1-based ``position``, end offset (``stop``) and cumulative prefix hashes."""
    turn_sizes = stored(
        turns.select(
            *_TURN_KEY_COLUMNS, "role", F.length("text").cast("long").alias("stop")
        ).distinct(),
        "turns",
    )
    role_prefix = F.conv(F.rpad(F.hex("role"), 14, "0"), 16, 10).cast("long")
    turn_sizes = turn_sizes.withColumns(
        {
            "role_start": role_prefix,
            "tie": F.xxhash64("digest"),
            "position": F.expr("1L"),
        }
    )
    slice_plan = SlicePlan.plan(turn_sizes, ["conv_id"], _SORT_COLUMNS)
    turn_hashes = running(turn_sizes, slice_plan, sums("position", "stop")).withColumns(
        {name: _turn_hash(name) for name in _HASH_COLUMNS}
    )
    turn_hashes = (
        stored(turn_hashes.select(*turn_sizes.columns, *_HASH_COLUMNS), "turn-terms")
        if slice_plan.cuts
        else turn_hashes
    )
    prefix_hashes = running(
        turn_hashes, slice_plan, TotalsScan(**dict.fromkeys(_HASH_COLUMNS, F.bit_xor))
    )
    return stored(
        prefix_hashes.select(
            *_TURN_KEY_COLUMNS, "role", "position", "stop", *_HASH_COLUMNS
        ),
        "turn-hashes",
    )


def _find_maximal_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Return the smallest id and copy count of each distinct conversation that is not a prefix of a longer one."""
    last_turn = F.max(F.struct("position", *_HASH_COLUMNS)).alias("last")
    final_hashes = (
        prefix_hashes.groupBy("conv_id").agg(last_turn).select("conv_id", "last.*")
    )
    deduplicated = final_hashes.groupBy("position", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    # XORing a turn's own hash out of its cumulative hash gives the hash of the preceding prefix.
    previous_hashes = [
        F.col(name).bitwiseXOR(_turn_hash(name)).alias(name) for name in _HASH_COLUMNS
    ]
    proper_prefixes = prefix_hashes.filter("position > 1").select(
        *previous_hashes, (F.col("position") - 1).alias("position")
    )
    maximal = deduplicated.join(
        proper_prefixes.distinct(), ["position", *_HASH_COLUMNS], "anti"
    )
    return maximal.select("conv_id", F.col("position").alias("n_turns"), "copies")


def _turn_hash(name: str) -> Column:
    return F.xxhash64(F.lit(name), "position", "digest")


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn, regardless of conversation length: ``conv_id``, the turn's 1-based
    ``position``, the conversation's ``n_turns`` and number of identical ``copies``, the ``role``, the
    rendered ``text``, its ``start`` offset in the rendered conversation, and the training span
    (``learnt``), if any. Offsets are 0-based and count code points. Turns are equal if their role and
    text match, regardless of turn number, and prefixes are compared by 128-bit hashes.

    A null role becomes ``unknown``, a null text is treated as empty and a null turn sorts last. Ties on
    turn number are broken by the first seven bytes of the role, then by a hash. Long texts are not
    truncated. Duplicate rows count once, rows with a null id are dropped, and other columns are ignored
    regardless of their names. Empty input returns no rows.
    """
    turns = _normalize_turns(conversations, template)
    prefix_hashes = _with_prefix_hashes(turns)
    maximal = stored(
        _find_maximal_conversations(prefix_hashes), "maximal-conversations"
    )
    turn_positions = bitmap_semi_join(
        prefix_hashes.drop(*_HASH_COLUMNS), maximal, "conv_id"
    )
    turn_positions = salted_join(
        turn_positions,
        maximal,
        "conv_id",
        ["position"],
        weights=maximal.select("conv_id", "n_turns"),
    )
    texts = bitmap_semi_join(turns.drop("role"), maximal, "conv_id").dropDuplicates(
        list(_TURN_KEY_COLUMNS)
    )
    start = F.col("stop") - F.length("text")
    span = F.struct(
        (start + F.length(template.opening(F.col("role")))).alias("start"), "stop"
    )
    training_span = F.when(F.col("role") == template.learnt_role, span)
    return texts.join(turn_positions, list(_TURN_KEY_COLUMNS)).select(
        "conv_id",
        "position",
        "n_turns",
        "copies",
        "role",
        "text",
        start.alias("start"),
        training_span.alias("learnt"),
    )
