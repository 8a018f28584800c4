"""Convert chat logs to training text, dropping conversations that are a prefix of another.

A service that logs the full history with each request records every conversation as a series of growing snapshots.
Each turn gets a rolling 128-bit hash of the conversation so far. A conversation is such a snapshot if its final hash
matches a proper prefix of another. Deduplication uses only the hashes; the text is shuffled once, for rendering.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialise
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import add_running_totals

TURNS_PER_PART = 1024
DEFAULT_ROLE = "unknown"
MAX_TURN = 2**63 - 1
HASH_COLUMNS = ("low", "high")
TURN_ORDER = ["turn", *HASH_COLUMNS]
PART_KEY = ["conv_id", "section", "slice"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``after_role``, text, ``end``, ``after_turn``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (conv_id, turn, role, text), using only DataFrame functions.

    Conversations are compared by their ordered roles and texts, not by turn numbers. Among duplicates, the smallest
    ``conv_id`` is kept. Returns ``conv_id``, ``n_turns``, ``n_copies`` (the number of times it was logged), ``text``
    and ``trained_spans``: the half-open character ranges of the trained role's messages, including the end marker.
    Markers inside a role or text are replaced with a space to prevent turn injection.

    Text is never truncated. A conversation produces one row per ``turns_per_part`` turn numbers, or more if that range
    has more than ``turns_per_part`` input rows. ``first_turn`` is the number of preceding turns and orders the rows.

    Roles are trimmed and lowercased; null or blank roles become "unknown". Null text is treated as empty, null turns
    sort last, and rows with a null ``conv_id`` are dropped. Duplicate rows count once; distinct rows that share a turn
    number are all kept, ordered by hash. Other columns are ignored, and empty input returns an empty result.
    """
    turns = _assign_parts(_normalise_turns(turns), turns_per_part)
    prefixes = _compute_prefix_hashes(turns.select(*PART_KEY, *TURN_ORDER).distinct())
    part_starts = prefixes.groupBy(*PART_KEY).agg(
        (F.min("position") - 1).alias("first_turn")
    )
    maximal_parts = materialise(
        lookup(
            part_starts, _find_maximal_conversations(prefixes), ["conv_id"], how="inner"
        )
    )
    parts = turns.groupBy(*PART_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*TURN_ORDER, "role", "text"))).alias(
            "turns"
        )
    )
    return _render_parts(parts.join(maximal_parts, PART_KEY), template)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce(
        F.nullif(F.lower(F.trim(F.col("role").cast("string"))), F.lit("")),
        F.lit(DEFAULT_ROLE),
    )
    normalised = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN)).alias("turn"),
        role.alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return normalised.withColumns(
        {
            hash_col: F.xxhash64(F.lit(hash_col), "role", "text")
            for hash_col in HASH_COLUMNS
        }
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign turns to parts of bounded size, preserving turn order.

    A part is a range of turn numbers, its ``section``. If tied turn numbers make a section too large, each number gets
    its own section, which is split into ``slice``s by the leading bits of the hash.
    """
    turns = turns.withColumn("section", F.col("turn") - F.col("turn") % turns_per_part)
    sizes = turns.groupBy("conv_id", "section").agg(
        F.count_distinct("turn", "low").alias("size")
    )
    shift = 64 - F.ceil(F.log2(F.col("size") / turns_per_part)).cast("int")
    oversized = materialise(
        sizes.where(F.col("size") > turns_per_part).select(
            "conv_id", "section", shift.alias("shift")
        )
    )
    return lookup(
        turns, oversized, ["conv_id", "section"], salt_by=["turn", "low"]
    ).withColumns(
        {
            "section": F.nvl2("shift", "turn", "section"),
            "slice": F.expr("coalesce(shiftright(low, shift), 0)"),
        }
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``position``, its conversation's ``n_turns``, and the ``prefix`` hash through that turn."""
    numbered = add_running_totals(
        turns.withColumn("one", F.lit(1)), ["one"], TURN_ORDER, ["conv_id"]
    ).select(
        *PART_KEY,
        F.col("running_one").alias("position"),
        F.col("overall_one").alias("n_turns"),
        *(
            F.xxhash64("running_one", hash_col).cast("decimal(20,0)").alias(hash_col)
            for hash_col in HASH_COLUMNS
        ),
    )
    rolling_hashes = add_running_totals(
        numbered, HASH_COLUMNS, ["position"], ["conv_id"]
    )
    prefix = F.struct("position", *(f"running_{hash_col}" for hash_col in HASH_COLUMNS))
    return rolling_hashes.select(
        *PART_KEY, "position", "n_turns", prefix.alias("prefix")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of another. The join key is unique on both sides."""
    by_final_hash = prefixes.where("position = n_turns").groupBy("prefix")
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.where("position < n_turns")
        .groupBy("prefix")
        .agg(F.count("*").alias("n_longer"))
    )
    maximal = deduplicated.join(proper_prefixes, "prefix", "anti")
    return maximal.select(
        "conv_id", F.col("prefix.position").alias("n_turns"), "n_copies"
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    marker_pattern = "|".join(
        re.escape(marker) for marker in (template.start, template.end) if marker.strip()
    )

    def sanitise(value: Column) -> Column:
        return F.regexp_replace(value, marker_pattern, " ") if marker_pattern else value

    def format_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.start),
                sanitise(turn["role"]),
                F.lit(template.after_role),
            ).alias("header"),
            F.concat(sanitise(turn["text"]), F.lit(template.end)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.after_turn)).alias("at"), spans.alias("spans")
        )

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<at:long, spans:array<struct<start:long, end:long>>>"
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.after_turn)),
    )
    return parts.withColumn("turns", F.transform("turns", format_turn)).select(
        "conv_id",
        "first_turn",
        "n_turns",
        "n_copies",
        F.array_join(rendered, "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
