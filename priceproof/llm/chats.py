"""Deduplicate logged conversations and render them as training text, using only Spark expressions.

Chat logs store a snapshot of the whole conversation per request, so the first turns of a long
conversation are logged many times. A conversation is dropped if it is a prefix of a longer one.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from priceproof.llm.documents import materialize_join_side
from priceproof.operators.ordered import SlicedWindow
from priceproof.sources.folders import materialize

_MAX_TURN = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_TURN_WINDOW = SlicedWindow(["conv_id"], ["turn", "digest"])
# Each conversation is hashed in parallel, in slices of 2 ** _SLICE_BITS turn numbers.
_SLICE_BITS = 10
# A prefix hash is one sum of signed values per lane. The values are narrow so that the sums fit in 64 bits.
_HASH_LANES = ("lane_0", "lane_1", "lane_2")
_LANE_BITS = 36


class ChatTemplate(NamedTuple):
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def collapse_snapshots(
    log: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the maximal conversations in a ``log`` of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering. Among
    duplicates, the lowest ``conv_id`` is kept and ``n_copies`` counts them. All branches of a shared prefix are kept.

    Returns ``conv_id``, ``n_turns``, ``n_copies``, ``part``, the rendered ``text`` and its ``loss_spans``: the
    end-exclusive code point ranges of the trained role's texts, including the closing marker. Conversations
    longer than ``part_turns`` turns are split into parts, numbered from 0, that concatenate to the full text.
    Markers inside a role or text are escaped with a space after their first character to prevent turn injection.

    Null text is treated as empty and a null role as "unknown". Null turn numbers sort last, ties are
    broken by the MD5 digest of the content, and duplicate rows count once. Turns with a null
    ``conv_id`` are dropped. Other columns are ignored. Empty input produces empty output.
    """
    turns = _prepare_turns(log)
    prefixes = materialize(_rolling_prefix_hashes(turns))
    part_numbers = sequence(
        lit(0), floor((col("n_turns") - 1) / part_turns).cast("int")
    )
    retained_parts = _maximal_conversations(prefixes).withColumn(
        "part", explode(part_numbers)
    )

    later_part_positions = prefixes.filter(col("position") >= part_turns).select(
        *_TURN_KEY, "position"
    )
    parts = (
        turns.join(materialize_join_side(later_part_positions), _TURN_KEY, "left")
        .withColumn("part", floor(zeroifnull("position") / part_turns).cast("int"))
        .drop("position", "digest")
        .join(retained_parts, ["conv_id", "part"])
        .groupBy("conv_id", "n_turns", "n_copies", "part")
        .agg(
            sort_array(
                collect_set(struct("turn", _turn_digest(), "role", "text"))
            ).alias("turns")
        )
    )
    return _render(parts, template)


def _turn_digest() -> Column:
    return unhex(md5(concat_ws(":", length("role"), "role", "text"))).alias("digest")


def _prepare_turns(log: DataFrame) -> DataFrame:
    normalized = log.filter("conv_id IS NOT NULL").select(
        col("conv_id").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return normalized.select("*", _turn_digest())


def _rolling_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``position`` and the hash of its preceding turns in the ``_HASH_LANES`` columns.

    A prefix hash is the sum of its turns' ``_positional_hashes``. Extending it takes one addition, and
    slices of a conversation can be summed independently.
    """
    turn_keys = turns.select(
        *_TURN_KEY, shiftright("turn", _SLICE_BITS).alias("slice_no")
    )
    indexed_turns = _TURN_WINDOW.sum_before(
        turn_keys.repartition("conv_id", "slice_no").distinct(), position=lit(1)
    )
    return _TURN_WINDOW.sum_before(indexed_turns, **_positional_hashes()).select(
        *_TURN_KEY, "position", *_HASH_LANES
    )


def _positional_hashes() -> dict[str, Column]:
    """Return one independent hash of a turn's position and digest per lane."""
    return {
        lane: shiftright(xxhash64(lit(lane), "position", "digest"), 64 - _LANE_BITS)
        for lane in _HASH_LANES
    }


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    lane_sums = (
        F.sum(turn_hash).alias(lane) for lane, turn_hash in _positional_hashes().items()
    )
    conv_hashes = prefixes.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *lane_sums
    )
    deduplicated = conv_hashes.groupBy("n_turns", *_HASH_LANES).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("position > 0")
        .selectExpr("position AS n_turns", *_HASH_LANES)
        .distinct()
    )
    return deduplicated.join(proper_prefixes, ["n_turns", *_HASH_LANES], "anti").drop(
        *_HASH_LANES
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    markers = "|".join(
        re.escape(marker) for marker in (template.opening, template.closing) if marker
    )

    def escape_markers(text: Column) -> Column:
        return regexp_replace(text, f"(?s)(?={markers}).", "$0 ") if markers else text

    def format_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(template.opening), escape_markers(turn["role"]), lit("\n")
            ).alias("head"),
            concat(escape_markers(turn["text"]), lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span = when(turn["trained"], struct(start.alias("start"), end.alias("end")))
        return struct(
            (end + 1).alias("length"), concat(acc["spans"], array(span)).alias("spans")
        )

    initial_acc = expr(
        "named_struct('length', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>))"
    )
    lines = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return (
        parts.withColumn("turns", transform("turns", format_turn))
        .withColumn("text", concat_ws("", lines))
        .withColumn(
            "loss_spans",
            array_compact(aggregate("turns", initial_acc, add_span)["spans"]),
        )
        .drop("turns")
    )
