"""Chunk PDF layout elements into sections that fit in a model's context."""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from priceproof.functions.python_values import per_value
from priceproof.functions.text import strip
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import skew_join, materialize_for_join
from priceproof.sources.folders import materialize

_SEPARATOR = "\n\n"
_SEPARATOR_LENGTH = len(_SEPARATOR)
_READING_ORDER = ["element_no", "piece_no"]
_PACKING_COLUMNS = ["pieces.length", "pieces.is_title", "n_own"]


@dataclass(frozen=True)
class SectionLimits:
    """Section size limits, in characters.

    A section never exceeds ``hard``, stops growing once it exceeds ``soft``, and is merged with the next
    if shorter than ``small``. ``block`` is how much of a file one task processes, and must be at least ``3 * hard``.
    """

    hard: int = 4000
    soft: int = 3800
    small: int = 2000
    block: int = 1 << 21


def split_into_sections(
    elements: DataFrame, limits: SectionLimits = SectionLimits()
) -> DataFrame:
    """Return one row per section of each file. Sections start at titles, and small ones are merged.

    Text over the hard limit is first split into pieces. Most files fit in a single block of pieces;
    larger files are processed as multiple blocks, which produces the same result.
    """
    text_pieces = regexp_extract_all(
        strip("text"), lit(f"(?s).{{1,{limits.hard}}}+"), 0
    )
    pieces = elements.select(
        "file_id",
        "element_no",
        "kind",
        posexplode(text_pieces).alias("piece_no", "piece"),
    ).selectExpr(
        "file_id",
        *_READING_ORDER,
        "piece",
        "length(piece) AS length",
        "piece_no = 0 AND kind <=> 'Title' AS is_title",
    )
    file_sizes = elements.groupBy("file_id").agg(
        F.sum(octet_length("text") + _SEPARATOR_LENGTH).alias("size")
    )
    large_files, metrics = materialize_for_join(
        file_sizes.filter(col("size") > limits.block), n=count("*")
    )
    blocks = (
        skew_join(pieces, large_files, ["file_id"], "left_anti")
        .groupBy("file_id")
        .agg(_collect_in_reading_order(), count("*").alias("n_own"))
        .selectExpr("*", "0 AS entry", "0 AS first_section_ix")
    )
    if metrics["n"]:
        blocks = blocks.unionByName(
            _split_into_chained_blocks(
                skew_join(pieces, large_files, ["file_id"], "left_semi"), limits
            )
        )

    def section_spans(
        lengths: list[int], is_title: list[bool], n_own: int, entry: int
    ) -> list[tuple[int, int]]:
        return list(_Block(lengths, is_title, n_own, limits).sections(entry))

    spans = per_value(section_spans, "array<struct<start: int, stop: int>>")(
        *_PACKING_COLUMNS, "entry"
    )
    section_pieces = expr(
        "transform(spans, span -> slice(pieces, span.start + 1, span.stop - span.start).piece)"
    )
    return (
        blocks.withColumn("spans", spans)
        .select(
            "file_id",
            "first_section_ix",
            posexplode(section_pieces).alias("position", "members"),
        )
        .withColumn("content", array_join("members", _SEPARATOR))
        .selectExpr(
            "file_id",
            "first_section_ix + position AS section_ix",
            "length(content) AS n_chars",
            "content",
        )
    )


def _collect_in_reading_order() -> Column:
    return sort_array(
        collect_list(struct(*_READING_ORDER, "length", "is_title", "piece"))
    ).alias("pieces")


def _split_into_chained_blocks(pieces: DataFrame, limits: SectionLimits) -> DataFrame:
    """Split large files into blocks, each with the starting piece (``entry``) and index of its first section.

    A block produces the sections that start within its ``n_own`` pieces, so it overlaps the start of
    the next block. Its entry point depends on all preceding blocks. Blocks therefore precompute the
    outcome of every possible entry point in parallel, and only those small results are folded per file.
    """
    window = SlicedWindow(["file_id"], _READING_ORDER)
    owner_block = f"offset DIV {limits.block}"
    overlap_block = (
        f"greatest(offset - {limits.hard + _SEPARATOR_LENGTH}, 0) DIV {limits.block}"
    )
    blocks = materialize(
        window.sum_before(
            window.slice(pieces), offset=col("length") + _SEPARATOR_LENGTH
        )
        .selectExpr(
            "*", f"explode(sequence({overlap_block}, {owner_block})) AS block_no"
        )
        .groupBy("file_id", "block_no")
        .agg(
            _collect_in_reading_order(),
            expr(f"count_if(block_no = {owner_block}) AS n_own"),
        )
    )

    def block_outcomes(
        lengths: list[int], is_title: list[bool], n_own: int
    ) -> list[tuple[int, int]]:
        return list(_Block(lengths, is_title, n_own, limits).outcomes())

    outcomes = per_value(
        block_outcomes, "array<struct<next_entry: int, n_sections: int>>"
    )(*_PACKING_COLUMNS)
    block_starts_sql = """posexplode(aggregate(
        in_order.outcomes,
        array(struct(0 AS entry, 0 AS first_section_ix)),
        (done, outcomes) -> array_append(done, struct(
            outcomes[element_at(done, -1).entry].next_entry AS entry,
            outcomes[element_at(done, -1).entry].n_sections + element_at(done, -1).first_section_ix AS first_section_ix
        )))) AS (block_no, start)"""
    block_starts = (
        blocks.withColumn("outcomes", outcomes)
        .groupBy("file_id")
        .agg(sort_array(collect_list(struct("block_no", "outcomes"))).alias("in_order"))
        .selectExpr("file_id", block_starts_sql)
    )
    return blocks.join(block_starts, ["file_id", "block_no"]).select(
        "file_id", "pieces", "n_own", "start.*"
    )


class _Block:
    """Computes section boundaries from the lengths of consecutive pieces."""

    def __init__(
        self,
        lengths: list[int],
        is_title: list[bool],
        n_own: int,
        limits: SectionLimits,
    ):
        self._offsets = [
            0,
            *accumulate(length + _SEPARATOR_LENGTH for length in lengths),
        ]
        self._titles = [
            position for position, flag in enumerate([*is_title, True]) if flag
        ]
        self._n_pieces = len(lengths)
        self._n_own = n_own
        self._limits = limits
        self._stops: dict[int, int] = {}

    def sections(self, start: int) -> Iterator[tuple[int, int]]:
        """Yield the (start, stop) span of each section in the block, beginning at piece ``start``."""
        while start < self._n_own:
            if start not in self._stops:
                self._stops[start] = self._stop_after_merging(start)
            yield start, self._stops[start]
            start = self._stops[start]

    def outcomes(self) -> Iterator[tuple[int, int]]:
        """Yield the next block's entry point and this block's section count for each possible entry point."""
        for entry in range(self._last_within(0, self._limits.hard) + 1):
            stops = [entry, *(stop for _, stop in self.sections(entry))]
            yield stops[-1] - self._n_own, len(stops) - 1

    def _last_within(self, start: int, max_chars: int) -> int:
        """Return the largest stop index that keeps a section beginning at ``start`` within ``max_chars``."""
        return (
            bisect_right(
                self._offsets, self._offsets[start] + max_chars + _SEPARATOR_LENGTH
            )
            - 1
        )

    def _next_break(self, start: int) -> int:
        next_title = self._titles[bisect_right(self._titles, start)]
        soft_stop = self._last_within(start, self._limits.soft) + 1
        return min(next_title, soft_stop, self._last_within(start, self._limits.hard))

    def _stop_after_merging(self, start: int) -> int:
        max_small_stop = min(
            self._last_within(start, self._limits.small - 1), self._n_pieces - 1
        )
        hard_stop = self._last_within(start, self._limits.hard)
        stop = self._next_break(start)
        while (
            stop <= max_small_stop
            and (merged_stop := self._next_break(stop)) <= hard_stop
        ):
            stop = merged_stop
        return stop
