"""Parse fixed-width plain-text tables whose columns are separated only by spaces.

Column boundaries are inferred from the positions that are blank in every line of a table, so empty cells do not
shift other cells and a single space does not split a name. Everything is implemented as row-level expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from priceproof.functions.arrays import let
from priceproof.functions.text import WHITE_SPACE, strip
from priceproof.operators.grids import extract_grid_listings

_COLUMN_GAP = "  "
# A separator line across a table or below its header.
_HORIZONTAL_RULE = r"[ \t]*+[-=_*~]{3}[-=_*~ \t]*+\r?(?:\n|\z)"
# Matches from the start of a line through a numeric cell in any column but the first.
_UP_TO_AMOUNT = r"[^\n]*?(?:\S {2,}+|\| *+)[-$]*+[0-9][0-9.,]*+(?![^\s|])"


def extract_aligned_listings(reports: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Extract listings from the fixed-width grids in each ``text``, with their ``line_ix`` and ``col_ix`` positions."""
    grids = reports.select(*keep_cols, inline(parse_aligned_grids("text")))
    return extract_grid_listings(grids, [*keep_cols, "first_line"]).selectExpr(
        *keep_cols,
        "first_line + row_ix AS line_ix",
        "col_ix",
        "listing_key",
        "price_date",
        "prices",
    )


def parse_aligned_grids(text: Column | str) -> Column:
    """Parse the fixed-width grids in a text, each with its zero-based ``first_line`` number.

    A grid starts at a line with two consecutive interior spaces and ends at the next blank line. The preceding
    line is used as the table name.
    """

    def parse_grid(lines: Column, _: Column, grid_start: Column, end: Column) -> Column:
        name = get(lines, grid_start - 1)
        rows = let(F.slice(lines, grid_start + 1, end - grid_start), _split_fixed_width)
        return when(
            grid_start < end,
            struct(
                grid_start.alias("first_line"),
                name.alias("table_name"),
                rows.alias("rows"),
            ),
        )

    return array_compact(_map_paragraphs(text, parse_grid))


def insert_column_delimiters(text: Column | str) -> Column:
    """Insert " | " between the cells of each fixed-width grid so that ``parse_text_grids`` can read it.

    Horizontal rules are removed. Paragraphs that already contain pipes are skipped, so a text can mix both formats.
    """

    def delimit_paragraph(
        lines: Column, start: Column, grid_start: Column, end: Column
    ) -> Column:
        grid_lines = F.slice(lines, grid_start + 1, end - grid_start)
        has_pipes = exists(
            F.slice(lines, start + 1, end - start), lambda line: line.contains("|")
        )
        rows = transform(
            let(grid_lines, _split_fixed_width), lambda cells: array_join(cells, " | ")
        )
        delimited = when(has_pipes, grid_lines).otherwise(rows)
        return concat(
            F.slice(lines, start + 1, grid_start - start),
            delimited,
            F.slice(lines, end + 1, 1),
        )

    return array_join(
        flatten(_map_paragraphs(_remove_horizontal_rules(text), delimit_paragraph)),
        "\n",
    )


def _remove_horizontal_rules(text: Column | str) -> Column:
    """Remove horizontal rules, which hide column gaps and separate a table from its name.

    A rule between a line with amounts and a line without marks the end of a table and is replaced by a blank line.
    """
    closing_rule = (
        rf"(?dm)^((?={_UP_TO_AMOUNT})[^\n]*+\n){_HORIZONTAL_RULE}(?!{_UP_TO_AMOUNT})"
    )
    return regexp_replace(
        regexp_replace(text, closing_rule, "$1\n"), f"(?dm)^{_HORIZONTAL_RULE}", ""
    )


def _map_paragraphs(
    text: Column | str, func: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply ``func(lines, start, grid_start, end)`` to each blank-line-delimited paragraph, passing all of the lines."""

    def map_lines(lines: Column) -> Column:
        def map_paragraph(start: Column, end: Column) -> Column:
            aligned_ixs = F.filter(
                sequence(start, end),
                lambda i: strip(get(lines, i)).contains(_COLUMN_GAP),
            )
            return let(
                coalesce(get(aligned_ixs, 0), end),
                lambda grid_start: func(lines, start, grid_start, end),
            )

        def map_ranges(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, i: map_paragraph(zeroifnull(get(ends, i - 1) + 1), end),
            )

        line_ixs = sequence(lit(0), array_size(lines))
        return let(
            F.filter(line_ixs, lambda i: coalesce(strip(get(lines, i)), lit("")) == ""),
            map_ranges,
        )

    return let(split(text, r"\r?\n"), map_lines)


def _split_fixed_width(lines: Column) -> Column:
    """Split lines into trimmed cells. A column starts after each run of two or more positions blank in every line."""

    def filter_blank_positions(positions: Column, line: Column) -> Column:
        return F.filter(
            positions,
            lambda pos: (pos < 1)
            | lit(WHITE_SPACE).contains(substr(line, pos, lit(1))),
        )

    def find_column_starts(blanks: Column) -> Column:
        gap_ends = F.filter(
            blanks,
            lambda pos, i: (get(blanks, i - 1) == pos - 1)
            & (get(blanks, i + 1) > pos + 1),
        )
        return transform(gap_ends, lambda pos: pos + 1)

    def split_lines(starts: Column) -> Column:
        def extract_cell(line: Column, start: Column, i: Column) -> Column:
            return strip(
                substr(line, start, coalesce(get(starts, i + 1) - start, length(line)))
            )

        return transform(
            lines,
            lambda line: transform(
                starts, lambda start, i: extract_cell(line, start, i)
            ),
        )

    # Pad both sides so the outer columns need no special handling. After a few lines, only the gaps remain to check.
    positions = sequence(lit(-1), array_max(transform(lines, length)) + 1)
    return let(
        aggregate(lines, positions, filter_blank_positions, find_column_starts),
        split_lines,
    )
