"""Detect side-by-side tables in a PDF and match tables to their captions.

Both steps operate on lines from ``pdf_layout``, whose ``cells`` have a ``left`` and a ``right`` edge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    exists,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from priceproof.functions.arrays import let

_AMOUNT_PATTERN = r"\A[-$]*[0-9][0-9.,]*\z"
# Tolerance in ems for treating two edges as aligned.
_EDGE_EMS = 2
# Gap threshold in ems, wider than any word spacing within a caption.
_CAPTION_GAP_EMS = 4
# Matches remarks above a table that are not captions: bracketed text, sentences, and unit or source notes.
_REMARK_PATTERN = r"(?i)\A[(\[].*[)\]]\z|\A(?:\S+ ){3}.*[.!?]\z|\A(?:\$|(?:(?:all )?prices|in|usd|dollars|cents|source|note)\b)"


def has_amount(cells: Column) -> Column:
    """Return whether any cell is a plain number, which distinguishes a data row from a header."""
    return exists(cells["text"], lambda text: text.rlike(_AMOUNT_PATTERN))


def split_panels(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Split lines that span side-by-side tables, adding each part's ``panel`` and reading-order key ``place``.

    Panel boundaries are detected in header rows. A boundary also splits the captions directly above, and applies to
    later lines until one crosses it or another header ignores it. Within that band, panels are read left to right.
    """
    line_window = Window.partitionBy(*file_keys, "is_footer").orderBy(
        "page_no", "baseline"
    )
    cells = col("cells")
    tolerance = col("size") * _EDGE_EMS
    is_text_only = ~has_amount(cells) & ~col("text").contains("|")

    def crosses_boundary(boundaries: Column) -> Column:
        def is_inside_cell(x: Column) -> Column:
            return exists(
                cells,
                lambda cell: x.between(
                    cell["left"] + tolerance, cell["right"] - tolerance
                ),
            )

        return exists(boundaries, is_inside_cell)

    next_boundaries = col("borders_below")
    is_caption_line = (
        is_text_only
        & (size(cells) <= size(next_boundaries) + 1)
        & ~crosses_boundary(next_boundaries)
    )
    spans_boundary = exists(
        "carried", lambda x: x.between(cells[1]["left"], element_at(cells, -1)["left"])
    )
    is_wide_header = when(
        is_text_only & (size(cells) > 2) & ~col("text").rlike("[0-9]"), spans_boundary
    ).otherwise(False)
    ends_band = isnull("shown") & (crosses_boundary(col("carried")) | is_wide_header)
    boundary_window = Window.partitionBy(*file_keys, "is_footer", "n_shown").orderBy(
        "page_no", "baseline"
    )
    n_boundaries = size("borders")
    line_position = struct("page_no", "baseline")
    with_bands = (
        lines.withColumns(
            {
                "above": lag(cells).over(line_window),
                "below": lead(cells).over(line_window),
            }
        )
        .withColumn("own", _find_panel_boundaries(is_text_only))
        .withColumn("borders_below", lead("own").over(line_window))
        .withColumn(
            "shown",
            when(size("own") > 0, col("own")).when(
                (size(next_boundaries) > 0) & is_caption_line, next_boundaries
            ),
        )
        .withColumns(
            {
                "carried": last("shown", ignorenulls=True).over(line_window),
                "n_shown": count("shown").over(line_window),
            }
        )
        .withColumn("ends_band", ends_band)
        .withColumn(
            "borders",
            when(~bool_or("ends_band").over(boundary_window), col("carried")).otherwise(
                array()
            ),
        )
        .withColumn(
            "starts_band", ~lag(n_boundaries).over(line_window).eqNullSafe(n_boundaries)
        )
        .withColumn(
            "band",
            last(when(col("starts_band"), line_position), ignorenulls=True).over(
                line_window
            ),
        )
    )

    def get_panel_cells(panel_ix: Column) -> Column:
        return F.filter(
            cells,
            lambda cell: size(F.filter("borders", lambda x: x <= cell["left"]))
            == panel_ix,
        )

    parts = posexplode(
        transform(sequence(lit(0), n_boundaries), get_panel_cells)
    ).alias("column", "part")
    top_position = when(n_boundaries > 0, col("band")).otherwise(line_position)
    return (
        with_bands.select("*", parts)
        .filter("size(part) > 0")
        .select(
            *(*file_keys, "body_size", "is_footer"),
            col("part").alias("cells"),
            array_max("part.size").alias("size"),
            array_join("part.text", " ").alias("text"),
            struct("band", "column").alias("panel"),
            struct(top_position.alias("top"), "column", "page_no", "baseline").alias(
                "place"
            ),
        )
    )


def _find_panel_boundaries(is_text_only: Column) -> Column:
    """Return the x coordinates in a line where another table starts.

    A table starts where one pipe-delimited run follows another, or where a header repeats its first cell. One also
    starts under a separate caption if labels follow below; amounts there would indicate a multi-level header instead.
    """
    cells, font_size = col("cells"), col("size")

    def find_left_aligned(cell: Column, cells_col: str) -> Column:
        return F.filter(
            cells_col,
            lambda other: F.abs(other["left"] - cell["left"]) <= font_size * _EDGE_EMS,
        )

    def get_boundary(cell: Column, ix: Column) -> Column:
        prev_cell = get(cells, ix - 1)
        starts_pipe_run = prev_cell["text"].contains("|") & cell["text"].contains("|")
        starts_pipe_run &= prev_cell["text"].endswith("|") == cell["text"].startswith(
            "|"
        )
        has_caption = (size("above") * 2 <= size(cells)) & ~has_amount(
            find_left_aligned(cell, "below")
        )
        has_caption &= (
            least(
                *(
                    size(find_left_aligned(start_cell, "above"))
                    for start_cell in (cells[0], cell)
                )
            )
            > 0
        )
        is_start_candidate = (cell["text"] == cells[0]["text"]) | has_caption
        starts_header = (
            is_text_only & ix.between(2, size(cells) - 2) & is_start_candidate
        )
        margin = greatest(
            least((cell["left"] - prev_cell["right"]) / 2, font_size * _EDGE_EMS),
            font_size / 2,
        )
        return when(starts_pipe_run | starts_header, cell["left"] - margin)

    return array_compact(transform(cells, get_boundary))


def find_table_captions(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Find the ``caption`` of each table ``block``: the nearest horizontally overlapping text above, in any font size.

    Lines are split into candidates at wide gaps, and the leftmost wins ties. Remarks in the body font are skipped.
    Candidates come from the table's page and the previous page; if none matches, the last preceding title is used.
    """
    is_title = col("kind") == "Title"
    line_position = struct("place.page_no", "place.baseline").alias("height")
    last_title = last(when(is_title, col("text")), ignorenulls=True).over(
        Window.partitionBy(*file_keys).orderBy("place")
    )
    tables = lines.withColumn("title", last_title).filter("kind = 'Table' AND starts")
    candidates = (
        lines.filter("kind IN ('Title', 'Text')")
        .select(
            *file_keys, "kind", line_position, inline(_split_on_wide_gaps(col("cells")))
        )
        .filter(is_title | ~col("text").rlike(_REMARK_PATTERN))
        .select(
            *file_keys,
            struct(
                "height", (-col("left")).alias("lead"), "left", "right", "text"
            ).alias("offer"),
        )
        .withColumn(
            "page_no",
            expr("explode(array(offer.height.page_no, offer.height.page_no + 1))"),
        )
    )
    is_above_table = expr(
        "offer.height < height AND offer.left < right AND left < offer.right"
    )
    return (
        tables.select(
            *file_keys,
            "place.page_no",
            "kind",
            "block",
            "title",
            line_position,
            "left",
            "right",
        )
        .join(candidates, [*file_keys, "page_no"], "left")
        .groupBy(*file_keys, "kind", "block")
        .agg(
            coalesce(
                F.max(when(is_above_table, col("offer")))["text"], F.max("title")
            ).alias("caption")
        )
    )


def _split_on_wide_gaps(cells: Column) -> Column:
    """Split cells at wide gaps and return each segment's ``left`` edge, ``right`` edge and ``text``."""

    def get_segment_start(cell: Column, ix: Column) -> Column:
        return when(
            (ix == 0)
            | (
                cell["left"] - get(cells, ix - 1)["right"]
                > cell["size"] * _CAPTION_GAP_EMS
            ),
            ix,
        )

    def build_segments(start_indices: Column) -> Column:
        def build_segment(start: Column, ix: Column) -> Column:
            segment_cells = F.slice(
                cells,
                start + 1,
                coalesce(get(start_indices, ix + 1), size(cells)) - start,
            )
            edges = array_min(segment_cells["left"]).alias("left"), array_max(
                segment_cells["right"]
            ).alias("right")
            return struct(*edges, array_join(segment_cells["text"], " ").alias("text"))

        return transform(start_indices, build_segment)

    return let(array_compact(transform(cells, get_segment_start)), build_segments)
