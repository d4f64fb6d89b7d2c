"""Chunk text to fit a model's token budget."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from priceproof.functions.arrays import drop_first
from priceproof.functions.python_values import per_value
from priceproof.functions.text import count_tokens
from priceproof.operators.grids import find_header_position
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import evaluate_once

# Maximum number of tokens per request.
TOKEN_BUDGET = 5800

# Documents longer than this many token budgets are split into segments of that size and packed in parallel.
_BUDGETS_PER_SEGMENT = 64


def split_into_chunks(
    df: DataFrame,
    text_col: str,
    budget: int = TOKEN_BUDGET,
    token_counter: Callable[[str], int] | None = None,
    separator: str = "",
) -> DataFrame:
    """Split a text column into chunks, replacing it with ``chunk_ix``, ``n_tokens`` and ``chunk``.

    Text within the budget is unchanged. Longer text is packed greedily into chunks of whole
    lines joined by ``separator``. A line that exceeds the budget is never split; if it is
    the first line, an empty chunk precedes it.

    Tokens are counted with ``functions.text.count_tokens`` unless a model-specific counter is given.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]

    def build_chunk(span: Column) -> Column:
        joined = array_join(
            F.slice("lines", span["first_line"], span["n_lines"]), separator
        )
        content = when(array_size("spans") == 1, array_join("lines", "\n")).otherwise(
            joined
        )
        return struct(span["n_tokens"].alias("n_tokens"), content.alias("chunk"))

    return (
        df.filter(isnotnull(text_col))
        .select(*passthrough_cols, evaluate_once(lines=split(text_col, "\n")))
        .select(
            *passthrough_cols,
            "lines",
            evaluate_once(spans=_pack_lines(_count_line_tokens(token_counter), budget))
        )
        .select(
            *passthrough_cols,
            posexplode(transform("spans", build_chunk)).alias("chunk_ix", "packed")
        )
        .select(*passthrough_cols, "chunk_ix", "packed.*")
    )


def split_tables(
    grids: DataFrame,
    budget: int = TOKEN_BUDGET,
    token_counter: Callable[[str], int] | None = None,
    title: Column | None = None,
) -> DataFrame:
    """Split each grid into self-contained chunks, replacing ``rows`` with ``chunk_ix`` and ``chunk``.

    Each non-empty row becomes a line. Every chunk starts with the context: the optional ``title`` and all lines through
    the header. Then come ``n_rows`` data lines: as many as keep ``n_tokens`` within the budget, but at least one.
    Lines are never split. A table with no data rows yields one chunk; a table with no lines yields none.
    """
    passthrough_cols = [name for name in grids.columns if name != "rows"]
    titles = array_compact(array(lit(title).cast("string")))
    non_empty = F.filter("rows", lambda cells: array_size(cells) > 0)
    lines = concat(titles, transform(non_empty, lambda cells: array_join(cells, " | ")))
    n_context = col("n_context")
    reserved_tokens = col("context_tokens")
    context_tokens = aggregate(
        F.slice("counts", 1, n_context), lit(0).cast("bigint"), lambda acc, n: acc + n
    )

    def build_chunk(span: Column) -> Column:
        data_lines = F.slice("lines", n_context + span["first_line"], span["n_lines"])
        text = array_join(concat(F.slice("lines", 1, n_context), data_lines), "\n")
        n_tokens = reserved_tokens + span["n_tokens"]
        return struct(
            span["n_lines"].alias("n_rows"),
            n_tokens.alias("n_tokens"),
            text.alias("chunk"),
        )

    used_spans = F.filter(
        "spans", lambda span: (span["n_lines"] > 0) | (array_size("spans") == 1)
    )
    return (
        grids.select(
            *passthrough_cols,
            evaluate_once(
                lines=lines,
                n_context=array_size(titles) + find_header_position(non_empty),
            )
        )
        .filter("size(lines) > 0")
        .select("*", evaluate_once(counts=_count_line_tokens(token_counter)))
        .select("*", evaluate_once(context_tokens=context_tokens))
        .select(
            "*",
            evaluate_once(
                spans=_pack_lines(
                    drop_first("counts", n_context), budget - reserved_tokens
                )
            ),
        )
        .select(
            *passthrough_cols,
            posexplode(transform(used_spans, build_chunk)).alias("chunk_ix", "packed")
        )
        .select(*passthrough_cols, "chunk_ix", "packed.*")
    )


def merge_chunks(
    chunks: DataFrame,
    document_keys: Sequence[str],
    order_by: Sequence[str],
    budget: int,
) -> DataFrame:
    """Merge each document's consecutive chunks up to the token budget, returning ``chunk_no`` and ``chunk``.

    A document that fits the budget always becomes a single chunk.
    """
    window = SlicedWindow(document_keys, order_by)
    with_offsets = window.sum_before(
        window.slice(chunks.filter("n_tokens > 0")), tokens_before=col("n_tokens")
    )
    segment = floor(col("tokens_before") / (budget * _BUDGETS_PER_SEGMENT)).alias(
        "stretch"
    )
    sorted_chunks = sort_array(
        collect_list(struct("tokens_before", "n_tokens", "chunk"))
    )
    spans = F.filter(
        _pack_lines(col("pieces.n_tokens"), budget), lambda span: span["n_lines"] > 0
    )

    def concat_chunks(span: Column) -> Column:
        return array_join(
            F.slice("pieces", span["first_line"], span["n_lines"])["chunk"], "\n"
        )

    return (
        with_offsets.groupBy(*document_keys, segment)
        .agg(sorted_chunks.alias("pieces"))
        .select(
            *document_keys,
            "stretch",
            posexplode(transform(spans, concat_chunks)).alias("position", "chunk")
        )
        .selectExpr(
            *document_keys, "shiftleft(stretch, 32) + position AS chunk_no", "chunk"
        )
    )


def _count_line_tokens(token_counter: Callable[[str], int] | None) -> Column:
    if token_counter is None:
        return transform("lines", count_tokens)
    return per_value(lambda lines: list(map(token_counter, lines)), "array<bigint>")(
        "lines"
    )


def _pack_lines(token_counts: Column, budget: Column | int) -> Column:
    """Greedily pack consecutive lines into spans using only their token counts, so no text is copied."""

    def make_span(first_line: Column, n_lines: Column, n_tokens: Column) -> Column:
        return struct(
            first_line.alias("first_line"),
            n_lines.alias("n_lines"),
            n_tokens.cast("bigint").alias("n_tokens"),
        )

    def make_state(closed: Column, current: Column) -> Column:
        return struct(closed.alias("closed"), current.alias("current"))

    def add_line(acc: Column, line_tokens: Column) -> Column:
        closed, current = acc["closed"], acc["current"]
        first_line = current["first_line"]
        n_lines = current["n_lines"]
        total = current["n_tokens"] + line_tokens
        with_new_span = make_state(
            array_append(closed, current),
            make_span(first_line + n_lines, lit(1), line_tokens),
        )
        return when(total > budget, with_new_span).otherwise(
            make_state(closed, make_span(first_line, n_lines + 1, total))
        )

    empty_span = make_span(lit(1), lit(0), lit(0))
    initial_state = make_state(array_repeat(empty_span, 0), empty_span)
    return aggregate(
        token_counts,
        initial_state,
        add_line,
        lambda acc: array_append(acc["closed"], acc["current"]),
    )


def compute_token_savings(pages: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Compare ``raw_tokens`` with the ``content`` token count per source, and count the pages over budget."""
    token_counts = pages.select(
        "spider", "raw_tokens", evaluate_once(clean_tokens=count_tokens("content"))
    )
    totals = token_counts.groupBy("spider").agg(
        count("*").alias("n_pages"),
        F.sum("raw_tokens").alias("raw_tokens"),
        F.sum("clean_tokens").alias("clean_tokens"),
        count_if(col("raw_tokens") > budget).alias("n_raw_over"),
        count_if(col("clean_tokens") > budget).alias("n_clean_over"),
    )
    return totals.withColumn("kept_share", try_divide("clean_tokens", "raw_tokens"))
