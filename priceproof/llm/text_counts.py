"""Per-document text statistics as Spark expressions, used as inputs to quality rules and models.

Words are delimited by ASCII whitespace. Only lines containing at least one word are counted.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from priceproof.llm.text import let, map_windows, split_on_whitespace
from priceproof.operators.relational import evaluate_once

_REPEAT_WINDOW = 3
_SHORT_WORD_CHARS = 3


def compute_named_counts(
    docs: DataFrame, names: Iterable[str], *keep_cols: Column | str
) -> DataFrame:
    """Return ``keep_cols`` and the requested counts for each row of ``docs`` (``text``). Null text yields 0.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once. ``n_ended_lines`` counts lines with terminal punctuation.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": array_size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_distinct_words": array_size(array_distinct(words)),
        "n_short_words": array_size(
            F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_CHARS)
        ),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": array_size(lines),
        "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
        "n_ended_lines": array_size(
            F.filter(lines, lambda line: right(line, lit(3)).rlike("[.!?。]"))
        ),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_numbers": count_matches("[0-9]+"),
    }
    texts = docs.select(
        struct(*keep_cols).alias("kept"), coalesce(text, lit("")).alias("text")
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = texts.select(
        "*", evaluate_once(words=split_on_whitespace(text), lines=non_blank_lines)
    )
    return tokenized.select(
        "kept.*", *(counts[name].cast("long").alias(name) for name in names)
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting the hashes finds duplicates in O(n log n) without a shuffle."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        has_repeats = array_size(array_distinct(hashes)) < array_size(hashes)
        return when(
            has_repeats,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered),
        ).otherwise(0)

    return let(map_windows(words, _REPEAT_WINDOW, xxhash64), count_from_hashes)
