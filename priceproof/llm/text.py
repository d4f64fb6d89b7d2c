"""Column expressions for splitting text into words and sliding word windows. Null text yields no words."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    split,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return _split_non_empty(text, r"\s+")


def normalized_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing ASCII letters."""
    return _split_non_empty(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _split_non_empty(text: Column, separator: str) -> Column:
    # Extracting the negated character class instead is 30 times slower on Java 17 when several tasks share a JVM.
    return array_remove(split(coalesce(text, lit("")), separator), "")


def map_windows(words: Column, size: int, function: Callable[..., Column]) -> Column:
    """Apply ``function`` to each sliding window of ``size`` words, in order. Fewer words yield an empty array."""

    def apply_to_windows(bound_words: Column) -> Column:
        first_words = F.slice(
            bound_words, 1, greatest(array_size(bound_words) - size + 1, lit(0))
        )
        return transform(
            first_words,
            lambda first, i: function(
                first, *(bound_words[i + n] for n in range(1, size))
            ),
        )

    return let(words, apply_to_windows)
