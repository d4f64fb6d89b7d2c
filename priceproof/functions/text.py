"""Text expressions for trimming, tokenization, normalized product keys and token counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    collect_list,
    concat_ws,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    trim,
    try_validate_utf8,
    when,
    zeroifnull,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTER = r"[\p{L}\p{N}]"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_PUNCTUATION = r"[^ \p{L}\p{N}]"
# Removing these matches leaves one character per token. Counting token matches instead would copy every token.
_ALL_BUT_TOKEN_ENDS = r"[\p{L}\p{N}]+(?=[\p{L}\p{N}])|\p{IsWhite_Space}+"
_SIX_DIGITS = r"(?<![\p{L}\p{N}_])[0-9]{6}(?![\p{L}\p{N}_])"


def padded_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to the whole string, allowing leading and trailing whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def replace_literal(text: Column | str, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring."""
    return replace(text, lit(old), lit(new))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a letter or digit; false for null."""
    return coalesce(regexp_like(text, lit(_WORD_CHARACTER)), lit(False))


def normalize_phrase(text: Column | str) -> Column:
    """Lowercase the words (runs of letters and digits) and join them with single spaces."""
    return trim(lower(regexp_replace(text, _WORD_SEPARATOR, " ")))


def split_words(phrase: Column | str) -> Column:
    """Split a space-separated phrase or key into words. An empty string yields an empty array."""
    return array_remove(split(phrase, " "), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words in the text."""
    return array_distinct(split_words(normalize_phrase(text)))


def product_key(*texts: Column | str) -> Column:
    """Build a normalized key of sorted, distinct, space-separated words, expanding "fzn" to "frozen".

    Two descriptions get the same key if they differ only in case, punctuation or word order.
    An extra or missing word gives a different key. Null input yields an empty string.
    """
    normalized = lower(
        regexp_replace(concat_ws(" ", lit(""), *texts, lit("")), _PUNCTUATION, " ")
    )
    # Replace twice because adjacent occurrences share a space.
    expanded = replace_literal(
        replace_literal(normalized, " fzn ", " frozen "), " fzn ", " frozen "
    )
    return ltrim(concat_ws(" ", sort_array(array_distinct(split(trim(expanded), " ")))))


def count_tokens(text: Column | str) -> Column:
    """Estimate the model token count as words plus other non-whitespace characters; 0 for null."""
    return zeroifnull(length(regexp_replace(text, _ALL_BUT_TOKEN_ENDS, ""))).cast(
        "bigint"
    )


def extract_six_digit_code(text: Column | str) -> Column:
    """Extract the first standalone six-digit code, or an empty string if there is none."""
    return regexp_extract(text, _SIX_DIGITS, 0)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip a leading byte order mark; null for invalid UTF-8."""
    text = try_validate_utf8(content.cast("string"))
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def ordered_string_agg(text: str, order_by: list[str], separator: str) -> Column:
    """Concatenate the strings in each group, sorted by the ``order_by`` columns."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text)))[text], separator
    )
