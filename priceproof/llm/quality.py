"""Quality rules with adaptive thresholds per language and source, using only built-in Spark expressions.

Signal distributions vary by language (German vs. English) and by source (forum vs. manual). Each signal is
therefore summarized in a quantile sketch per language and source, and a document is rejected when it is
an extreme outlier within its group. Rules have no fixed cutoffs and no fixed rejection rate, so a clean
source loses no documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    ceil,
    coalesce,
    col,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from priceproof.llm.documents import doc_key, materialize_join_side, without
from priceproof.llm.text_counts import compute_named_counts
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maximum distance from the median, in spreads. Normal text is heavy-tailed, and junk lies far beyond those tails.
MAX_SPREADS = 10.0

# Relative error of the sketch's quantile estimates, which determines the growth ratio between consecutive buckets.
_RELATIVE_ERROR = 0.005
_BUCKET_RATIO = (1 + _RELATIVE_ERROR) / (1 - _RELATIVE_ERROR)


class Rule(NamedTuple):
    """A ratio of two counts that fails when far above its group's median, or also far below it if ``two_sided``.

    A zero-inflated signal, such as repetition, has no spread around its median.
    For such signals, ``tail`` is the rank of the quantile used to estimate the spread instead.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False
    tail: float | None = None

    def signal(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", two_sided=True),
    Rule("symbols", "n_symbols", "n_words"),
    Rule("non_letters", "n_non_letters", "word_chars"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("repeated_lines", "n_dup_lines", "n_lines", tail=0.9),
    Rule("repeated_words", "n_repeat_words", "n_words", tail=0.9),
)

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_counts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc``, ``lang``, ``source``, the base counts and any counts the rules need for each row of ``docs``."""
    names = dict.fromkeys(
        [*_BASE_COUNTS, *(name for rule in rules for name in (rule.count, rule.per))]
    )
    return compute_named_counts(docs, names, doc_key().alias("doc"), "lang", "source")


def build_signal_sketches(
    counts: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build a DDSketch (Masson, Rim and Lee, VLDB 2019) per ``lang``, ``source`` and ``name``.

    Each rule's signal and each denominator count gets a sketch; documents without words are excluded. A sketch
    stores ``n_docs`` per logarithmic ``bucket``, with a null bucket for zero. Sketches merge by summing, so their
    quantiles do not depend on partitioning, and a hot source is distributed across its buckets.
    """
    signal_exprs = {rule.name: rule.signal() for rule in rules} | {
        rule.per: col(rule.per) for rule in rules
    }
    signals = array(
        *(
            struct(lit(name).alias("name"), value.alias("signal"))
            for name, value in signal_exprs.items()
        )
    )
    bucket = ceil(log(_BUCKET_RATIO, "signal")).alias("bucket")
    signal_values = counts.filter("n_words > 0").select(
        "lang", "source", inline(signals)
    )
    return signal_values.groupBy("lang", "source", "name", bucket).agg(
        F.count("*").alias("n_docs")
    )


def adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = MAX_SPREADS,
    min_docs: int = 100,
) -> DataFrame:
    """Compute each rule's ``limits`` per ``lang`` and ``source``: the median plus or minus ``reach`` spreads.

    The spread is the distance from the median to the nearer of p10 and p90, or to the rule's ``tail`` quantile,
    plus the Poisson noise for a document of the group's median length.

    ``sketches`` may be a union of sketches from several batches. A source with fewer than ``min_docs``
    documents in a language falls back to that language's merged sketches, and a language with
    fewer falls back to the corpus-wide sketches.
    """
    sketches = materialize(sketches.withColumn("language", struct("lang")))

    def compute_limits(*keys: str, min_group_size: int = min_docs) -> DataFrame:
        limits = struct(*(_limits(rule, reach).alias(rule.name) for rule in rules))
        return (
            _merge(sketches, keys)
            .groupBy(*keys)
            .agg(when(F.max("n_docs") >= min_group_size, limits))
        )

    source_limits = compute_limits("language", "source").toDF(
        "language", "source", "of_source"
    )
    candidate_limits = skew_join(
        source_limits,
        compute_limits("language").toDF("language", "of_language"),
        ["language"],
    )
    limits = coalesce(
        "of_source", "of_language", compute_limits(min_group_size=1).scalar()
    )
    return candidate_limits.select("language.lang", "source", limits.alias("limits"))


def _merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by keys and name, adding each bucket's ``value`` and ``rank`` (cumulative share of ``n_docs``)."""
    merged = sketches.groupBy(*keys, "name", "bucket").agg(
        F.sum("n_docs").alias("in_bucket")
    )
    window = Window.partitionBy(*keys, "name")
    n_docs, cumulative_count = (
        F.sum("in_bucket").over(spec) for spec in (window, window.orderBy("bucket"))
    )
    value = zeroifnull(F.pow(_BUCKET_RATIO, "bucket") * (1 - _RELATIVE_ERROR))
    return merged.withColumns(
        {"value": value, "rank": cumulative_count / n_docs, "n_docs": n_docs}
    )


def _limits(rule: Rule, reach: float) -> Column:
    def quantile(rank: float, name: str = rule.name) -> Column:
        return F.min(when((col("name") == name) & (col("rank") >= rank), col("value")))

    median = quantile(0.5)
    median_length = quantile(0.5, rule.per)
    # Junk skews only one tail, so the narrower side still estimates the spread when a third of a group is junk.
    width = (
        quantile(rule.tail) - median
        if rule.tail
        else least(quantile(0.9) - median, median - quantile(0.1))
    )
    # Add Poisson noise (the square root of the count) to keep some tolerance even when most documents are duplicates.
    spread = width + try_divide(sqrt(median * median_length + 1), median_length)
    low = median - reach * spread if rule.two_sided else lit(0.0)
    return struct(low.alias("low"), (median + reach * spread).alias("high"))


def rate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = MAX_SPREADS,
    min_docs: int = 100,
) -> DataFrame:
    """Return text counts and quality flags for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` flags failures that apply to every group: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` of them repeated. ``failed_rules`` lists the signals outside the group's
    limits, which are inclusive. ``kept`` is true if the document passes both checks.

    Null or empty texts have all-zero counts and fail; long texts are not truncated. A null language or source forms its
    own group. Duplicate rows are each counted and returned, other columns are ignored, and empty input returns no rows.
    """
    counts = materialize(compute_text_counts(docs, rules))
    group_key = struct("lang", "source").alias("group")
    thresholds = adaptive_thresholds(
        build_signal_sketches(counts, rules), rules, reach, min_docs
    ).select(group_key, "limits")

    def flag_violation(rule: Rule) -> Column:
        limits = col("limits")[rule.name]
        return when(~rule.signal().between(limits["low"], limits["high"]), rule.name)

    n_words = col("n_words")
    return (
        counts.select("*", group_key)
        .join(materialize_join_side(thresholds), "group", "left")
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn("failed_rules", array_compact(array(*map(flag_violation, rules))))
        .withColumn("kept", ~col("base_failed") & (array_size("failed_rules") == 0))
        .drop("group", "limits")
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``rate_quality`` with the given settings, preserving all columns and duplicates."""
    return without(docs, rate_quality(docs, **settings).filter("NOT kept"))
