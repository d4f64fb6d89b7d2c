"""Train an additive quality model on labelled documents and use it to score the corpus.

The model's only inputs are a dozen statistics computed over the full text. None of them depends on a
vocabulary, so one model covers all languages that separate words with spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, try_divide, zeroifnull

from priceproof.llm.additive_model import (
    AdditiveModel,
    TrainingConfig,
    fit_additive_model,
)
from priceproof.llm.documents import doc_key, without
from priceproof.llm.text_counts import compute_named_counts
from priceproof.operators.relational import evaluate_once, skew_join

# Maps each feature to a numerator and an optional denominator, both named counts from ``text_counts``.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "ended_lines": ("n_ended_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "numbers": ("n_numbers", "n_words"),
}

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_SCORE = 0.3


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and ``features`` array for each row of ``docs`` (``doc_id``, ``text``).

    Texts are not truncated. Null text is treated as empty, and a ratio with a zero denominator is 0.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def build_feature(numerator: str, denominator: str | None) -> Column:
        return zeroifnull(try_divide(numerator, denominator or lit(1)))

    count_names = sorted({name for pair in FEATURES.values() for name in pair if name})
    counts = compute_named_counts(docs, count_names, doc_key().alias("doc"))
    return counts.select(
        "doc",
        evaluate_once(
            features=array(*(build_feature(*pair) for pair in FEATURES.values()))
        ),
    )


def train_quality_model(
    features: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> AdditiveModel:
    """Fit a model on the features of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``features`` comes from ``extract_text_features``. Other label values and unmatched labels are ignored. Rows are
    deduplicated, and a document with both labels counts once per label. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS label")
        .distinct()
    )
    examples = skew_join(
        features.select("doc.doc_id", "doc", "features"), valid_labels, ["doc_id"]
    )
    return fit_additive_model(
        examples.selectExpr("doc AS key", "features", "label").distinct(),
        list(FEATURES),
        config,
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc``, quality ``score`` and ``objection`` (top negative factor) per ``extract_text_features`` row.

    Identical texts get identical scores, and empty texts are scored like any other.
    """
    return features.select("doc", model.rate("features").alias("rating")).select(
        "doc", "rating.*"
    )


def drop_low_scores(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns and duplicates."""
    return without(
        docs,
        score_quality(extract_text_features(docs), model).filter(
            col("score") < min_score
        ),
    )
