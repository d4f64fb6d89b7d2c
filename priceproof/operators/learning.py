"""Two small classifiers for tasks previously handled by a language model or an analyst."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    col,
    concat,
    count,
    element_at,
    exists,
    expr,
    format_string,
    levenshtein,
    lit,
    sort_array,
    split,
    transform,
    when,
)

from priceproof.functions.text import product_key, split_words, distinct_words
from priceproof.operators.relational import evaluate_once

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_N_FEATURES = 1 << 12

# Scores are rounded to this many decimals, as further digits depend on task completion order.
_SCORE_DECIMALS = 6


def _add_hashed_features(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")


def _is_number(word: Column) -> Column:
    return word.rlike(r"\A\p{N}+\z")


def _add_spec_features(series: DataFrame) -> DataFrame:
    """Add ``features`` from the words of ``extract_spec``, excluding sizes and other numbers."""
    return _add_hashed_features(
        series, F.filter(distinct_words("extract_spec"), lambda word: ~_is_number(word))
    )


def train_categorizer(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression that predicts ``label`` from ``extract_spec``."""
    indexer = StringIndexer(
        inputCol="label", outputCol="label_ix", stringOrderType="alphabetAsc"
    )
    regression = LogisticRegression(
        labelCol="label_ix",
        family="multinomial",
        maxIter=25,
        regParam=0.001,
        standardization=False,
    )
    return Pipeline(stages=[indexer, regression]).fit(_add_spec_features(examples))


def predict_categories(model: PipelineModel, series: DataFrame) -> DataFrame:
    """Add the ``predicted`` label, breaking ties alphabetically."""
    indexer, regression = model.stages
    probabilities = transform(
        vector_to_array(col("probability")),
        lambda value: F.round(value, _SCORE_DECIMALS),
    )
    scored = regression.transform(_add_spec_features(series)).withColumn(
        "likelihoods", probabilities
    )
    best_position = array_position("likelihoods", array_max("likelihoods")).cast("int")
    return scored.select(
        *series.columns,
        element_at(lit(indexer.labels), best_position).alias("predicted"),
    )


def compute_accuracy_by_category(predictions: DataFrame) -> DataFrame:
    """Return the number of held-out series and the prediction accuracy per label."""
    held_out_by_label = predictions.filter("held_out AND label IS NOT NULL").groupBy(
        "label"
    )
    return held_out_by_label.agg(
        count("*").alias("n_series"), expr("avg(int(predicted <=> label)) AS accuracy")
    )


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` encoding which words, and how many, appear only in the specification or only in the product.

    These let a model learn that "usd" is irrelevant and "frozen" is not. An unmatched word is treated as
    a typo and excluded if it is one edit or transposition away from an unmatched word on the other side.
    """

    def is_typo(word: Column, other: Column) -> Column:
        edit_distance = levenshtein(word, other, 2)
        is_transposition = (edit_distance == 2) & (
            sort_array(split(word, "")) == sort_array(split(other, ""))
        )
        return (
            ((edit_distance == 1) | is_transposition)
            & ~_is_number(word)
            & ~_is_number(other)
        )

    def remove_typos(words_column: str, other_column: str) -> Column:
        return F.filter(
            words_column,
            lambda word: ~exists(other_column, lambda other: is_typo(word, other)),
        )

    def build_terms(side: str) -> Column:
        count_terms = transform(
            side, lambda _, position: format_string("over %d words", position)
        )
        word_terms = transform(
            side, lambda word: when(_is_number(word), "a number").otherwise(word)
        )
        return transform(
            concat(word_terms, count_terms), lambda term: concat(lit(f"{side}: "), term)
        )

    spec_key = product_key("extract_spec")
    listing_key = product_key("table_name", "product", "frequency")
    word_diffs = (
        pairs.select(
            "*",
            evaluate_once(spec=split_words(spec_key), listed=split_words(listing_key)),
        )
        .withColumns(
            {
                "spec_rest": array_except("spec", "listed"),
                "listed_rest": array_except("listed", "spec"),
            }
        )
        .withColumn("only_spec", remove_typos("spec_rest", "listed_rest"))
        .withColumn("only_listed", remove_typos("listed_rest", "spec_rest"))
    )
    with_features = _add_hashed_features(
        word_diffs, concat(build_terms("only_spec"), build_terms("only_listed"))
    )
    return with_features.select(*pairs.columns, "features")


def train_matcher(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``is_match`` from ``features``.

    Most pairs differ in the same few ways, so duplicate examples are aggregated first and the solver
    iterates over the distinct examples, weighted by count.
    """
    weighted_examples = examples.groupBy(
        "features", col("is_match").cast("double").alias("label")
    ).count()
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        maxIter=25,
        regParam=0.0002,
        standardization=False,
    )
    return regression.fit(weighted_examples)


def score_pairs(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Add ``score``, the probability that the specification matches the listed product."""
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return model.transform(pairs).select(*pairs.columns, score.alias("score"))


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, accuracy, precision and recall for the labelled held-out pairs."""
    return predictions.filter("held_out AND is_match IS NOT NULL").selectExpr(
        "count(*) AS n_pairs",
        "avg(int(predicted = is_match)) AS accuracy",
        "try_divide(count_if(predicted AND is_match), count_if(predicted)) AS precision",
        "try_divide(count_if(predicted AND is_match), count_if(is_match)) AS recall",
    )
