"""Jobs that train, save and apply the category and matching models, and evaluate them on a holdout set."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from priceproof.operators import learning
from priceproof.plans.inputs import Inputs
from priceproof.plans.worklist import get_categorized_series
from priceproof.sources.folders import materialize_with_metrics
from priceproof.sources.output import Output


def learn_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the LLM's past category assignments, so that new series need no LLM call.

    Series whose code ends in 0 or 5 are held out of training; all series get a prediction.
    """
    output = Output(spark, output_dir)
    with_spec = get_categorized_series(Inputs(spark, data_dir), with_specs=True).filter(
        "extract_spec IS NOT NULL"
    )
    is_training_row = expr("NOT held_out AND label IS NOT NULL")
    series, metrics = materialize_with_metrics(
        with_spec.selectExpr(
            "line_no",
            "sic",
            "if(is_listed, category, NULL) AS label",
            "right(sic, 1) IN ('0', '5') AS held_out",
            "extract_spec",
        ),
        n_examples=count_if(is_training_row),
    )
    if metrics["n_examples"]:
        model_path = (output.folder / "category_model").path
        learning.train_categorizer(
            series.filter(is_training_row)
        ).write().overwrite().save(model_path)
        predicted = learning.predict_categories(PipelineModel.load(model_path), series)
    else:
        predicted = series.withColumn("predicted", lit(None).cast("string"))
    predictions = output.save("category_predictions", predicted.drop("extract_spec"))
    output.save("category_accuracy", learning.compute_accuracy_by_category(predictions))
    return predictions


def learn_spec_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on analyst labels to predict whether a specification matches a listed product.

    Every fifth pair is held out of training; all pairs are scored. Without labeled training rows, all scores are 0.
    """
    output = Output(spark, output_dir)
    reviews = (
        Inputs(spark, data_dir)
        .table_to_parse("match_reviews")
        .withColumn("held_out", col("review_id") % 5 == 0)
    )
    is_training_row = expr("NOT held_out AND is_match IS NOT NULL")
    pairs, metrics = materialize_with_metrics(
        learning.add_pair_features(reviews).select(
            "review_id", "is_match", "held_out", "features"
        ),
        n_examples=count_if(is_training_row),
    )
    if metrics["n_examples"]:
        model_path = (output.folder / "matcher_model").path
        learning.train_matcher(pairs.filter(is_training_row)).write().overwrite().save(
            model_path
        )
        scored = learning.score_pairs(LogisticRegressionModel.load(model_path), pairs)
    else:
        scored = pairs.withColumn("score", lit(0.0))
    predictions = output.save(
        "match_scores",
        scored.drop("features").withColumn("predicted", col("score") >= 0.5),
    )
    output.save("matcher_quality", learning.compute_precision_recall(predictions))
    return predictions
