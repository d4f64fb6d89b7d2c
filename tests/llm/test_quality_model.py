import math
import random
import zlib
from bisect import bisect_left

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priceproof.llm.additive_model import (
    AdditiveModel,
    TrainingConfig,
    fit_additive_model,
)
from priceproof.llm.quality_model import (
    FEATURES,
    drop_low_scores,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from priceproof.llm.queries import quality_scores
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
EXAMPLES_SCHEMA = "key long, features array<double>, label int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def points(seed: int, n_examples: int, positive_probability) -> list[tuple]:
    rng = random.Random(seed)
    feature_vectors = [
        [rng.uniform(-1, 1) for _ in range(4)] for _ in range(n_examples)
    ]
    return [
        (key, features, int(rng.random() < positive_probability(*features)))
        for key, features in enumerate(feature_vectors)
    ]


def predict_scores(spark, model: AdditiveModel, examples: list[tuple]) -> list[float]:
    scored_df = create_df(spark, examples, EXAMPLES_SCHEMA).select(
        "key", model.rate("features")["score"].alias("score")
    )
    return [row["score"] for row in collect_rows(scored_df.sort("key"))]


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    result = collect_rows(quality_scores(spark, str(corpus)))
    labels = read_table_rows(corpus, "labels")
    docs = read_table_rows(corpus, "documents")
    assert sorted(row["doc_id"] for row in result) == sorted(
        doc["doc_id"] for doc in docs
    )
    for row in result:
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row["doc_id"]),
            row["score"] >= 0.3,
        )
    predictions = {row["doc_id"]: row["predicted"] for row in result}
    for quality in (0, 1):
        held_out_ids = [
            label["doc_id"]
            for label in labels
            if is_held_out(label["doc_id"]) and label["quality"] == quality
        ]
        assert (
            sum(predictions[doc_id] == quality for doc_id in held_out_ids)
            >= 0.9 * len(held_out_ids)
            > 0
        )

    flipped_labels = [
        label | {"quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    masked_docs = [doc | {"lang": "xx", "source": "unknown"} for doc in reversed(docs)]
    for name, rows in (("labels", flipped_labels), ("documents", masked_docs)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), result)


def test_pairwise_term_learns_feature_interaction(spark):
    train_rows, test_rows = (
        points(seed, 3000, lambda a, b, c, d: b * d > 0) for seed in (1, 2)
    )

    def accuracy(model: AdditiveModel) -> float:
        return sum(
            (score > 0.5) == row[2]
            for score, row in zip(predict_scores(spark, model, test_rows), test_rows)
        ) / len(test_rows)

    model = fit_additive_model(
        create_df(spark, train_rows, EXAMPLES_SCHEMA),
        "abcd",
        TrainingConfig(n_pairs=1, bag_rows=1000),
    )
    assert model.terms[-1].features == [1, 3]
    assert (
        accuracy(model) > 0.95
        and accuracy(model._replace(terms=model.terms[:-1])) < 0.6
    )


def test_bagging_recovers_nonlinear_effect_and_scores_match_lookup_tables(spark):
    def true_probability(a, b, c, d):
        return 1 / (1 + math.exp(2 - 6 * a * a - 2 * c))

    train_df = create_df(spark, points(3, 12_000, true_probability), EXAMPLES_SCHEMA)
    config = TrainingConfig(n_pairs=2, bag_rows=4000)
    model = fit_additive_model(train_df, "abcd", config)
    test_rows = points(4, 500, true_probability)
    assert (
        model
        == fit_additive_model(train_df.repartition(5), "abcd", config)
        == AdditiveModel.from_json(model.to_json())
    )
    scores = predict_scores(spark, model, test_rows)
    assert sum(
        abs(score - true_probability(*row[1])) for score, row in zip(scores, test_rows)
    ) < 0.04 * len(test_rows)

    for score, (_, values, _) in zip(scores, test_rows):
        logit = model.intercept
        for term in model.terms:
            table_index = 0
            for feature, edges in zip(term.features, term.edges):
                table_index = table_index * (len(edges) + 1) + bisect_left(
                    edges, values[feature]
                )
            logit += term.table[table_index]
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_extracts_features_from_short_text(spark):
    (row,) = collect_rows(
        extract_text_features(
            create_df(spark, [(1, "Él pays 12 $.\n\nÉl pays 12 $.\nnothing more")])
        )
    )
    expected = [
        10,
        31 / 10,
        6 / 10,
        6 / 10,
        8 / 10,
        10 / 3,
        1 / 3,
        2 / 3,
        2 / 10,
        8 / 31,
        2 / 31,
        2 / 10,
    ]
    assert dict(zip(FEATURES, row["features"])) == dict(zip(FEATURES, expected))


def test_handles_edge_case_rows(spark, without_broadcasts):
    # Every third text is deliberately symbol-heavy.
    rows = [
        (n, generate_prose(n) if n % 3 else generate_prose(n).replace(" ", "# "))
        for n in range(150)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (1, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 0),
        (500, 0),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    model = train_quality_model(
        extract_text_features(docs_df),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )
    scored = collect_rows(score_quality(extract_text_features(docs_df), model))
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert {row["objection"] for row in scored if row["doc"]["doc_id"] == 123} <= {
        "symbols",
        "non_letters",
        "word_length",
    }
    filtered_df = drop_low_scores(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.filter("doc_id < 150").select("doc_id"),
        [(n,) for n in range(150) if n % 3],
    )


def test_handles_no_labels_single_class_and_no_documents(spark):
    features_df = extract_text_features(
        create_df(spark, [(1, generate_prose(1)), (2, None)])
    )
    no_labels_model = train_quality_model(
        features_df, create_df(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        score_quality(features_df, no_labels_model).drop("doc"), [(0.5, None)] * 2
    )
    positive_only_model = train_quality_model(
        features_df, create_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert (
        score_quality(features_df, positive_only_model).filter("score > 0.5").count()
        == 2
    )
    assert drop_low_scores(create_df(spark, []), positive_only_model).count() == 0
