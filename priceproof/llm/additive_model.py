"""A generalised additive model with pairwise interactions (GA2M; Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log odds are an intercept plus one entry from each of several lookup tables: one table per feature,
and one for each of the strongest pairwise interactions. This makes the model interpretable, since every
prediction decomposes exactly into per-term contributions.

Training uses all labelled rows. They are hash-partitioned into bags of bounded size, and each task fits the
tables to one bag by boosting. All bags use the same bin edges, so averaging their tables gives a model of the
same form. Only the averaged tables are collected to the driver.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from priceproof.llm.boosting import (
    BoostingConfig,
    fit_boosted_terms,
    interaction_strength,
    sigmoid,
)
from priceproof.sources.folders import materialize_with_metrics

# Bin edges come from a log-scale histogram with this many buckets per natural log unit.
_STEPS_PER_LOG_UNIT = 100
# The scale is approximately linear for magnitudes below this threshold.
_LINEAR_THRESHOLD = 1e-4


class Term(NamedTuple):
    """A model term: the indices of one or two ``features``, their bin ``edges`` and a flat ``table`` of log odds."""

    features: list[int]
    edges: list[list[float]]
    table: list[float] | None = None

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the lookup table. A value on an edge falls into the lower bin."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, [len(edges) + 1 for edges in self.edges])


class AdditiveModel(NamedTuple):
    """A fitted additive model over the features listed in ``names``."""

    names: list[str]
    intercept: float
    terms: list[Term]

    def shares(self, values: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds of each row."""
        contributions = [np.take(term.table, term.cells(values)) for term in self.terms]
        return np.reshape(contributions, (len(self.terms), len(values)))

    def logit(self, values: np.ndarray) -> np.ndarray:
        return sum(self.shares(values), np.full(len(values), self.intercept))

    def rate(self, features: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and ``objection`` (the most negative term, or null if none is)."""
        term_names = pa.array(
            [
                None,
                *(
                    " x ".join(self.names[i] for i in term.features)
                    for term in self.terms
                ),
            ],
            "string",
        )

        def score_batch(rows: pa.Array) -> pa.Array:
            contributions = np.vstack(
                [np.zeros(len(rows)), self.shares(_to_matrix(rows, len(self.names)))]
            )
            score = sigmoid(sum(contributions, self.intercept))
            worst_term = term_names.take(contributions.argmin(axis=0))
            return pa.StructArray.from_arrays(
                [score, worst_term], ["score", "objection"]
            )

        return arrow_udf(score_batch, "struct<score: double, objection: string>")(
            features
        )

    def to_json(self) -> str:
        return json.dumps(
            self._asdict() | {"terms": [term._asdict() for term in self.terms]}
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        fields = json.loads(text)
        return cls(**fields | {"terms": [Term(**term) for term in fields["terms"]]})


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    Each feature uses ``n_bins`` bins as a main effect and ``n_pair_bins`` in an interaction.
    ``bag_rows`` is the approximate maximum number of rows per bag.
    """

    n_bins: int = 64
    n_pair_bins: int = 16
    n_pairs: int = 8
    bag_rows: int = 50_000
    boosting: BoostingConfig = BoostingConfig()


def fit_additive_model(
    examples: DataFrame,
    feature_names: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> AdditiveModel:
    """Fit a model to ``examples``, which has a unique ``key``, an array of finite ``features`` and a 0/1 ``label``.

    The result does not depend on row order or partitioning. Empty input gives a model that always scores 0.5.
    """
    examples, metrics = materialize_with_metrics(
        examples.select(xxhash64("key").alias("key"), "features", "label"),
        n=count("*"),
        n_positive=count_if(col("label") == 1),
    )
    model = AdditiveModel(
        list(feature_names),
        math.log(
            (metrics["n_positive"] + 1) / (metrics["n"] - metrics["n_positive"] + 1)
        ),
        [],
    )
    if not metrics["n"]:
        return model
    n_bags = math.ceil(metrics["n"] / config.bag_rows)
    bags = examples.withColumn("bag", pmod("key", n_bags)).repartition(n_bags, "bag")
    main_edges, pair_edges = _bin_edges(examples, config.n_bins, config.n_pair_bins)

    def add_fitted_terms(
        base_model: AdditiveModel, terms: list[Term], shape: tuple
    ) -> AdditiveModel:
        def fit_bag(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return fit_boosted_terms(
                [term.cells(values) for term in terms],
                shape,
                labels,
                base_model.logit(values),
                config.boosting,
            )

        tables = (
            _mean_over_bags(bags, len(feature_names), fit_bag)
            .reshape(len(terms), -1)
            .tolist()
            if terms
            else []
        )
        return base_model._replace(
            terms=base_model.terms
            + [term._replace(table=table) for term, table in zip(terms, tables)]
        )

    model = add_fitted_terms(
        model,
        [Term([i], [edges]) for i, edges in enumerate(main_edges)],
        (config.n_bins,),
    )
    pairs = [
        Term([i, j], [pair_edges[i], pair_edges[j]])
        for i, j in combinations(range(len(feature_names)), 2)
    ]
    pair_shape = (config.n_pair_bins, config.n_pair_bins)

    def score_interactions(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        logit = model.logit(values)
        pair_cells = (pair.cells(values) for pair in pairs)
        return np.array(
            [
                interaction_strength(cells, pair_shape, labels, logit, config.boosting)
                for cells in pair_cells
            ]
        )

    top_indices = np.argsort(
        -_mean_over_bags(bags, len(feature_names), score_interactions), kind="stable"
    )[: config.n_pairs]
    return add_fitted_terms(model, [pairs[i] for i in top_indices], pair_shape)


def _bin_edges(examples: DataFrame, *bin_counts: int) -> Iterator[list[list[float]]]:
    """Compute every feature's quantile bin edges for each bin count, using a distributed log-scale histogram."""
    bucket = ceil(asinh(col("value") / _LINEAR_THRESHOLD) * _STEPS_PER_LOG_UNIT).alias(
        "step"
    )
    values = examples.select(posexplode("features").alias("feature", "value"))
    histogram = values.groupBy("feature", bucket).agg(
        count("*").alias("n"), F.max("value").alias("value")
    )
    feature_window = Window.partitionBy("feature")
    ranked = histogram.withColumn(
        "rank",
        F.sum("n").over(feature_window.orderBy("step"))
        / F.sum("n").over(feature_window),
    )
    cdfs = ranked.groupBy("feature").agg(
        sort_array(collect_list(struct("rank", "value"))).alias("scale")
    )

    def quantile_edges(n_bins: int) -> Column:
        def edge_at(index: Column) -> Column:
            return F.filter("scale", lambda point: point["rank"] >= index / n_bins)[0][
                "value"
            ]

        return transform(sequence(lit(1), lit(n_bins - 1)), edge_at).alias("edges")

    edge_aggs = (
        sort_array(collect_list(struct("feature", quantile_edges(n))))["edges"]
        for n in bin_counts
    )
    return iter(cdfs.agg(*edge_aggs).first())


def _mean_over_bags(
    bags: DataFrame, n_features: int, func: Callable[..., np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each bag's feature values and labels, and return the element-wise mean of the results.

    The mean is computed on decimals so that it does not depend on summation order.
    """

    def apply_to_bag(bag: pa.Table) -> pa.Table:
        bag = bag.sort_by([("key", "ascending"), ("label", "ascending")])
        result = func(
            _to_matrix(bag["features"].combine_chunks(), n_features),
            bag["label"].to_numpy(),
        ).ravel()
        return pa.table({"position": np.arange(len(result)), "number": result})

    bag_results = bags.groupBy("bag").applyInArrow(
        apply_to_bag, "position long, number double"
    )
    means = bag_results.groupBy("position").agg(
        avg(col("number").cast("decimal(24, 12)")).cast("double").alias("mean")
    )
    return np.array(
        means.agg(sort_array(collect_list(struct("position", "mean")))["mean"]).first()[
            0
        ]
    )


def _to_matrix(rows: pa.Array, n_features: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), n_features)
