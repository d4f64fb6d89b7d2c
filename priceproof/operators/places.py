"""Find place names in text and classify them as domestic or foreign using a place hierarchy.

A gazetteer has ``place_id``, ``name``, ``parent_id`` and ``is_home``. A place is domestic if it or any ancestor has
``is_home`` set, and foreign otherwise, so adding a town takes one row and no keyword rule. Texts are
matched to the gazetteer with an equi-join on word n-grams, so both sides can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

from priceproof.functions.text import normalize_phrase, split_words
from priceproof.operators.graphs import shortest_paths
from priceproof.operators.relational import evaluate_once, skew_join
from priceproof.sources.folders import materialize_with_metrics


def resolve_place_hierarchy(gazetteer: DataFrame) -> DataFrame:
    """Return each named place's ``place_id``, ``name``, ``phrase``, ancestor ids (``above``) and ``is_abroad``.

    Unknown parents and cycles in the hierarchy are tolerated.
    """
    parent_edges = gazetteer.selectExpr(
        "place_id AS source", "parent_id AS target"
    ).dropna()
    domestic_places = (
        gazetteer.filter("is_home")
        .selectExpr("place_id AS target", "true AS lies_at_home")
        .distinct()
    )
    ancestors = (
        skew_join(
            shortest_paths(parent_edges).filter("source <> target"),
            domestic_places,
            ["target"],
            "left",
        )
        .groupBy(col("source").alias("place_id"))
        .agg(
            collect_list("target").alias("above"),
            bool_or("lies_at_home").alias("lies_at_home"),
        )
    )
    places = gazetteer.join(ancestors, "place_id", "left").select(
        "place_id",
        "name",
        normalize_phrase("name").alias("phrase"),
        coalesce("above", array()).alias("above"),
        expr("(is_home OR lies_at_home) IS NOT TRUE AS is_abroad"),
    )
    return places.filter("phrase <> ''")


def find_places(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return place mentions per distinct ``text``, with word offset ``start``, ``place_id``, ``name`` and ``is_abroad``.

    Matching ignores case and punctuation. Names inside a longer match are dropped, so "New Mexico" is not Mexico.
    An ambiguous name resolves to the place with the most ancestors in the same text ("Paris, France"). Ties prefer a
    domestic place, then the highest in the hierarchy, then the lowest id. Each window partition holds one text's mentions.
    """
    places, metrics = materialize_with_metrics(
        resolve_place_hierarchy(gazetteer), longest=F.max(size(split_words("phrase")))
    )

    def build_ngrams_at(_: Column, start: Column) -> Column:
        def build_ngram(end: Column) -> Column:
            phrase = array_join(F.slice("words", start + 1, end - start), " ")
            return struct(
                start.alias("start"), end.alias("end"), phrase.alias("phrase")
            )

        return transform(
            sequence(
                start + 1, least(start + (metrics["longest"] or 1), size("words"))
            ),
            build_ngram,
        )

    tokenized = (
        texts.select("text")
        .distinct()
        .select("text", evaluate_once(words=split_words(normalize_phrase("text"))))
    )
    ngrams = tokenized.select(
        "text", inline(flatten(transform("words", build_ngrams_at)))
    )
    text_window = Window.partitionBy("text")
    preceding_window = text_window.orderBy("start").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prev_max_end, running_max_end = (
        F.max("end").over(window)
        for window in (preceding_window, text_window.orderBy("start"))
    )
    n_mentioned_ancestors = size(
        array_intersect("above", collect_set("place_id").over(text_window))
    )
    rank_key = struct(
        -col("n_confirmed"), "is_abroad", size("above"), "place_id", "name"
    )
    return (
        skew_join(ngrams, places, ["phrase"])
        .withColumn(
            "is_longest",
            (col("end") > zeroifnull(prev_max_end)) & (col("end") == running_max_end),
        )
        .filter("is_longest")
        .withColumn("n_confirmed", n_mentioned_ancestors)
        .groupBy("text", "start")
        .agg(F.min(rank_key).alias("best"))
        .select("text", "start", "best.place_id", "best.name", "best.is_abroad")
    )
