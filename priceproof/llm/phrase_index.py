"""Positional inverted index and phrase search over a corpus, using only native Spark expressions.

A search intersects the offset-adjusted posting lists of each phrase's two rarest terms, then checks the other terms
only at those candidates. Phrases with the same term pair and gap share one intersection, and postings are only paired
with nearby postings. This bounds the work per posting, regardless of how many phrases consist of common words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from priceproof.functions.arrays import drop_first
from priceproof.llm.documents import (
    doc_key,
    materialize_join_side,
    materialize_with_metrics,
)
from priceproof.llm.text import let, normalized_words
from priceproof.operators.relational import (
    evaluate_once,
    repartition_across_tasks,
    skew_join,
)
from priceproof.sources.folders import materialize

# Sentinel for the end of a document and for positions without a posting. Real words are never empty.
_EMPTY_TERM = ""

# Intersect postings in buckets of this many positions to avoid quadratic cost when a word repeats in a long text.
_POSITION_BUCKET_SIZE = 32


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize a posting (``term``, ``doc``, ``position``) for every word of every document.

    Postings stay in their document's input partition, so building needs no shuffle and frequent terms
    are distributed like the corpus. Without a ``vocabulary`` (``term``), the index supports any phrase
    query; with one, it is smaller but only supports phrases made of those terms.
    """
    tokenized = docs.select(
        evaluate_once(
            doc=doc_key(),
            terms=concat(normalized_words(col("text")), lit([_EMPTY_TERM])),
        )
    )
    postings = tokenized.select("doc", posexplode("terms").alias("position", "term"))
    if vocabulary is not None:
        end_marker = docs.sparkSession.range(1, numPartitions=1).select(
            lit(_EMPTY_TERM)
        )
        postings = postings.join(
            materialize_join_side(
                vocabulary.select("term").union(end_marker).distinct()
            ),
            "term",
            "semi",
        )
    return materialize(postings)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc`` and ``n_words`` for every indexed document, including empty ones."""
    return index.filter(col("term") == _EMPTY_TERM).select(
        "doc", col("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases`` (unique ``phrase_id``, ``terms``) in the index.

    A phrase matches when its words appear in order, at distinct positions, with at most ``slop`` intervening words
    in total. Returns ``doc``, ``phrase_id``, the word positions ``start`` and ``end`` (exclusive), and ``distance``,
    the minimum number of intervening words. At a position with an exact match, sloppy matches are not searched
    for phrases of the same length.
    """
    pairs, metrics = materialize_with_metrics(
        _rarest_term_pairs(index, phrases, slop), longest=F.max("length")
    )
    max_gap = (metrics["longest"] or 1) - 1 + slop
    phrase_lookup = materialize_join_side(phrases.select("phrase_id", "terms"))
    starts = _candidate_starts(
        index, materialize(_intersect_postings(index, pairs, max_gap)), max_gap, slop
    )
    candidates = starts.withColumn("terms", F.slice("words", 1, col("length"))).join(
        phrase_lookup, "terms", "left"
    )
    unmatched_words = when(isnull("phrase_id") & lit(slop > 0), col("words"))
    candidates = materialize(
        candidates.select(
            "doc", "start", "length", "phrase_id", unmatched_words.alias("words")
        )
    )

    exact_matches = candidates.filter("phrase_id IS NOT NULL").withColumn(
        "distance", lit(0)
    )
    sloppy_matches = _deletion_variants(
        candidates.filter("words IS NOT NULL").drop("phrase_id"), slop
    ).join(phrase_lookup, "terms")
    match_key = ["doc", "phrase_id", "start", "length"]
    matches = exact_matches.select(*match_key, "distance").union(
        sloppy_matches.select(*match_key, "distance")
    )
    best_matches = matches.groupBy(match_key).agg(F.min("distance").alias("distance"))
    return best_matches.selectExpr(
        "doc", "phrase_id", "start", "start + length + distance AS end", "distance"
    )


def _rarest_term_pairs(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Return the lead's offset range per ``length``, rarest term (``lead``), ``second`` rarest and possible ``gap``.

    Phrases with an unindexed term cannot match and are dropped. A single-word phrase pairs its word with itself.
    """
    phrase_terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    return (
        skew_join(phrase_terms, index.groupBy("term").count(), ["term"])
        .groupBy("phrase_id", "length")
        .agg(sort_array(collect_list(struct("count", "term", "offset"))).alias("slots"))
        .filter("size(slots) = length")
        .selectExpr(
            "length", "slots[0] AS lead", "coalesce(get(slots, 1), slots[0]) AS second"
        )
        .withColumn("n_between", explode(sequence(lit(0), lit(slop))))
        .withColumn(
            "gap",
            expr(
                "second.offset - lead.offset + int(sign(second.offset - lead.offset)) * n_between"
            ),
        )
        .groupBy(
            col("lead.term").alias("lead"),
            col("second.term").alias("second"),
            "gap",
            "length",
        )
        .agg(
            F.min("lead.offset").alias("least_offset"),
            F.max("lead.offset").alias("greatest_offset"),
        )
    )


def _intersect_postings(index: DataFrame, pairs: DataFrame, max_gap: int) -> DataFrame:
    """Match term pairs to get the ``first`` and ``last`` candidate start per ``doc``, ``stretch`` and ``length``."""
    rare_terms = materialize_join_side(
        pairs.select(explode(array("lead", "second")).alias("term")).distinct()
    )
    return (
        _collect_postings(
            _bucket_postings(index.join(rare_terms, "term", "semi"), max_gap)
        )
        .select("*", inline("postings").alias("position", "lead"))
        .filter(floor(col("position") / _POSITION_BUCKET_SIZE) == col("stretch"))
        .select(
            "doc",
            "stretch",
            "position",
            "lead",
            inline("postings").alias("second_position", "second"),
        )
        .withColumn("gap", expr("second_position - position"))
        .filter(F.abs("gap") <= max_gap)
        .join(pairs, ["lead", "second", "gap"])
        .groupBy("doc", "stretch", "length")
        .agg(
            expr("min(position - greatest_offset) AS first"),
            expr("max(position - least_offset) AS last"),
        )
    )


def _candidate_starts(
    index: DataFrame, candidates: DataFrame, max_gap: int, slop: int
) -> DataFrame:
    """Return each candidate ``start`` and ``length``, with the ``words`` from that position rebuilt from the index."""
    window_start = (col("stretch") * _POSITION_BUCKET_SIZE - max_gap).cast("int")

    def to_word_array(term_by_position: Column) -> Column:
        positions = sequence(
            window_start, window_start + _POSITION_BUCKET_SIZE + 2 * max_gap - 1
        )
        return transform(
            positions,
            lambda position: coalesce(term_by_position[position], lit(_EMPTY_TERM)),
        )

    candidate_postings = index.join(
        materialize_join_side(candidates.select("doc").distinct()), "doc", "semi"
    )
    buckets = materialize_join_side(candidates.select("doc", "stretch").distinct())
    return (
        _collect_postings(
            _bucket_postings(candidate_postings, max_gap).join(
                buckets, ["doc", "stretch"], "semi"
            )
        )
        .select(
            "doc",
            "stretch",
            let(map_from_entries("postings"), to_word_array).alias("words"),
        )
        .join(candidates, ["doc", "stretch"])
        .withColumn("start", explode(sequence(col("first") - slop, "last")))
        .withColumn(
            "words",
            F.slice("words", col("start") - window_start + 1, col("length") + slop),
        )
        .filter(get("words", 0) != _EMPTY_TERM)
        .select("doc", "start", "length", "words")
    )


def _bucket_postings(postings: DataFrame, max_gap: int) -> DataFrame:
    """Replicate each posting to every position bucket (``stretch``) within ``max_gap`` of it."""
    first, last = (
        floor(greatest(col("position") + offset, lit(0)) / _POSITION_BUCKET_SIZE)
        for offset in (-max_gap, max_gap)
    )
    return postings.withColumn("stretch", explode(sequence(first, last)))


def _collect_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("doc", "stretch").agg(
        collect_set(struct("position", "term")).alias("postings")
    )


def _deletion_variants(starts: DataFrame, slop: int) -> DataFrame:
    """Generate every ``terms`` variant of each candidate by deleting ``distance`` interior words, up to ``slop``."""
    terms = col("terms")
    delete_index = col("cut")
    length = col("length")
    variants = (
        repartition_across_tasks(starts.filter(length > 1), "doc", "start")
        .dropDuplicates(["doc", "start", "length"])
        .withColumn("distance", explode(sequence(lit(1), lit(max(slop, 1)))))
        .withColumns(
            {"terms": F.slice("words", 1, length + col("distance")), "cut": lit(1)}
        )
    )
    for _ in range(slop):
        delete_indices = when(
            size(terms) > length, sequence(delete_index, length - 1)
        ).otherwise(array(length))
        remaining_terms = concat(
            F.slice(terms, 1, delete_index), drop_first(terms, delete_index + 1)
        )
        variants = variants.withColumn("cut", explode(delete_indices)).withColumn(
            "terms", remaining_terms
        )
    return variants
