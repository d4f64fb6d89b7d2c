"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from priceproof.llm.documents import without
from priceproof.llm.phrase_index import build_index, document_lengths, find_phrases
from priceproof.llm.text import let, normalized_words
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize


def build_benchmark_ngrams(
    benchmark: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``size``-word n-grams as materialized phrases, and an ``item_set`` to ``item_id`` mapping.

    Each phrase references its items by a 128-bit digest of their ids, so n-grams from a prompt shared by thousands
    of items need no id list. An item shorter than ``size`` yields one n-gram, and an item with no words yields none.
    """

    def extract_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(array_size(words) - size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, size))

    terms = explode(let(normalized_words(col("text")), extract_ngrams)).alias("terms")
    ngrams = materialize(
        benchmark.select(col("item_id").cast("string"), terms)
        .filter("size(terms) > 0")
        .distinct()
    )
    item_set = struct(
        *(
            bit_xor(xxhash64(lit(half), "item_id")).alias(half)
            for half in ("high", "low")
        )
    )
    phrases = ngrams.groupBy("terms").agg(item_set.alias("item_set"))
    phrases = materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id())
    )
    return (
        phrases,
        skew_join(ngrams, phrases, ["terms"]).select("item_set", "item_id").distinct(),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    For each ``doc``, ``n_hit`` of its ``n_words`` words are covered by exact matches of benchmark n-grams, and
    ``item_ids`` lists the matching items, sorted as strings. The document is ``contaminated`` if at least
    ``min_percent`` of its words are covered. ``near_item_ids`` lists additional items that match only with
    up to ``slop`` inserted words; they are reported for review and do not affect ``contaminated``.

    Null or empty text has no words and is clean, as are all documents if the benchmark is empty. Long text is indexed
    in full and searched in chunks. Duplicate documents each get a row. Items count once per id; items with a null
    id count toward ``n_hit`` but are not listed. Other columns are ignored. Empty ``docs`` produces empty output.
    """
    phrases, items = build_benchmark_ngrams(benchmark, ngram_size)
    index = build_index(docs, phrases.select(explode("terms").alias("term")))
    matches = materialize(
        skew_join(
            find_phrases(index, phrases, slop), phrases.drop("terms"), ["phrase_id"]
        )
    )

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item_id"))))

    is_exact = col("distance") == 0
    end = col("end")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest(
        "start", F.max(when(is_exact, end)).over(preceding_window)
    )
    coverage = matches.withColumn(
        "n_new", when(is_exact & (end > uncovered_start), end - uncovered_start)
    )
    min_distances = matches.groupBy("doc", "item_set").agg(
        F.min("distance").alias("distance")
    )
    hits = (
        skew_join(min_distances, items, ["item_set"])
        .groupBy("doc")
        .agg(
            collect_item_ids(is_exact).alias("exact"),
            collect_item_ids(~is_exact).alias("near"),
        )
        .join(coverage.groupBy("doc").agg(F.sum("n_new").alias("n_hit")), "doc")
    )
    n_hit = zeroifnull("n_hit")
    empty_array = array().cast("array<string>")
    return (
        document_lengths(index)
        .join(hits, "doc", "left")
        .select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("exact", empty_array).alias("item_ids"),
            coalesce(array_except("near", "exact"), empty_array).alias("near_item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns and any remaining duplicates."""
    return without(
        docs,
        find_contamination(docs, benchmark, ngram_size, min_percent, slop=0).filter(
            "contaminated"
        ),
    )
