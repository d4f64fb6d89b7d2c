"""Find license names and notices in text by diagonal voting, using only Spark expressions.

Each word n-gram is hashed and joined to its offsets in the templates. Each hit votes for a
diagonal: its position in the text minus its offset in the template. An exact copy of a template puts all
its votes on one diagonal, while insertions and deletions shift subsequent votes to a neighbouring one.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    decode,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from priceproof.functions.arrays import drop_first
from priceproof.llm.documents import doc_key, materialize_join_side
from priceproof.llm.license_texts import (
    CREATIVE_COMMONS_NAMES,
    FAMILY_NAMES,
    NOTICES,
    STATEMENTS,
    Notice,
)
from priceproof.llm.text import let, normalized_words
from priceproof.operators.relational import evaluate_once
from priceproof.sources.folders import materialize, materialize_with_metrics

# For word-level edit distance, template words are encoded as characters after this code point, other words as spaces.
_FIRST_SYMBOL = 0x100


def standard_templates(spark: SparkSession, max_edit_percent: int = 20) -> DataFrame:
    """Return ``license_texts`` and SPDX tags as ``label``, ``max_edit_percent``, ``is_family`` and ``Notice`` fields."""
    rows = [
        *((label, 0, True, *Notice(text)) for label, text in FAMILY_NAMES.items()),
        *(
            (label, 0, False, *Notice(text))
            for label, text in [*STATEMENTS.items(), *CREATIVE_COMMONS_NAMES]
        ),
        *(
            (label, 0, False, *Notice(f"SPDX-License-Identifier: {label}"))
            for label in NOTICES
        ),
        *(
            (label, max_edit_percent, False, *notice)
            for label, notice in NOTICES.items()
        ),
    ]
    columns = dict(
        zip(("label", "max_edit_percent", "is_family", *Notice._fields), zip(*rows))
    )
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc``, ``n_words`` and the sorted template ``matches`` for each row of ``docs`` (``doc_id``, ``text``).

    ``templates`` defaults to ``standard_templates`` and has the same schema, but ``text`` is the only required
    ``Notice`` field. Each match has the word positions ``start`` and ``end`` (exclusive), its template's ``label`` and
    ``is_family``, and a ``similarity``: 1 minus the word edits per template word. A notice with a different version
    gets its family's label. Every occurrence of a template that allows no edits is reported. Overlapping fuzzy matches
    are reduced to one, preferring a matching version, then the best score, then the first label in sort order.

    Null or empty text has no words and no matches, and long text is not truncated. Duplicate rows each get
    an output row. Other columns are ignored. Empty ``docs`` produces empty output.
    """
    prepared = _prepare_templates(
        standard_templates(docs.sparkSession) if templates is None else templates,
        ngram_size,
    )
    prepared, metrics = materialize_with_metrics(
        prepared, sizes=collect_set("gram_size")
    )
    sizes = sorted({*metrics["sizes"], ngram_size})

    # Join on the hash, then compare words to rule out collisions. The end-of-text sentinel gives the word count.
    joined = _text_ngrams(docs, sizes).join(
        materialize_join_side(_template_ngrams(prepared)), "hash", "left"
    )
    is_hit = col("template").isNotNull() & (
        F.slice("words", 1, col("size")) == col("template_words")
    )
    is_end = col("is_end") & (col("size") == ngram_size)
    hits = materialize(
        joined.filter(is_hit | is_end).select("doc", "position", "template", "offset")
    )

    spans = _verify_candidates(
        _find_peak_diagonals(
            hits.filter("template IS NOT NULL"),
            materialize_join_side(prepared.drop("words")),
        )
    )
    match = struct(
        "start",
        "end",
        "label",
        "is_family",
        (1 - col("n_edits") / col("length")).alias("similarity"),
    )
    matches = (
        _resolve_overlaps(spans)
        .groupBy("doc")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    lengths = hits.filter("template IS NULL").select(
        "doc", col("position").cast("long").alias("n_words")
    )
    return lengths.join(matches, "doc", "left").withColumn(
        "matches", coalesce("matches", array())
    )


def _prepare_templates(templates: DataFrame, ngram_size: int) -> DataFrame:
    def encode_word(word: Column) -> Column:
        code_point = array_position(array_distinct("words"), word) + _FIRST_SYMBOL
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    def get_ngram_offsets(phrase: Column) -> Column:
        """Return the offsets of the template n-grams that are all hit when ``phrase`` matches exactly."""
        size = array_size(phrase)
        first = get(
            F.filter(
                sequence(lit(0), length),
                lambda offset: F.slice("words", offset + 1, size) == phrase,
            ),
            0,
        )
        last = greatest(first + size - ngram_size, lit(0))
        return when(size > 0, sequence(least(first, last), last)).otherwise(array())

    length = array_size("words")
    optional_cols = [
        name if name in templates.columns else lit("").alias(name)
        for name in Notice._field_defaults
    ]
    words = evaluate_once(words=normalized_words(col("text")))
    tokenized = templates.select(
        "label", "is_family", "max_edit_percent", *optional_cols, words
    )
    return tokenized.filter(length > 0).select(
        monotonically_increasing_id().alias("template"),
        "label",
        "is_family",
        "words",
        length.alias("length"),
        least(length, lit(ngram_size)).alias("gram_size"),
        floor(length * col("max_edit_percent") / 100).cast("int").alias("max_edits"),
        concat_ws("", transform("words", encode_word)).alias("symbols"),
        "family",
        *(
            let(normalized_words(col(name)), get_ngram_offsets).alias(f"{name}_grams")
            for name in ("name", "version")
        ),
    )


def _template_ngrams(templates: DataFrame) -> DataFrame:
    with_offsets = templates.withColumn(
        "offset", explode(expr("sequence(0, length - gram_size)"))
    )
    words = expr("slice(words, offset + 1, gram_size)")
    ngram_hash = xxhash64("gram_size", words)
    return with_offsets.select(
        ngram_hash.alias("hash"), "template", "offset", words.alias("template_words")
    )


def _text_ngrams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return the n-gram ``hash`` and ``words`` for each size and ``position``, including an end-of-text sentinel."""
    padded = concat(normalized_words(col("text")), lit([""]))
    tokenized = docs.select(evaluate_once(doc=doc_key(), all_words=padded))
    shifted = (
        drop_first("all_words", offset).alias(f"word_{offset}")
        for offset in range(sizes[-1])
    )
    ngrams = tokenized.select(
        "doc", posexplode(arrays_zip(*shifted)).alias("position", "run")
    )
    words = [col("run")[f"word_{offset}"] for offset in range(sizes[-1])]
    hashes = array(*(xxhash64(lit(size), *words[:size]) for size in sizes))
    return ngrams.select("*", posexplode(hashes).alias("size_no", "hash")).select(
        "doc",
        "position",
        "hash",
        lit(sizes)[col("size_no")].alias("size"),
        array(*words).alias("words"),
        (words[0] == "").alias("is_end"),
    )


def _find_peak_diagonals(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each ``diagonal`` with the most votes within its template's ``max_edits``, merging that range's ``votes``."""
    diagonals = hits.groupBy("doc", "template", expr("position - offset AS diagonal"))
    diagonal_votes = diagonals.agg(
        collect_set(struct("position", "offset")).alias("votes")
    ).join(templates, "template")
    # Window frame bounds must be constant, so scale the diagonals to give every template a radius of 1.
    neighbour_window = (
        Window.partitionBy("doc", "template")
        .orderBy(expr("diagonal / (max_edits + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    score = struct(array_size("votes").alias("n_votes"), "diagonal")
    merged = diagonal_votes.repartition("doc").withColumns(
        {
            "is_peak": score == F.max(score).over(neighbour_window),
            "votes": flatten(collect_list("votes").over(neighbour_window)),
        }
    )
    return merged.filter(
        "is_peak AND array_size(votes) * gram_size >= length - max_edits"
    )


def _verify_candidates(peaks: DataFrame) -> DataFrame:
    """Rebuild each span from its votes and keep it if its word edit distance to the template is within ``max_edits``.

    Words not covered by a vote count as mismatches, so ``n_edits`` is an upper bound. The template's name
    must match exactly. If its version does not, the label falls back to the license family.
    """

    def find_boundary(direction: int) -> Column:
        def sort_key(vote: Column) -> Column:
            diagonal_distance = F.abs(
                vote["position"] - vote["offset"] - col("diagonal")
            )
            return struct(
                direction * vote["offset"],
                -diagonal_distance,
                vote["position"].alias("position"),
            )

        return array_max(transform("votes", sort_key))["position"]

    def encode_span(votes: Column) -> Column:
        def encode_segment(vote: Column, index: Column) -> Column:
            width = coalesce(
                get(votes, index + 1)["position"] - vote["position"], col("gram_size")
            )
            return rpad(
                col("symbols").substr(vote["offset"] + 1, col("gram_size")), width, " "
            )

        return concat_ws("", transform(votes, encode_segment))

    spans = peaks.select(
        "*", evaluate_once(start=find_boundary(-1), last=find_boundary(1))
    )
    span_votes = sort_array(
        F.filter(
            "votes", lambda vote: vote["position"].between(col("start"), col("last"))
        )
    )
    span_metrics = evaluate_once(
        end=expr("last + gram_size"),
        n_edits=levenshtein(let(span_votes, encode_span), "symbols"),
    )
    has_name, has_version = (
        array_size(array_except(offsets_col, span_votes["offset"])) == 0
        for offsets_col in ("name_grams", "version_grams")
    )
    return (
        spans.select("*", span_metrics, has_version.alias("has_version"))
        .filter(expr("n_edits <= max_edits") & has_name)
        .withColumn("label", expr("if(has_version, label, family)"))
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    is_exact = col("max_edits") == 0
    position_window = Window.partitionBy("doc", is_exact).orderBy(
        "start", "end", "template", "diagonal"
    )
    previous_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = spans.withColumn("is_apart", col("start") >= previous_max_end)
    passages = passages.withColumn(
        "passage", count_if("is_apart").over(position_window)
    )
    sort_keys = desc("has_version"), expr("2 * n_edits - length")
    rank_window = Window.partitionBy("doc", is_exact, "passage").orderBy(
        *sort_keys, "label", "start"
    )
    return passages.withColumn("rank", row_number().over(rank_window)).filter(
        is_exact | (col("rank") == 1)
    )
