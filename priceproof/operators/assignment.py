"""Assign series to a price guide category or an emailed file, using rules or a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    now,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from priceproof.functions.text import normalize_phrase, split_words, distinct_words
from priceproof.operators.model_calls import (
    MESSAGE_SEPARATOR,
    CallPolicy,
    Model,
    batch_series,
    call_service,
    repartition_requests,
)
from priceproof.operators.places import find_places
from priceproof.operators.relational import skew_join, tiled_join
from priceproof.sources.folders import materialize

# Abbreviations used in specifications and file names, mapped to their expansions.
ABBREVIATIONS = {"hfcs": ["high", "fructose", "corn", "syrup"]}

ASSIGNMENT_INSTRUCTIONS = {
    "category": """\
The message holds a JSON list of price series, then the categories of a US price guide. Put every series into one
of those categories. Organic or non-GMO goes before all else. A product from abroad belongs to the international
twin of its category, where there is one. Fats and oils count as animal only if they come from animals, or are used
cooking oil or distillers corn oil. Answer with JSON only: {"series": [{"sic": text, "category": text}]}""",
    "filename": """\
The message holds a JSON list of price series, then the names of some price files. For every series, name the file
most likely to list it; HFCS is high fructose corn syrup.
Answer with JSON only: {"series": [{"sic": text, "filename": text}]}""",
}


def get_known_categories(rules: DataFrame) -> DataFrame:
    """Return each distinct ``category`` in the rules, including international variants."""
    return (
        rules.select(explode(array("category", "abroad_category")).alias("category"))
        .dropna()
        .distinct()
    )


def flag_known_categories(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_listed``, which is true if the row's ``category`` appears in the rules."""
    flagged = skew_join(
        series,
        get_known_categories(rules).withColumn("is_listed", lit(True)),
        ["category"],
        "left",
    )
    return flagged.fillna({"is_listed": False})


def categorize(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Categorize each series by the first rule whose keyword matches whole words in its specification.

    A rule without a category identifies a foreign location, which selects the category's international variant.
    The first word of each keyword is the join key, so a series is only compared with candidate rules.
    """
    keywords = rules.withColumn("keyword", normalize_phrase("keyword")).withColumn(
        "word", substring_index("keyword", " ", 1)
    )
    specs = series.select(
        "line_no", "sic", normalize_phrase("extract_spec").alias("text")
    )
    spec_words = specs.withColumn(
        "word", explode_outer(array_distinct(split_words("text")))
    )
    is_match = expr("contains(' ' || text || ' ', ' ' || keyword || ' ')")
    is_place = isnull("category")
    rule_matches = (
        spec_words.join(keywords, "word", "left")
        .groupBy("line_no", "sic")
        .agg(
            F.min(
                when(
                    is_match & ~is_place,
                    struct("rule_no", "category", "abroad_category"),
                )
            ).alias("rule"),
            (count_if(is_match & is_place) > 0).alias("is_abroad"),
        )
    )
    category = coalesce(
        when(col("is_abroad"), col("rule.abroad_category")), "rule.category"
    )
    return rule_matches.select(
        "line_no", "sic", category.alias("category"), "rule.rule_no", "is_abroad"
    )


def categorize_with_places(
    series: DataFrame, rules: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Like ``categorize``, but also set ``is_abroad`` if a series mentions a foreign place from the gazetteer.

    Adds ``place``: the first foreign place in ``extract_spec`` or the stored specification, else the first domestic one.
    """
    specs = materialize(
        series.select("line_no", "sic", "extract_spec", "specification")
    )
    spec_texts = specs.select(
        "line_no",
        posexplode(array("extract_spec", "specification")).alias("text_ix", "text"),
    )
    first_place = F.min(
        struct(expr("NOT is_abroad AS at_home"), "text_ix", "start", "name")
    ).alias("named")
    places = (
        skew_join(spec_texts, find_places(spec_texts, gazetteer), ["text"])
        .groupBy("line_no")
        .agg(first_place)
    )
    categorized = skew_join(
        categorize(specs, rules),
        rules.select("rule_no", "abroad_category"),
        ["rule_no"],
        "left",
    )
    is_abroad = col("is_abroad") | col("named.at_home").eqNullSafe(False)
    return categorized.join(places, "line_no", "left").select(
        "line_no",
        "sic",
        coalesce(when(is_abroad, col("abroad_category")), "category").alias("category"),
        "rule_no",
        is_abroad.alias("is_abroad"),
        col("named.name").alias("place"),
    )


def _spell_out_text(text: Column | str) -> Column:
    words = distinct_words(text)
    for abbreviation, expansion in ABBREVIATIONS.items():
        expanded = array_union(array_remove(words, abbreviation), lit(expansion))
        words = when(array_contains(words, abbreviation), expanded).otherwise(words)
    return words


def best_named_files(series: DataFrame, files: DataFrame) -> DataFrame:
    """Match each series to the file from its source whose name shares the most words with its specification."""
    line_keys = ["line_no", "sic", "spider"]
    stem = regexp_replace("filename", r"\.[^.]*\z", "")
    file_words = files.select(
        "spider", "filename", explode(_spell_out_text(stem)).alias("word")
    )
    spec_words = series.select(
        *line_keys, explode_outer(_spell_out_text("extract_spec")).alias("word")
    )
    overlaps = (
        tiled_join(materialize(spec_words), file_words, ["spider", "word"], "left")
        .groupBy(*line_keys, "filename")
        .agg(count("filename").cast("int").alias("n_shared"))
    )
    best_match = F.min(struct(-col("n_shared"), "filename", "n_shared"))
    return (
        overlaps.groupBy(*line_keys)
        .agg(best_match.alias("best"))
        .select(*line_keys, "best.filename", "best.n_shared")
    )


def build_assignment_requests(
    series: DataFrame, task: str, policy: CallPolicy
) -> DataFrame:
    """Batch each source's distinct series into requests for one task, listing their codes in ``asked``."""
    distinct_series = series.select(
        "spider", "sic", col("extract_spec").alias("specification")
    ).distinct()
    return batch_series(distinct_series, ["spider"], ["specification"], policy).select(
        lit(task).alias("task"),
        "spider",
        "request_no",
        col("series.sic").alias("asked"),
        to_json("series", {"ignoreNullFields": "false"}).alias("specs_json"),
    )


def add_request_options(
    requests: DataFrame, rules: DataFrame, files: DataFrame
) -> DataFrame:
    """Append the choices to each ``request``: the categories, or the files from its source's single latest message.

    Requests with no choices get a ``reason``.
    """
    categories = (
        get_known_categories(rules).agg(sort_array(collect_list("category"))).scalar()
    )
    filenames = files.groupBy("spider").agg(
        sort_array(collect_list("filename")).alias("filenames")
    )
    choices = when(col("task") == "category", categories).otherwise(col("filenames"))
    with_choices = skew_join(requests, filenames, ["spider"], "left").withColumn(
        "choices", choices
    )
    request = concat("specs_json", lit(MESSAGE_SEPARATOR), to_json("choices"))
    reason = when(get("choices", 0).isNull(), "nothing to choose from")
    return with_choices.withColumns({"request": request, "reason": reason}).drop(
        "specs_json", "filenames"
    )


def request_assignments(
    requests: DataFrame, model: Model, policy: CallPolicy
) -> DataFrame:
    """Send requests to a model and return ``model_replies`` rows, with a ``reason`` for failed calls."""

    def call_model(request: dict) -> str:
        return model(ASSIGNMENT_INSTRUCTIONS[request["task"]], request["request"])

    request_keys = ["task", "spider", "request_no"]
    replies = call_service(
        repartition_requests(requests, request_keys, policy),
        struct("task", "request"),
        call_model,
        policy,
    )
    return replies.select(
        xxhash64(*request_keys, now()).alias("reply_id"),
        "task",
        "spider",
        lit(None).cast("bigint").alias("capture_id"),
        now().alias("replied_at"),
        "asked",
        "body",
        col("error").alias("reason"),
    )
