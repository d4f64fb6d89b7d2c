"""Locate the links, buttons and fields that the crawler has to interact with on a page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from priceproof.functions.json_values import json_field, json_string, parse_json_strict
from priceproof.functions.python_values import per_value
from priceproof.functions.text import distinct_words
from priceproof.operators import pages
from priceproof.operators.chunks import split_into_chunks
from priceproof.operators.model_calls import (
    MESSAGE_SEPARATOR,
    CallPolicy,
    Model,
    call_service,
)
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import evaluate_once
from priceproof.sources.html import CONTROL_TAGS

# Sentinel that the model returns when an element is not in the supplied markup.
NOT_FOUND = "Element not found"

_PAGE_KEYS = ["capture_id", "spider"]

# Words ignored when matching a description to an element.
_STOP_WORDS = ("a", "an", "the", "to", "of", "for", "that")

LOCATOR_INSTRUCTIONS = f"""\
The message holds a JSON list of element descriptions, then HTML. Answer with one JSON object only, which maps
each description to an XPath that selects just that element, or to "{NOT_FOUND}" if the HTML lacks it."""


def compact_markup(captures: DataFrame) -> DataFrame:
    """Return each page's single-line ``markup`` for locator prompts, with its element counts and visible text."""

    def count_elements(*tag_names: str) -> Column:
        return array_size(F.filter("page.tags", lambda tag: tag.isin(*tag_names)))

    parsed = pages.parse_for_locating(
        captures.select("capture_id", "html").dropna(), "markup", "tags", "pieces"
    )
    return parsed.select(
        "capture_id",
        pages.to_single_line("page.markup").alias("markup"),
        count_elements(*CONTROL_TAGS).alias("n_controls"),
        count_elements("tr").alias("n_table_rows"),
        array_join(pages.lines(), " ").alias("visible_text"),
    )


def get_recorded_candidates(replies: DataFrame) -> DataFrame:
    """Extract the candidate XPaths for each page and ``target`` from recorded locator replies."""
    locator_replies = replies.filter(
        "task = 'locator' AND capture_id IS NOT NULL AND get(asked, 0) IS NOT NULL"
    )
    xpath = json_string(json_field(parse_json_strict("body"), "button_xpath"))
    candidates = locator_replies.select(
        "reply_id",
        "capture_id",
        get("asked", 0).alias("target"),
        evaluate_once(xpath=xpath),
    )
    return candidates.filter(_is_path("xpath"))


def _is_path(xpath_col: str) -> Column:
    return ~col(xpath_col).isin("", NOT_FOUND)


def rank_candidates(candidates: DataFrame, tie_breaker: str) -> DataFrame:
    """Add each XPath's ``similarity`` to its target and its ``choice_no``: 1 is tried first, the rest are fallbacks."""
    lcs_length = per_value(_lcs_length, "int")("target", "xpath")
    scored = candidates.withColumn(
        "similarity", 2 * lcs_length / (length("target") + length("xpath"))
    )
    window = SlicedWindow(["capture_id", "target"], ["unlikeness", tie_breaker])
    ranked = window.sum_before(
        window.slice(scored.withColumn("unlikeness", -col("similarity"))),
        n_better=lit(1),
    )
    return ranked.select(
        *scored.columns, (col("n_better") + 1).cast("int").alias("choice_no")
    )


def _lcs_length(first: str, second: str) -> int:
    """Return the length of the longest common subsequence, using Hyyro's bit-vector algorithm."""
    char_masks = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for character in second:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def request_paths_by_page(
    page_targets: DataFrame, model: Model, policy: CallPolicy
) -> DataFrame:
    """Send each page and its ``targets`` to the model. Return ``paths``, or ``reason`` and ``markup`` on failure."""
    parsed = (
        pages.parse_for_locating(page_targets, "markup")
        .select("*", "page.markup")
        .drop("page")
    )
    replies = _request_paths(
        parsed.filter("markup IS NOT NULL"),
        pages.to_single_line("markup"),
        model,
        policy,
    )
    return replies.withColumn("markup", when(isnotnull("reason"), col("markup")))


def request_paths_by_chunk(
    failed_pages: DataFrame, model: Model, policy: CallPolicy, token_budget: int
) -> DataFrame:
    """Retry failed full-page requests by sending the markup to the model in chunks."""
    chunks = split_into_chunks(
        failed_pages.select(*_PAGE_KEYS, "targets", "markup"), "markup", token_budget
    ).filter("n_tokens > 0")
    return _request_paths(chunks, col("chunk"), model, policy).drop("chunk", "n_tokens")


def _request_paths(
    df: DataFrame, markup: Column, model: Model, policy: CallPolicy
) -> DataFrame:
    if policy.parallel_calls:
        df = df.repartition(policy.parallel_calls)
    message = concat(to_json("targets"), lit(MESSAGE_SEPARATOR), markup)
    replies = call_service(
        df, message, lambda text: model(LOCATOR_INSTRUCTIONS, text), policy
    )
    paths = transform_values(
        parse_json_strict("body").try_cast("map<string, variant>"),
        lambda _, path: json_string(path),
    )
    reason = coalesce("error", when(isnull("paths"), "not a JSON object"))
    return replies.select("*", evaluate_once(paths=paths)).select(
        *df.columns, "paths", reason.alias("reason")
    )


def explode_proposed_paths(replies: DataFrame) -> DataFrame:
    """Return one row per XPath that the model proposed for one of the page's requested targets."""
    candidates = replies.select(
        *_PAGE_KEYS, "chunk_ix", "targets", explode("paths").alias("target", "xpath")
    )
    return candidates.filter(
        array_contains("targets", col("target")) & _is_path("xpath")
    ).drop("targets")


def find_paths_by_rule(page_targets: DataFrame) -> DataFrame:
    """Build an XPath per target for the first control whose text, name, id and type contain all its keywords.

    The XPath matches on those keywords rather than element positions, so it is robust to layout changes.
    """

    def build_word_predicates(text: Column, node: str) -> Column:
        def build_predicate(word: Column) -> Column:
            predicate = format_string(f"[contains({node}, '%s')]", word)
            return struct(lower(word).alias("word"), predicate.alias("test"))

        return transform(
            regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{N}]+"), 0),
            build_predicate,
        )

    def describe_control(control: Column) -> Column:
        tag = control["tag"]
        control_type = (
            when(tag == "a", "link").when(tag == "button", "button").otherwise("field")
        )
        predicates = concat(
            build_word_predicates(array_join(control["pieces"], " "), "."),
            array(struct(control_type.alias("word"), lit("").alias("test"))),
            *(
                build_word_predicates(control[attribute], f"@{attribute}")
                for attribute in ("name", "id")
            ),
        )
        return struct(
            tag.alias("tag"),
            predicates["word"].alias("words"),
            predicates["test"].alias("tests"),
        )

    def build_xpath(control: Column) -> Column:
        def get_predicate(word: Column) -> Column:
            return element_at(
                control["tests"], array_position(control["words"], word).cast("int")
            )

        return concat_ws(
            "", lit("//"), control["tag"], transform("sought", get_predicate)
        )

    matching_controls = F.filter(
        "controls",
        lambda control: array_size(array_except("sought", control["words"])) == 0,
    )
    return (
        pages.parse_for_locating(page_targets, "controls")
        .select(
            *_PAGE_KEYS,
            "targets",
            evaluate_once(controls=transform("page.controls", describe_control)),
        )
        .withColumn("target", explode("targets"))
        .select(
            "*",
            evaluate_once(
                sought=array_except(distinct_words("target"), lit(list(_STOP_WORDS)))
            ),
        )
        .filter("size(sought) > 0")
        .withColumn(
            "xpath", explode(transform(F.slice(matching_controls, 1, 1), build_xpath))
        )
        .selectExpr(*_PAGE_KEYS, "int(NULL) AS chunk_ix", "target", "xpath")
    )
