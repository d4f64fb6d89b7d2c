"""Validate XPaths against captured pages before the crawler uses them in a browser.

Supports the subset of XPath 1.0 that models propose: "/" or "//" steps, a tag name or "*", and the predicates
[n], [X='v'] and [contains(X,'v')], where X is text(), "." or an @attribute. Spark's built-in XPath functions
fail on real-world HTML, so each step is a structural join between the context nodes and the page's node table
(Grust, van Keulen and Teubner, VLDB 2003), implemented with array expressions on the page's row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from priceproof.functions.arrays import let, int_range
from priceproof.operators.relational import (
    evaluate_once,
    fetch_by_id,
    repartition_across_tasks,
    skew_join,
)
from priceproof.sources.folders import materialize
from priceproof.sources.html_nodes import read_nodes

TARGET_KEYS = ["capture_id", "target"]

# The top-ranked choices are evaluated as written. Others are accepted only if they match exactly one element.
_N_TRUSTED_CHOICES = 2
_PATHS_PER_ROW = 64

_NAME_PATTERN = r"[\p{L}_][\p{L}\p{N}_.-]*+"
_SUBJECT = rf"(text\s*\(\s*\)|\.|@\s*{_NAME_PATTERN})"
_LITERAL = r"""('[^']*+'|"[^"]*+")"""
_PREDICATE_PATTERN = rf"\s*\[\s*(?:([0-9]++)|{_SUBJECT}\s*=\s*{_LITERAL}|contains\s*\(\s*{_SUBJECT}\s*,\s*{_LITERAL}\s*\))\s*\]"
_STEP_PATTERN = rf"\s*(//?)\s*({_NAME_PATTERN}|\*)(?:{_PREDICATE_PATTERN})*+"


def parse_xpath_steps(xpath: Column) -> Column:
    """Parse an XPath into steps with ``is_deep``, ``tag`` and ``tests`` (predicates). Returns null if unsupported."""

    def parse_predicate(predicate: Column) -> Column:
        position, *operands = (
            regexp_extract(predicate, _PREDICATE_PATTERN, group)
            for group in range(1, 6)
        )
        literal = concat(operands[1], operands[3])
        return struct(
            position.try_cast("double").alias("position"),
            lower(regexp_replace(concat(operands[0], operands[2]), r"\s", "")).alias(
                "subject"
            ),
            substr(literal, lit(2), length(literal) - 2).alias("value"),
            (operands[2] != "").alias("is_partial"),
        )

    def parse_step(text: Column) -> Column:
        return struct(
            (regexp_extract(text, _STEP_PATTERN, 1) == "//").alias("is_deep"),
            lower(regexp_extract(text, _STEP_PATTERN, 2)).alias("tag"),
            transform(
                regexp_extract_all(text, lit(_PREDICATE_PATTERN), 0), parse_predicate
            ).alias("tests"),
        )

    is_supported = xpath.rlike(rf"\A(?:{_STEP_PATTERN})++\s*\z")
    return when(
        is_supported,
        transform(regexp_extract_all(xpath, lit(_STEP_PATTERN), 0), parse_step),
    )


def select_nodes(page: Column, steps: Column, ignore_case: bool) -> Column:
    """Return the sorted indices of the nodes in a ``read_nodes`` page that match steps from ``parse_xpath_steps``."""
    nodes = page["nodes"]
    text_fragments = page["pieces"]

    def normalize_case(text: Column) -> Column:
        return lower(text) if ignore_case else text

    def matches_predicate(predicate: Column, node: Column, position: Column) -> Column:
        subject = predicate["subject"]
        value = normalize_case(predicate["value"])
        texts = (
            when(
                subject == "text()",
                transform(node["own_pieces"], lambda ix: text_fragments[ix]),
            )
            .when(
                subject == ".",
                array(
                    array_join(
                        F.slice(
                            text_fragments, node["first_piece"] + 1, node["n_pieces"]
                        ),
                        "",
                    )
                ),
            )
            .otherwise(
                array(try_element_at(node["attributes"], substr(subject, lit(2))))
            )
        )
        # In XPath 1.0, "=" is true if any text node matches, while contains() checks only the first.
        return (
            when(subject == "", predicate["position"] == position + 1)
            .when(
                predicate["is_partial"],
                normalize_case(coalesce(get(texts, 0), lit(""))).contains(value),
            )
            .otherwise(exists(texts, lambda text: normalize_case(text) == value))
        )

    def add_descendants(context_nodes: Column) -> Column:
        def union_intervals(ends: Column) -> Column:
            def get_disjoint_range(start: Column, ix: Column) -> Column:
                return int_range(greatest(start, get(ends, ix - 1) + 1), ends[ix] + 1)

            return flatten(transform(context_nodes, get_disjoint_range))

        # Sorting interval ends independently of their starts preserves the union and eliminates nested intervals.
        return let(
            sort_array(transform(context_nodes, lambda ix: nodes[ix]["last"])),
            union_intervals,
        )

    def apply_step(context_nodes: Column, step: Column) -> Column:
        def apply_predicate(siblings: Column, predicate: Column) -> Column:
            return F.filter(
                siblings,
                lambda ix, position: matches_predicate(predicate, nodes[ix], position),
            )

        def select_children(parent: Column) -> Column:
            tag_matches = F.filter(
                nodes[parent]["children"],
                lambda ix: step["tag"].isin("*", nodes[ix]["tag"]),
            )
            return aggregate(step["tests"], tag_matches, apply_predicate)

        parents = when(step["is_deep"], add_descendants(context_nodes)).otherwise(
            context_nodes
        )
        return sort_array(flatten(transform(parents, select_children)))

    return aggregate(steps, array(lit(0)), apply_step)


def evaluate_xpaths(candidates: DataFrame, captures: DataFrame) -> DataFrame:
    """Add match counts per ``capture_id`` and ``xpath``: ``n_found`` and the case-insensitive ``n_any_case``.

    ``element_ix`` is the zero-based index of the first match among the page's elements. Missing pages have no matches,
    and unsupported paths yield nulls. Only pages with a path are parsed, once per batch of a few dozen distinct paths.
    """
    distinct_paths = candidates.select("capture_id", "xpath").distinct()
    parsed = distinct_paths.select(
        "*", evaluate_once(steps=parse_xpath_steps(col("xpath")))
    )
    paths = materialize(parsed.filter("steps IS NOT NULL"))
    batch_counts = paths.groupBy("capture_id").agg(
        ceil(count("*") / _PATHS_PER_ROW).alias("n_rows")
    )
    batches = (
        skew_join(paths, batch_counts, ["capture_id"])
        .groupBy("capture_id", pmod(xxhash64("xpath"), "n_rows").alias("row_no"))
        .agg(collect_list(struct("xpath", "steps")).alias("paths"))
    )
    pages = fetch_by_id(batches, captures.select("capture_id", "html"), "capture_id")

    def evaluate_path(path: Column) -> Column:
        def summarize(matches: Column) -> Column:
            return struct(
                path["xpath"].alias("xpath"),
                array_size(matches[0]).alias("n_found"),
                array_size(matches[1]).alias("n_any_case"),
                (get(flatten(matches), 0) - 1).alias("element_ix"),
            )

        return let(
            array(
                *(
                    select_nodes(col("page"), path["steps"], ignore_case)
                    for ignore_case in (False, True)
                )
            ),
            summarize,
        )

    results = (
        repartition_across_tasks(pages, "capture_id", "row_no")
        .select("capture_id", "paths", evaluate_once(page=read_nodes("html")))
        .select("capture_id", inline(transform("paths", evaluate_path)))
    )
    evaluated = (
        paths.drop("steps")
        .join(results, ["capture_id", "xpath"], "left")
        .fillna(0, ["n_found", "n_any_case"])
    )
    return skew_join(candidates, evaluated, ["capture_id", "xpath"], "left")


def flag_used_paths(evaluated: DataFrame) -> DataFrame:
    """Add ``is_used`` to flag the path, if any, that the crawler should use for each page and target.

    Selects the first trusted ``choice_no`` with a match, falling back to the first of all choices
    with exactly one case-insensitive match.
    """
    choice = col("choice_no")
    first_trusted = F.min(
        when((choice <= _N_TRUSTED_CHOICES) & (col("n_found") > 0), choice)
    )
    first_unique = F.min(when(col("n_any_case") == 1, choice))
    selected = evaluated.groupBy(*TARGET_KEYS).agg(
        coalesce(first_trusted, first_unique).alias("used")
    )
    joined = skew_join(evaluated, selected, TARGET_KEYS, "left")
    return joined.withColumn("is_used", choice.eqNullSafe(col("used"))).drop("used")
