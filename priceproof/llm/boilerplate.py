"""Remove the lines that many different sites share, such as cookie notices and sharing prompts.

Raw line frequency is a weak signal, because one large site can repeat its own text any number of times,
so lines are scored by their distinct site count. HyperLogLog sketches estimate it in bounded space, and
only lines whose estimate is within the error margin of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from priceproof.llm.documents import (
    doc_key,
    materialize_join_side,
    wrap_rows,
    unwrap_rows,
)
from priceproof.llm.text import let
from priceproof.operators.relational import evaluate_once, skew_join
from priceproof.sources.folders import materialize

_WHITESPACE_CHARS = " \t\r\f\v"
_SKETCH_BITS = 12
# Trust an estimate only if it is more than six standard errors from the threshold.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return ``doc``, ``site``, ``line_no`` and a 128-bit ``line_hash`` for each trimmed, non-blank line."""
    site = col(site) if isinstance(site, str) else site
    texts = docs.select(
        evaluate_once(
            doc=doc_key(), site=site.cast("string"), lines=split("text", "\n")
        )
    )
    lines = texts.select("doc", "site", posexplode("lines").alias("line_no", "line"))
    trimmed = btrim("line", lit(_WHITESPACE_CHARS))
    return lines.filter(trimmed != "").select(
        "doc", "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of sites per ``line_hash``. Partial aggregation avoids skew on common lines."""
    lines_with_site = lines.filter("site IS NOT NULL")
    return lines_with_site.groupBy("line_hash").agg(
        hll_sketch_agg(xxhash64("site"), _SKETCH_BITS).alias("sketch")
    )


def find_frequent_lines(
    lines: DataFrame, sketches: DataFrame, min_sites: int
) -> DataFrame:
    """Return the ``line_hash`` of each line that occurs on at least ``min_sites`` distinct sites.

    ``sketches`` is the output of ``build_site_sketches`` for ``lines``, or the union of its per-batch outputs.
    """
    estimate = col("estimate")
    margin = max(1.0, _SKETCH_ERROR_MARGIN * min_sites)
    estimates = sketches.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )
    candidates = materialize(estimates.filter(estimate >= min_sites - margin))
    accepted = candidates.filter(estimate > min_sites + margin).select("line_hash")
    borderline = candidates.filter(estimate <= min_sites + margin).select("line_hash")
    occurrences = skew_join(lines, materialize_join_side(borderline), ["line_hash"])
    exact_counts = occurrences.groupBy("line_hash").agg(
        count_distinct("site").alias("n")
    )
    return accepted.union(
        exact_counts.filter(col("n") >= min_sites).select("line_hash")
    )


def remove_boilerplate(
    docs: DataFrame, site: Column | str = "source", min_sites: int = 10
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``docs`` (``doc_id``, ``text``), keeping every row.

    ``site`` is a column or an expression, such as the host of a URL. Lines are split on line feeds and
    trimmed for comparison. Blank lines and all other content are preserved.
    Adds ``n_lines`` and ``n_removed``, replacing any existing columns with those names.

    Null text stays null and has zero lines; text that is all boilerplate becomes empty; long text is not
    truncated. Rows with a null site are cleaned but do not contribute to site counts. Duplicate rows
    are kept and do not inflate site counts. Empty input produces empty output.
    """
    n_lines = zeroifnull(array_size(split("row.text", "\n"))).cast("long")
    cleaned = _remove_lines(docs, _find_boilerplate_lines(docs, site, min_sites))
    return unwrap_rows(
        cleaned, text=col("text"), n_lines=n_lines, n_removed=col("n_removed")
    )


def drop_boilerplate(
    docs: DataFrame, site: Column | str = "source", min_sites: int = 10
) -> DataFrame:
    """Like ``remove_boilerplate``, but add no columns and skip texts found in full on at least ``min_sites`` sites.

    These are mirrored documents. Near-deduplication keeps one copy, whereas removing their lines would keep none.
    """
    lines = materialize(
        _find_boilerplate_lines(docs, site, min_sites).select(
            "doc", "doc.text_hash", "site", "line_no"
        )
    )
    mirrored = (
        lines.groupBy("text_hash")
        .agg(count_distinct("site").alias("n"))
        .filter(col("n") >= min_sites)
    )
    return unwrap_rows(
        _remove_lines(docs, skew_join(lines, mirrored, ["text_hash"], "left_anti")),
        text=col("text"),
    )


def _find_boilerplate_lines(
    docs: DataFrame, site: Column | str, min_sites: int
) -> DataFrame:
    lines = materialize(hash_lines(docs, site))
    return lines.join(
        materialize_join_side(
            find_frequent_lines(lines, build_site_sketches(lines), min_sites)
        ),
        "line_hash",
    )


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Remove the given lines, joining only their line numbers back to the documents."""
    line_numbers_by_doc = lines_to_remove.groupBy("doc").agg(
        collect_set("line_no").alias("cut")
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(all_lines) - 1), col("cut")
        )
        return concat_ws(
            "\n", transform(retained_indices, lambda index: all_lines[index])
        )

    text = when(col("cut").isNull(), col("row.text")).otherwise(
        let(split("row.text", "\n"), rebuild_text)
    )
    joined = wrap_rows(docs).join(
        materialize_join_side(line_numbers_by_doc), "doc", "left"
    )
    return joined.select(
        "row",
        evaluate_once(text=text, n_removed=zeroifnull(array_size("cut")).cast("long")),
    )
