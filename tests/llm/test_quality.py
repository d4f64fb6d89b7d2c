import math
import random

import pytest

from priceproof.llm.quality import (
    MAX_SPREADS,
    RULES,
    Rule,
    adaptive_thresholds,
    drop_low_quality,
    rate_quality,
    build_signal_sketches,
    compute_text_counts,
)
from priceproof.llm.queries import quality_verdicts, read_corpus
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    compute_quality_counts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_symbol_heavy_text(seed: int) -> str:
    """Generate prose with a deliberately high symbol-to-word ratio."""
    return generate_prose(seed).replace(" ", "| ")


def test_counts_are_exact_and_verdicts_match_labels(spark, corpus):
    result = quality_verdicts(spark, str(corpus)).toArrow()
    expected = [
        (doc["doc_id"], *compute_quality_counts(doc["text"]))
        for doc in read_table_rows(corpus, "documents")
    ]
    assert_same_rows(result.select(["doc_id", *COUNT_COLUMNS]), expected)

    labels_by_id = {
        label["doc_id"]: bool(label["quality"])
        for label in read_table_rows(corpus, "labels")
    }
    labeled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels_by_id and not row["base_failed"]
    ]
    assert {row["kept"] for row in labeled_rows} == {True, False}
    assert sum(
        row["kept"] == labels_by_id[row["doc_id"]] for row in labeled_rows
    ) >= 0.99 * len(labeled_rows)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(n, generate_prose(n), "en", "news") for n in range(90)] + [
        (n, generate_symbol_heavy_text(n), "en", "wiki") for n in range(100, 130)
    ]
    rows += [
        (200, generate_symbol_heavy_text(200), "en", "news"),
        (201, generate_symbol_heavy_text(201), "en", "tiny"),
        (202, generate_symbol_heavy_text(202), "xx", "wiki"),
    ]
    rejected_df = (
        rate_quality(create_df(spark, rows), min_docs=30)
        .filter("NOT kept")
        .select("doc.doc_id", "failed_rules")
    )
    assert_same_rows(
        rejected_df,
        [(doc_id, ["symbols", "non_letters"]) for doc_id in (200, 201, 202)],
    )


def test_drops_low_quality_documents_that_make_up_a_third_of_a_source(spark):
    rows = [
        (n, generate_prose(n) if n % 3 else generate_symbol_heavy_text(0), None, None)
        for n in range(150)
    ]
    assert_same_rows(
        drop_low_quality(create_df(spark, rows)), [row for row in rows if row[0] % 3]
    )


def test_merged_batch_sketches_match_single_pass_thresholds(spark):
    counts_df = compute_text_counts(
        create_df(spark, [(n, generate_prose(n), "en", f"s{n % 2}") for n in range(60)])
    )
    batch_sketches_df = build_signal_sketches(
        counts_df.filter("doc.doc_id < 25")
    ).union(build_signal_sketches(counts_df.filter("doc.doc_id >= 25")))
    merged = collect_rows(
        adaptive_thresholds(batch_sketches_df, min_docs=10).sort("source")
    )
    expected = collect_rows(
        adaptive_thresholds(build_signal_sketches(counts_df), min_docs=10).sort(
            "source"
        )
    )
    assert merged == expected and merged[0]["limits"] != merged[1]["limits"]


def test_limits_are_derived_from_median_and_spread(spark):
    counts_df = spark.range(1, 10_001).selectExpr(
        "'en' AS lang", "'a' AS source", "1 AS n_words", "id AS n_symbols"
    )
    rules = [Rule("symbols", "n_symbols", "n_words", two_sided=True)]
    (group,) = collect_rows(
        adaptive_thresholds(build_signal_sketches(counts_df, rules), rules, reach=0.25)
    )
    assert group["limits"]["symbols"] == pytest.approx(
        {"low": 4000, "high": 6000}, rel=0.02
    )


def test_equal_medians_with_different_spreads_give_different_verdicts(spark):
    def generate_partly_uppercase_text(seed: int, ratio: float) -> str:
        text = generate_prose(seed, 600).lower()
        return text[: int(ratio * len(text))].upper() + text[int(ratio * len(text)) :]

    rng = random.Random(1)
    spreads = {"steady": 0.005, "lively": 0.1}
    uppercase_ratios = {
        source: [0.1 + rng.uniform(-1, 1) * spreads[source] for _ in range(100)] + [0.5]
        for source in spreads
    }
    rows = [
        (n, generate_partly_uppercase_text(n, ratio), "en", source)
        for source in spreads
        for n, ratio in enumerate(uppercase_ratios[source])
    ]
    rejected_df = (
        rate_quality(create_df(spark, rows))
        .filter("NOT kept")
        .select("doc.doc_id", "source", "failed_rules")
    )
    assert_same_rows(rejected_df, [(100, "steady", ["capitals"])])


def test_verdicts_match_exact_quantiles_outside_sketch_error_margin(spark, corpus):
    def quantile(values: list[float], rank: float) -> float:
        return sorted(values)[math.ceil(round(rank * len(values), 9)) - 1]

    nonempty_rows = [
        row
        for row in collect_rows(
            rate_quality(read_corpus(spark, str(corpus), "documents"))
        )
        if row["n_words"]
    ]
    n_checked = 0
    for lang, source in {(row["lang"], row["source"]) for row in nonempty_rows}:
        lang_rows = [row for row in nonempty_rows if row["lang"] == lang]
        source_rows = [row for row in lang_rows if row["source"] == source]
        baseline_rows, excesses = (
            next(
                rows
                for rows in (source_rows, lang_rows, nonempty_rows)
                if len(rows) >= 100
            ),
            [],
        )
        for rule in RULES:
            values = [row[rule.count] / row[rule.per] for row in baseline_rows]
            low, median, high = (
                quantile(values, rank) for rank in (0.1, 0.5, rule.tail or 0.9)
            )
            median_length = quantile([row[rule.per] for row in baseline_rows], 0.5)
            spread = high - median if rule.tail else min(high - median, median - low)
            max_deviation = MAX_SPREADS * (
                spread + math.sqrt(median * median_length + 1) / median_length
            )
            deviations = (
                row[rule.count] / row[rule.per] - median for row in source_rows
            )
            error_margin = 0.011 * (MAX_SPREADS * median + max_deviation)
            excesses.append(
                [
                    ((abs(deviation) if rule.two_sided else deviation) - max_deviation)
                    / error_margin
                    for deviation in deviations
                ]
            )
        unambiguous = [
            (row, excess)
            for row, excess in zip(source_rows, map(max, *excesses))
            if abs(excess) > 1
        ]
        assert all(
            row["kept"] == (excess < 0 and not row["base_failed"])
            for row, excess in unambiguous
        )
        n_checked += len(unambiguous)
    assert n_checked >= 0.98 * len(nonempty_rows)


def test_handles_edge_case_rows(spark, without_broadcasts):
    half_repeated = (
        generate_prose(1, 25).lower()
        + " "
        + generate_prose(2, 50)
        + " "
        + generate_prose(1, 25).lower()
    )
    rows = [
        *make_edge_case_documents(),
        (1, half_repeated, "en", "a"),
        (2, generate_prose(3, 49), "en", "a"),
    ]
    rows += [(3, "a\na \na\n\n\n", "en", "a")]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    expected = [(row[0], *compute_quality_counts(row[1])) for row in rows]
    assert_same_rows(
        rate_quality(docs_df).select("doc.doc_id", *COUNT_COLUMNS), expected
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    # The half-repeated text is exactly at the base threshold, and in a corpus this small it is also the tail quantile that sets the spread.
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(1,), (9004,), (9006,), (9006,), (9006,), (None,)],
    )


def test_no_documents(spark):
    assert drop_low_quality(create_df(spark, [])).count() == 0
