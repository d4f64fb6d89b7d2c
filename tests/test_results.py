"""Validate every job on full datasets against its SQL statement, a brute-force reference or its error bounds."""

import json
import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from priceproof.jobs import JOBS
from priceproof.statements import list_statement_names
from tests.brute_force import book, checks, files, pages, paths, spans, values
from tests.support import assert_same_rows

SQL_JOB_NAMES = sorted(JOBS.keys() & list_statement_names())
REFERENCE_MODULES = pages, files, checks, book, paths, spans
REFERENCE_IMPLEMENTATIONS = {
    "stream_mail_attachments": files.save_attachments,
    **{
        name: getattr(module, name)
        for module in REFERENCE_MODULES
        for name in JOBS
        if hasattr(module, name)
    },
}


def listing_counts_are_close(result, data):
    groups = defaultdict(list)
    for row in data.rows("normalize_price_rows"):
        if row["usable"]:
            for week in (
                row["price_date"] - timedelta(row["price_date"].weekday()),
                None,
            ):
                groups[row["spider"], week].append(
                    (row["report_url"], row["listing_key"])
                )
    assert len(result) == len(groups)
    for row in result:
        rows = groups[row["spider"], row["week_start"]]
        assert row["n_rows"] == len(rows)
        assert abs(row["n_listings"] - len(set(rows))) <= max(2, len(set(rows)) / 20)


def gap_quantiles_are_close(result, data):
    stored_prices = {
        row["index_code"]: row["last_index_price"] for row in data.rows("index_meta")
    }
    gaps_by_spider = defaultdict(list)
    for item in data.rows("validate_replies"):
        if (
            item["price"]
            and (price := stored_prices.get(item["sic"]))
            and math.isfinite(price)
        ):
            gaps_by_spider[item["spider"]].append(
                abs(item["price"] - price) / abs(price)
            )
    assert {row["spider"]: row["n_items"] for row in result} == {
        spider: len(gaps) for spider, gaps in gaps_by_spider.items()
    }
    for row in result:
        sorted_gaps = sorted(gaps_by_spider[row["spider"]])
        n = row["n_items"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                row[name]
                in sorted_gaps[
                    max(math.floor((quantile - 0.01) * n) - 1, 0) : math.ceil(
                        (quantile + 0.01) * n
                    )
                ]
            )


def categories_are_training_labels(result, data):
    lines_with_spec = {
        row["line_no"]
        for row in data.rows("build_catalog")
        if row["extract_spec"] is not None
    }
    assigned = [
        row
        for row in data.rows("assign_categories")
        if row["line_no"] in lines_with_spec
    ]
    assert sorted(
        (row["line_no"], row["label"], row["held_out"]) for row in result
    ) == sorted(
        (
            row["line_no"],
            row["category"] if row["is_listed"] else None,
            row["sic"][-1] in "05",
        )
        for row in assigned
    )
    training_labels = {
        row["label"] for row in result if row["label"] and not row["held_out"]
    }
    assert {row["predicted"] for row in result} <= (training_labels or {None})


def scores_depend_on_the_texts_only(result, data):
    reviews = {row["review_id"]: row for row in data.rows("match_reviews")}
    scores = {}
    assert sorted(row["review_id"] for row in result) == sorted(reviews)
    for row in result:
        review = reviews[row["review_id"]]
        texts = tuple(
            (review[name] or "").lower()
            for name in ("extract_spec", "table_name", "product", "frequency")
        )
        assert 0 <= row["score"] == scores.setdefault(texts, row["score"]) <= 1
        assert (row["is_match"], row["held_out"]) == (
            review["is_match"],
            row["review_id"] % 5 == 0,
        )
        assert row["predicted"] == (row["score"] >= 0.5)


def paths_lead_to_controls(result, data):
    def get_node_value(control, node):
        return (
            "".join(control.pieces())
            if node == "."
            else control.attributes.get(node[1:]) or ""
        )

    html = {page["capture_id"]: page["html"] for page in data.rows("page_captures")}
    for row in result:
        controls = pages.parse_html(html[row["capture_id"]]).find(
            re.match(r"//(\w+)", row["xpath"])[1]
        )
        predicates = re.findall(r"\[contains\((\S+), '(\w+)'\)\]", row["xpath"])
        assert [word.lower() for _, word in predicates] == row["target"].split()[
            :-1
        ] and row["choice_no"] == 1
        assert row["found_by"] == "rule"
        assert any(
            all(word in get_node_value(control, node) for node, word in predicates)
            for control in controls
        )


def answers_are_the_recorded_ones(result, data):
    recorded = {
        row["line_no"]: (row["prices"], row["price_date_raw"])
        for row in data.rows("run_extractor")
    }
    actual = {row["line_no"]: (row["prices"], row["price_date_raw"]) for row in result}
    assert len(actual) == len(result) and all(
        recorded[line] == response for line, response in actual.items()
    )
    assert all(row["replayed"] and row["document_id"] is None for row in result)
    extractors = (
        checks.table_page_prices,
        checks.report_page_prices,
        checks.download_prices,
        checks.mail_file_prices,
    )
    lines_with_document = {
        row[0] for extractor in extractors for row in extractor(data)
    }
    assert {
        line for line in lines_with_document if recorded[line][0] is not None
    } <= actual.keys()


def elements_are_numbered_per_file(result, data):
    element_numbers = defaultdict(list)
    for row in result:
        element_numbers[row["message_id"], row["part_ix"]].append(row["element_no"])
    assert all(
        sorted(numbers) == list(range(len(numbers)))
        for numbers in element_numbers.values()
    )
    assert element_numbers.keys() == {
        (message_id, part_ix)
        for message_id, mail in files.mailbox(data).items()
        for part_ix, (_, part, payload) in enumerate(files.get_leaf_parts(mail))
        if part.get_content_type() == "application/pdf"
        and payload[:4] + payload[-4:] == b"%PDFEOF\n"
    }


def gaps_are_the_rows_without_an_item(result, data):
    extracted = {item[0] for item in checks.items_by_rule(data)}
    gap_readiness = {
        row["line_no"]: row["readiness"]
        for row in data.rows("build_worklist")
        if row["line_no"] not in extracted
    }
    assert sorted(row["line_no"] for row in result) == sorted(gap_readiness)
    reasons_if_ready = [
        "no_document",
        "no_table",
        "no_spec",
        "no_match",
        "not_attempted",
    ]
    for row in result:
        assert row["reason"] in (
            reasons_if_ready
            if gap_readiness[row["line_no"]] == "ready"
            else [gap_readiness[row["line_no"]]]
        )


def each_series_is_asked_about_once(result, data):
    rules = data.rows("category_rules")
    expected = set()
    categories = sorted(
        {rule[name] for rule in rules for name in ("category", "abroad_category")}
        - {None}
    )
    category_series = [
        (None, series, categories)
        for series in data.rows("sourced_series")
        if series["unit_by"] == "category"
    ]
    for _, series, choices in [*category_series, *files.get_file_series(data)]:
        if choices:
            expected.add(
                (series["spider"], series["sic"], series["extract_spec"], *choices)
            )
    requested = []
    for row in result:
        specs, choices = map(json.loads, row["request"].split(", \n "))
        assert ([spec["sic"] for spec in specs], choices) == (
            row["asked"],
            row["choices"],
        )
        requested += [
            (row["spider"], spec["sic"], spec["specification"], *choices)
            for spec in specs
        ]
    assert len(requested) == len(expected) and set(requested) == expected


def report_covers_the_watchlist_with_known_answers(result, data):
    assert {row["sic"] for row in result} == {
        line["sic"] for line in data.rows("load_watchlist")
    }
    feeds = data.rows("extract_feed_prices")
    rule_prices = {
        (row["sic"], row["price_date"], (row["prices"][0] + row["prices"][-1]) / 2)
        for row in feeds
    }
    model_prices = {
        (row["sic"], row["price_date"], row["price"])
        for row in data.rows("recorded_items")
    }
    reported = {
        (row["sic"], row["price_date"], row["most_recent_price"])
        for row in result
        if row["price_date"]
    }
    assert rule_prices <= reported <= rule_prices | model_prices and bool(
        reported - rule_prices
    ) == bool(model_prices)


def no_match_of_the_tolerant_check_is_lost(result, data):
    tolerant_matches = {row[0]: row[-3:-1] for row in book.tolerant_status_check(data)}
    specs = {
        row["line_no"]: values.key(row["extract_spec"])
        for row in data.rows("build_worklist")
    }
    assert sorted(row["line_no"] for row in result) == sorted(tolerant_matches)
    for row in result:
        key, method = tolerant_matches[row["line_no"]]
        assert row["method"] or not method
        assert method != "exact" or (row["listing_key"], row["method"]) == (key, method)
        if row["method"]:
            n_typos = values.n_typos(specs[row["line_no"]], row["listing_key"])
            assert row["method"] == {None: "closest", 0: "exact"}.get(
                n_typos, "misspelt"
            )


PROPERTY_CHECKS = {
    "any_layout_status_check": no_match_of_the_tolerant_check_is_lost,
    "assignment_requests": each_series_is_asked_about_once,
    "extraction_gaps": gaps_are_the_rows_without_an_item,
    "model_status_check": report_covers_the_watchlist_with_known_answers,
    "approx_listing_counts": listing_counts_are_close,
    "approx_price_gap_quantiles": gap_quantiles_are_close,
    "learn_categories": categories_are_training_labels,
    "learn_spec_matcher": scores_depend_on_the_texts_only,
    "model_element_location": paths_lead_to_controls,
    "model_price_extraction": answers_are_the_recorded_ones,
    "read_pdf_attachments": elements_are_numbered_per_file,
}


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Yield a future per selected job. Jobs mostly wait on tables this small, so several run concurrently."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, dataset.path).toArrow(), JOBS[name]
            )
            for name in dict.fromkeys(params["name"] for params in selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql(results, dataset, name):
    result = results[name].result()
    expected = dataset.rows(name)
    assert all(list(row) == result.column_names for row in expected[:1])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_IMPLEMENTATIONS))
def test_job_matches_brute_force(results, dataset, name):
    assert_same_rows(
        results[name].result(), list(REFERENCE_IMPLEMENTATIONS[name](dataset))
    )


@pytest.mark.parametrize("name", PROPERTY_CHECKS)
def test_job_satisfies_property_checks(results, dataset, name):
    PROPERTY_CHECKS[name](results[name].result().to_pylist(), dataset)


def test_every_job_is_checked():
    tested_separately = ["categorize_by_places"]
    assert sorted(
        [
            *SQL_JOB_NAMES,
            *REFERENCE_IMPLEMENTATIONS,
            *PROPERTY_CHECKS,
            *tested_separately,
        ]
    ) == sorted(JOBS)
