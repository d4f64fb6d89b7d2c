"""Tests for model inference and training jobs and their text preprocessing. All model responses are mocked."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql.functions import explode, split, trim

from priceproof.operators import pdf_layout
from priceproof.operators.chunks import split_into_chunks
from priceproof.operators.extractors import replay_recorded
from priceproof.operators.learning import add_pair_features
from priceproof.operators.locators import NOT_FOUND
from priceproof.operators.model_calls import MESSAGE_SEPARATOR, CallPolicy
from priceproof.plans.extraction import mail_pdf_prices
from priceproof.plans.learning import learn_categories, learn_spec_matcher
from priceproof.plans.model_runs import (
    assignment_requests,
    model_element_location,
    model_price_extraction,
    model_status_check,
    run_extractor,
)
from priceproof.plans.replies import route_step_elements
from tests.brute_force import pages
from tests.support import (
    Dataset,
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    make_pdf,
    make_table_pdf,
    read_quarantined,
    collect_rows,
    make_source_routes,
    make_watchlist_tables,
    write_tables,
)

NO_RETRY_POLICY = CallPolicy(attempts=1)
QUOTE_PATTERN = r"costs (\S+) on (\S+)"


def test_extractor_quarantines_failures_and_reruns_only_failed_requests(
    spark, small, tmp_path
):
    expected = small.rows("run_extractor")
    timeout_spider, malformed_spider = sorted(
        {row["spider"] for row in expected if row["answered"]}
    )[:2]

    def failing_extractor(request):
        if request["spider"] == timeout_spider:
            raise TimeoutError("no answer")
        return (
            {"items": [{"sic": 7}]}
            if request["spider"] == malformed_spider
            else replay_recorded(request)
        )

    def recovered_extractor(request):
        if request["spider"] not in (timeout_spider, malformed_spider):
            return {
                "items": [
                    {
                        "sic": series["sic"],
                        "most_recent_price": [],
                        "price_date": "asked twice",
                    }
                    for series in request["series"]
                ]
            }
        unrequested_item = {
            "sic": expected[0]["sic"] + "?",
            "most_recent_price": [1],
            "price_date": "",
        }
        return json.dumps(
            {"items": [*replay_recorded(request)["items"], unrequested_item]}
        )

    small_batch_policy = CallPolicy(
        attempts=1, series_per_request=3, series_per_commit=70
    )
    first_run_df = run_extractor(
        spark, small.path, str(tmp_path), failing_extractor, small_batch_policy
    )
    unanswered = {"answered": False, "prices": None, "price_date_raw": None}
    assert_same_rows(
        first_run_df,
        [
            (
                row | unanswered
                if row["spider"] in (timeout_spider, malformed_spider)
                else row
            )
            for row in expected
        ],
    )
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/extractor/failed_questions")
        .select("spider", "reason")
        .distinct()
    )
    assert_same_rows(
        quarantined_df,
        [
            (timeout_spider, "TimeoutError('no answer')"),
            (malformed_spider, "item breaks the schema"),
        ],
    )
    assert_same_rows(
        run_extractor(
            spark, small.path, str(tmp_path), recovered_extractor, NO_RETRY_POLICY
        ),
        expected,
    )


def test_extractor_retries_failed_request(spark, small):
    seen = set()

    def flaky_extractor(request):
        if repr(request) not in seen:
            seen.add(repr(request))
            raise ConnectionError("try again")
        return replay_recorded(request)

    result_df = run_extractor(
        spark,
        small.path,
        extractor=flaky_extractor,
        policy=CallPolicy(attempts=2, pause_seconds=0),
    )
    assert_same_rows(result_df, small.rows("run_extractor"))


def test_worklist_includes_model_assignments(spark, small, tmp_path):
    def select_first_choice(instructions, text):
        requested_series, choices = map(json.loads, text.split(MESSAGE_SEPARATOR))
        field = "category" if '"category"' in instructions else "filename"
        return json.dumps(
            {
                "series": [
                    {"sic": series["sic"], field: choices[0]}
                    for series in requested_series
                ]
            }
        )

    policy = CallPolicy(attempts=1, series_per_request=3)
    requests = collect_rows(
        assignment_requests(
            spark, small.path, str(tmp_path), select_first_choice, policy
        )
    )
    replies = collect_rows(spark.read.parquet(str(tmp_path / "assignment_replies")))
    data_with_replies = write_tables(
        tmp_path / "data", like=small, model_replies=replies
    )
    assignments = {
        (row["spider"], sic, row["choices"][0])
        for row in requests
        for sic in row["asked"]
    }
    assert {row["task"] for row in requests} == {"category", "filename"} and len(
        requests
    ) > 2
    assert assignments <= {
        (row["spider"], row["sic"], row["work_key"])
        for row in data_with_replies.rows("build_worklist")
    }


def test_model_extracts_prices_from_pages_downloads_and_pdf_attachments(
    spark, tmp_path
):
    routes = [
        ("web", "page", "page_text"),
        ("files", "download", None),
        ("post", "mail", None),
    ]
    quote_template = "Rib costs {} on 2025-03-0{}"
    attachment = (
        "sheet.pdf",
        make_pdf(b"BT /F1 9 Tf (%s) Tj ET" % quote_template.format(4.5, 7).encode()),
        "application/pdf",
    )
    fetch_metadata = {"url": "u", "fetched_at": march_timestamp(7)}
    data = write_tables(
        tmp_path,
        source_routes=[
            {
                "spider": name,
                "channel": channel,
                "unit_by": "all",
                "profile": profile,
                "base_url": "u",
                "mail_term": name,
            }
            for name, channel, profile in routes
        ],
        watchlist=[
            {"line_no": n, "sic": f"XA{n}", "spider": route[0]}
            for n, route in enumerate(routes)
        ],
        index_meta=[{"index_code": f"XA{n}"} for n in range(3)],
        page_captures=[
            {
                "capture_id": 1,
                "spider": "web",
                **fetch_metadata,
                "html": f"<b>costs 9 on sale</b>{quote_template.format(1.5, 7)}",
            }
        ],
        downloads=[
            {
                "file_id": n,
                "spider": "files",
                **fetch_metadata,
                "filename": f"{n}.txt",
                "content": quote_template.format(n, 9 - n).encode(),
            }
            for n in (2, 3)
        ],
        mail_messages=[
            {
                "message_id": 4,
                "raw": make_mime_message("post", attachments=[attachment]),
            }
        ],
    )

    def mock_model(instructions, text):
        series_json, document = text.split(MESSAGE_SEPARATOR, 1)
        price, date = re.search(QUOTE_PATTERN, document).groups()
        return json.dumps(
            {
                "items": [
                    {**series, "most_recent_price": [price], "price_date": date}
                    for series in json.loads(series_json)
                ]
            }
        )

    result_df = model_price_extraction(
        spark, data.path, model=mock_model, policy=NO_RETRY_POLICY
    )
    assert_same_rows(
        result_df.select("sic", "document_id", "prices"),
        [
            ("XA0", "capture 1", [1.5]),
            ("XA1", "file 2", [2.0]),
            ("XA2", "message 4: sheet.pdf", [4.5]),
        ],
    )


def test_element_location_falls_back_to_chunks_when_context_length_is_exceeded(
    spark, tmp_path
):
    filler = "<p>" + "word " * 40 + "</p>\n"
    html = [
        "<form><input name=account><button>Sign in</button></form>",
        filler * 5 + "<button>Sign <span>in</span></button>",
    ]
    data = write_tables(
        tmp_path,
        page_captures=[{"capture_id": n, "html": page} for n, page in enumerate(html)],
    )

    def short_context_model(instructions, text):
        if len(text) > 600:
            raise ValueError("context length exceeded")
        xpaths = (
            {"account field": "//input[contains(@name, 'account')]"}
            if 'account">' in text
            else {}
        )
        xpaths |= (
            {"sign in button": "//button[contains(., 'Sign')][contains(., 'in')]"}
            if "<button>" in text
            else {}
        )
        requested_targets = json.loads(text.partition(MESSAGE_SEPARATOR)[0])
        return json.dumps(
            {target: xpaths.get(target, NOT_FOUND) for target in requested_targets}
        )

    targets = ["account field", "sign in button", "latest report link"]
    elements_df = model_element_location(
        spark,
        data.path,
        model=short_context_model,
        targets=targets,
        policy=NO_RETRY_POLICY,
        budget=100,
    )
    assert_same_rows(
        elements_df.select("capture_id", "chunk_ix", "target", "xpath", "choice_no"),
        [
            (0, None, "account field", "//input[contains(@name, 'account')]", 1),
            (
                0,
                None,
                "sign in button",
                "//button[contains(., 'Sign')][contains(., 'in')]",
                1,
            ),
            (
                1,
                2,
                "sign in button",
                "//button[contains(., 'Sign')][contains(., 'in')]",
                1,
            ),
        ],
    )


def test_locates_elements_per_source_and_step(spark, tmp_path):
    steps = ["open", "locate", "click", "read_mail", "locate", "sign_in", "locate"]
    page = "<a href=x>Latest report</a><input id=code><input name=password>"
    data = write_tables(
        tmp_path,
        source_routes=[{"spider": "web", "steps": steps}],
        page_captures=[
            {"capture_id": n, "spider": spider, "html": page}
            for n, spider in enumerate(["web", "other"])
        ],
    )
    source_targets_df = spark.createDataFrame(
        [("web", ["link to the latest report"])], "spider string, targets array<string>"
    )
    elements_df = model_element_location(
        spark,
        data.path,
        targets=route_step_elements(spark, data.path, source_targets_df),
    )
    assert_same_rows(
        elements_df.select("capture_id", "step_ix", "element", "xpath"),
        [
            (0, 1, "button", "//a[contains(., 'Latest')][contains(., 'report')]"),
            (0, 4, "code_input", "//input[contains(@id, 'code')]"),
        ],
    )


def test_model_status_check_assigns_new_series_and_chunks_long_documents(
    spark, tmp_path
):
    page = "<p>nothing of interest</p>" * 300 + "<p>Rib costs 2.5 on 2025-03-07</p>"
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(("guide", "page", "category", "page_text")),
        category_rules=[{"rule_no": 1, "keyword": "rib", "category": "meat"}],
        **make_watchlist_tables([("guide", None, "Loin"), ("guide", None, "Rib")]),
        page_captures=[
            {
                "capture_id": 1,
                "spider": "guide",
                "url": "base/meat",
                "fetched_at": march_timestamp(7),
                "html": page,
            }
        ],
    )

    def mock_model(instructions, text):
        series_json, document = text.split(MESSAGE_SEPARATOR, 1)
        if len(document) > 1000:
            raise ValueError("context length exceeded")
        if '"category"' in instructions:
            return json.dumps(
                {
                    "series": [
                        {**series, "category": json.loads(document)[0]}
                        for series in json.loads(series_json)
                    ]
                }
            )
        quotes = [
            {"most_recent_price": [price], "price_date": date}
            for price, date in re.findall(QUOTE_PATTERN, document)
        ]
        return json.dumps(
            {
                "items": [
                    series | quote
                    for series in json.loads(series_json)
                    for quote in quotes
                ]
            }
        )

    (tmp_path / "alerts.csv").write_text(
        "sic,spider,end_date,price_frequency\nXA1,guide,,\n"
    )
    run_date = dt.date(2025, 3, 7)
    watchlist_path = str(tmp_path / "alerts.csv")
    for model in (mock_model, lambda instructions, text: "asked twice"):
        report_df = model_status_check(
            spark,
            data.path,
            str(tmp_path),
            run_date,
            model,
            NO_RETRY_POLICY,
            watchlist_path,
            budget=100,
        )
        assert_same_rows(
            report_df["sic", "price_date", "most_recent_price", "replayed"],
            [("XA1", run_date, 2.5, False)],
        )
    assert list((tmp_path / "status_report").glob("*/*.csv"))


def test_replay_is_flagged_written_separately_and_excludes_future_data(
    spark, small, tmp_path
):
    run_date = dt.date(2025, 3, 24)
    report_rows = collect_rows(
        model_status_check(spark, small.path, str(tmp_path), run_date)
    )
    assert list(tmp_path.rglob("status_report")) == [
        tmp_path / "replayed" / "status_report"
    ]
    row_channel_spiders = {
        route["spider"]
        for route in small.rows("source_routes")
        if route["channel"] == "rows"
    }
    rule_based_sics = {
        line["sic"]
        for line in small.rows("load_watchlist")
        if line["spider"] in row_channel_spiders
    }
    available_keys = {
        (item["sic"], item["price_date"])
        for item in small.rows("validate_replies")
        if item["run_date"] <= run_date
    }
    replayed_keys = {
        (row["sic"], row["price_date"])
        for row in report_rows
        if row["price_date"] and row["sic"] not in rule_based_sics
    }
    assert (
        replayed_keys
        and replayed_keys <= available_keys
        and all(row["replayed"] for row in report_rows)
    )


def test_blank_cells_in_pdf_attachments_preserve_column_alignment(spark, tmp_path):
    tables = {
        "down": [["Date", "Rib", "Loin", "Ham"], ["3/7/2025", "", "7", "9"]],
        "across": [
            ["Item", "3/6/2025", "3/7/2025"],
            ["Rib", "", "7"],
            ["Loin"],
            ["Neck"],
            ["Ham", "9", ""],
        ],
        "items": [
            ["Item", "Date", "Low", "High", "Wtd Avg"],
            ["Rib", "3/7/2025", "", "8", "7"],
        ],
        "narrow": [["Item", "3/7/2025"], ["Rib", "5"]],
    }
    content = make_table_pdf(
        *(line for title, rows in tables.items() for line in (title, *rows))
    )
    files = {
        "a.pdf": content,
        "cut.pdf": content[:-20],
        "letter.pdf": make_table_pdf(["No prices today."]),
    }
    series = [
        ("post", None, f"{title} {product}")
        for title in tables
        for product in ("Rib", "Loin", "Ham")
    ]
    message = make_mime_message(
        "post", attachments=[(*file, "application/pdf") for file in files.items()]
    )
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(("post", "mail", "all")),
        **make_watchlist_tables(series),
        mail_messages=[{"message_id": 1, "raw": message}],
    )
    price_rows = collect_rows(mail_pdf_prices(spark, data.path, str(tmp_path)))
    assert {
        series[row["line_no"]][2]: (row["price_date"].day, *row["prices"])
        for row in price_rows
    } == {
        **{
            "down Loin": (7, 7),
            "down Ham": (7, 9),
            "across Rib": (7, 7),
            "across Ham": (6, 9),
        },
        **{"items Rib": (7, 7), "narrow Rib": (7, 5)},
    }
    quarantined_df = read_quarantined(spark, tmp_path / "mail_pdfs/grids", "attachment")
    assert_same_rows(
        quarantined_df,
        [("cut.pdf", "ValueError: not a complete PDF"), ("letter.pdf", "no table")],
    )


def test_pair_features_encode_differing_tokens(spark):
    pairs = [
        (f"rib {suffix}", None, "rib", None)
        for suffix in ("usd per cwt", "frozen boneless choice")
    ]
    schema = "extract_spec string, table_name string, product string, frequency string"
    unit_row, qualifier_row = add_pair_features(
        spark.createDataFrame(pairs, schema)
    ).collect()
    assert unit_row["features"] != qualifier_row["features"]


def test_chunking_uses_custom_budget_and_token_counter(spark):
    texts = ["", "ab\ncd", "abcdef\ng", "abcde\n\nf\r\n", "a\nbcdefg\n\nh", "abcdefgh"]
    chunks_df = split_into_chunks(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        "text",
        5,
        len,
    )
    expected = [
        (n, ix, *chunk)
        for n, text in enumerate(texts)
        for ix, chunk in enumerate(pages.chunks(text, 5, len))
    ]
    assert_same_rows(chunks_df, expected)


def test_extracts_pdf_layout_from_positioned_text(spark):
    def make_row(y, *cells):
        return b" ".join(
            b"1 0 0 1 %d %d Tm (%s) Tj" % (300 - 90 * n, y, cell)
            for n, cell in enumerate(reversed(cells))
        )

    first_page = b"BT /F1 16 Tf 50 700 Td (C\\364te \\(bids\\)) Tj "
    first_page += b"/F1 9 Tf 0 -20 TD [(Trade)-300(w)20(as quiet today)] TJ <6F6B> ' "
    first_page += (
        make_row(600, b"Item", b"Low", b"High")
        + b" "
        + make_row(20, b"Page 1 of 2")
        + b" ET"
    )
    second_page = b"BT /F1 9 Tf " + make_row(700, b"Rib", b"1", b"2") + b" ET"
    files_df = spark.createDataFrame(
        [(1, make_pdf(first_page, second_page)), (2, make_pdf(first_page)[:-20])],
        "id int, content binary",
    )
    text_runs_df = pdf_layout.extract_text_runs(files_df)
    assert_same_rows(
        text_runs_df.select("id", "reason"),
        [(1, None), (2, "ValueError: not a complete PDF")],
    )
    assert_same_rows(
        pdf_layout.extract_layout_elements(text_runs_df, ["id"]).drop("id", "caption"),
        [
            (0, 1, "Title", "Côte (bids)"),
            (1, 1, "Text", "Trade was quiet today\nok"),
            (2, 1, "Table", "Item | Low | High\nRib | 1 | 2"),
            (3, 1, "Footer", "Page 1 of 2"),
        ],
    )


def test_extracted_pdf_tables_match_upstream_output(spark, data_root):
    upstream_df = spark.read.parquet(str(data_root / "sf0.01" / "pdf_elements.parquet"))
    downloads_df = spark.read.parquet(
        str(data_root / "sf0.01" / "downloads.parquet")
    ).join(upstream_df, "file_id", "left_semi")
    tables_df = pdf_layout.extract_layout_elements(
        pdf_layout.extract_text_runs(downloads_df), ["file_id"]
    ).filter("kind = 'Table'")

    def explode_table_rows(elements_df):
        lines_df = elements_df.select(
            "file_id", explode(split("text", "\n")).alias("line")
        )
        return lines_df.filter("contains(line, '|')").withColumn("line", trim("line"))

    assert_same_rows(
        explode_table_rows(tables_df), collect_rows(explode_table_rows(upstream_df))
    )


@pytest.fixture(scope="module")
def large(data_root):
    return Dataset(data_root / "sf0.1")


def test_category_classifier_meets_accuracy_threshold(spark, large, tmp_path):
    predictions = collect_rows(learn_categories(spark, large.path, str(tmp_path)))
    is_correct = [
        row["predicted"] == row["label"]
        for row in predictions
        if row["held_out"] and row["label"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8
    metrics = collect_rows(spark.read.parquet(str(tmp_path / "category_accuracy")))
    assert sum(row["n_series"] * row["accuracy"] for row in metrics) == pytest.approx(
        sum(is_correct)
    )
    assert_same_rows(learn_categories(spark, large.path), predictions)


def test_spec_matcher_meets_quality_thresholds_without_label_leakage(
    spark, large, tmp_path
):
    predictions = collect_rows(
        learn_spec_matcher(spark, large.path, str(tmp_path / "out"))
    )
    is_correct = [
        row["predicted"] == row["is_match"]
        for row in predictions
        if row["held_out"] and row["is_match"] is not None
    ]
    assert sum(is_correct) / len(is_correct) >= 0.9
    (metrics,) = collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "matcher_quality"))
    )
    assert (
        metrics["n_pairs"] == len(is_correct)
        and min(metrics["precision"], metrics["recall"]) >= 0.85
    )

    flipped_reviews = [
        row | {"is_match": not row["is_match"]} if row["review_id"] % 5 == 0 else row
        for row in large.rows("match_reviews")
    ]
    retrained_df = learn_spec_matcher(
        spark, write_tables(tmp_path / "data", match_reviews=flipped_reviews).path
    )
    assert_same_rows(retrained_df.select("review_id", "score"), predictions)
