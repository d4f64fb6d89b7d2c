"""Tests for job outputs: table overwrites and quarantined rows with rejection reasons."""

import json

import pytest

from priceproof.jobs import JOBS
from priceproof.sources import html
from tests.support import (
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    read_quarantined,
    collect_rows,
    make_source_routes,
    make_watchlist_tables,
    make_workbook,
    write_tables,
)

WORKBOOK_BYTES = make_workbook({"Cuts": [["Item", "3/7/2025"], ["Rib", 2]]})
TABLE_HTML = "<table><tr><th>Cuts</th></tr><tr><th>Item</th><th>3/7/2025</th></tr><tr><td>Rib</td><td>2</td></tr></table>"

ASSIGNED = {"category": "XA0", "filename": "XA3"}
UNREADABLE_WORKBOOKS = [
    ("download", "unreadable workbook"),
    ("mail", "unreadable workbook"),
]

# (spider, URL, product) for each watchlist series.
SERIES = [
    ("web", "good", "Cuts Rib"),
    ("web", "good", "Cuts Rib FZN"),
    ("web", "good", "?"),
    ("web", "signed-out", "Cuts Rib"),
    ("web", "never-seen", "Cuts Rib"),
    ("web", None, "Cuts Rib"),
    ("unknown", "good", "Cuts Rib"),
    ("fax", "good", "Cuts Rib"),
    ("mart", "undated", "Cuts Rib"),
    ("files", "report", "Cuts Rib"),
    ("post", None, "Cuts Rib"),
    ("silent", None, "Cuts Rib"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Build a dataset with one case per failure mode. The corrupt files are synthetic."""
    routes = [
        ("web", "page", "url", "all_tables"),
        ("fax", "fax", "url", None),
        ("mart", "page", "url", "named_tables"),
        ("files", "download", "url", None),
        ("post", "mail", "all", "sheet_ends"),
        ("silent", "mail", "all", "sheet_ends"),
    ]
    pages = [
        ("web", "good", TABLE_HTML),
        ("web", "signed-out", TABLE_HTML),
        ("web", "signed-out", "<p>Please sign in</p>"),
        ("mart", "undated", "<table></table>" * 4 + TABLE_HTML),
    ]
    files = [
        ("old.xlsx", WORKBOOK_BYTES, 6),
        ("a.docx", b"x", 7),
        ("b.csv", b"\xff", 7),
        ("c.xlsx", WORKBOOK_BYTES[:99], 7),
        ("d.txt", None, 7),
    ]
    return write_tables(
        tmp_path_factory.mktemp("faults"),
        source_routes=make_source_routes(*routes),
        **make_watchlist_tables(SERIES),
        page_captures=[
            {
                "capture_id": n,
                "spider": spider,
                "url": url,
                "fetched_at": march_timestamp(7, n),
                "html": page,
            }
            for n, (spider, url, page) in enumerate(pages)
        ],
        downloads=[
            {
                "file_id": n,
                "spider": "files",
                "url": "report",
                "filename": name,
                "fetched_at": march_timestamp(day),
                "content": content,
            }
            for n, (name, content, day) in enumerate(files)
        ],
        mail_messages=[
            {
                "message_id": 1,
                "raw": make_mime_message(
                    "post",
                    attachments=[
                        ("../../up.xlsx", WORKBOOK_BYTES),
                        ("cut.xlsx", WORKBOOK_BYTES[:99]),
                    ],
                ),
            },
            {"message_id": 2, "raw": b"silent, but no message"},
            {"message_id": 3, "raw": None},
        ],
    )


def test_records_reasons_for_extraction_gaps_and_quarantined_documents(
    spark, data, tmp_path
):
    gaps_df = JOBS["extraction_gaps"](spark, data.path, str(tmp_path))
    reasons = "no_match no_spec no_table no_document no_key no_source not_attempted no_table no_table".split()
    assert_same_rows(
        gaps_df.select("line_no", "reason"),
        [*enumerate(reasons, start=1), (11, "no_document")],
    )
    expected = {
        "pages": [(2, "no table")],
        "report_pages": [(3, "no table name"), (3, "no report date")],
        "downloads": [
            (1, "unsupported file type"),
            (2, "not valid UTF-8"),
            (3, "unreadable workbook"),
            (4, "empty file"),
        ],
        "mail": [(1, "unreadable workbook")],
    }
    for source_type, expected_rows in expected.items():
        assert_same_rows(
            read_quarantined(
                spark, tmp_path / "gaps" / source_type / "grids", "doc_id"
            ),
            expected_rows,
        )
    assert_same_rows(
        read_quarantined(spark, tmp_path / "gaps/mail/newest_mail", "spider"),
        [("silent", "no mail")],
    )


def test_rejected_messages_are_quarantined(spark, data, tmp_path):
    JOBS["parse_mail"](spark, data.path, str(tmp_path))
    assert len(list(tmp_path.rglob("*.eml"))) == len(data.rows("mail_messages"))
    assert_same_rows(
        read_quarantined(spark, tmp_path / "mail_parts", "message_id"),
        [(2, "no From header"), (3, "no content")],
    )


def test_save_attachments_overwrites_previous_output(spark, data, tmp_path):
    def read_attachments():
        return spark.read.parquet(
            str(tmp_path / "out/attachments/state=accepted")
        ).select("spider", "filename", "content")

    JOBS["save_attachments"](spark, data.path, str(tmp_path / "out"))
    assert_same_rows(
        read_attachments(),
        [
            ("post", "../../up.xlsx", WORKBOOK_BYTES),
            ("post", "cut.xlsx", WORKBOOK_BYTES[:99]),
        ],
    )
    assert not list(tmp_path.rglob("up.xlsx"))

    new_message = {
        "message_id": 9,
        "raw": make_mime_message("post", attachments=[("new.csv", b"a,b", "text/csv")]),
    }
    updated_data = write_tables(
        tmp_path / "later",
        like=data,
        mail_messages=[*data.rows("mail_messages"), new_message],
    )
    JOBS["save_attachments"](spark, updated_data.path, str(tmp_path / "out"))
    assert_same_rows(read_attachments(), [("post", "new.csv", b"a,b")])


def test_requests_are_written_as_json_lines(spark, data, tmp_path):
    JOBS["extraction_requests"](spark, data.path, str(tmp_path))
    (line,) = [
        line
        for part_file in (tmp_path / "requests").glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert json.loads(line)["request"].endswith(
        '{"sic":"XA2","specification":"?"}], \n Cuts\nItem\n3/7/2025\nRib\n2'
    )


def test_logs_warning_for_unrouted_sources(spark, data, caplog):
    JOBS["route_sources"](spark, data.path)
    assert "1 sources, such as 'unknown', have no route" in caplog.text


def test_corrupt_table_is_reported_without_failing_other_channels(
    spark, data, tmp_path
):
    corrupt_data = write_tables(tmp_path / "data", like=data)
    (tmp_path / "data/mail_messages.parquet").write_bytes(
        b"made-up damage in place of a Parquet file"
    )
    gaps_df = JOBS["extraction_gaps"](spark, corrupt_data.path, str(tmp_path))
    assert_same_rows(
        gaps_df.filter("reason = 'input_failed'").select("spider"),
        [("post",), ("silent",)],
    )
    report_df = JOBS["tolerant_status_check"](spark, corrupt_data.path, str(tmp_path))
    assert_same_rows(report_df.filter("method = 'exact'").select("line_no"), [(0,)])
    for failures_path in ("gaps/failures", "tolerant_runs/*/failures"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / failures_path)).select("sources"),
            [("mail",)],
        )


def test_mail_jobs_save_trimmed_workbooks_and_parse_each_message_once(
    spark, data, tmp_path
):
    rows = [["Date", "Rib"], *([f"3/{day}/2025", day] for day in range(1, 29))]
    new_message = {
        "message_id": 9,
        "raw": make_mime_message(
            "post", attachments=[("long.xlsx", make_workbook({"Cuts": rows}))]
        ),
    }
    JOBS["mail_prices"](
        spark, write_tables(tmp_path / "data", like=data).path, str(tmp_path)
    )
    updated_data = write_tables(
        tmp_path / "data",
        like=data,
        mail_messages=[*data.rows("mail_messages"), new_message],
    )
    assert_same_rows(
        JOBS["mail_prices"](spark, updated_data.path, str(tmp_path)).select("prices"),
        [([28.0],)],
    )
    (attachment,) = collect_rows(
        spark.read.parquet(str(tmp_path / "mail/attachments/state=accepted"))
    )
    assert "content" not in attachment and attachment["filename"] == "long.xlsx"
    assert [row["row_ix"] for row in attachment["sheets"][0]["rows"]] == [
        *range(6),
        *range(24, 29),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "mail_words")).select("message_id"),
        [(1,), (2,), (3,), (9,)],
    )


@pytest.fixture(scope="module")
def unusable(data, tmp_path_factory):
    """Extend `data` with invalid replies, matchings and price rows. The model replies are synthetic."""
    bodies = [
        ("category", "Sorry."),
        ("filename", "{}"),
        ("prices", '{"items": 3}'),
        ("prices", None),
    ]
    bodies += [
        (task, json.dumps({"all": [{"sic": sic, task: "x"}]}))
        for task, sic in ASSIGNED.items()
    ]
    spider_by_task = {"category": "guide", "filename": "post", "prices": "web"}
    tables = make_watchlist_tables(
        [("guide", None, "Rib")] * 3 + [("post", None, "Rib")] * 2
    )
    tables["scrape_matchings"].append({"matching_id": 99})
    return write_tables(
        tmp_path_factory.mktemp("unusable"),
        like=data,
        **tables,
        source_routes=make_source_routes(
            ("guide", "page", "category", "all_tables"),
            ("post", "mail", "file"),
            ("mart", "page", "url", "named_tables"),
        ),
        model_replies=[
            {
                "reply_id": n,
                "task": task,
                "spider": spider_by_task[task],
                "replied_at": march_timestamp(7),
                "body": body,
            }
            for n, (task, body) in enumerate(bodies)
        ],
        price_rows=[
            {
                "row_id": n,
                "spider": "s",
                "report_url": "u",
                "landed_at": march_timestamp(7),
                "product": product,
                "report_date": date,
            }
            for n, (product, date) in enumerate(
                [("Rib", "3/7/2025"), ("-", "3/7/2025"), ("Rib", "soon")]
            )
        ],
    )


@pytest.mark.parametrize(
    "job, table, key, expected",
    [
        (
            "assign_categories",
            "category_replies",
            "reply_id",
            [(0, "not a JSON object around a list")],
        ),
        (
            "assign_files",
            "filename_replies",
            "reply_id",
            [(1, "not a JSON object around a list")],
        ),
        ("latest_scrape_spec", "matchings", "matching_id", [(99, "no series code")]),
        (
            "validate_replies",
            "reply_items",
            "body",
            [('{"items": 3}', "no items array"), (None, "no body")],
        ),
        ("workbook_cells", "workbooks", "origin", UNREADABLE_WORKBOOKS),
        ("workbook_dates", "formatted_workbooks", "origin", UNREADABLE_WORKBOOKS),
        (
            "trim_sheets",
            "trimmed_sheets",
            "filename",
            [("cut.xlsx", "unreadable workbook")],
        ),
        (
            "price_book",
            "price_book/mail/grids",
            "document",
            [("cut.xlsx", "unreadable workbook")],
        ),
        (
            "series_price_history",
            "price_history/mail/grids",
            "document",
            [("cut.xlsx", "unreadable workbook")],
        ),
        (
            "stream_latest_prices",
            "latest_prices/rows",
            "row_id",
            [(1, "no product"), (2, "no readable date")],
        ),
        (
            "stream_reply_status",
            "reply_status/items",
            "reply_id",
            [(2, "no items array"), (3, "no body")],
        ),
    ],
)
def test_rejected_rows_are_quarantined(
    spark, unusable, tmp_path, job, table, key, expected
):
    JOBS[job](spark, unusable.path, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / table))
    assert_same_rows(
        output_df.filter("state = 'quarantined'").select(key, "reason"), expected
    )


@pytest.mark.parametrize(
    "job, folder, expected",
    [
        ("category_page_prices", "category_pages", ("guide", 3, 1)),
        ("mail_file_prices", "mail_files", ("post", 2, 1)),
    ],
)
def test_writes_assignment_counts(spark, unusable, tmp_path, job, folder, expected):
    JOBS[job](spark, unusable.path, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / folder / "assignment_counts")), [expected]
    )
