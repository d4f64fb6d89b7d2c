"""Tests for status job outputs, reruns and recovery from interrupted runs."""

import csv
import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from priceproof.functions.status import STATUSES
from priceproof.plans.documents import refresh_downloads
from priceproof.plans.extraction import status_check_run
from priceproof.plans.price_book import tolerant_status_check
from priceproof.plans.replies import validate_replies
from priceproof.plans.status import status_backfill, status_report, upsert_stored_prices
from priceproof.sources.file_store import FileStore
from tests.brute_force import checks
from tests.support import (
    FormattedNumber,
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    make_table_pdf,
    collect_rows,
    make_source_routes,
    make_watchlist_tables,
    make_workbook,
    write_tables,
)

RUN_DATES = [dt.date(2025, 3, day) for day in (24, 26, 28)]


def read_report_lines(output_dir, run_date, report_name="status_report"):
    lines = []
    for part_file in sorted(
        (output_dir / report_name / f"run_date={run_date}").glob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            lines += csv.DictReader(file)
    return lines


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_report_csv_is_sorted_by_priority_and_rerun_overwrites_only_its_partition(
    spark, small, tmp_path
):
    status_report(spark, small.path, str(tmp_path), RUN_DATES[0])
    initial_mtimes = get_part_file_mtimes(tmp_path / "status_report")
    status_report(spark, small.path, str(tmp_path))
    status_report(spark, small.path, str(tmp_path), RUN_DATES[-1])
    assert (
        initial_mtimes.items()
        < get_part_file_mtimes(tmp_path / "status_report").items()
    )

    lines = read_report_lines(tmp_path, RUN_DATES[-1])
    assert ",".join(lines[0]) == (
        "sic,spider,Stored End Date,Stored Last Price,LLM Price Date,LLM Price,price_frequency,status,specification"
    )
    priorities = [STATUSES.index(line["status"]) for line in lines]
    assert priorities == sorted(priorities, reverse=True)
    assert Counter(
        (line["sic"], line["status"], line["specification"]) for line in lines
    ) == Counter(
        (row["sic"], row["status"], row["specification"] or "")
        for row in small.rows("status_report")
    )


def test_report_quarantines_invalid_rows_without_failing(spark, tmp_path):
    item = {"sic": "XA1", "most_recent_price": [1, 2, 3], "price_date": "soon"}
    bodies = [
        json.dumps({"items": [item]}),
        '{"items": [',
        json.dumps({"items": [{**item, "sic": 7}]}),
    ]
    replies = [
        {
            "reply_id": reply_id,
            "task": "prices",
            "spider": "mill",
            "replied_at": march_timestamp(7),
            "body": body,
        }
        for reply_id, body in enumerate(bodies)
    ]
    data = write_tables(tmp_path / "data", model_replies=replies)
    (tmp_path / "alerts.csv").write_text(
        "sic ,spider ,end_date ,price_frequency\nXA1,Mill,3/7/2025,daily\n ,Mill,,\n"
    )
    report_df = status_report(
        spark, data.path, str(tmp_path / "out"), watchlist=str(tmp_path / "alerts.csv")
    )
    assert_same_rows(report_df.select("sic", "priority"), [("XA1", 5)])
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/checked_items/run_date=2025-03-07/state=quarantined"
    )
    assert_same_rows(
        quarantined_df.select("body", "reason"),
        [(bodies[1], "not JSON"), (bodies[2], "item breaks the schema")],
    )
    assert (
        spark.read.parquet(
            f"{tmp_path}/out/checked_lines/run_date=2025-03-07/state=quarantined"
        ).count()
        == 1
    )


def test_empty_report_overwrites_existing_report(spark, small, tmp_path):
    status_report(spark, small.path, str(tmp_path), RUN_DATES[0])
    assert status_report(
        spark, write_tables(tmp_path / "data").path, str(tmp_path), RUN_DATES[0]
    ).isEmpty()
    (header_only_file,) = get_part_file_mtimes(tmp_path / "status_report")
    assert header_only_file.read_text().startswith(
        "sic,spider,"
    ) and not read_report_lines(tmp_path, RUN_DATES[0])


def test_backfill_completes_missing_dates_and_reruns_on_request(spark, small, tmp_path):
    def get_partition_mtimes():
        return [
            get_part_file_mtimes(tmp_path / "status_report" / f"run_date={run_date}")
            for run_date in RUN_DATES
        ]

    status_report(spark, small.path, str(tmp_path), RUN_DATES[0])
    incomplete_partition = tmp_path / "status_report" / f"run_date={RUN_DATES[1]}"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.csv").write_text("sic\ncut off\n")
    initial_mtimes = get_partition_mtimes()
    assert_same_rows(
        status_backfill(spark, small.path, str(tmp_path)), small.rows("status_backfill")
    )
    backfilled_mtimes = get_partition_mtimes()
    assert [old == new for old, new in zip(initial_mtimes, backfilled_mtimes)] == [
        True,
        False,
        False,
    ]
    assert sum(
        len(read_report_lines(tmp_path, run_date)) for run_date in RUN_DATES
    ) == len(small.rows("status_backfill"))

    rerun_df = status_backfill(spark, small.path, str(tmp_path), rerun=[RUN_DATES[1]])
    assert_same_rows(rerun_df, small.rows("status_backfill"))
    assert [
        old == new for old, new in zip(backfilled_mtimes, get_partition_mtimes())
    ] == [True, False, True]


def test_status_check_skips_failed_source_and_reprocesses_only_it_on_rerun(
    spark, small, tmp_path
):
    data = write_tables(tmp_path / "data", like=small)
    output_dir = tmp_path / "out"
    mail_path = tmp_path / "data" / "mail_messages.parquet"
    original_bytes = mail_path.read_bytes()
    mail_path.write_bytes(b"made-up damage in place of a Parquet file")
    attempt_dir = output_dir / "runs" / f"run_date={RUN_DATES[-1]}" / "attempt=1"

    partial_rows = collect_rows(
        status_check_run(spark, data.path, str(output_dir), RUN_DATES[-1])
    )
    mail_spiders = {
        route["spider"]
        for route in small.rows("source_routes")
        if route["channel"] == "mail"
    }
    assert {row["status"] for row in partial_rows if row["spider"] in mail_spiders} <= {
        "Nothing Extracted",
        "Bundle",
    }
    assert "All Good" in {row["status"] for row in partial_rows}
    assert_same_rows(
        spark.read.parquet(str(attempt_dir / "failures")).select("sources"), [("mail",)]
    )

    initial_mtimes = get_part_file_mtimes(attempt_dir)
    mail_path.write_bytes(original_bytes)
    report_df = status_check_run(spark, data.path, str(output_dir), RUN_DATES[-1])
    expected = list(checks.status_check_run(small))
    assert_same_rows(report_df, expected)
    assert (
        initial_mtimes.items() < get_part_file_mtimes(attempt_dir).items()
        and (attempt_dir / "_SUCCESS").exists()
    )
    assert len(read_report_lines(output_dir, RUN_DATES[-1])) == len(expected)

    items_df = spark.read.parquet(str(output_dir / "price_items"))
    quarantined_df = spark.read.schema("line_no bigint, reason string").parquet(
        f"{attempt_dir}/worklist/state=quarantined",
        f"{attempt_dir}/*/items/state=quarantined",
    )
    assert quarantined_df.filter("reason IS NULL").isEmpty()
    assert_same_rows(
        items_df.select("line_no").union(quarantined_df.select("line_no")),
        small.rows("build_worklist"),
    )


def test_price_upsert_is_idempotent_and_order_independent(spark, small, tmp_path):
    upsert_stored_prices(spark, small.path, str(tmp_path), RUN_DATES[:0:-1])
    result_df = upsert_stored_prices(spark, small.path, str(tmp_path), RUN_DATES[:2])
    assert_same_rows(result_df, small.rows("upsert_stored_prices"))


def test_file_store_refresh_is_idempotent_and_order_independent(spark, small, tmp_path):
    fetch_dates = sorted(
        {
            row["fetched_at"].astimezone(dt.timezone.utc).date()
            for row in small.rows("downloads")
        }
    )
    refresh_downloads(spark, small.path, str(tmp_path), fetch_dates[::-1])
    assert_same_rows(
        refresh_downloads(spark, small.path, str(tmp_path), fetch_dates[-1:]),
        small.rows("refresh_downloads"),
    )


def test_file_store_purges_superseded_content_across_runs_and_crashes(
    spark, small, tmp_path, monkeypatch
):
    def simulate_crash(store):
        raise OSError("power cut")

    *initial_dates, late_arriving_date, latest_date = sorted(
        {row["fetched_at"].astimezone(dt.UTC).date() for row in small.rows("downloads")}
    )
    initial_files = collect_rows(
        refresh_downloads(spark, small.path, str(tmp_path), initial_dates, max_waste=0)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileStore, "_copy_journal", simulate_crash)
        refresh_downloads(spark, small.path, str(tmp_path), [latest_date], max_waste=0)
    current_files = small.rows("refresh_downloads")
    assert_same_rows(
        refresh_downloads(
            spark, small.path, str(tmp_path), [late_arriving_date], max_waste=0
        ),
        current_files,
    )
    assert {file["file_id"] for file in initial_files} - {
        file["file_id"] for file in current_files
    }
    content_paths = (
        str(path) for path in tmp_path.rglob("*.parquet") if "index" not in path.parts
    )
    assert_same_rows(
        spark.read.parquet(*content_paths).select("file_id").distinct(), current_files
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "current_files/shelves")).select("file_id"),
        current_files,
    )


def test_skewed_series_is_distributed_across_partitions(spark, tmp_path):
    lines = [{"line_no": n, "sic": "XA1", "spider": "mill"} for n in range(1000)]
    data = write_tables(
        tmp_path / "data", watchlist=lines, index_meta=[{"index_code": "XA1"}]
    )
    report_df = status_report(spark, data.path, str(tmp_path), RUN_DATES[0])
    rows_per_partition = [
        row["count"]
        for row in collect_rows(
            report_df.groupBy(spark_partition_id(), *report_df.columns).count()
        )
    ]
    rows_per_file = [
        path.read_text().count("XA1")
        for path in get_part_file_mtimes(tmp_path / "status_report")
    ]
    for counts in (rows_per_partition, rows_per_file):
        assert sum(counts) == 1000 * 1000 and max(counts) <= 0.6 * sum(counts)


def test_incomplete_attempt_is_not_resumed_when_watchlist_changes(
    spark, small, tmp_path
):
    data = write_tables(tmp_path / "data", like=small)
    (tmp_path / "data/mail_messages.parquet").write_bytes(
        b"made-up damage in place of a Parquet file"
    )
    for sic in ("XA1", "XA2"):
        (tmp_path / "alerts.csv").write_text(
            f"sic,spider,end_date,price_frequency\n{sic},mill,,\n"
        )
        report_df = status_check_run(
            spark,
            data.path,
            str(tmp_path / "out"),
            RUN_DATES[0],
            str(tmp_path / "alerts.csv"),
        )
        assert_same_rows(report_df.select("sic"), [(sic,)])


def test_reply_validation_accepts_duplicate_json_keys(spark, tmp_path):
    # The replies are synthetic. Only the first two are valid JSON that matches the reply schema.
    item = '{"sic": "XA1", "most_recent_price": [2], "price_date": "", "x": 1, "x": 2}'
    valid = f'{{"note": 1, "note": 2, "items": [{item}]}}'
    bodies = [
        valid,
        f'{{"items": [], "items": [{item}]}}',
        f"{valid} more",
        f"{valid}, {valid}",
        f"[{valid}]",
    ]
    bodies += [
        valid[:-1],
        *(
            valid.replace(*replacement)
            for replacement in (('"', "'"), ("1,", "NaN,"), ('"XA1"', "7"))
        ),
    ]
    replies = [
        {
            "reply_id": n,
            "task": "prices",
            "replied_at": march_timestamp(7),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    items_df = validate_replies(
        spark, write_tables(tmp_path, model_replies=replies).path
    )
    assert_same_rows(
        items_df.select("reply_id", "sic", "price"), [(0, "XA1", 2.0), (1, "XA1", 2.0)]
    )


def test_tolerant_check_falls_back_to_rules_fuzzy_matches_pdfs_and_excel_dates(
    spark, tmp_path
):
    workbook_bytes = make_workbook(
        {"Cuts": [["Item", FormattedNumber(45723)], ["Pork Rib Long", 2]]}
    )
    pdf_bytes = make_table_pdf("Cuts", ["Item", "3/7/2025"], ["Beef Loin", "3"])
    series = [
        "Cuts Pork Rib Long",
        "Cuts Pork Rib Long usd",
        "Cuts Pork Rib Long FZN",
        "Cuts Beef Loin",
        "Cuts Lamb",
    ]
    attachments = [
        ("pork.xlsx", workbook_bytes),
        ("beef.pdf", pdf_bytes, "application/pdf"),
    ]
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(("post", "mail", "file")),
        **make_watchlist_tables([("post", None, product) for product in series]),
        mail_messages=[
            {"message_id": 1, "raw": make_mime_message("post", attachments=attachments)}
        ],
    )
    status_report(spark, data.path, str(tmp_path), RUN_DATES[0])
    standard_report_mtimes = get_part_file_mtimes(tmp_path / "status_report")
    for _ in range(2):
        report_df = tolerant_status_check(spark, data.path, str(tmp_path), RUN_DATES[0])
    expected = [
        (2.0, "exact", 1.0),
        (2.0, "closest", 0.8),
        (None,) * 3,
        (3.0, "exact", 1.0),
        (None,) * 3,
    ]
    assert_same_rows(
        report_df.select(
            "line_no", "key_by_rule", "most_recent_price", "method", "similarity"
        ),
        [(line_no, line_no < 4, *match) for line_no, match in enumerate(expected)],
    )
    report_lines = read_report_lines(tmp_path, RUN_DATES[0], "tolerant_status_report")
    assert [(line["method"], line["similarity"]) for line in report_lines[:2]] == [
        ("exact", "1.0"),
        ("closest", "0.8"),
    ]
    assert (
        len(report_lines) == len(series)
        and get_part_file_mtimes(tmp_path / "status_report") == standard_report_mtimes
    )
