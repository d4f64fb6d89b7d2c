"""Tests for file formats, scratch storage and merge-on-read table upserts."""

import datetime as dt
import io
import itertools
import json
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from priceproof.functions.python_values import flat_map_column
from priceproof.operators import mailbox, pages
from priceproof.plans.catalog import load_index_metadata, load_watchlist
from priceproof.plans.documents import (
    load_documents,
    workbook_cells,
    workbook_dates,
    workbook_listings,
)
from priceproof.sources import folders
from priceproof.sources.folders import Folder
from priceproof.sources.loose_files import (
    land_files,
    list_files,
    read_files,
    round_trip_through_files,
)
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.record_files import read_json_records, read_watchlist_csv
from tests.support import (
    FormattedNumber,
    assert_same_rows,
    make_table_pdf,
    read_quarantined,
    collect_rows,
    make_workbook,
    write_tables,
)


def test_hand_edited_watchlist_is_read_by_position(spark, small, tmp_path):
    file = tmp_path / "alerts.csv"
    file.write_bytes(
        b'sic    ,"spider,  ",end_date   ,price_frequency   ,,\r\n'
        b"XA1 ,Mill     ,2025-03-07,daily   ,surplus,more,yet more\r\n"
        b"    ,mill,2025-03-07,daily\r\n"
        b"XA2,nan\r\n"
    )
    watchlist_df = load_watchlist(
        spark, small.path, str(tmp_path / "out"), watchlist=str(file)
    ).drop("end_date")
    assert_same_rows(
        watchlist_df,
        [(1, "XA1", "mill", "2025-03-07", "daily"), (3, "XA2", "nan", None, None)],
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/watchlist/state=quarantined")
    )
    assert_same_rows(quarantined_df.select("line_no", "reason"), [(2, "no sic")])


def test_watchlist_table_input_matches_file_input(spark, small):
    watchlist_df = spark.read.parquet(f"{small.path}/watchlist.parquet")
    assert_same_rows(
        load_watchlist(spark, small.path, watchlist=watchlist_df),
        small.rows("load_watchlist"),
    )


def test_watchlist_with_invalid_header_is_rejected(spark, tmp_path):
    (tmp_path / "alerts.csv").write_text("code,source\nXA1,mill\n")
    with pytest.raises(ValueError, match="must start with"):
        read_watchlist_csv(spark, str(tmp_path / "alerts.csv"))


def test_missing_metadata_raises_file_not_found(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="index_meta is missing"):
        load_index_metadata(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="index_meta records are missing"):
        load_index_metadata(spark, small.path, files=str(tmp_path / "absent"))


def test_reads_multiline_json_array(spark, tmp_path):
    records = [
        {"index_code": "XA1", "index_provider_id": {"name": "Desk", "id": 4}},
        {"index_code": "XA2"},
    ]
    (tmp_path / "reply.json").write_text(json.dumps(records, indent=2))
    records_df = read_json_records(spark, str(tmp_path), "index_meta", multi_line=True)
    assert_same_rows(
        records_df.select("index_code", "index_provider_id.name"),
        [("XA1", "Desk"), ("XA2", None)],
    )


def test_landed_files_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "../../escape.txt",
        "/etc/hosts",
        "_hidden",
        "a b%20c?.CSV",
        "x" * 500 + ".pdf",
        "a._COPYING_",
        "é~41*",
    ]
    rows = [(index * 5000 - 1, name, name.encode()) for index, name in enumerate(names)]
    landing_dir = tmp_path / "deep" / "the store"
    files_df = spark.createDataFrame(
        rows, "file_id bigint, filename string, content binary"
    )
    for _ in range(2):
        land_files(files_df, Folder(spark, landing_dir))
    assert all(
        landing_dir in path.parents for path in tmp_path.rglob("*") if path.is_file()
    )
    assert_same_rows(
        read_files(spark, str(landing_dir)).drop("filename"),
        [(file_id, data) for file_id, _, data in rows],
    )
    assert_same_rows(
        round_trip_through_files(files_df, Folder(spark, tmp_path / "landed")), rows
    )


def test_documents_load_from_a_plain_download_folder(spark, small, tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "Prices.CSV").write_text("Item,High\nRib,2\n")
    (folder / "week 9.xlsx").write_bytes(make_workbook({"Cuts": [["Rib", None, 2.5]]}))
    (folder / "logo.png").write_bytes(b"png")
    (folder / "_older/deep").mkdir(parents=True)
    (folder / "_older/deep/_c.txt").write_text("note")
    (folder / "empty.txt").touch()
    (folder / "padded.pdf").write_bytes(
        make_table_pdf("Cuts", ["Item", "High"], ["Rib", "2"]) + bytes(5000)
    )
    (folder / "cut.pdf").write_bytes(make_table_pdf("Cuts")[:-20])
    documents_df = load_documents(
        spark, small.path, str(tmp_path / "out"), files=str(folder)
    )
    texts = {
        "csv": "Item: Rib\nHigh: 2",
        "workbook": "Rib 2.5",
        "text": "note",
        "pdf": "Cuts\n\nItem | High\nRib | 2",
    }
    assert_same_rows(documents_df.select("kind", "content"), list(texts.items()))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/documents/state=quarantined")
    )
    reasons = {
        "logo.png": "unsupported file type",
        "empty.txt": "empty file",
        "cut.pdf": "PDF without layout elements",
    }
    assert_same_rows(quarantined_df.select("filename", "reason"), list(reasons.items()))


def test_list_files_returns_one_row_per_file(spark, tmp_path):
    for index in range(5000):
        (tmp_path / f"{index}.txt").write_bytes(b"x" * (index % 3))
    assert_same_rows(
        list_files(Folder(spark, tmp_path)),
        [(f"{tmp_path}/{n}.txt", n % 3) for n in range(5000)],
    )


def test_regular_files_use_spark_reader_and_hidden_files_are_read_once(spark, tmp_path):
    regular_names = ["a.txt", "x=1/b c.txt"]
    hidden_names = ["_d.txt", ".e/f.txt", "g._COPYING_", "_y=2/h.txt", "_metadata"]
    for name in regular_names + hidden_names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    files_df = read_files(spark, str(tmp_path))
    assert_same_rows(
        files_df.select("content"),
        [(name.encode(),) for name in regular_names + hidden_names],
    )
    assert {"a.txt", "b%20c.txt"} <= {
        path.rpartition("/")[2] for path in files_df.inputFiles()
    }
    for name in ("a.txt", "_d.txt"):
        assert_same_rows(
            read_files(spark, str(tmp_path / name)).drop("file_id"),
            [(name, name.encode())],
        )


def test_flat_map_column_yields_rows_lazily(spark):
    input_df = spark.range(5, 6, numPartitions=1).selectExpr("id", "id AS start")
    unbounded_df = flat_map_column(
        input_df,
        "start",
        lambda start: ({"n": n} for n in itertools.count(start)),
        "n LONG",
    )
    assert unbounded_df.take(3) == [(5, 5), (5, 6), (5, 7)]


def write_downloads(folder, *workbooks: bytes) -> str:
    rows = [
        {"file_id": n, "filename": "a.xlsx", "content": workbook}
        for n, workbook in enumerate(workbooks)
    ]
    return write_tables(folder, downloads=rows).path


def test_reads_cells_from_workbook_with_huge_image(spark, tmp_path):
    content = io.BytesIO(make_workbook({"Cuts": [["Rib", 2]]}))
    with zipfile.ZipFile(
        content, "a", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        with archive.open("xl/media/image1.bmp", "w") as image:
            for _ in range(1025):
                image.write(bytes(1 << 20))
    assert_same_rows(
        workbook_cells(spark, write_downloads(tmp_path, content.getvalue())).select(
            "cell"
        ),
        [("Rib",), ("2",)],
    )


def test_reads_large_workbook_and_quarantines_truncated_copy(spark, tmp_path):
    rows = [
        ["Prices"],
        ["Item", FormattedNumber(45723)],
        *([f"cut {n}", n] for n in range(9000)),
    ]
    intact = make_workbook({"Beef": rows})
    truncated = io.BytesIO()
    # Synthetic input: the same workbook with its worksheet XML truncated.
    with zipfile.ZipFile(io.BytesIO(intact)) as source, zipfile.ZipFile(
        truncated, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name, source.read(name)[: -5 if "worksheets" in name else None]
            )
    listings_df = workbook_listings(
        spark,
        write_downloads(tmp_path / "data", intact, truncated.getvalue()),
        str(tmp_path),
    )
    expected = [
        ("download", 0, 0, 0, n + 2, 1, f"{n} beef cut", dt.date(2025, 3, 7), [n])
        for n in range(9000)
    ]
    assert_same_rows(listings_df, expected)
    assert_same_rows(
        read_quarantined(spark, tmp_path / "formatted_workbooks", "doc_id"),
        [(1, "unreadable workbook")],
    )


def test_parses_serial_and_text_dates_in_workbooks(spark, tmp_path):
    march_7 = dt.date(2025, 3, 7)
    dates = {
        FormattedNumber(45723): march_7,
        FormattedNumber("45723.999999999999999", 22): march_7,
        FormattedNumber("4.5723E4", '[$-409]"on" D mmm'): march_7,
        FormattedNumber(61, "yyyy"): dt.date(1900, 3, 1),
        FormattedNumber(2958465): dt.date.max,
        " Mar 7, 2025": march_7,
    }
    non_dates = [45723, "45723", *map(FormattedNumber, (60, -1, 2958466, "1E+300"))]
    non_dates += [
        FormattedNumber(45723, code)
        for code in (4, 18, "h:mm", '0 "days"', "[Red]0", r"0\d")
    ]
    workbook_1900 = make_workbook({"A": [list(dates), non_dates]})
    workbook_1904 = make_workbook(
        {"A": [[FormattedNumber(0), FormattedNumber(-0.5)]]}, True
    )
    dates_df = workbook_dates(
        spark, write_downloads(tmp_path, workbook_1900, workbook_1904)
    ).select("cell", "stored_as", "cell_date")
    serials = [
        (str(cell.number), "serial", day)
        for cell, day in dates.items()
        if isinstance(cell, FormattedNumber)
    ]
    assert_same_rows(
        dates_df,
        [
            *serials,
            (" Mar 7, 2025", "text", march_7),
            ("0", "serial", dt.date(1904, 1, 1)),
        ],
    )


def test_mime_edge_cases_preserve_payload_bytes(spark):
    # Synthetic input: raw UTF-8 headers, an unknown charset and a forwarded message.
    forwarded = b"From: b@c.example\r\n\r\nInner\r\ntext"
    raw = (
        "From: Café, Desk <Desk@B.example>\r\nSubject: Relevé\r\n  2\r\n".encode()
        + b"Content-Type: multipart/mixed; boundary=x\r\n\r\n"
        + b"--x\r\nContent-Type: TEXT/Plain; charset=nonsense\r\n\r\ncaf\xe9\r\n"
        + b'--x\r\nContent-Type: message/rfc822; name="=?utf-8?q?caf=C3=A9.eml?="\r\n\r\n'
        + forwarded
        + b"\r\n--x--\r\n"
    )
    parts_df = mailbox.extract_message_parts(
        spark.createDataFrame([(1, raw)], "message_id bigint, raw binary")
    )
    assert_same_rows(
        parts_df.select("sender", "subject", "content_type", "filename", "content"),
        [
            ("desk@b.example", "Relevé  2", "text/plain", None, b"caf\xe9"),
            ("desk@b.example", "Relevé  2", "message/rfc822", "café.eml", forwarded),
        ],
    )


def test_pathological_html_is_parsed_in_linear_time(spark):
    # Synthetic input: deliberately malformed pages.
    malformed_pages = [
        "<div>" * 100_000 + "deep",
        "</x>" * 100_000 + "stray",
        "cut<a href='",
        "open<!--" * 50_000,
    ]
    malformed_pages += ["code<script>" + "<" * 200_000, "equal<a " + "= " * 100_000]
    captures_df = spark.createDataFrame(
        list(enumerate(malformed_pages)), "capture_id bigint, html string"
    )
    lines = ["deep", "stray", "cut", "open", "code", "equal"]
    assert_same_rows(
        pages.extract_text_lines(captures_df),
        [(capture_id, 0, line) for capture_id, line in enumerate(lines)],
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert folders.new_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = folders.materialize(spark.range(1))
    with folders.scratch_scope():
        inner_df = folders.materialize(outer_df)
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_folder(spark)


def test_merge_on_read_table_handles_replayed_and_failed_upserts(spark, tmp_path):
    def make_counts(n_keys):
        return spark.range(n_keys).selectExpr("id", "1L AS n")

    def open_table():
        return MergeOnReadTable(
            Folder(spark, tmp_path),
            make_counts(0).schema,
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    def sum_counts(table):
        return sum(row["n"] for row in collect_rows(table.read()))

    table = open_table()
    table.upsert(make_counts(1000))
    table.upsert(make_counts(2), version=1)
    table.upsert(make_counts(2), version=1)
    with pytest.raises(Exception, match="power cut"):
        table.upsert(
            make_counts(2).withColumn("n", raise_error("power cut").cast("bigint"))
        )
    assert sum_counts(open_table()) == 1002

    reopened_table = open_table()
    reopened_table.upsert(make_counts(5000))
    assert sum_counts(reopened_table) == sum_counts(open_table()) == 6002
    assert [path.name[-10:] for path in sorted(tmp_path.iterdir())] == [
        "0-snapshot",
        "01-changes",
        "2-snapshot",
    ]
    assert reopened_table.obsolete() == [
        str(path) for path in sorted(tmp_path.iterdir())[:2]
    ]
