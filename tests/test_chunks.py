"""Tests for chunking that preserves each table's name and header. The model and its responses are stubbed."""

import json
import random
import re

from priceproof.functions.text import count_tokens
from priceproof.operators.chunks import merge_chunks, split_tables
from priceproof.operators.model_calls import MESSAGE_SEPARATOR
from priceproof.plans.model_runs import model_price_extraction
from tests.brute_force import pages
from tests.support import (
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    make_pdf,
    collect_rows,
    make_source_routes,
    table,
    make_watchlist_tables,
    make_workbook,
    write_tables,
)


def test_split_tables_uses_given_budget_and_token_counter(spark):
    rng = random.Random(1)
    cells = ["", "", "a", "bb b", "c" * 40]
    grids = [
        [rng.choices(cells, k=rng.randrange(4)) for _ in range(n % 12)]
        for n in range(300)
    ]
    result_df = split_tables(
        table(spark, list(enumerate(grids)), "n int, rows array<array<string>>"),
        30,
        len,
    )
    expected = [
        (n, ix, *chunk)
        for n, grid in enumerate(grids)
        for ix, chunk in enumerate(pages.split_table_into_chunks(grid, 30, len))
    ]
    assert_same_rows(result_df, expected)


def test_merge_chunks_splits_documents_only_at_token_budget(spark):
    line_counts = {"short": 100, "long": 20_000}
    lines = [
        (name, n, 1, str(n))
        for name, line_count in line_counts.items()
        for n in range(line_count)
    ]
    merged_df = merge_chunks(
        table(spark, lines, "name string, n int, n_tokens long, chunk string"),
        ["name"],
        ["n"],
        100,
    )
    expected = [
        (name, "\n".join(map(str, range(n, n + 100))))
        for name in sorted(line_counts)
        for n in range(0, line_counts[name], 100)
    ]
    assert [
        (row["name"], row["chunk"])
        for row in collect_rows(merged_df.sort("name", "chunk_no"))
    ] == expected


def test_last_row_of_long_table_reaches_model_with_table_name_and_header(
    spark, tmp_path
):
    rows = [
        ["Item", "Low", "High"],
        *([f"Cut {n}", "1", "2"] for n in range(40)),
        ["Rib", "3", "4"],
    ]
    delimited_text = "\n".join(map(" | ".join, rows))
    rows_html = "".join(
        f"<tr>{''.join(f'<t{cell_type}>{cell}</t{cell_type}>' for cell in row)}</tr>"
        for cell_type, row in zip("h" + "d" * 50, rows)
    )
    named_table_html = f"<table><tr><th>Choice</th></tr>{rows_html}</table>"
    html = {
        "first_table": f"<table><tr><td>Menu</td><td><table><caption>Choice</caption>{rows_html}</table></td></tr></table>",
        "page_text": f"<p>Welcome</p>{named_table_html}<p>Goodbye</p>",
        "named_tables": "<table></table>" * 3 + named_table_html,
    }
    files = {
        "bars.txt": f"Choice\n{delimited_text}".encode(),
        "spaces.txt": "\n".join(
            ["Choice", *("{:8}{:>5}{:>6}".format(*row) for row in rows)]
        ).encode(),
        "book.xlsx": make_workbook({"Choice": rows}),
        "laid out.pdf": b"%PDF",
    }
    attachment = make_pdf(
        "".join(
            f"BT /F1 9 Tf 50 {750 - 12 * n} Td ({line}) Tj ET "
            for n, line in enumerate(["Choice", *delimited_text.split("\n")])
        ).encode()
    )
    elements = [*(["Remark"] * 511), "Choice", delimited_text]
    sources = [
        *((name, "u") for name in html),
        *(("files", name) for name in files),
        ("post", None),
    ]
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(
            *((name, "page", "url", name) for name in html),
            ("files", "download", "url"),
            ("post", "mail", "all"),
        ),
        **make_watchlist_tables([(*source, "Choice Rib") for source in sources]),
        page_captures=[
            {
                "capture_id": n,
                "spider": name,
                "url": "u",
                "fetched_at": march_timestamp(7),
                "html": html[name],
            }
            for n, name in enumerate(html)
        ],
        downloads=[
            {
                "file_id": n,
                "spider": "files",
                "url": name,
                "filename": name,
                "fetched_at": march_timestamp(7),
                "content": files[name],
            }
            for n, name in enumerate(files)
        ],
        pdf_elements=[
            {"file_id": 3, "element_no": n, "text": text}
            for n, text in enumerate(elements)
        ],
        mail_messages=[
            {
                "message_id": 1,
                "raw": make_mime_message(
                    "post", attachments=[("sheet.pdf", attachment, "application/pdf")]
                ),
            }
        ],
    )

    def stub_model(instructions, text):
        requested_json, document = text.split(MESSAGE_SEPARATOR, 1)
        high_prices = re.findall(
            r"Choice\nItem \| Low \| High\n(?:Cut.*\n)*Rib \| \d \| (\d)", document
        )
        return json.dumps(
            {
                "items": [
                    item | {"most_recent_price": high_prices, "price_date": ""}
                    for item in json.loads(requested_json)
                    if high_prices
                ]
            }
        )

    result_df = model_price_extraction(
        spark, data.path, str(tmp_path), stub_model, budget=60
    )
    assert_same_rows(
        result_df.select("line_no", "prices"), [(n, [4.0]) for n in range(len(sources))]
    )
    documents_df = spark.read.parquet(str(tmp_path / "model/documents"))
    assert (
        documents_df.count() >= 5 * len(sources)
        and documents_df.filter(count_tokens("document") > 60).isEmpty()
    )
