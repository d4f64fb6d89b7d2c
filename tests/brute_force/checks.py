"""Reference implementations of rule-based extraction, the status check, locator ranking and bundle pricing."""

import json
import re
import zlib
from collections import defaultdict
from functools import cache
from itertools import groupby

from tests.brute_force import files, pages, values

TABLE_PROFILES = ("first_table", "all_tables", "tables_no_p", "page_text")


def extract(data, predicate, get_grids):
    """Match ready rows to their latest listing. ``get_grids`` gives (provenance, name, rows, date); later grids win ties."""
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    listings_by_unit = {}
    for row in data.rows("build_worklist"):
        if row["readiness"] == "ready" and predicate(
            work := {**sources[row["spider"]], **row}
        ):
            if (unit := (row["spider"], row["work_key"])) not in listings_by_unit:
                listings_by_unit[unit] = [
                    (*listing, origin)
                    for origin, *grid in get_grids(work)
                    for listing in values.extract_listings(*grid)
                ]
            matches = [
                listing
                for listing in listings_by_unit[unit]
                if listing[2] == values.key(row["extract_spec"])
            ]
            if matches:
                *_, date, prices, origin = sorted(
                    matches, key=lambda listing: listing[3]
                )[-1]
                yield row["line_no"], row["sic"], row["spider"], date, prices, *origin


@cache
def newest_pages(data):
    return {
        (page["spider"], page["url"]): page
        for page, _ in pages.join_pages_to_sources(data)
    }


def is_report_file(work):
    return work["profile"] == "named_tables" and bool(
        re.search(r"\.pdf|\.txt", work["url"] or "")
    )


def parse_page_grids(html, source, trimmed=True):
    source = source if trimmed else source | {"trim_rows": False}
    if source["profile"] == "named_tables":
        raw_date, tables = pages.report(html)
        return [
            (name, [headers, *rows], values.date(raw_date))
            for _, name, headers, rows in tables
            if values.date(raw_date)
        ]
    if source["profile"] == "edge_lines":
        lines = (
            pages.content(
                html, source if trimmed else source | {"profile": "page_text"}
            )
            or ""
        ).split("\n")
        return [(None, [[cell.strip() for cell in line.split(",")] for line in lines])]
    grids = [
        table.grid() for table in pages.parse_cleaned_html(html, source).find("table")
    ]
    return [
        (pages.first_cell(grid), grid)
        for grid in (grids[:1] if source["profile"] == "first_table" else grids)
    ]


def extract_from_pages(data, predicate, with_category=False):
    def get_grids(work):
        page = newest_pages(data).get((work["spider"], work["url"]))
        if not page:
            return []
        origin = [work["work_key"]] * with_category + [page["capture_id"]]
        return [(origin, *grid) for grid in parse_page_grids(page["html"], work)]

    return extract(
        data, lambda work: work["channel"] == "page" and predicate(work), get_grids
    )


def report_page_prices(data):
    return extract_from_pages(
        data,
        lambda work: work["profile"] == "named_tables" and not is_report_file(work),
    )


def table_page_prices(data):
    return extract_from_pages(
        data,
        lambda work: work["profile"] in TABLE_PROFILES
        and work["unit_by"] in ("url", "all"),
    )


def code_page_prices(data):
    return extract_from_pages(
        data,
        lambda work: work["profile"] in TABLE_PROFILES and work["unit_by"] == "code",
    )


def category_page_prices(data):
    return extract_from_pages(
        data,
        lambda work: work["profile"] in TABLE_PROFILES
        and work["unit_by"] == "category",
        True,
    )


def csv_page_prices(data):
    return extract_from_pages(data, lambda work: work["profile"] == "edge_lines")


def extraction_requests(data):
    contents = {
        page["capture_id"]: text for page, _, text in pages.get_cleaned_pages(data)
    }
    specs_by_unit = defaultdict(list)
    for row in sorted(data.rows("build_worklist"), key=lambda row: row["line_no"]):
        if row["readiness"] == "ready":
            spec = {"sic": row["sic"], "specification": row["extract_spec"]}
            specs_by_unit[row["spider"], row["work_key"], row["url"]].append(spec)
    for (spider, work_key, url), specs in specs_by_unit.items():
        capture_id = newest_pages(data).get((spider, url), {}).get("capture_id")
        if text := contents.get(capture_id):
            specs_json = json.dumps(specs, ensure_ascii=False, separators=(",", ":"))
            yield spider, work_key, capture_id, len(
                specs
            ), specs_json, f"{specs_json}, \n {text}"


def parse_text_grids(text):
    name = None
    for has_pipe, lines in groupby((text or "").split("\n"), lambda line: "|" in line):
        if has_pipe:
            yield name, [[cell.strip() for cell in line.split("|")] for line in lines]
        else:
            name = list(lines)[-1]


def parse_file_grids(
    filename, content, get_sheet_rows, pdf_text=None, real_dates=False
):
    if files.kind(filename) == "csv":
        return [(None, files.records(content))]
    if files.kind(filename) == "workbook":
        sheets = [
            (name, get_sheet_rows(cells))
            for name, cells in files.sheets(content, real_dates)
        ]
        return [
            (name, [[(cell or "").strip() for cell in row] for _, row in rows])
            for name, rows in sheets
        ]
    return parse_text_grids(
        {"text": files.decode_utf8(content), "pdf": content and pdf_text}.get(
            files.kind(filename)
        )
    )


def download_prices(data):
    contents = {row["file_id"]: row["content"] for row in data.rows("downloads")}

    def get_grids(work):
        for file in sorted(
            data.rows("refresh_downloads"), key=lambda file: file["file_id"]
        ):
            if (file["spider"], file["url"]) == (work["spider"], work["url"]):
                texts = [
                    element["text"]
                    for element in files.elements_by_file(data).get(file["file_id"], [])
                ]
                pdf_text = "\n".join(text for text in texts if text is not None)
                for grid in parse_file_grids(
                    file["filename"], contents[file["file_id"]], files.dense, pdf_text
                ):
                    yield [file["file_id"]], *grid

    return extract(
        data,
        lambda work: work["channel"] == "download" or is_report_file(work),
        get_grids,
    )


def extract_from_mail(data, unit_by):
    def get_grids(work):
        for source, name, message_id, content_type, payload in sorted(
            files.attachments(data), key=lambda file: file[1]
        ):
            if source["spider"] == work["spider"] and (
                unit_by == "all" or name == work["work_key"]
            ):
                is_xlsx = content_type == files.XLSX_MIME_TYPE
                for grid in parse_file_grids(
                    name,
                    payload,
                    lambda cells: files.trimmed(
                        cells if is_xlsx else {}, work["profile"]
                    ),
                ):
                    yield [message_id, name], *grid

    return extract(
        data,
        lambda work: (work["channel"], work["unit_by"]) == ("mail", unit_by),
        get_grids,
    )


def mail_prices(data):
    return extract_from_mail(data, "all")


def mail_file_prices(data):
    return extract_from_mail(data, "file")


def parse_mail_pdf_grids(content_type, payload):
    if content_type != "application/pdf" or not payload.endswith(b"%%EOF\n"):
        return []
    streams = map(
        zlib.decompress, re.findall(rb"(?s)\nstream\n(.*?)\nendstream", payload)
    )
    text_lines = re.findall(r"\((.*)\) Tj", b"\n".join(streams).decode("cp1252"))
    return parse_text_grids(
        "\n".join(
            line for line in text_lines if not re.fullmatch(r"\s*(Page \d+)?\s*", line)
        )
    )


def mail_pdf_prices(data):
    def get_grids(work):
        for source, name, message_id, content_type, payload in sorted(
            files.attachments(data), key=lambda file: file[1]
        ):
            if source["spider"] == work["spider"] and work["work_key"] in ("all", name):
                yield from (
                    ([message_id, name], *grid)
                    for grid in parse_mail_pdf_grids(content_type, payload)
                )

    return extract(data, lambda work: work["channel"] == "mail", get_grids)


def workbook_prices(data):
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    contents = {row["file_id"]: row["content"] for row in data.rows("downloads")}

    def get_files(work):
        if work["channel"] == "download" or is_report_file(work):
            for file in data.rows("refresh_downloads"):
                if (file["spider"], file["url"]) == (work["spider"], work["url"]):
                    yield "download", file["file_id"], file["filename"], contents[
                        file["file_id"]
                    ]
        for source, name, message_id, content_type, payload in files.attachments(data):
            unit = source["spider"], name if source["unit_by"] == "file" else "all"
            if (
                unit == (work["spider"], work["work_key"])
                and content_type == files.XLSX_MIME_TYPE
            ):
                yield "mail", message_id, name, payload

    @cache
    def group_listings_by_key(content):
        listings_by_key = defaultdict(list)
        for sheet_ix, grid in enumerate(
            parse_file_grids("any.xlsx", content, files.dense, real_dates=True)
        ):
            for row_ix, col_ix, key, date, prices in values.extract_listings(*grid):
                listings_by_key[key].append((date, (sheet_ix, row_ix, col_ix), prices))
        return listings_by_key

    for row in data.rows("build_worklist"):
        matches = [
            (date, (origin, doc_id, name, *position), prices)
            for origin, doc_id, name, content in (
                get_files(sources[row["spider"]] | row)
                if row["readiness"] == "ready"
                else []
            )
            if files.kind(name) == "workbook"
            for date, position, prices in group_listings_by_key(content)[
                values.key(row["extract_spec"])
            ]
        ]
        if matches:
            date, location, prices = max(matches)
            yield row["line_no"], row["sic"], row["spider"], date, prices, *location


@cache
def items_by_rule(data):
    """Return the (line_no, sic, spider, date, prices, ...) records extracted by a full status check."""
    page_extractors = (
        report_page_prices,
        table_page_prices,
        code_page_prices,
        category_page_prices,
        csv_page_prices,
    )
    extractors = *page_extractors, download_prices, mail_prices, mail_file_prices
    feed_items = [tuple(row.values()) for row in data.rows("extract_feed_prices")]
    return feed_items + [item for extractor in extractors for item in extractor(data)]


def build_report_row(line, stored_price, specification, extracted_date, price):
    rules = [
        ("Bundle" in (specification or ""), "Bundle", 2),
        (price is None, "Nothing Extracted", 0),
        (
            price == 0 or (price, extracted_date) == (stored_price, line["end_date"]),
            "All Good",
            1,
        ),
        (price == stored_price, "Needs Attention: Same Price, Different Dates", 3),
        (
            extracted_date == line["end_date"],
            "Needs Attention: Different Price, Same Dates",
            4,
        ),
        (True, "Needs Attention: Different Price, Different Dates", 5),
    ]
    _, status, priority = next(rule for rule in rules if rule[0])
    series_fields = line["sic"], line["spider"], line["end_date"], stored_price
    return (
        *series_fields,
        extracted_date,
        price,
        line["price_frequency"],
        status,
        specification,
        priority,
    )


def status_check_run(data):
    items_by_sic = defaultdict(list)
    catalog_by_sic = defaultdict(list)
    for _, sic, _, date, prices, *_ in items_by_rule(data):
        items_by_sic[sic].append((date, (prices[0] + prices[-1]) / 2))
    for row in data.rows("build_catalog"):
        catalog_by_sic[row["sic"]].append(
            (row["last_index_price"], row["specification"])
        )
    for line in data.rows("load_watchlist"):
        for item in items_by_sic[line["sic"]] or [(None, None)]:
            yield from (
                build_report_row(line, *record, *item)
                for record in catalog_by_sic[line["sic"]] or [(None, None)]
            )


def rank_locators(data):
    groups = defaultdict(list)
    for reply in data.rows("model_replies"):
        target = (reply["asked"] or [None])[0]
        if (
            reply["task"] == "locator"
            and reply["capture_id"] is not None
            and target is not None
        ):
            try:
                xpath = json.loads(reply["body"])["button_xpath"]
            except (TypeError, ValueError, KeyError):
                continue
            if isinstance(xpath, str) and xpath not in ("", "Element not found"):
                similarity = (
                    2 * values.lcs_length(target, xpath) / (len(target) + len(xpath))
                )
                groups[reply["capture_id"], target].append(
                    (reply["reply_id"], xpath, similarity)
                )
    for group_key, candidates in groups.items():
        ranked = sorted(candidates, key=lambda candidate: (-candidate[2], candidate[0]))
        yield from (
            (reply_id, *group_key, *locator, rank)
            for rank, (reply_id, *locator) in enumerate(ranked, start=1)
        )


def route_step_elements(data):
    ranked = {row[0]: row for row in rank_locators(data)}
    xpaths = {
        (capture_id, target, rank): xpath
        for _, capture_id, target, xpath, _, rank in ranked.values()
    }
    locator_replies = [
        reply
        for reply in data.rows("model_replies")
        if reply["task"] == "locator" and reply["asked"]
    ]
    for source in data.rows("source_routes"):
        replies = [
            reply
            for reply in locator_replies
            if reply["spider"] == source["spider"] and reply["asked"][0] is not None
        ]
        sorted_targets = sorted(
            (reply["replied_at"], reply["asked"][0]) for reply in replies
        )
        targets = iter(dict.fromkeys(target for _, target in sorted_targets))
        replies.sort(key=lambda reply: (reply["replied_at"], reply["reply_id"]))
        latest_captures = {
            reply["asked"][0]: reply["capture_id"]
            for reply in replies
            if reply["reply_id"] in ranked
        }
        steps = source["steps"] or []
        for ix in (ix for ix, step in enumerate(steps) if step == "locate"):
            if steps[ix + 1 : ix + 2] == ["sign_in"]:
                form = (
                    "code_input continue_button"
                    if "read_mail" in steps[:ix]
                    else "username password login_button"
                )
                yield from (
                    (source["spider"], ix, element, *[None] * 4)
                    for element in form.split()
                )
            else:
                capture_id = latest_captures.get(target := next(targets, None))
                yield source["spider"], ix, "button", target, capture_id, *(
                    xpaths.get((capture_id, target, n)) for n in (1, 2)
                )


def bundle_prices(data):
    series = {row["index_code"]: row for row in data.rows("index_meta")}
    term_re = r" ([+-]) (?:([0-9]+(?:\.[0-9]+)?)\*)?([A-Z]{2}[0-9]+)"
    expressions = {
        code: f" + {row['index_calculation']}"
        for code, row in series.items()
        if "Bundle " in (row["specification"] or "")
    }
    formulas = {
        code: (
            re.findall(term_re, text) if re.fullmatch(f"(?:{term_re})+", text) else None
        )
        for code, text in expressions.items()
    }
    dependencies = defaultdict(set)
    for row in data.rows("bundle_components"):
        dependencies[row["bundle"]].add(row["component"])

    def is_missing(code):
        return (
            code not in series
            or (
                formulas[code] if code in formulas else series[code]["last_index_price"]
            )
            is None
        )

    @cache
    def compute_price(code):
        if code not in formulas:
            return series[code]["last_index_price"]
        total = 0.0
        for sign, weight, component in formulas[code]:
            weighted_price = float(weight or 1) * compute_price(component)
            total = total + weighted_price if sign == "+" else total - weighted_price
        return total

    for code, formula in formulas.items():
        if formula is None:
            outcome = "no_formula"
        elif any(
            component in dependencies[component]
            for component in list(dependencies[code])
        ):
            outcome = "cycle"
        else:
            outcome = "incomplete" if any(map(is_missing, dependencies[code])) else "ok"
        yield code, outcome, compute_price(code) if outcome == "ok" else None, series[
            code
        ]["last_index_price"]
