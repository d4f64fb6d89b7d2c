"""Reference implementations of the price book, its change log, series price histories and fuzzy lookups."""

import datetime as dt
from collections import defaultdict
from functools import cache, partial
from pathlib import Path
from tempfile import TemporaryDirectory

from tests.brute_force import checks, files, pages, values
from tests.support import write_tables


def get_document_versions(data, history):
    """Yield (spider, document, origin, id, rank, grids) for pages, downloads and mail. Higher rank wins ties."""
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    for page in (
        [page for page, _ in pages.join_pages_to_sources(data)]
        if history
        else checks.newest_pages(data).values()
    ):
        source = sources[page["spider"]] | page
        is_supported = source["profile"] in (
            *checks.TABLE_PROFILES,
            "named_tables",
            "edge_lines",
        )
        if (
            source["channel"] == "page"
            and is_supported
            and not checks.is_report_file(source)
        ):
            grids = checks.parse_page_grids(page["html"], source, trimmed=not history)
            yield page["spider"], page["url"], "page", page["capture_id"], [
                page["fetched_at"]
            ], grids

    deduplicated_downloads = {
        (file["spider"], file["url"], file["fetched_at"], file["filename"]): file
        for file in sorted(data.rows("downloads"), key=lambda file: file["file_id"])
    }
    current_file_ids = {file["file_id"] for file in data.rows("refresh_downloads")}
    for file in deduplicated_downloads.values():
        source = sources.get(file["spider"], {"channel": "rows"}) | file
        is_supported = source["channel"] == "download" or (
            source["channel"] != "rows" and checks.is_report_file(source)
        )
        if is_supported and (history or file["file_id"] in current_file_ids):
            texts = [
                element["text"]
                for element in files.elements_by_file(data).get(file["file_id"], [])
            ]
            pdf_text = "\n".join(text for text in texts if text is not None)
            grids = checks.parse_file_grids(
                file["filename"],
                file["content"],
                files.dense,
                pdf_text,
                real_dates=True,
            )
            yield file["spider"], file["url"], "download", file["file_id"], [
                file["fetched_at"]
            ], grids

    for source, filename, message_id, content_type, payload in files.attachments(
        data, history
    ):
        get_sheet_rows = (
            files.dense
            if history
            else partial(files.trimmed, profile=source["profile"])
        )
        has_mime_mismatch = (
            files.kind(filename) == "workbook" and content_type != files.XLSX_MIME_TYPE
        )
        grids = (
            []
            if has_mime_mismatch
            else checks.parse_file_grids(
                filename, payload, get_sheet_rows, real_dates=True
            )
        )
        yield source["spider"], filename, "mail", message_id, [], [
            *grids,
            *checks.parse_mail_pdf_grids(content_type, payload),
        ]


@cache
def quotes(data, history):
    """Return (document, key, date, prices, origin, id) tuples per spider. Later entries win ties on date."""
    ranked_quotes = defaultdict(list)
    row_spiders = {
        source["spider"]
        for source in data.rows("source_routes")
        if source["channel"] == "rows"
    }
    landed_at_by_id = {
        row["row_id"]: row["landed_at"] for row in data.rows("price_rows")
    }
    for row in data.rows("normalize_price_rows"):
        if row["usable"] and row["spider"] in row_spiders:
            quote = (
                row["report_url"],
                row["listing_key"],
                row["price_date"],
                row["prices"],
                "rows",
                row["row_id"],
            )
            ranked_quotes[row["spider"]].append(
                ([landed_at_by_id[row["row_id"]]], row["row_id"], "", quote)
            )
    for spider, document, origin, origin_id, rank, grids in get_document_versions(
        data, history
    ):
        for listing in (
            listing for grid in grids for listing in values.extract_listings(*grid)
        ):
            ranked_quotes[spider].append(
                (rank, origin_id, document, (document, *listing[2:], origin, origin_id))
            )
    return {
        spider: [entry[3] for entry in sorted(entries, key=lambda entry: entry[:3])]
        for spider, entries in ranked_quotes.items()
    }


@cache
def price_book(data):
    latest_quotes = {}
    for spider, spider_quotes in quotes(data, history=False).items():
        for document, key, date, prices, *origin in sorted(
            spider_quotes, key=lambda quote: quote[2]
        ):
            latest_quotes[spider, document, key] = (
                date,
                prices,
                (prices[0] + prices[-1]) / 2,
                *origin,
            )
    return [(*product_key, *quote) for product_key, quote in latest_quotes.items()]


def document_matches(document, source, work_key, url):
    return (
        document == url
        if source["channel"] != "mail"
        else source["unit_by"] != "file" or document == work_key
    )


def series_price_history(data):
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    end_dates = {row["line_no"]: row["end_date"] for row in data.rows("build_catalog")}
    for row in (
        row for row in data.rows("build_worklist") if row["readiness"] == "ready"
    ):
        spec_key, end_date = values.key(row["extract_spec"]), end_dates[row["line_no"]]
        quotes_by_date = {
            date: quote
            for document, key, date, *quote in quotes(data, history=True).get(
                row["spider"], []
            )
            if key == spec_key
            and document_matches(
                document, sources[row["spider"]], row["work_key"], row["url"]
            )
        }
        for date, quote in quotes_by_date.items():
            yield row["line_no"], date, row["sic"], row[
                "spider"
            ], *quote, end_date and date > end_date


def tolerant_status_check(data):
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    unlisted_lines = {
        row["line_no"] for row in data.rows("assign_categories") if not row["is_listed"]
    }
    missing_file_lines = {
        line_no
        for line_no, *_, is_present in files.assign_files(data)
        if not is_present
    }
    fallback_keys = {
        row["line_no"]: row["category"] for row in data.rows("categorize_by_rules")
    }
    fallback_keys |= {row[0]: row[3] for row in files.match_files_by_name(data)}
    fallback_keys = {
        line_no: fallback_keys[line_no]
        for line_no in unlisted_lines | missing_file_lines
    }

    def find_best_match(row):
        source = sources.get(row["spider"])
        work_key = fallback_keys.get(row["line_no"], row["work_key"])
        url = row["url"]
        if not source or work_key is None:
            return None
        if source["unit_by"] == "category":
            url = None if source["base_url"] is None else source["base_url"] + work_key
        spec_tokens = set(values.key(row["extract_spec"]).split())
        candidates = defaultdict(list)
        for spider, document, key, date, _, price, *_ in price_book(data):
            if spider == row["spider"] and document_matches(
                document, source, work_key, url
            ):
                listing_tokens = set(key.split())
                similarity = len(spec_tokens & listing_tokens) / len(
                    spec_tokens | listing_tokens
                )
                if similarity >= 0.7 and not (spec_tokens ^ listing_tokens) & {
                    "frozen",
                    "daily",
                    "weekly",
                }:
                    candidates[-similarity, key].append((date, document, price))
        if not candidates:
            return None
        (neg_similarity, key), (date, _, price) = min(candidates), max(
            candidates[min(candidates)]
        )
        return (
            date,
            price,
            key,
            "exact" if neg_similarity == -1 else "closest",
            -neg_similarity,
        )

    matches = {
        row["line_no"]: find_best_match(row) for row in data.rows("build_worklist")
    }
    catalog = {
        row["line_no"]: (row["last_index_price"], row["specification"])
        for row in data.rows("build_catalog")
    }
    for line in data.rows("load_watchlist"):
        date, price, *match_details = matches.get(line["line_no"]) or [None] * 5
        report_row = checks.build_report_row(
            line, *catalog.get(line["line_no"], (None, None)), date, price
        )
        yield line["line_no"], *report_row, fallback_keys.get(
            line["line_no"]
        ) is not None, *match_details


def misspelt_spec_prices(data):
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    for row in (
        row for row in data.rows("build_worklist") if row["readiness"] == "ready"
    ):
        spec_key, candidates = values.key(row["extract_spec"]), defaultdict(list)
        for spider, document, key, date, prices, *_ in price_book(data):
            if spider == row["spider"] and document_matches(
                document, sources[spider], row["work_key"], row["url"]
            ):
                if (n_typos := values.n_typos(spec_key, key)) is not None:
                    candidates[n_typos, key].append((date, document, prices))
        if candidates:
            (n_typos, key), (date, _, prices) = min(candidates), max(
                candidates[min(candidates)]
            )
            n_tied = sum(typo_count == n_typos for typo_count, _ in candidates)
            yield row["line_no"], row["sic"], row[
                "spider"
            ], key, n_typos, n_tied, date, prices


def get_rows_landed_by(data, day):
    """Return the rows of each published table that had landed by the end of ``day`` (UTC)."""
    timestamp_columns = {
        "price_rows": "landed_at",
        "page_captures": "fetched_at",
        "downloads": "fetched_at",
        "mail_messages": "received_at",
    }
    return {
        table: [
            row
            for row in data.rows(table)
            if row[column].astimezone(dt.UTC).date() <= day
        ]
        for table, column in timestamp_columns.items()
    }


def price_book_changes(data):
    reply_timestamps = (
        reply["replied_at"]
        for reply in data.rows("model_replies")
        if reply["task"] == "prices"
    )
    prev_snapshot, missing = {}, (None, None)
    for day in sorted(
        {timestamp.astimezone(dt.UTC).date() for timestamp in reply_timestamps}
    ):
        with TemporaryDirectory() as tmp_dir:
            snapshot = {
                row[:3]: row[3:5]
                for row in price_book(
                    write_tables(Path(tmp_dir), data, **get_rows_landed_by(data, day))
                )
            }
        for product_key in prev_snapshot.keys() | snapshot.keys():
            before = prev_snapshot.get(product_key, missing)
            after = snapshot.get(product_key, missing)
            change_flags = {
                "added": before == missing,
                "removed": after == missing,
                "repriced": before[1] != after[1],
            }
            if before != after:
                yield day, *product_key, next(
                    filter(change_flags.get, change_flags), "redated"
                ), *after, *before
        prev_snapshot = snapshot
