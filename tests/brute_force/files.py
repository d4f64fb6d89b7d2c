"""Reference implementations of the download and email jobs."""

import csv
import datetime as dt
import email
import email.policy
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from functools import cache
from xml.dom import minidom

from tests.brute_force.values import (
    parse_aligned_grids,
    date,
    extract_listings,
    tokenize,
)

XLSX_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
STYLES_PATH = "xl/styles.xml"
FIRST_DAY = dt.date(1900, 3, 1).toordinal()
LAST_DAY = dt.date.max.toordinal()


def kind(filename):
    extension = filename.lower().rpartition(".")[2] if "." in filename else None
    return {
        "txt": "text",
        "csv": "csv",
        "xlsx": "workbook",
        "xls": "workbook",
        "pdf": "pdf",
    }.get(extension)


def decode_utf8(content):
    try:
        return content.decode("utf-8-sig") if content else None
    except UnicodeDecodeError:
        return None


def records(content):
    return [
        [cell.strip() for cell in row]
        for row in csv.reader(io.StringIO(decode_utf8(content) or "", newline=""))
        if row
    ]


def parse_serial_date(serial, format_code, is_1904):
    format_tokens = re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", format_code).lower()
    ordinal = dt.date(*((1904, 1, 1) if is_1904 else (1899, 12, 30))).toordinal() + int(
        float(serial)
    )
    if (
        re.search("[dy]", format_tokens)
        and float(serial) >= 0
        and FIRST_DAY <= ordinal <= LAST_DAY
    ):
        return dt.date.fromordinal(ordinal).isoformat()
    return None


def sheets(content, real_dates=False):
    """Return (name, {(row, column): text}) for each sheet, or an empty list if the workbook is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return []

    def read_elements(path, tag):
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = {
        fmt.getAttribute("numFmtId"): fmt.getAttribute("formatCode")
        for fmt in read_elements(STYLES_PATH, "numFmt")
    }
    formats = dict.fromkeys(["14", "15", "16", "17", "22"], "d") | custom_formats
    styles = [
        xf.getAttribute("numFmtId")
        for node in read_elements(STYLES_PATH, "cellXfs")
        for xf in node.childNodes
    ]
    is_1904 = any(
        node.getAttribute("date1904") == "1"
        for node in read_elements("xl/workbook.xml", "workbookPr")
    )
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    parsed_sheets = []
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = {}
        for cell in read_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "v") + get_text(cell, "t")
            )
            if (
                real_dates
                and value
                and cell.getAttribute("s")
                and not cell.getAttribute("t")
            ):
                value = (
                    parse_serial_date(
                        value,
                        formats.get(styles[int(cell.getAttribute("s"))], ""),
                        is_1904,
                    )
                    or value
                )
            if value:
                cells[int(row_no) - 1, column - 1] = value
        parsed_sheets.append((sheet.getAttribute("name"), cells))
    return parsed_sheets


def dense(cells):
    height, width = (
        max((position[axis] + 1 for position in cells), default=0) for axis in (0, 1)
    )
    return [
        (row, [cells.get((row, column)) for column in range(width)])
        for row in range(height)
    ]


def trimmed(cells, profile):
    rows = dense(cells)
    if profile == "sheet_edges":
        return [(ix, [row[0], row[-1]]) for ix, row in rows if row[0] and row[-1]]
    populated_rows = [(ix, row) for ix, row in rows if sum(map(bool, row)) >= 2]
    return rows if len(rows) <= 15 else populated_rows[:6] + populated_rows[-5:]


@cache
def elements_by_file(data):
    files = defaultdict(list)
    for element in sorted(
        data.rows("pdf_elements"), key=lambda element: element["element_no"]
    ):
        files[element["file_id"]].append(element)
    return dict(files)


def sections(elements, max_chars=4000, soft_max_chars=3800, merge_threshold=2000):
    initial, merged = [], []
    for element in elements:
        text = (element["text"] or "").strip()
        for start in range(0, len(text), max_chars):
            chunk = text[start : start + max_chars]
            is_title = element["kind"] == "Title" and start == 0
            if (
                not initial
                or is_title
                or len(initial[-1]) > soft_max_chars
                or len(f"{initial[-1]}\n\n{chunk}") > max_chars
            ):
                initial.append(chunk)
            else:
                initial[-1] += "\n\n" + chunk
    for section in initial:
        if (
            merged
            and len(merged[-1]) < merge_threshold
            and len(f"{merged[-1]}\n\n{section}") <= max_chars
        ):
            merged[-1] += "\n\n" + section
        else:
            merged.append(section)
    return merged


def pdf_sections(data):
    files = elements_by_file(data).items()
    return [
        (file_id, ix, len(text), text)
        for file_id, elements in files
        for ix, text in enumerate(sections(elements))
    ]


def load_documents(data):
    for file in data.rows("downloads"):
        content, loader, texts = file["content"], kind(file["filename"]), []
        if loader == "text" and decode_utf8(content) is not None:
            texts = [decode_utf8(content)]
        elif loader == "csv" and records(content):
            header, *rows = records(content)
            texts = [
                "\n".join(
                    f"{name}: {cell}"
                    for name, cell in zip(header, row + [""] * len(header))
                )
                for row in rows
            ]
        elif loader == "workbook":
            grids = [dense(cells) for _, cells in sheets(content) if cells]
            texts = [
                "\n".join(" ".join(filter(None, row)) for _, row in grid if any(row))
                for grid in grids
            ]
        elif loader == "pdf" and content:
            texts = list(
                filter(
                    None,
                    [
                        "".join(
                            sections(elements_by_file(data).get(file["file_id"], []))
                        )
                    ],
                )
            )
        yield from (
            (file["file_id"], ix, loader, text) for ix, text in enumerate(texts)
        )


def get_leaf_parts(part, depth=0):
    if part.is_multipart():
        return [
            leaf
            for child in part.iter_parts()
            for leaf in get_leaf_parts(child, depth + 1)
        ]
    return [(depth, part, part.get_payload(decode=True))]


def part_text(part):
    return part.get_payload(decode=True).decode(
        part.get_content_charset("utf-8"), "replace"
    )


def subject(mail):
    return None if mail["Subject"] is None else str(mail["Subject"])


def digest(payload):
    return len(payload), hashlib.sha256(payload).hexdigest()


@cache
def mailbox(data):
    rows = [row for row in data.rows("mail_messages") if row["raw"]]
    parsed = {
        row["message_id"]: email.message_from_bytes(
            row["raw"], policy=email.policy.default
        )
        for row in rows
    }
    return {message_id: mail for message_id, mail in parsed.items() if "From" in mail}


def parse_mail(data):
    for message_id, mail in mailbox(data).items():
        headers = mail["From"].addresses[0].addr_spec.lower(), subject(mail)
        for part_ix, (depth, part, payload) in enumerate(get_leaf_parts(mail)):
            yield message_id, part_ix, depth, *headers, part.get_content_type(), part.get_filename(), *digest(
                payload
            )


def workbook_cells(data, real_dates=False):
    workbooks = [
        ("download", row["file_id"], 0, row["content"])
        for row in data.rows("downloads")
        if kind(row["filename"]) == "workbook"
    ]
    for message_id, mail in mailbox(data).items():
        parts = enumerate(get_leaf_parts(mail))
        workbooks += [
            ("mail", message_id, ix, payload)
            for ix, (_, part, payload) in parts
            if part.get_content_type() == XLSX_MIME_TYPE
        ]
    for *workbook_key, content in workbooks:
        for sheet_ix, (name, cells) in enumerate(sheets(content, real_dates)):
            yield from (
                (*workbook_key, sheet_ix, *position, name, cell)
                for position, cell in cells.items()
            )


def workbook_dates(data):
    for (*location, _, raw), (*_, parsed) in zip(
        workbook_cells(data), workbook_cells(data, real_dates=True)
    ):
        if date(parsed):
            yield *location, raw, "text" if parsed == raw else "serial", date(parsed)


def workbook_listings(data):
    cells_by_sheet = defaultdict(dict)
    for *sheet_key, row_ix, col_ix, name, cell in workbook_cells(data, real_dates=True):
        cells_by_sheet[*sheet_key, name][row_ix, col_ix] = cell
    for (*sheet_key, name), cells in cells_by_sheet.items():
        rows = [[(cell or "").strip() for cell in row] for _, row in dense(cells)]
        yield from ((*sheet_key, *listing) for listing in extract_listings(name, rows))


def parse_text_listings(text):
    for first_line, name, rows in parse_aligned_grids(text or ""):
        yield from (
            (first_line + row_ix, *listing)
            for row_ix, *listing in extract_listings(name, rows)
        )


def aligned_text_listings(data):
    for file in data.rows("downloads"):
        if kind(file["filename"]) == "text":
            yield from (
                (file["file_id"], *listing)
                for listing in parse_text_listings(decode_utf8(file["content"]))
            )


@cache
def matching_messages(data):
    """Return (source, matching message IDs) for each source with a mail search term."""
    tokens_by_message = {}
    for message_id, mail in mailbox(data).items():
        bodies = [
            part
            for _, part, _ in get_leaf_parts(mail)
            if part.get_content_type() == "text/plain" and not part.get_filename()
        ]
        tokens_by_message[message_id] = set(
            tokenize(
                " ".join([mail["From"], subject(mail) or "", *map(part_text, bodies)])
            )
        )
    sources = [
        source
        for source in data.rows("source_routes")
        if source["mail_term"] is not None
    ]
    matches = [
        [
            ix
            for ix, tokens in tokens_by_message.items()
            if source["mail_term"].lower() in tokens
        ]
        for source in sources
    ]
    return list(zip(sources, matches))


def search_mailbox(data):
    """Return (source, latest matching message ID, match count) for each source with a mail search term."""
    return [
        (source, max(ids, default=None), len(ids))
        for source, ids in matching_messages(data)
    ]


def latest_mail(data):
    return [
        (source["spider"], ix, subject(mailbox(data)[ix]) if n else None, n)
        for source, ix, n in search_mailbox(data)
    ]


@cache
def attachments(data, history=False):
    """Return (source, filename, message_id, content type, bytes) for each supported top-level attachment.

    Reads only the latest matching message per source, or all matching messages if ``history`` is set.
    """
    saved = {}
    for source, ids in matching_messages(data):
        for message_id in (
            sorted(ids)[0 if history else -1 :] if source["channel"] == "mail" else []
        ):
            for depth, part, payload in get_leaf_parts(mailbox(data)[message_id]):
                name = part.get_filename()
                content_type = part.get_content_type()
                if (
                    depth == 1
                    and name
                    and content_type
                    in (XLSX_MIME_TYPE, "application/pdf", "text/plain", "text/csv")
                ):
                    saved[source["spider"], message_id, name] = (
                        source,
                        name,
                        message_id,
                        content_type,
                        payload,
                    )
    return list(saved.values())


def save_attachments(data):
    return [
        (source["spider"], *metadata, *digest(payload))
        for source, *metadata, payload in attachments(data)
    ]


def trim_sheets(data):
    for source, filename, _, content_type, payload in attachments(data):
        for sheet_ix, (name, cells) in enumerate(
            sheets(payload) if content_type == XLSX_MIME_TYPE else []
        ):
            for out_ix, row in enumerate(trimmed(cells, source["profile"])):
                yield source["spider"], filename, sheet_ix, out_ix, name, *row


def mail_codes(data):
    for source, message_id, n_matches in search_mailbox(data):
        code = None
        if n_matches:
            parts = get_leaf_parts(mailbox(data)[message_id])
            bodies = [
                part
                for depth, part, _ in parts
                if depth == 0 or (depth, part.get_content_type()) == (1, "text/plain")
            ]
            code = "".join(
                re.findall(r"\b[0-9]{6}\b", part_text(bodies[0]) if bodies else "")[:1]
            )
        if source["channel"] != "mail":
            yield source["spider"], message_id, code


def get_file_series(data):
    for series in data.rows("sourced_series"):
        if series["unit_by"] == "file":
            names = sorted(
                name
                for source, name, *_ in attachments(data)
                if source["spider"] == series["spider"]
            )
            yield (series["line_no"], series["sic"], series["spider"]), series, names


def assign_files(data):
    return [
        (*key, row["assigned"], row["reply_id"], row["assigned"] in names)
        for key, row, names in get_file_series(data)
    ]


def match_files_by_name(data):
    def normalize_tokens(text):
        return {
            token
            for word in tokenize(text)
            for token in (
                "high fructose corn syrup" if word == "hfcs" else word
            ).split()
        }

    for key, series, names in get_file_series(data):
        scores = [
            (
                name,
                len(
                    normalize_tokens(name.rsplit(".", 1)[0])
                    & normalize_tokens(series["extract_spec"])
                ),
            )
            for name in names
        ]
        yield *key, *max([(None, 0), *scores], key=lambda score: score[1])
