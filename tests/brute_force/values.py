"""Brute-force reference helpers for parsing tokens, dates, prices and table layouts."""

import datetime as dt
import re

PRICE_COLUMN_GROUPS = [
    ("top_third", "bottom_third"),
    ("mostly_high", "mostly_low"),
    ("high", "low"),
    ("wtd_avg",),
]
PRICE_COLUMNS = [
    *(column for group in PRICE_COLUMN_GROUPS for column in group),
    "price_range",
]


def tokenize(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def key(*texts: str | None) -> str:
    return " ".join(
        sorted(
            {
                "frozen" if word == "fzn" else word
                for text in texts
                for word in tokenize(text)
            }
        )
    )


def n_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\W_]+|\S", text or ""))


def date(text: str | None) -> dt.date | None:
    text = (text or "").strip()
    if iso_match := re.fullmatch(r"(?s)(\d{4}-\d\d?-\d\d?)[T ].*", text):
        text = iso_match[1]
    if not re.fullmatch(r"[0-9A-Za-z]+([-/ ]|, )[0-9A-Za-z]+([-/ ]|, )[0-9]+", text):
        return None
    for (
        fmt
    ) in "%Y-%m-%d|%Y/%m/%d|%m/%d/%Y|%b %d, %Y|%B %d, %Y|%d %b %Y|%d %B %Y|%d-%b-%Y|%d-%B-%Y".split(
        "|"
    ):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    return None


def parse_prices(cells: dict) -> list[float]:
    for group in PRICE_COLUMN_GROUPS:
        texts = [
            (cells.get(name) or "").replace("$", "").replace(",", "").strip()
            for name in group
        ]
        if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in texts):
            return [float(text) for text in texts]
    return [0.0]


def extract_listings(
    title: str | None, rows: list[list[str]], fixed_date: dt.date | None = None
) -> list[tuple]:
    """Return (row_ix, col_ix, key, date, prices) for each listing in a grid."""
    header_ix = next(
        (ix for ix, row in enumerate(rows) if sum(map(bool, row)) >= 2), None
    )
    if header_ix is None:
        return []
    header = rows[header_ix]
    columns = [cell.lower().replace(" ", "_") for cell in header]
    listings = []
    for row_ix in range(header_ix + 1, len(rows)):
        row = (rows[row_ix] + [""] * len(header))[: len(header)]
        cells = dict(reversed(list(zip(columns, row))))
        if "item" in columns and set(columns) & set(PRICE_COLUMNS):
            candidates = [
                (
                    columns.index("item"),
                    cells.get("table", title),
                    cells["item"],
                    cells.get("period"),
                    cells.get("date"),
                    cells,
                )
            ]
        elif "item" in columns:
            price_ixs = [
                ix
                for ix, cell in enumerate(row)
                if cell and ix != columns.index("item")
            ]
            candidates = [
                (ix, title, cells["item"], None, header[ix], {"wtd_avg": row[ix]})
                for ix in price_ixs
            ]
        elif "date" in columns:
            price_ixs = [
                ix
                for ix, cell in enumerate(row)
                if cell and ix != columns.index("date")
            ]
            candidates = [
                (ix, title, header[ix], None, cells["date"], {"wtd_avg": row[ix]})
                for ix in price_ixs
            ]
        else:
            candidates = []
        for col_ix, table, product, period, date_text, price_cells in candidates:
            if tokenize(product) and (listing_date := fixed_date or date(date_text)):
                listings.append(
                    (
                        row_ix,
                        col_ix,
                        key(table, product, period),
                        listing_date,
                        parse_prices(price_cells),
                    )
                )
    return listings


def lcs_length(left: str, right: str) -> int:
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for ix, right_char in enumerate(right):
            row.append(
                prev_row[ix] + 1
                if left_char == right_char
                else max(prev_row[ix + 1], row[-1])
            )
        prev_row = row
    return prev_row[-1]


def is_typo(left: str, right: str) -> bool:
    if (
        max(len(left), len(right)) < 4
        or {left, right} & {"frozen", "daily", "weekly"}
        or not (left + right).isalpha()
    ):
        return False
    splits = [(left[:ix], left[ix:]) for ix in range(len(left) + 1)]
    edits = {head + tail[1:] for head, tail in splits} | {
        head + tail[1::-1] + tail[2:] for head, tail in splits
    }
    edits |= {
        head + letter + rest
        for head, tail in splits
        for letter in right
        for rest in (tail, tail[1:])
    }
    return right in edits - {left}


def n_typos(probe_key: str, listing_key: str) -> int | None:
    """Count typos by trying every pairing of the keys' unshared words; return None if no pairing is valid."""

    def can_match(typos: list[str], targets: set[str]) -> bool:
        return not typos or any(
            is_typo(typos[0], word) and can_match(typos[1:], targets - {word})
            for word in targets
        )

    typos = set(probe_key.split()) - set(listing_key.split())
    targets = set(listing_key.split()) - set(probe_key.split())
    return (
        len(typos)
        if len(typos) == len(targets) and can_match(list(typos), targets)
        else None
    )


def parse_aligned_grids(text: str) -> list[tuple]:
    """Return (first line index, title, rows) for each whitespace-aligned table."""
    lines, grids, line_ix = [*re.split("\r?\n", text), ""], [], 0
    while line_ix < len(lines):
        if "  " in lines[line_ix].strip():
            start, line_ix = line_ix, next(
                n for n in range(line_ix, len(lines)) if not lines[n].strip()
            )
            block = lines[start:line_ix]
            mask = "".join(
                " x"[any(line[n : n + 1].strip() for line in block)]
                for n in range(max(map(len, block)))
            )
            columns = [
                slice(*column.span()) for column in re.finditer("x+(?: x+)*", mask)
            ]
            title = lines[start - 1] if start else None
            grids.append(
                (
                    start,
                    title,
                    [[line[column].strip() for column in columns] for line in block],
                )
            )
        line_ix += 1
    return grids
