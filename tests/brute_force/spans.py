"""Reference parsing of HTML tables that expands rowspan and colspan cells into a grid."""

from collections import defaultdict
from itertools import count, product

from tests.brute_force import pages, values


def own_text(node):
    if isinstance(node, str):
        return node
    children = (
        child
        for child in node.children
        if getattr(child, "name", "") not in ("table", "tr", "td", "th", "caption")
    )
    return " " if node.name == "br" else "".join(map(own_text, children))


def expand_spans(table):
    rows = table.own("tr")
    grid = [{} for _ in rows]
    for row_ix, row in enumerate(rows):
        for cell in (
            cell for cell in row.own("td", "th") if cell.nearest("table") is table
        ):
            col_ix = next(column for column in count() if column not in grid[row_ix])
            spans = (cell.attributes.get(name) or "" for name in ("rowspan", "colspan"))
            rowspan, colspan = (int(span) if span.isdecimal() else 1 for span in spans)
            for grid_row, column in product(
                grid[row_ix:][: rowspan or None], range(col_ix, col_ix + (colspan or 1))
            ):
                grid_row.setdefault(column, own_text(cell).strip())
    return [
        [row.get(column, "") for column in range(max(row, default=-1) + 1)]
        for row in grid
    ]


def extract_listings(caption, rows):
    def normalize_header(text):
        return text.lower().replace(" ", "_")

    price_col_counts = [
        sum(normalize_header(cell) in values.PRICE_COLUMNS for cell in row)
        for row in rows
    ]
    header_rows = (
        rows[: price_col_counts.index(max(price_col_counts)) + 1]
        if any(price_col_counts)
        else [[]]
    )
    groups = defaultdict(dict)
    for column in range(len(header_rows[-1])):
        labels = (
            text
            for row in header_rows
            if len(set(row)) > 1
            for text in row[column : column + 1]
            if text
        )
        *parents, leaf = list(dict.fromkeys(labels)) or [""]
        occurrence = next(
            n
            for n in count()
            if normalize_header(leaf) not in groups[" ".join(parents), n]
        )
        groups[" ".join(parents), occurrence][normalize_header(leaf)] = column
    price_cols = {
        key: [ix for name, ix in group.items() if name in values.PRICE_COLUMNS]
        for key, group in groups.items()
    }
    candidates = [
        item
        for key, group in groups.items()
        if not (key[0] and price_cols[key])
        for item in group.items()
    ]
    shared_cols = {
        name: ix
        for name, ix in sorted(candidates, key=lambda item: -item[1])
        if name not in values.PRICE_COLUMNS
    }
    title = " ".join([caption, *(row[0] for row in header_rows if len(set(row)) == 1)])
    heading = None
    for row_ix, row in enumerate(rows):
        if row in header_rows or len(set(row)) == 1:
            heading = heading if row in header_rows else row[0] or heading
            continue
        for group_ix, key in enumerate(
            sorted(filter(price_cols.get, groups), key=price_cols.get)
        ):
            cells = {
                name: row[ix]
                for name, ix in (shared_cols | groups[key]).items()
                if ix < len(row)
            }
            if values.tokenize(cells.get("item")) and any(
                map(cells.get, values.PRICE_COLUMNS)
            ):
                key_parts = (
                    cells.get("table", title),
                    heading,
                    *map(cells.get, ("region", "item", "period")),
                    key[0],
                )
                yield row_ix, group_ix, key[0], values.key(
                    *key_parts
                ), values.parse_prices(cells), values.date(cells.get("date"))


def spanned_table_listings(data):
    for page in data.rows("page_captures"):
        for table_ix, table in enumerate(
            pages.parse_html(page["html"])
            .without(["script", "style"], False)
            .find("table")
        ):
            for listing in extract_listings(
                "".join(map(own_text, table.own("caption"))), expand_spans(table)
            ):
                yield page["capture_id"], table_ix, *listing
