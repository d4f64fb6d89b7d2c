"""Reference implementations of the page jobs, using a DOM tree built with the standard library's HTML parser."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.brute_force import values

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NOISE_TAGS = "style script meta img b i u font small big center head option".split()


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def find(self, *names):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.name in names
        ]

    def nearest(self, name):
        node = self.parent
        while node and node.name != name:
            node = node.parent
        return node

    def own(self, *names):
        return [node for node in self.find(*names) if node.nearest(self.name) is self]

    def pieces(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    def text(self, separator=""):
        return separator.join(
            text_node.strip() for text_node in self.pieces() if text_node.strip()
        )

    def lines(self):
        return [
            line.strip()
            for text_node in self.pieces()
            for line in re.split("[\r\n]", text_node)
            if line.strip()
        ]

    def grid(self):
        return [[cell.text() for cell in row.own("td", "th")] for row in self.own("tr")]

    def detach(self):
        self.parent.children.remove(self)

    def without(self, names, chart=True):
        charts = [
            div
            for div in self.find("div")
            if chart and div.attributes.get("id") == "full-chart-content"
        ]
        for node in charts[:1] + self.find(*names):
            node.detach()
        return self

    def shortened(self, n_head):
        for table, rows in [(table, table.own("tr")) for table in self.find("table")]:
            if len(rows) > n_head:
                for row in rows:
                    row.detach()
                    row.parent = table
                table.children = rows[:n_head] + rows[n_head:][-5:]
        return self


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element(None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element, self.in_text = Element(tag, attrs, self.current), False
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.in_text = False
        if element := (
            self.current if self.current.name == tag else self.current.nearest(tag)
        ):
            self.current = element.parent

    def handle_data(self, data):
        self.current.children.append(
            self.current.children.pop() + data if self.in_text else data
        )
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def parse_cleaned_html(html, source):
    root = parse_html(html).shortened(25) if source["trim_rows"] else parse_html(html)
    return root.without(NOISE_TAGS + ["p"] * (source["profile"] == "tables_no_p"))


def content(html, source):
    if html is None:
        return None
    root = parse_cleaned_html(html, source)
    texts = [table.text("\n") for table in root.find("table")]
    lines = root.lines()
    return {
        "first_table": texts[0] if texts else None,
        "page_text": "\n".join(lines),
        "edge_lines": "\n".join(lines[:2] + lines[-1:]),
    }.get(source["profile"], " ".join(texts))


def first_cell(grid):
    return next((cell for row in grid for cell in row), None)


def report(html):
    """Parse a generated report page into its raw date and a list of (table_ix, name, headers, records)."""
    root = parse_html(html).without(["script", "style"], chart=False)
    tables = []
    for table_ix, table in list(enumerate(root.find("table")))[3:]:
        rows = table.own("tr")
        if len(rows) >= 2 and rows[0].own("th"):
            headers = [cell.text() for cell in rows[1].own("th")]
            records = [[cell.text() for cell in row.own("td")] for row in rows[2:]]
            if max(map(len, records), default=0) == len(headers):
                tables.append((table_ix, rows[0].own("th")[0].text(), headers, records))
    return (
        next(
            (
                "".join(link.pieces()).strip()
                for link in root.find("a")
                if link.nearest("table")
            ),
            None,
        ),
        tables,
    )


def join_pages_to_sources(data):
    sources = {source["spider"]: source for source in data.rows("source_routes")}
    sorted_pages = sorted(
        data.rows("page_captures"),
        key=lambda page: (page["fetched_at"], page["capture_id"]),
    )
    return [
        (page, sources[page["spider"]])
        for page in sorted_pages
        if page["spider"] in sources
    ]


def get_cleaned_pages(data):
    pairs = [
        pair
        for pair in join_pages_to_sources(data)
        if pair[1]["profile"] not in (None, "named_tables")
    ]
    return [(page, source, content(page["html"], source)) for page, source in pairs]


def all_tables(data):
    for page in data.rows("page_captures"):
        for table_ix, table in enumerate(
            parse_html(page["html"]).without(NOISE_TAGS).find("table")
        ):
            yield page, table_ix, table


def page_text_lines(data):
    for page in data.rows("page_captures"):
        for line_ix, line in enumerate(
            parse_html(page["html"]).without(NOISE_TAGS).lines()
        ):
            yield page["capture_id"], line_ix, line


def clean_pages(data):
    return [
        (page["capture_id"], page["spider"], source["profile"], text)
        for page, source, text in get_cleaned_pages(data)
    ]


def html_table_cells(data):
    for page, table_ix, table in all_tables(data):
        for row_ix, row in enumerate(table.own("tr")):
            for col_ix, cell in enumerate(row.own("td", "th")):
                yield page[
                    "capture_id"
                ], table_ix, row_ix, col_ix, cell.name == "th", cell.text()


def table_listings(data):
    for page, table_ix, table in all_tables(data):
        for listing in values.extract_listings(first_cell(table.grid()), table.grid()):
            yield page["capture_id"], table_ix, *listing


def trim_table_rows(data):
    for page, table_ix, table in all_tables(data):
        rows = list(enumerate(table.grid()))
        for n_head in (25, 5):
            for row_ix, cells in rows[:n_head] + rows[n_head:][-5:]:
                yield page["capture_id"], table_ix, n_head, row_ix, len(rows), cells


def named_table_records(data):
    for page, source in join_pages_to_sources(data):
        raw_date, tables = (
            report(page["html"]) if source["profile"] == "named_tables" else (None, [])
        )
        for table_ix, name, headers, records in tables:
            for row_ix, record in enumerate(records, start=2):
                for col_ix, (header, cell) in enumerate(
                    zip(headers, record + [None] * len(headers))
                ):
                    yield page[
                        "capture_id"
                    ], table_ix, row_ix, col_ix, name, header, cell, raw_date, values.date(
                        raw_date
                    )


def locator_markup(data):
    def serialize(node):
        if isinstance(node, str):
            return node
        attributes = "".join(
            f' {name}="{value or ""}"'
            for name, value in reversed(node.attributes.items())
        )
        end_tag = "" if node.name in VOID_ELEMENTS else f"</{node.name}>"
        return f"<{node.name}{attributes}>{''.join(map(serialize, node.children))}{end_tag}"

    for page in data.rows("page_captures"):
        if page["html"] is not None:
            root = (
                parse_html(page["html"])
                .without(NOISE_TAGS + ["em", "strong"])
                .shortened(5)
            )
            markup = re.sub(
                "[\n\t]", "", "".join(map(serialize, root.children))
            ).strip()
            controls = root.find("a", "button", "input", "select")
            yield page["capture_id"], markup, len(controls), len(
                root.find("tr")
            ), " ".join(root.lines())


def chunks(text, budget=5800, count_tokens=values.n_tokens):
    lines = text.split("\n")
    if sum(map(count_tokens, lines)) <= budget:
        return [(sum(map(count_tokens, lines)), text)]
    packed = [(0, "")]
    for line in lines:
        if packed[-1][0] + count_tokens(line) > budget:
            packed.append((0, ""))
        packed[-1] = (packed[-1][0] + count_tokens(line), packed[-1][1] + line)
    return packed


def chunk_pages(data):
    pages = [page for page in data.rows("page_captures") if page["html"] is not None]
    return [
        (page["capture_id"], ix, *chunk)
        for page in pages
        for ix, chunk in enumerate(chunks(page["html"]))
    ]


def latest_report_links(data):
    for page, source in join_pages_to_sources(data):
        if source["channel"] == "download":
            links = [
                link
                for link in parse_html(page["html"]).without(NOISE_TAGS).find("a")
                if "href" in link.attributes
            ]
            labelled = [
                (
                    " ".join(" ".join(link.pieces()).lower().split()),
                    link.attributes["href"],
                )
                for link in links
            ]
            matches = [link for link in labelled if "latest report" in link[0]]
            matches.sort(key=lambda link: link[0] != "latest report")
            yield page["capture_id"], page["url"], (
                urljoin(page["url"], matches[0][1]) if matches else None
            ), len(matches)


def page_changes(data):
    last_seen = {}
    for page, _, text in get_cleaned_pages(data):
        if text:
            previous_id, previous_text, changed_at = last_seen.get(
                (page["spider"], page["url"]), (None, None, None)
            )
            changed_at = changed_at if text == previous_text else page["fetched_at"]
            last_seen[page["spider"], page["url"]] = (
                page["capture_id"],
                text,
                changed_at,
            )
            yield page["capture_id"], page["spider"], page[
                "url"
            ], previous_id, text != previous_text, changed_at


def table_layout_drift(data):
    last_seen = {}
    for page, source in join_pages_to_sources(data):
        tables = report(page["html"])[1] if source["profile"] == "named_tables" else []
        if new_layout := {
            name: headers for _, name, headers, _ in reversed(tables) if headers
        }:
            previous_id, old_layout = last_seen.get(
                (page["spider"], page["url"]), (None, new_layout)
            )
            last_seen[page["spider"], page["url"]] = page["capture_id"], new_layout
            for name in old_layout | new_layout:
                if old_layout.get(name) != new_layout.get(name):
                    drift = (
                        "added"
                        if name not in old_layout
                        else "removed" if name not in new_layout else "changed"
                    )
                    yield page["capture_id"], name, previous_id, drift, old_layout.get(
                        name
                    ), new_layout.get(name)


def cleaning_savings(data):
    token_counts = defaultdict(list)
    for page, _, text in get_cleaned_pages(data):
        token_counts[page["spider"]].append(
            (values.n_tokens(page["html"]), values.n_tokens(text))
        )
    for spider, pairs in token_counts.items():
        raw, clean = zip(*pairs)
        n_over_budget = [
            sum(count > 5800 for count in counts) for counts in (raw, clean)
        ]
        yield spider, len(pairs), sum(raw), sum(clean), *n_over_budget, (
            sum(clean) / sum(raw) if sum(raw) else None
        )


def stream_page_prices(data):
    pages = {page["capture_id"]: page for page in data.rows("page_captures")}
    history = defaultdict(list)
    for capture_id, *position, key, date, prices in table_listings(data):
        page = pages[capture_id]
        history[page["spider"], page["url"], key, date].append(
            (page["fetched_at"], capture_id, position, prices)
        )
    return [
        (*listing, max(versions)[3], max(versions)[1], min(versions)[0])
        for listing, versions in history.items()
    ]


def split_table_into_chunks(grid, budget=5800, count_tokens=values.n_tokens):
    """Return (data row count, token count, text) for each chunk, repeating the header rows in every chunk."""
    rows = [row for row in grid if row]
    n_header = next(
        (n + 1 for n, row in enumerate(rows) if sum(map(bool, row)) >= 2), 0
    )
    lines = [(" | ".join(row), count_tokens(" | ".join(row))) for row in rows]
    parts = [lines[:n_header]] if lines else []
    for line in lines[n_header:]:
        if (
            len(parts[-1]) > n_header
            and sum(tokens for _, tokens in [*parts[-1], line]) > budget
        ):
            parts.append(lines[:n_header])
        parts[-1].append(line)
    return [
        (len(texts) - n_header, sum(tokens), "\n".join(texts))
        for texts, tokens in (zip(*part) for part in parts)
    ]


def table_chunks(data):
    for page in data.rows("page_captures"):
        for table_ix, table in enumerate(
            parse_html(page["html"]).without(NOISE_TAGS).find("table")
        ):
            for chunk_ix, chunk in enumerate(split_table_into_chunks(table.grid())):
                yield page["capture_id"], table_ix, chunk_ix, *chunk
