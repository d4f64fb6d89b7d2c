"""A lenient HTML parser that converts a captured page into arrays for processing in Spark.

Spark's XML functions fail on real-world HTML, so this step runs in Python. It only matches tags and
drops the elements that the caller specifies. Lines, tables, links and prices are derived in ``operators``.
"""

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import lit

from priceproof.functions.python_values import per_value
from priceproof.functions.text import WHITE_SPACE

# Spark types of the extractable page parts. A piece is a text node: the text between two tags or comments.
PAGE_PART_TYPES = {
    "pieces": "array<string>",
    "tables": """array<struct<
        first_piece: int, n_pieces: int, rows: array<array<string>>, is_header: array<array<boolean>>>>""",
    "links": "array<struct<href: string, pieces: array<string>, in_table: boolean>>",
    "controls": "array<struct<tag: string, id: string, name: string, pieces: array<string>>>",
    "tags": "array<string>",
    "markup": "string",
}

# Interactive elements.
CONTROL_TAGS = ("a", "button", "input", "select")

# Number of trailing rows that a truncated table always keeps.
TAIL_ROWS = 5

# The HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*"""
_MARKUP_RE = re.compile(
    rf"""<(?: td>([^<]*+(?:</td><td>[^<]*+(?=</td>))*+)</td(?=>)
            | ( (?i:script(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</script(?=[\s/>])[^>]*|\Z))
              | (?i:style(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</style(?=[\s/>])[^>]*|\Z)) )
            | (/?[A-Za-z][^\s/>]*)({_ATTRIBUTES_PATTERN})
            | !--.*?(?:--(?=>)|\Z)
            | [!?/][^>]* )(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_SCRIPT_STYLE_RE = re.compile(
    rf"(?ais)(\w+)({_ATTRIBUTES_PATTERN})>?(.*?)(?:</\1(?![^\s/])[^>]*)?"
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TERMINATED_ENTITY_RE = re.compile(r"&#?\w+;")
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#([0-9]{9,})")

# Splitting a page eagerly is faster, but the tokens use several times as much memory as the page.
_MAX_EAGER_SPLIT_CHARS = 1 << 18

# Price pages consist mostly of consecutive cells without attributes or markup. Each sequence is one CELLS event.
OPEN, CLOSE, TEXT, CELLS = range(4)
Event = tuple[int, str, str | list[str]]


def read_page(
    html: Column | str,
    parts: Sequence[str],
    excluded_tags: Column | None = None,
    excluded_div_id: str | None = None,
    head_rows: Column | None = None,
    trim_first: bool = True,
) -> Column:
    """Parse HTML into a struct of the requested ``parts`` (see ``PAGE_PART_TYPES``).

    Parse errors are reported in the ``failure`` field. Null HTML returns null.

    Scripts, styles, the elements in the ``excluded_tags`` array and the first ``div`` with the ID
    ``excluded_div_id`` are dropped along with their content. If ``head_rows`` is not null, longer tables
    are truncated to that many leading rows plus their last ``TAIL_ROWS``. With ``trim_first``, tables are
    truncated before elements are dropped.
    """

    def parse_html(
        page: str | None, tags_to_drop: list[str] | None, n_head_rows: int | None
    ) -> dict | None:
        try:
            return (
                None if page is None else extract_parts(page, tags_to_drop, n_head_rows)
            )
        except MemoryError:
            raise
        except Exception as error:
            return {"failure": f"unreadable page: {type(error).__name__}"}

    def extract_parts(
        page: str, tags_to_drop: list[str] | None, n_head_rows: int | None
    ) -> dict:
        events = _tokenize(page)
        if n_head_rows and trim_first:
            events = _truncate_tables(list(events), n_head_rows)
        events = _drop_elements(events, frozenset(tags_to_drop or ()), excluded_div_id)
        if n_head_rows and not trim_first:
            events = _truncate_tables(list(events), n_head_rows)
        return _extract_page_parts(list(events), parts)

    fields = ", ".join(f"{part}: {PAGE_PART_TYPES[part]}" for part in parts)
    options = lit(excluded_tags).cast("array<string>"), lit(head_rows).cast("int")
    return per_value(parse_html, f"struct<{fields}, failure: string>")(html, *options)


def iter_page_events(page: str, with_code: bool = False) -> Iterator[Event]:
    """Yield balanced (OPEN/CLOSE/TEXT, tag name, attributes or text) events. ``with_code`` adds scripts and styles."""
    return _expand_cell_events(_tokenize(page, with_code))


def _expand_cell_events(events: Iterable[Event]) -> Iterator[Event]:
    for event in events:
        if event[0] == CELLS:
            for text in event[2]:
                yield from ((OPEN, "td", ""), (TEXT, "", text), (CLOSE, "td", ""))
        else:
            yield event


def _tokenize(page: str, with_code: bool = False) -> Iterator[Event]:
    """Tokenize a page into events.

    An end tag closes the nearest matching open element and its descendants. Unmatched end tags are ignored.
    """
    tokens = (
        iter(_MARKUP_RE.split(page))
        if len(page) <= _MAX_EAGER_SPLIT_CHARS
        else _split_lazily(page)
    )
    if text := next(tokens):
        yield TEXT, "", unescape(text)
    stack, open_counts = [], {}
    for cells, code, tag, attributes, text in zip(
        tokens, tokens, tokens, tokens, tokens
    ):
        if tag is None:
            if cells is not None:
                cell_texts = cells.split("</td><td>")
                yield CELLS, "", (
                    list(map(unescape, cell_texts)) if "&" in cells else cell_texts
                )
            elif code and with_code:
                name, attributes, source = _SCRIPT_STYLE_RE.fullmatch(code).groups()
                yield OPEN, name.lower(), attributes
                if source:
                    yield TEXT, "", source
                yield CLOSE, name.lower(), ""
        elif tag[0] != "/":
            name = tag.lower()
            yield OPEN, name, attributes
            if name in VOID_ELEMENTS:
                yield CLOSE, name, ""
            else:
                stack.append(name)
                open_counts[name] = open_counts.get(name, 0) + 1
        elif open_counts.get(name := tag[1:].lower()):
            closed_tag = None
            while closed_tag != name:
                closed_tag = stack.pop()
                open_counts[closed_tag] -= 1
                yield CLOSE, closed_tag, ""
        if text:
            yield TEXT, "", unescape(text) if "&" in text else text
    for name in reversed(stack):
        yield CLOSE, name, ""


def _split_lazily(page: str) -> Iterator[str | None]:
    """Lazily yield the same tokens as ``_MARKUP_RE.split``."""
    end = 0
    for match in _MARKUP_RE.finditer(page):
        yield page[end : match.start()]
        yield from match.groups()
        end = match.end()
    yield page[end:]


def unescape(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become the replacement character."""
    if "&#" in text:
        # Python's int() rejects thousands of digits, and eight digits already exceed the Unicode range.
        text = _LONG_NUMERIC_ENTITY_RE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    return entities.unescape(text)


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first value for duplicate names."""
    values = {}
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        values.setdefault(
            name.lower(),
            _TERMINATED_ENTITY_RE.sub(
                lambda match: unescape(match[0]), "".join(value_groups)
            ),
        )
    return values


def _drop_elements(
    events: Iterable[Event], tags_to_drop: frozenset[str], div_id: str | None
) -> Iterator[Event]:
    depth = 0
    for event in events:
        kind, name, attributes = event
        should_drop = name in tags_to_drop
        if (
            name == "div"
            and div_id
            and kind == OPEN
            and parse_attributes(attributes).get("id") == div_id
        ):
            should_drop, div_id = True, None
        if depth or should_drop:
            depth += (kind == OPEN) - (kind == CLOSE)
        else:
            yield event


def _truncate_tables(events: list[Event], n_head_rows: int) -> list[Event]:
    """Keep only the head and tail rows of tables longer than ``n_head_rows``, not counting rows of nested tables."""
    open_tables, row_counts = [], Counter()
    for position, (kind, name, _) in enumerate(events):
        if name == "table":
            open_tables.append(position) if kind == OPEN else open_tables.pop()
        elif name == "tr" and kind == OPEN and open_tables:
            row_counts[open_tables[-1]] += 1
    if max(row_counts.values(), default=0) <= n_head_rows:
        return events

    # Each row of a long table is buffered separately; ``rows`` is None in short tables and outside tables.
    buffer, rows, stack = [], None, []
    for position, event in enumerate(events):
        kind, name, _ = event
        if name == "table" and kind == OPEN:
            buffer.append(event)
            stack.append((buffer, rows))
            buffer, rows = (
                ([], []) if row_counts[position] > n_head_rows else (buffer, None)
            )
        elif name == "table":
            retained_rows = (
                rows[:n_head_rows] + rows[n_head_rows:][-TAIL_ROWS:] if rows else []
            )
            buffer, rows = stack.pop()
            buffer.extend(chain(*retained_rows, [event]))
        elif name != "tr" or rows is None:
            buffer.append(event)
        elif kind == OPEN:
            stack.append((buffer, rows))
            rows.append(buffer := [event])
        else:
            buffer.append(event)
            buffer, rows = stack.pop()
    return buffer


def _extract_page_parts(events: list[Event], parts: Sequence[str]) -> dict:
    parsed_page = _extract_text_and_tables(events)
    if "links" in parts:
        parsed_page["links"] = _extract_links(_expand_cell_events(events))
    if "controls" in parts:
        parsed_page["controls"] = _extract_controls(_expand_cell_events(events))
    if "tags" in parts:
        parsed_page["tags"] = [
            name for kind, name, _ in _expand_cell_events(events) if kind == OPEN
        ]
    if "markup" in parts:
        parsed_page["markup"] = "".join(
            _serialize_event(*event) for event in _expand_cell_events(events)
        )
    return parsed_page


def _extract_text_and_tables(events: list[Event]) -> dict:
    """Extract tables and stripped, non-empty text nodes. Rows belong to the nearest table, cells to the nearest row."""
    pieces = []
    tables = []
    open_tables = []
    open_rows = []
    open_cells = []
    for kind, name, text in events:
        if kind == TEXT:
            if piece := text.strip(WHITE_SPACE):
                pieces.append(piece)
        elif kind == CELLS:
            stripped = [cell.strip(WHITE_SPACE) for cell in text]
            pieces.extend(filter(None, stripped))
            if open_rows:
                open_rows[-1][0].extend(stripped)
                open_rows[-1][1].extend([False] * len(stripped))
        elif (name == "td" or name == "th") and open_rows:
            cells, is_header = open_rows[-1]
            if kind == OPEN:
                open_cells.append((len(cells), len(pieces)))
                cells.append("")
                is_header.append(name == "th")
            else:
                position, first_piece = open_cells.pop()
                cells[position] = "".join(pieces[first_piece:])
        elif name == "tr" and open_tables:
            if kind == OPEN:
                open_rows.append(([], []))
                open_tables[-1]["rows"].append(open_rows[-1][0])
                open_tables[-1]["is_header"].append(open_rows[-1][1])
            else:
                open_rows.pop()
        elif name == "table":
            if kind == OPEN:
                tables.append({"first_piece": len(pieces), "rows": [], "is_header": []})
                open_tables.append(tables[-1])
            else:
                table = open_tables.pop()
                table["n_pieces"] = len(pieces) - table["first_piece"]
    return {"pieces": pieces, "tables": tables}


def _extract_links(events: Iterable[Event]) -> list[tuple]:
    links, open_links, table_depth = [], [], 0
    for kind, name, value in events:
        if kind == TEXT:
            for pieces in open_links:
                pieces.append(value)
        elif name == "table":
            table_depth += 1 if kind == OPEN else -1
        elif name == "a" and kind == OPEN:
            open_links.append([])
            links.append(
                (parse_attributes(value).get("href"), open_links[-1], table_depth > 0)
            )
        elif name == "a":
            open_links.pop()
    return links


def _extract_controls(events: Iterable[Event]) -> list[tuple]:
    controls, open_controls = [], []
    for kind, name, value in events:
        if kind == TEXT and open_controls:
            open_controls[-1].append(value)
        elif kind == OPEN and name in CONTROL_TAGS:
            attributes = parse_attributes(value)
            open_controls.append([])
            controls.append(
                (name, attributes.get("id"), attributes.get("name"), open_controls[-1])
            )
        elif name in CONTROL_TAGS:
            open_controls.pop()
    return controls


def _serialize_event(kind: int, name: str, value: str) -> str:
    if kind == TEXT:
        return value
    if kind == CLOSE:
        return "" if name in VOID_ELEMENTS else f"</{name}>"
    if not value:
        return f"<{name}>"
    pairs = parse_attributes(value).items()
    return (
        "<"
        + name
        + "".join(
            f" {key}='{text}'" if '"' in text else f' {key}="{text}"'
            for key, text in pairs
        )
        + ">"
    )
