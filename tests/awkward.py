"""A small dataset of mostly edge-case rows. All data is synthetic, including sign-in codes and corrupt content.

Values are drawn from small pools, so ties, duplicates and near matches are common.
"""

import csv
import io
import json
import random

from tests.support import march_timestamp, make_mime_message, make_pdf, make_workbook

DATES = [
    "2025-03-07",
    "3/7/2025",
    "7-MAR-2025",
    "March 10, 2025",
    "10 mar 2025",
    "2025/3/11",
    "2025-3-12 08:00",
    "13-March-2025",
]
DATES += [
    "2025-03-14T23:59:00-08:00",
    "\xa02025-03-08\t",
    "Mar 17, 2025",
    "3/18/2025",
    "2025-03-21",
    "May 1, 2024",
]
BAD_DATES = [
    None,
    "",
    "Friday",
    "Mar 7",
    "2/30/2025",
    "2025-13-01",
    "3/7/25",
    "Sept 7, 2025",
    "2025-03-07x",
    "Maril 7, 2025",
]
PRICES = [
    "1.5",
    "1.5",
    "1.5",
    "2",
    " $1,204.50\xa0",
    "-0.25",
    "0",
    "",
    "-",
    "n/a",
    "1.",
    "1e3",
    "2 - 3",
]
TABLES = ["North Cuts", "north-cuts", "North Prime Cuts", "Côte Bids"]
PRODUCTS = [
    "Loin 5 lb",
    "LOIN, 5 LB",
    "Loin 5 lb FZN",
    "Loin 6 lb",
    "Rib 5 lb",
    "Used Cooking Oil Valdoré",
    "HFCS 42",
]
PRODUCTS += [" ".join(f"w{n}" for n in range(size)) for size in (44, 47)]
PERIODS = ["Daily", " daily\xa0", "Weekly", ""]
FILENAMES = [
    "loin (café).xlsx",
    "Corn Syrup.XLSX",
    "rib.5.csv",
    "../north.txt",
    "notes.pdf",
    "cuts",
]
CATEGORIES = ["Fats", "Fats-Abroad", "fats", "Meat"]

# Each entry is (spider, channel, unit_by, profile).
SOURCES = [
    ("feed_old", "page", "url", "all_tables"),
    ("feed", "rows", "url", None),
    ("coded_feed", "rows", "code", None),
    ("mart", "page", "url", "named_tables"),
    ("paper", "page", "all", "first_table"),
    ("poultry", "page", "url", "page_text"),
    ("softs", "page", "code", "all_tables"),
    ("guide", "page", "category", "tables_no_p"),
    ("stats", "page", "url", "edge_lines"),
    ("bulletin", "download", "url", None),
    ("dairy_mill", "mail", "file", "sheet_ends"),
    ("dairy", "mail", "all", "sheet_ends"),
    ("tropic", "mail", "all", "sheet_edges"),
    ("silent", "mail", "all", None),
    ("strange", "page", "week", "sheet_ends"),
]

HTML_FRAGMENTS = """<table>|</table>|<tr>|</tr>|<td>|</td>|<TH>|</th>|<tr><td>x</td></tr>|<b>|</b>|<p>|</p>|<em>|</em>|<br>|</br>
|<div id="full-chart-content">|<div>|</div>|<span/>|</span>|<center>|</center>|<img alt="a > b">|<input disabled>
|<!-- <td> -->|<script>"</table>"</script>|<a href="../a/./b.pdf?x=1&amp;y">|<a href=//other.example/c>|<a>|</a>
|Latest&nbsp; Report|latest report (old)|1 < 2|&amp;lt;|one\rtwo\n three|\t|🌧|<button>Go</button>""".split(
    "|"
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    table_names = "source_routes category_rules watchlist index_meta scrape_matchings price_rows page_captures downloads"
    return {
        name: list(getattr(generator, name)())
        for name in f"{table_names} pdf_elements mail_messages model_replies match_reviews".split()
    }


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.series = {f"XA{n}": SOURCES[n % len(SOURCES)][0] for n in range(300)}

    def one(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.88 else self.one(*edge_cases)

    def times(self, *counts):
        return range(self.one(*counts))

    def date(self):
        return self.mostly(self.one(*DATES), *BAD_DATES)

    def instant(self):
        return march_timestamp(
            self.one(20, 21, 24),
            *self.one(
                (0,), (0, 10), (0, 20, 0.000001), (0, 25, 0.5), (23, 59, 59.999999)
            ),
        )

    def url(self, spider):
        suffixes = {
            "guide": CATEGORIES,
            "paper": [""],
            "mart": ["1", "2", "3", "4.pdf?x"],
        }.get(spider, ["1", "2", "3"])
        return f"https://{spider}.example/r/{self.one(*suffixes)}"

    def source_routes(self):
        for i, (spider, channel, unit_by, profile) in enumerate(SOURCES):
            yield {
                "spider": spider,
                "route_ord": i,
                "channel": channel,
                "unit_by": unit_by,
                "profile": profile,
                "trim_rows": spider in ("softs", "poultry", "stats"),
                "base_url": (
                    None if channel == "mail" else f"https://{spider}.example/r/"
                ),
                "mail_term": {
                    "dairy_mill": "Müll",
                    "feed": "two words",
                    "mart": None,
                }.get(spider, spider.upper()),
                "steps": self.one([], ["open", "click", "open", "extract"]),
            }

    def category_rules(self):
        rules = [
            ("Used-Cooking oil", "Fats", "Fats-Abroad"),
            ("oil", "Oils", None),
            ("lb fzn", "Ice", None),
            ("?", "None", None),
        ]
        rules += [
            ("loin", "Meat", None),
            ("oil used", "Never", None),
            ("ri", "Never", None),
            ("VALDORÉ", None, None),
        ]
        for i, (keyword, category, abroad_category) in enumerate(rules):
            yield {
                "rule_no": i,
                "keyword": keyword,
                "category": category,
                "abroad_category": abroad_category,
            }

    def watchlist(self):
        codes = [
            *self.series,
            *self.random.choices(list(self.series)[:30], k=30),
            "ZZ1",
            "ZZ1",
        ]
        for i, sic in enumerate(codes):
            spider = self.series.get(sic, "feed")
            yield {
                "line_no": 1000 - 7 * i,
                "sic": self.mostly(
                    sic, f" {sic}\r\n", sic.lower(), None, " ", 'a,"b"\\\r\nc\rd'
                ),
                "spider": self.mostly(
                    spider,
                    f"{spider.upper()}\xa0",
                    "nan",
                    None,
                    "",
                    "a",
                    "mill",
                    "unknown",
                ),
                "end_date": self.date(),
                "price_frequency": self.one(*PERIODS, None),
                "note": self.one(None, 'said "no",\ntwice'),
            }

    def index_meta(self):
        codes = list(self.series)[3:] + [f"XB{n}" for n in range(40)]
        for code in codes:
            spider = self.series.get(code, "none")
            series_no = int(code[2:])
            components = [
                f"XB{series_no + 1}",
                f"XA{series_no + 3}",
                self.mostly(f"XA{2 * series_no + 3}", "QQ1", f"XB{series_no // 2}"),
            ]
            weighted_terms = [
                self.one("", "0.1*", "3*") + self.one(*components)
                for _ in self.times(1, 2, 4)
            ]
            formula = self.one(" + ", " - ").join(weighted_terms)
            yield {
                "index_code": code,
                "specification": (
                    "Bundle of"
                    if "B" in code
                    else self.mostly('Loin "A",\nß', None, "Chard Bundles", "Bundle ")
                ),
                "price_update_url": self.mostly(self.url(spider), None),
                "last_index_price": self.mostly(
                    self.one(1.5, 2.0),
                    0.1 + 0.2,
                    0.0,
                    None,
                    float("inf"),
                    float("nan"),
                    -5e-324,
                ),
                "index_price_end_date": self.date(),
                "index_calculation": self.mostly(
                    formula, None, f"{formula} +", f"- {formula}", f"{formula}\n"
                ),
                "index_provider_code": self.one(
                    "1", "Comcode: 2", "Comcode: Comcode: 3", None
                ),
                "delivery_point": self.mostly(" Dock ", None),
                "index_provider_id": self.one(None, {"name": None}, {"name": "Desk"}),
            }

    def description(self):
        fields = [
            self.mostly(self.one(*TABLES), ""),
            self.one(*PRODUCTS),
            self.one("", "", *PERIODS),
        ]
        return self.mostly(
            "\t".join([f"r{self.random.randrange(3)}", *fields])
            + self.mostly("", " extra"),
            None,
            "",
            "no tab",
            "r\t?",
        )

    def scrape_matchings(self):
        for i, sic in enumerate(list(self.series)[6:] * 2 + ["ZZ2"]):
            yield {
                "matching_id": i,
                "index_details_id": self.mostly(
                    {"index_code": sic}, None, {"index_code": None}
                ),
                "scrape_details_id": self.mostly(
                    {"description": self.description()}, None
                ),
                "chain_index": self.one(None, -1, 0, 0, 5),
            }

    def price_rows(self):
        for i in range(2500):
            spider = self.one("feed", "feed", "coded_feed")
            use_fixed_price = self.random.random() < 0.7
            columns = "top_third bottom_third mostly_high mostly_low high low wtd_avg price_range".split()
            row = {
                "row_id": i * 7919 % 2503,
                "spider": spider,
                "report_url": self.url(spider),
                "table_name": self.mostly(self.one(*TABLES), None),
                "product": self.mostly(self.one(*PRODUCTS), None, "--", "Cuts"),
                "frequency": self.one(*PERIODS, None),
                "report_date": self.date(),
                **(
                    {"wtd_avg": "1.5"}
                    if use_fixed_price
                    else {name: self.one(*PRICES, None) for name in columns}
                ),
                "landed_at": self.instant(),
            }
            yield from [row] * self.mostly(1, 2, 3)

    def grid(self):
        value_columns = self.random.sample(
            ["High", "low", "Wtd Avg", "WTD_AVG", "Top Third", "Bottom Third", "Table"],
            4,
        )
        header = self.one(
            ["Item", "Period", "Date", *value_columns],
            ["ITEM", *self.random.sample(DATES, 3)],
            ["Date", *self.random.sample(PRODUCTS, 6)],
        )
        cell_factories = {
            "item": lambda: self.one(*PRODUCTS),
            "period": lambda: self.one(*PERIODS),
            "table": lambda: self.one(*TABLES, ""),
        }
        cell_factories["date"] = lambda: self.date() or ""
        rows = [
            [
                cell_factories.get(name.lower(), lambda: self.one(*PRICES))()
                for name in header
            ]
            for _ in self.times(0, 4, 13, 14, 24, 29, 40)
        ]
        return [header, *(self.mostly(row, row[:2], row[:1], []) for row in rows)]

    def html_table(self):
        def render_cell(text, tag):
            inner_html = self.mostly(
                text,
                f"\n{text}<i>*</i>",
                f"<span>{text[:1]}</span> {text[1:]}",
                f"{text}<p>firm</p>",
            )
            return f"<{tag}>{inner_html}</{tag}>"

        rows = [[self.one(*TABLES)], *self.grid()]
        html_rows = [
            "".join(render_cell(text, "th" if ix < 2 else "td") for text in row)
            for ix, row in enumerate(rows)
        ]
        body = "\n".join(
            self.mostly(
                f"<tr>{row}</tr>", f"<tr>{row}</tr>", f"<font><tr>{row}</tr></font>"
            )
            for row in html_rows
        )
        return f"<table><caption>Prices</caption><tbody>{body}</tbody></table>"

    def html(self, spider):
        malformed_html = "".join(
            self.random.choices(HTML_FRAGMENTS, k=self.one(3, 40, 120))
        )
        if spider == "stats":
            lines = [
                "Date,"
                + ",".join(
                    f"{table} {product.replace(',', '')}"
                    for table in TABLES
                    for product in PRODUCTS
                )
            ]
            lines += [
                ",".join([self.date() or "", *self.random.choices(PRICES, k=36)])
                for _ in self.times(0, 1, 2, 9)
            ]
            return "<pre>" + "\r\n".join(lines)
        navigation = (
            f"<table></table><table><tr><td><a> {self.date()}</a></table><table></table>"
            * (spider == "mart")
        )
        page = navigation + "".join(self.html_table() for _ in self.times(3, 5))
        return self.one(page, page, page + malformed_html, malformed_html)

    def page_captures(self):
        spiders = [
            source[0] for source in SOURCES if source[1] in ("page", "download")
        ] + ["unknown"]
        for i in range(140):
            spider = spiders[i % len(spiders)]
            html = self.mostly(
                self.html(spider),
                None,
                "",
                "x " * 6000 + "\n\ny",
                "<table>" + "<tr><td>open" * 33,
            )
            yield {
                "capture_id": i,
                "spider": spider,
                "url": self.url(spider),
                "fetched_at": self.instant(),
                "html": html,
            }

    def bar_text(self):
        tables = [
            "\r\n".join([self.one(*TABLES), *map(" | ".join, self.grid())])
            for _ in range(3)
        ]
        return "\n".join(tables)

    def file(self, filename):
        if filename.lower().endswith("xlsx"):
            sheets = {
                table: [[], [None, "title"], *self.grid()] for table in TABLES[1:]
            }
            content = make_workbook(
                {
                    "blank": [],
                    **sheets,
                    "lone": [[1.25], [" a "]],
                    "wide": [["a"], *[[]] * 16, [None] * 27 + [7, 8]],
                }
            )
        elif filename.endswith("csv"):
            buffer = io.StringIO()
            csv.writer(buffer).writerows([*self.grid(), ['Note: "nominal",\nsee desk']])
            content = buffer.getvalue().encode(self.one("utf-8", "utf-8-sig"))
        elif filename.endswith("pdf"):
            text_ops = [
                f"/F1 {7 if '|' in line else 14} Tf ({line}) Tj T*"
                for line in self.bar_text().splitlines()
            ]
            pages = [
                "\n".join(["BT 9 TL", *ops, "/F1 7 Tf (Page 1) Tj ET"])
                for ops in (text_ops[:9], text_ops[9:])
            ]
            content = make_pdf(*(page.encode("cp1252") for page in pages))
        else:
            content = self.bar_text().encode("utf-8-sig")
        return self.mostly(
            content, b"", content[: len(content) // 2], b"\xff" + content[:99]
        )

    def downloads(self):
        for i in range(120):
            spider = self.one("bulletin", "bulletin", "mart")
            filename = self.one(*FILENAMES)
            yield {
                "file_id": i - 5,
                "spider": spider,
                "url": self.url(spider),
                "filename": self.mostly(filename, f"_{filename}", "x" * 300 + filename),
                "fetched_at": self.one(
                    march_timestamp(20),
                    march_timestamp(21, 23, 59),
                    march_timestamp(22),
                    march_timestamp(22),
                ),
                "content": self.mostly(self.file(filename), None),
            }

    def pdf_elements(self):
        for file_id in range(-5, 100):
            for element_no in self.random.sample(range(40), self.one(0, 3, 9)):
                filler_text = "🌧" + " x" * self.one(5, 900, 999, 1899, 1900, 2000, 4200)
                text = self.one(
                    self.bar_text(),
                    filler_text,
                    filler_text,
                    None,
                    "\xa0",
                    "Date | Rib 5 lb",
                    "2025-03-25 | 9",
                    "North Cuts",
                )
                yield {
                    "file_id": file_id,
                    "element_no": element_no,
                    "kind": self.one("Title", "Text", "Table", None),
                    "text": text,
                }

    def mail_messages(self):
        mime_types = {
            "csv": ["text/csv"],
            "txt": ["text/plain"],
            "pdf": ["application/pdf"],
            "uts": ["image/png"],
        }
        for i in range(50):
            term = self.one(
                "müll", "Dairy", "tropic", "softs", "paper", "stats", "dairyman"
            )
            filenames = self.random.choices(
                FILENAMES,
                k=(
                    self.mostly(6, 0)
                    if term in ("müll", "Dairy", "tropic")
                    else self.one(0, 1)
                ),
            )
            attachments = [
                (
                    self.mostly(name, None),
                    self.file(name),
                    *self.mostly(mime_types.get(name[-3:], []), ["text/csv"], []),
                )
                for name in filenames
            ]
            code = self.one("code 012345.", "é123456 1234567 654321", "_123456", "none")
            subject, body, sender = self.one(
                (f"Relevé {term} " + "très " * 20 + "bien", code, "a@b.example"),
                (None, f"{code} ({term})", "A@B.example"),
                ("", code, f"{term} Desk <desk@b.example>"),
            )
            raw = make_mime_message(
                subject,
                body,
                attachments,
                sender,
                self.one("utf-8", "iso-8859-1"),
                self.one(True, False),
            )
            yield {
                "message_id": i * 13 % 53,
                "received_at": self.instant(),
                "raw": self.mostly(raw, None, b"", b"\x00\xff dairy"),
            }

    def reply_body(self, task, requested_sics):
        if task == "locator":
            return {
                "button_xpath": self.one(
                    "//a[@id='go']",
                    "//b[@id='go']",
                    "//🌧",
                    "",
                    "Element not found",
                    None,
                    7,
                )
            }
        entries = []
        for sic in requested_sics + self.mostly(
            [], requested_sics[:1], ["ZZ9"], [" XA1"]
        ):
            if task == "prices":
                prices = self.one(
                    [1.5],
                    [2],
                    ["1.5"],
                    [1, "2.0"],
                    [0],
                    [],
                    [1, 2, 3],
                    [0.1, 0.5],
                    [1.5e3],
                    [0.30000000000000004],
                )
                entries.append(
                    {
                        "sic": sic,
                        "most_recent_price": prices,
                        "price_date": self.date() or "Friday",
                        "x": None,
                    }
                )
            else:
                entries.append(
                    {
                        "sic": sic,
                        task: self.mostly(
                            self.one(
                                *(CATEGORIES if task == "category" else FILENAMES)
                            ),
                            None,
                            7,
                        ),
                    }
                )
        invalid_overrides = [
            {"sic": 7},
            {"price_date": None},
            *(
                {"most_recent_price": value}
                for value in (7, [True], ["1e3"], [None], [[1]], "[1]")
            ),
        ]
        entries += self.mostly(
            [],
            [None],
            ["text"],
            *([{**entries[0], **override}] for override in invalid_overrides),
        )
        return (
            {"items": entries}
            if task == "prices"
            else {self.one("z", "a.b"): entries, "more": []}
        )

    def model_replies(self):
        for i in range(260):
            task = self.one(
                "prices", "prices", "prices", "category", "filename", "locator"
            )
            spider = {"category": "guide", "filename": "dairy_mill"}.get(
                task, self.one(*SOURCES)[0]
            )
            requested_sics = self.random.sample(
                [sic for sic, source in self.series.items() if source == spider],
                self.one(1, 6),
            )
            body = json.dumps(
                self.reply_body(task, requested_sics), indent=self.one(None, 1)
            )
            malformed_bodies = [
                None,
                "",
                "{}",
                "null",
                f"[{body}]",
                body[:-1],
                f"```{body}```",
                f"{body} Done.",
                f"{body},1]",
                body.replace('"', "'"),
            ]
            yield {
                "reply_id": i,
                "task": task,
                "spider": self.mostly(spider, "feed"),
                "capture_id": self.one(None, 999, *range(6)),
                "replied_at": self.instant(),
                "asked": self.mostly(
                    [self.one("go 🌧", "")] if task == "locator" else requested_sics,
                    None,
                    [],
                    [None, *requested_sics],
                ),
                "body": self.mostly(
                    self.mostly(body, *malformed_bodies),
                    f"\n{body} ",
                    '{"items": []}',
                    '{"n": 1, ' + body[1:],
                ),
            }

    def match_reviews(self):
        for i in range(60):
            product = self.one(*PRODUCTS, None)
            spec = self.one(product, self.one(*PRODUCTS))
            yield {
                "review_id": i - 10,
                "extract_spec": spec,
                "product": product,
                "is_match": self.mostly(spec == product, None, True),
            }
