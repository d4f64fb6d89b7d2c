"""All pages here, including their ads and comments, are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from priceproof.llm.main_text import extract_article_paragraphs, extract_main_text
from priceproof.llm.queries import page_articles
from tests.llm.support import create_df, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows

FIRST_PARAGRAPH = "The harvest came early, the barns were full, and prices fell for the third week in a row at inland markets."
SECOND_PARAGRAPH = "Millers bought little, traders waited, and only the export desks, short of cargo, bid for prompt wheat."
THIRD_PARAGRAPH = "By Friday, with rain on the way, the mood had turned again."
PARAGRAPHS_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
ARTICLE_HTML = f"<h1>Wheat</h1>{PARAGRAPHS_HTML}"
COMMENTS_HTML = (
    "<p>" + "I disagree, strongly, with all of this, and here is why. " * 20 + "</p>"
)
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/">A section of the site, with a long name</a>' * 30
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>",
    "named": f'<div id="menu">{LINKS_HTML}</div><div class="post">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML * 3}</div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved, 2025.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine</table>",
    "bare": f"<head><title>Site</title><body>{ARTICLE_HTML}<footer>{COMMENTS_HTML}</footer>",
    "siblings": f"<h1>Wheat</h1><div class=x><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Buy</div><div class=x><p>{THIRD_PARAGRAPH}</div>",
    "sections": f"<article><h1>Wheat</h1><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><div>{THIRD_PARAGRAPH}</div></article><p>Bye",
    "inner furniture": f"""<main><article><header><h1>Wheat</h1><p>By staff</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="adSlot">Buy</div><p class="cookie-notice">We use cookies<p>{SECOND_PARAGRAPH}<span class="ad">Buy</span></p>
        {LINKS_HTML}<form>Join us<input></form><p hidden>Later</p><p>{THIRD_PARAGRAPH}</p><script>x = "</p>"</script>
        <section class="comments"><article>{COMMENTS_HTML}</article></section></article></main>""",
    "id from a heading": f'<main><section id="the-menu-of-wheat">{ARTICLE_HTML}</section></main>',
    "form around all": f'<form id="page"><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "misleading wrapper": f'<body class="menu-open"><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div>',
    "comments by heading": f"<div><div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><div>{COMMENTS_HTML}</div>{COMMENTS_HTML}</div></div>",
    "reply box by heading": f"<article>{ARTICLE_HTML}<section><h2>Leave a reply</h2>{COMMENTS_HTML}</section></article>",
    "pointers by heading": f"<article>{ARTICLE_HTML}<div><h3>Read more</h3><p><a href=/a>Barley</a> is dear</div></article>",
    "remarks beside": f'<div class="post">{ARTICLE_HTML}</div><div class="discussion">{COMMENTS_HTML}</div>',
    "names in one word": f"<div>{ARTICLE_HTML}</div><ol class=commentlist><li>{COMMENTS_HTML}</ol><div id=rightsidebar>{COMMENTS_HTML}",
    "not read out": f'<article>{ARTICLE_HTML}<div aria-hidden="true">Close</div><span class="share">Share</span></article>',
    "behind a dialog": f'<div aria-hidden="true"><main>{ARTICLE_HTML}</main></div><dialog>{COMMENTS_HTML}</dialog>',
    "header in main": f"<header><h1>Site</h1></header><main><header><h1>Wheat</h1></header>{PARAGRAPHS_HTML}</main>",
    "header of an entry": f"<div><div class=entry-header><h1>Wheat</h1>By staff</div><div class=text>{PARAGRAPHS_HTML}</div>",
    "header in layers": f"<article><header><div><h1>Wheat</h1></div><nav><h2>Jump</h2></nav></header>{PARAGRAPHS_HTML}</article>",
    "header of the site": f"<div class=content><div class=main-header><h1>Site</h1></div>{ARTICLE_HTML}</div>",
    "header row": f"<article><table><tr class=header><th>Wheat</th></tr></table>{PARAGRAPHS_HTML}</article>",
    "heading of an advert": f'<article><h1 id="ad">Wheat</h1><h4 class="ad-label">Advertisement</h4>{PARAGRAPHS_HTML}</article>',
    "open items": f"<article><h1>Wheat</h1><ul><li>{FIRST_PARAGRAPH}<li class=ad><p>Buy<li>{SECOND_PARAGRAPH}</ul><p hidden>x<p>{THIRD_PARAGRAPH}",
    "open terms": f"<article><h1>Wheat</h1><dl><dt class=ad>Buy<dd>{FIRST_PARAGRAPH}<dt>{SECOND_PARAGRAPH}<dd>{THIRD_PARAGRAPH}</dl></article>",
    "open rows": f"<article><h1>Wheat</h1><table><tr class=ad><td>Buy<tr><td>{FIRST_PARAGRAPH}<th>{SECOND_PARAGRAPH}<tr><td>{THIRD_PARAGRAPH}",
}


def test_extracts_articles_from_corpus(spark, corpus):
    expected = []
    for page in read_table_rows(corpus, "pages"):
        markup = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_articles(spark, str(corpus)), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_paragraphs(LAYOUTS[layout]) == [
        "Wheat",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "paragraphs",
    [
        ["Wheat fell, and barley too."],
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        [THIRD_PARAGRAPH] * 15,
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "frame_of_page",
    [
        '<div class="content-sidebar-wrap">{title}{text}<div class="sidebar">{chatter}</div></div>',
        '<div class="widget Blog"><div class="post">{title}{text}</div></div><div class="widget HTML">{chatter}</div>',
        '<form id="page"><div>{links}</div><div>{title}{text}</div><div id="comments">{chatter}</div></form>',
        '<article>{title}<div class="elementor-widget"><div class="elementor-widget-container">{text}</article>',
        '<article>{title}<div class="widget">{text}</div><div class="social-links">Follow us</div></article>',
        '<article class="story social">{title}{text}</article>',
        '<article>{title}<section id="related-work">{text}</section><div class="related-posts">Rye</div></article>',
    ],
)
def test_keeps_article_of_any_length_inside_boilerplate_like_wrapper(
    frame_of_page, heading, paragraphs
):
    text = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = frame_of_page.format(
        title=f"<{heading}>Wheat</{heading}>",
        text=text,
        chatter=COMMENTS_HTML,
        links=LINKS_HTML,
    )
    assert extract_article_paragraphs(
        f"<body>{page}<div>All rights reserved.</div>"
    ) == ["Wheat", *paragraphs]


def test_keeps_linked_content_and_sections_with_boilerplate_like_ids():
    page = f"""<article><h1><a href="/">Wheat <em>falls</em> again</a></h1>{PARAGRAPHS_HTML}
        <p><a href=a>Winter wheat</a>, <a href=b>malting barley</a> and <a href=c>yellow maize</a> fell.</p>
        <table><tr><td><a href=a>Wheat</a></td><td><a href=b>Report</a></td></tr></table>
        <section id="social-impact"><p>Bread is cheap</p></section><section id="informed-consent">Asked</section>
        <div class="fancy-sharing"><a href=a>Tell a friend</a></div><p><a href=a>Home</a> | <a href=b>Top</a>"""
    title = "Wheat falls again"
    sentence = "Winter wheat, malting barley and yellow maize fell."
    expected = [
        title,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
        sentence,
        "Wheat",
        "Report",
        "Bread is cheap",
        "Asked",
    ]
    assert extract_article_paragraphs(page) == expected


def test_empty_article_does_not_fall_back_to_boilerplate():
    boilerplate = f"<header><h1>Site</h1><p>News</p></header><div class=ad>Buy</div><div class=sidebar>{COMMENTS_HTML}</div>"
    assert extract_article_paragraphs(f"{boilerplate}<article></article>") == []


def test_preserves_all_article_text():
    page = """<article><p>Ok</p><p>un<b>broken</b> &lt;p&gt;&#233;&amp;amp;<br>next\n\t line</p>
        <p><a href="/a">One link</a></p><ul><li>x<li>y</ul>
        <table><tr><td>1</td><td>2</td></tr></table><p>Ok</article>"""
    assert extract_article_paragraphs(page) == [
        "Ok",
        "unbroken <p>é&amp; next line",
        "One link",
        "x",
        "y",
        "1",
        "2",
        "Ok",
    ]


def test_keeps_content_that_resembles_boilerplate():
    page = """<article class="post comments-open"><h1>Comments</h1><div id="discussion"><p>Yields rose</p>
        <h2>No comment</h2><pre>x <span class="comment"># one</span></pre></div><p class="commentary">So</article>"""
    assert extract_article_paragraphs(page) == [
        "Comments",
        "Yields rose",
        "No comment",
        "x # one",
        "So",
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                "<[^>]*>|[^<]+",
                "".join(LAYOUTS.values()).replace(LINKS_HTML, "<li><a href>"),
            )
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_paragraphs(tokens):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_article_paragraphs("".join(tokens))
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><footer>{COMMENTS_HTML}</footer>", ""),
        ("plain text", "plain text"),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000}; cut <a hre", "� cut"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{THIRD_PARAGRAPH}" * 20_000, " ".join([THIRD_PARAGRAPH] * 20_000)),
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, [(None, page) for page, _ in cases], "page_id long, html string"
        )
    )
    assert_same_rows(
        extract_main_text(pages_df.withColumn("text", lit(1))).select("html", "text"),
        cases,
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
