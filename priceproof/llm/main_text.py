"""Extract the main article text from a web page by scoring its tree of block elements.

Paragraphs are scored by length and comma count, and scores propagate to ancestor containers with
decreasing weight. A container's score is discounted by its link density. The article consists of the
highest-scoring container and any siblings that continue it.

Blocks whose tag or name suggests boilerplate are also penalized. A block that outscores the rest of the
page despite its penalty is treated as the article's wrapper, regardless of its name or the article's length.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from priceproof.functions.python_values import per_value
from priceproof.sources.html import (
    CLOSE,
    OPEN,
    TEXT,
    Event,
    iter_page_events,
    parse_attributes,
)

# HTML tags grouped by role. All other tags are treated as inline.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl table figure".split()
)
_CONTAINER_TAGS = frozenset("html body main article section div center td form".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_MINOR_BLOCK_TAGS = frozenset(
    "li dt dd tr th caption figcaption address details summary fieldset legend hr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _MINOR_BLOCK_TAGS
_IGNORED_TAGS = frozenset(
    "title noscript template iframe object svg canvas audio video button select textarea".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that identify adverts, other boilerplate, or the article.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
# Page layout keywords, which can also appear in the name of an article wrapper.
_LAYOUT_WORDS = frozenset("nav header footer sidebar".split())
# Keywords that can also refer to a topic or a component of the article.
_AMBIGUOUS_WORDS = frozenset(
    """navigation menu skip banner aside widget related recommended share sharing social notice alert modal dialog
    login search""".split()
)
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _LAYOUT_WORDS | _AMBIGUOUS_WORDS).union(
    """navbar menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead contentinfo copyright
    complementary cookie cookies consent gdpr popup newsletter subscribe signup comment comments reply replies
    disqus""".split()
)
# Keywords that also apply to inline elements, where "comment" could be a syntax highlighting class.
_INLINE_BOILERPLATE_WORDS = _ADVERT_WORDS | {"share", "sharing"}
# Keywords that indicate reader comments outside an article, but a regular section inside one.
_COMMENT_WORDS = frozenset("discussion responses respond reactions feedback".split())
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("content main body text".split())
_POSITION_WORDS = frozenset(
    "main site page top bottom left right side user reader".split()
)
_COMPONENT_WORDS = frozenset(
    """list box bar area form section wrap wrapper links slot unit container block panel buttons icons tools media
    posts articles stories""".split()
)
_NEUTRAL_WORDS = _ARTICLE_WORDS | _POSITION_WORDS | _COMPONENT_WORDS
# A boilerplate keyword may have a position prefix or component suffix, as in rightsidebar or commentlist.
_BOILERPLATE_NAME = re.compile(
    "(?:{})?({})(?:{})?".format(
        *(
            "|".join(sorted(words))
            for words in (_POSITION_WORDS, _BOILERPLATE_WORDS, _COMPONENT_WORDS)
        )
    )
)
# Headings that introduce a section of comments or related links.
_BOILERPLATE_HEADING = re.compile(
    r"""(?ix) (?:(?:\d+|no|reader|user)\s)? (?:comments?|kommentare|commentaires|comentarios) (?:\s\(\d+\))? :?
            | \d+\s(?:responses?|replies|reply) | (?:leave|add|post)\sa\s(?:comment|reply)
            | related\s(?:articles|posts|stories) | read\s(?:more|next)"""
)
# Classes such as has-sidebar, tag-social or comments-open describe the page and not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_COMMA = re.compile("[,،、，]")
# Characters that appear between links in a sentence, but not between links in a menu.
_PROSE_CHAR = re.compile(r"[^\W\d_]|[.!?]")

# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Score multipliers for a penalized block, indexed by the number of signals that it contains the article.
_PENALTY_FACTORS = (0.01, 0.25, 1)
_ARTICLE_BONUS = 25
_SIBLING_SHARE, _MIN_SIBLING_POINTS = 0.2, 10


class _PenaltyLevel(IntEnum):
    """How strongly a block's tag and names indicate boilerplate."""

    NONE = 0
    # One boilerplate keyword among other words, as in related-work. Not enough to drop a block inside the article.
    VAGUE = 1
    # A form, or a name with only boilerplate and neutral words, as in social-links.
    PLAIN = 2
    # A dedicated boilerplate tag, or an unambiguous keyword such as advert.
    CERTAIN = 3


@dataclass(eq=False, slots=True)
class _Block:
    """A block element. Counts include its descendants, except for penalized blocks.

    Inside an article's header, ``headings_to`` is the block enclosing that header, to which headings are reparented.
    """

    tag: str
    parent: "_Block | None" = None
    style: str = ""
    doubt: _PenaltyLevel = _PenaltyLevel.NONE
    is_named_article: bool = False
    in_article: bool = False
    headings_to: "_Block | None" = None
    first_paragraph: int = 0
    has_blocks: bool = False
    is_out: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_prose: bool = False
    points: float = 0.0

    def link_density(self) -> float:
        return min(1.0, self.n_link_chars / max(1, self.n_chars))

    def score(self) -> float:
        return (self.points + _ARTICLE_BONUS * self.is_named_article) * (
            1 - self.link_density()
        )

    def is_furniture(self) -> bool:
        """Return whether a block inside the article is boilerplate, based on its penalty or on having only links."""
        is_confirmed = self.doubt > _PenaltyLevel.VAGUE or (
            self.doubt and self.link_density() > 0.5
        )
        return is_confirmed or (self.n_links > 1 and not self.has_prose)


# Text between two block boundaries: (block, text, link lengths, non-link text).
_Paragraph = tuple[_Block, str, list[int], str]


def extract_main_text(pages: DataFrame, separator: str = " ") -> DataFrame:
    """Add the article ``text`` extracted from ``html`` to ``pages``, replacing any existing ``text`` column.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden elements
    are removed; the article's own headings are kept. Character references are decoded, whitespace within
    a block is collapsed to a single space, and blocks are joined with ``separator`` in document order.

    Pages are parsed in full, at any nesting depth. Rows are processed independently, so duplicates and nulls
    in other columns have no effect. Malformed markup is parsed on a best-effort basis. A null or empty page,
    or one without an article, produces an empty string. Empty input returns an empty DataFrame.
    """

    def extract_text(html: str) -> str:
        return separator.join(extract_article_paragraphs(html))

    return pages.withColumn(
        "text", per_value(extract_text, "string")(coalesce("html", lit("")))
    )


def extract_article_paragraphs(html: str) -> list[str]:
    """Return the text of each paragraph in a page's article."""
    blocks, paragraphs = _parse_blocks(html)
    for block in _find_article_wrappers(blocks, paragraphs):
        block.doubt = _PenaltyLevel.NONE
    _score_blocks(blocks, paragraphs)
    if not blocks[0].n_chars:
        return []
    best = _expand_to_article(
        max((block for block in reversed(blocks) if block.points), key=_Block.score)
    )
    article_blocks = {
        best,
        *(
            block
            for block in blocks[1:]
            if block.parent is best.parent and _is_continuation(block, best)
        ),
    }
    for block in blocks:
        if block.parent in article_blocks and not block.is_furniture():
            article_blocks.add(block)
    return [text for block, text, *_ in paragraphs if block in article_blocks]


def _parse_blocks(html: str) -> tuple[list[_Block], list[_Paragraph]]:
    """Parse HTML into blocks (parents before children) and paragraphs (in document order)."""
    block, is_ignored, link_id = _Block("html"), False, 0
    blocks = [block]
    paragraphs = []
    stack = []
    text_parts = []
    non_link_parts = []
    link_lengths = {}

    def flush_paragraph() -> None:
        if text := " ".join("".join(text_parts).split()):
            is_leading_heading = (
                block.tag in _HEADING_TAGS
                and block.parent.first_paragraph == len(paragraphs)
            )
            if is_leading_heading and _is_boilerplate_heading(block, text):
                block.parent.doubt = _PenaltyLevel.CERTAIN
            paragraphs.append(
                (block, text, list(link_lengths.values()), "".join(non_link_parts))
            )
        for buffer in (text_parts, non_link_parts, link_lengths):
            buffer.clear()

    for event_id, (kind, tag, data) in enumerate(
        _insert_implied_end_tags(iter_page_events(html.removeprefix("\ufeff"))), start=1
    ):
        if kind == TEXT:
            if not is_ignored:
                text_parts.append(data)
                if not link_id:
                    non_link_parts.append(data)
                elif not data.isspace():
                    link_lengths[link_id] = link_lengths.get(link_id, 0) + len(
                        data.strip()
                    )
            continue
        if tag in _BLOCK_TAGS and text_parts:
            flush_paragraph()
        if kind != OPEN:
            block, is_ignored, link_id = stack.pop()
            continue
        stack.append((block, is_ignored, link_id))
        attributes = parse_attributes(data) if data else {}
        names = _tokenize_names(tag, attributes)
        link_id = event_id if tag == "a" and "href" in attributes else link_id
        is_ignored |= (tag in _IGNORED_TAGS and not data.endswith("/")) or _is_hidden(
            attributes
        )
        if tag in _BLOCK_TAGS:
            block = _open_block(tag, block, attributes, names)
            block.first_paragraph = len(paragraphs)
            blocks.append(block)
        elif tag == "br":
            text_parts.append(" ")
        else:
            is_ignored |= any(name & _INLINE_BOILERPLATE_WORDS for name in names)
    flush_paragraph()
    return blocks, paragraphs


def _insert_implied_end_tags(events: Iterable[Event]) -> Iterator[Event]:
    """Insert omitted end tags as browsers do, so later content is not treated as part of the unclosed element."""
    # Stack of open elements: (depth in the input events, tag, tag of the nearest block or ignored element).
    depth, open_elements = 0, [(0, "", "")]
    for kind, tag, data in events:
        if kind == OPEN:
            while tag in _IMPLICITLY_CLOSED_BY.get(open_elements[-1][2], ()):
                yield CLOSE, open_elements.pop()[1], ""
            depth += 1
            open_elements.append(
                (
                    depth,
                    tag,
                    (
                        tag
                        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS
                        else open_elements[-1][2]
                    ),
                )
            )
        elif kind == CLOSE:
            depth -= 1
            if open_elements[-1][0] <= depth:
                continue
            open_elements.pop()
        yield kind, tag, data


def _tokenize_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Split each of an element's classes, ids and roles into a set of lowercase words."""
    # Heading ids and longer section ids are slugs generated from the text, such as "search-and-replace".
    is_slug = tag in _HEADING_TAGS or (
        tag == "section" and attributes.get("id", "").count("-") > 1
    )
    name_attributes = (
        ("class", "role", "itemprop")
        if is_slug
        else ("class", "id", "role", "itemprop")
    )
    names = " ".join(
        [attributes[name] for name in name_attributes if name in attributes]
    )
    return [
        set(map(str.lower, _NAME_WORD.findall(name)))
        for name in _DESCRIPTIVE_CLASS.sub("", names).split()
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _open_block(
    tag: str, parent: _Block, attributes: dict[str, str], names: list[set[str]]
) -> _Block:
    if tag in _HEADING_TAGS:
        parent = parent.headings_to or parent
    parent.has_blocks = True
    block = _Block(tag, parent, in_article=parent.in_article or tag == "article")
    words = set().union(*names)
    if tag in _HEADING_TAGS:
        block.doubt = (
            _PenaltyLevel.CERTAIN if words & _ADVERT_WORDS else _PenaltyLevel.NONE
        )
    elif tag not in ("html", "body"):
        block.style = attributes.get("class", "")
        block.doubt = (
            _PenaltyLevel.CERTAIN
            if attributes.get("aria-hidden") == "true"
            else _penalty_level(block, names, words)
        )
        block.is_named_article = tag in ("article", "main") or (
            tag in _CONTAINER_TAGS and bool(words & _ARTICLE_WORDS)
        )
        if not block.doubt:
            block.headings_to = parent.headings_to
        elif "header" in {tag, *words} and (
            parent.tag in ("article", "main") or words & _STORY_WORDS
        ):
            block.headings_to = parent.headings_to or parent
    return block


def _penalty_level(
    block: _Block, names: list[set[str]], words: set[str]
) -> _PenaltyLevel:
    tag_penalty = (
        _PenaltyLevel.PLAIN
        if block.tag == "form"
        else (
            _PenaltyLevel.CERTAIN
            if block.tag in _BOILERPLATE_TAGS
            else _PenaltyLevel.NONE
        )
    )
    if (
        not words
        or block.tag == "main"
        or (block.tag in ("tr", "th") and words == {"header"})
    ):
        return tag_penalty
    matches = {
        word: match[1] for word in words if (match := _BOILERPLATE_NAME.fullmatch(word))
    }
    if not block.in_article and block.tag != "section":
        matches |= {word: word for word in words & _COMMENT_WORDS}
    if not matches:
        return tag_penalty
    keywords = set(matches.values())
    has_boilerplate_name = any(
        name & matches.keys() and name - matches.keys() <= _NEUTRAL_WORDS
        for name in names
    )
    is_strong_match = (
        has_boilerplate_name
        or len(keywords) > 1
        or (block.tag != "section" and not keywords <= _AMBIGUOUS_WORDS)
    )
    if is_strong_match and not keywords <= _AMBIGUOUS_WORDS | _LAYOUT_WORDS:
        return _PenaltyLevel.CERTAIN
    return max(
        tag_penalty, _PenaltyLevel.PLAIN if is_strong_match else _PenaltyLevel.VAGUE
    )


def _is_boilerplate_heading(heading: _Block, text: str) -> bool:
    is_section_heading = heading.tag != "h1" and heading.parent.tag not in (
        "html",
        "body",
        "main",
        "article",
    )
    return is_section_heading and bool(_BOILERPLATE_HEADING.fullmatch(text))


def _paragraph_score(text: str) -> float:
    return (
        min(1, len(text) / _FULL_PARAGRAPH_CHARS)
        + len(_COMMA.findall(text))
        + min(3, len(text) // 100)
    )


def _score_blocks(blocks: list[_Block], paragraphs: list[_Paragraph]) -> None:
    container_by_block = {blocks[0]: None}
    for block in blocks[1:]:
        block.is_out = bool(block.doubt) or block.parent.is_out
        container_by_block[block] = (
            block.parent
            if block.parent.tag in _CONTAINER_TAGS
            else container_by_block[block.parent]
        )
    for block, text, link_lengths, non_link_text in paragraphs:
        block.n_chars += len(text)
        block.n_link_chars += sum(link_lengths)
        block.n_links += len(link_lengths)
        block.has_prose |= (
            block.tag in _HEADING_TAGS
            or block.tag in ("td", "th")
            or bool(_PROSE_CHAR.search(non_link_text))
        )
        if block.is_out:
            continue
        # A text-only container is treated as a paragraph.
        holds_paragraphs = (
            block.has_blocks or block.is_named_article or not block.parent
        )
        container = (
            block
            if block.tag in _CONTAINER_TAGS and holds_paragraphs
            else container_by_block[block]
        )
        score = _paragraph_score(text)
        for weight in _ANCESTOR_WEIGHTS:
            container.points += weight * score
            if not (container := container_by_block[container]):
                break
    for block in reversed(blocks[1:]):
        if not block.doubt:
            block.parent.n_chars += block.n_chars
            block.parent.n_link_chars += block.n_link_chars
            block.parent.n_links += block.n_links
        block.parent.has_prose |= block.has_prose and block.doubt <= _PenaltyLevel.VAGUE


def _find_article_wrappers(
    blocks: list[_Block], paragraphs: list[_Paragraph]
) -> list[_Block]:
    """Find penalized blocks that wrap the article (e.g. a page-wide form), plus blocks with the same tag and class.

    Each penalized block is compared with the unpenalized rest of the page, using its own paragraphs' weighted score.
    """
    root = blocks[0]
    region_by_block = {}
    scores = Counter()
    for block in blocks:
        region_by_block[block] = (
            block if block.doubt or block is root else region_by_block[block.parent]
        )
    weights = _block_weights(
        blocks, {block for block in blocks if region_by_block[block] is root}
    )
    for block, text, link_lengths, _ in paragraphs:
        if weights[block] and block.tag not in _HEADING_TAGS:
            scores[region_by_block[block]] += (
                weights[block]
                * _paragraph_score(text)
                * max(0, 1 - sum(link_lengths) / len(text))
            )
    best = max([root, *scores], key=lambda region: scores[region])
    wrappers = {block for block in _with_ancestors([best]) if block.doubt}
    signatures = {(block.tag, block.style) for block in wrappers if block.style}
    return (
        [
            block
            for block in blocks
            if block in wrappers or (block.tag, block.style) in signatures
        ]
        if wrappers
        else []
    )


def _block_weights(
    blocks: list[_Block], unpenalized: set[_Block]
) -> dict[_Block, float]:
    """Compute each block's weight as the product of the ``_PENALTY_FACTORS`` along its path from the root.

    Article signals are a main element or title, an article-like name, and a heading when the rest of the page has none.
    A ``CERTAIN`` penalty can only be offset by a main element or title. The same applies to blocks outside an
    unpenalized article element, if the page has one.
    """
    has_main, has_title, has_heading = (
        _with_ancestors(block for block in blocks if block.tag in tags)
        for tags in ({"main"}, {"h1"}, _HEADING_TAGS)
    )
    has_article_name = _with_ancestors(
        block for block in blocks if block.is_named_article
    )
    lacks_heading = not any(block.tag in _HEADING_TAGS for block in unpenalized)
    articles = {block for block in unpenalized if block.tag in ("article", "main")}
    weights = {blocks[0]: 1.0}
    is_outside_article = {blocks[0]: bool(articles)}
    for block in blocks[1:]:
        is_outside_article[block], factor = (
            is_outside_article[block.parent] and block not in articles,
            1,
        )
        if block.doubt and block not in has_main:
            n_signals = (
                2 * (block in has_title)
                + (block in has_article_name)
                + (block.tag in ("form", "article"))
            )
            n_signals += lacks_heading and block in has_heading
            if block.doubt == _PenaltyLevel.CERTAIN:
                factor = _PENALTY_FACTORS[0] * (block in has_title and not articles)
            else:
                factor = _PENALTY_FACTORS[min(n_signals, 2)] * (
                    not is_outside_article[block]
                    or block in has_title
                    and lacks_heading
                )
        weights[block] = weights[block.parent] * factor
    return weights | {block: 0 for block in unpenalized if is_outside_article[block]}


def _with_ancestors(blocks: Iterable[_Block]) -> set[_Block]:
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _expand_to_article(best: _Block) -> _Block:
    """Expand the best container to its enclosing article element, or else the highest ancestor that adds no text."""
    ancestor = best
    while ancestor.parent and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    while best.parent and best.parent.n_chars == best.n_chars and best.tag != "main":
        best = best.parent
    return best


def _is_continuation(sibling: _Block, best: _Block) -> bool:
    has_same_signature = (sibling.tag, sibling.style) == (best.tag, best.style)
    if sibling.doubt or sibling.is_furniture():
        return (
            has_same_signature and best.tag == "section" and not sibling.is_furniture()
        )
    if sibling.link_density() > 0.5 and sibling.tag not in _HEADING_TAGS:
        return False
    meets_threshold = sibling.points * (1 - sibling.link_density()) >= max(
        _MIN_SIBLING_POINTS, _SIBLING_SHARE * best.points
    )
    if best.tag in ("article", "main"):
        return has_same_signature and meets_threshold
    is_next_part = has_same_signature and (best.tag == "section" or best.style != "")
    return (
        meets_threshold
        or is_next_part
        or sibling.tag in _PROSE_TAGS
        or sibling.is_named_article
    )
