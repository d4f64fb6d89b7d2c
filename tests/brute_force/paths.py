"""Reference XPath evaluation by DOM tree traversal."""

import re
from collections import defaultdict

from tests.brute_force import checks, pages

TOKEN_RE = re.compile(r"""'[^']*'|"[^"]*"|//|\d+|@?[^\W\d][\w.-]*|\S""")
OPERAND_PATTERN = r"(text \( \)|\.|@\S+)"


def parse_xpath(xpath):
    """Return (is_descendant, tag, predicates) for each step, or None if the XPath cannot be parsed.

    String literals are replaced with token index placeholders during parsing.
    """
    tokens, steps = TOKEN_RE.findall(xpath), []
    rest = "".join(
        f"${n} " if token[0] in "'\"" and token[1:] else f"{token} "
        for n, token in enumerate(tokens)
    )
    while rest:
        if match := re.match(r"(//?) (\*|[^\W\d]\S*) ", rest):
            steps.append((match[1] == "//", match[2].lower(), []))
        elif steps and (match := re.match(r"\[ (\d+) \] ", rest)):
            steps[-1][2].append(int(match[1]))
        elif steps and (
            match := re.match(
                rf"\[ (contains \( )?{OPERAND_PATTERN} (?(1),|=) \$(\d+) (?(1)\) )\] ",
                rest,
            )
        ):
            steps[-1][2].append(
                (bool(match[1]), match[2].lower(), tokens[int(match[3])][1:-1])
            )
        else:
            return None
        rest = rest[match.end() :]
    return steps or None


def elements(node):
    return [
        descendant
        for descendant in node.descendants()
        if isinstance(descendant, pages.Element)
    ]


def evaluate_predicate(predicate, element, position, normalize):
    if isinstance(predicate, int):
        return predicate == position
    is_contains, operand, value = predicate
    if operand == ".":
        texts = ["".join(element.pieces())]
    elif operand[0] == "@":
        texts = [
            text or ""
            for name, text in element.attributes.items()
            if name == operand[1:]
        ]
    else:
        texts = [child for child in element.children if isinstance(child, str)]
    return (
        normalize(value) in normalize("".join(texts[:1]))
        if is_contains
        else normalize(value) in map(normalize, texts)
    )


def outcome(root, xpath):
    """Return the case-sensitive and case-insensitive match counts and the index of the first match."""
    if not (steps := parse_xpath(xpath)):
        return None, None, None
    positions = {element: n for n, element in enumerate(elements(root))}
    matches = []
    for normalize in (str, str.lower):
        context = {root}
        for is_descendant, tag, predicates in steps:
            parents = context.union(*(map(elements, context) if is_descendant else ()))
            context = set()
            for parent in parents:
                nodes = [
                    child
                    for child in parent.children
                    if child in positions and tag in ("*", child.name)
                ]
                for predicate in predicates:
                    nodes = [
                        child
                        for n, child in enumerate(nodes, start=1)
                        if evaluate_predicate(predicate, child, n, normalize)
                    ]
                context.update(nodes)
        matches.append(sorted(map(positions.get, context)))
    return len(matches[0]), len(matches[1]), next(iter(matches[0] + matches[1]), None)


def check_locators(data):
    html = {page["capture_id"]: page["html"] for page in data.rows("page_captures")}
    choices = defaultdict(list)
    for reply_id, capture_id, target, xpath, _, choice_no in checks.rank_locators(data):
        choices[capture_id, target].append((choice_no, reply_id, xpath))
    for (capture_id, target), ranked in choices.items():
        root = pages.parse_html(html.get(capture_id))
        results = {
            choice_no: outcome(root, xpath) for choice_no, _, xpath in sorted(ranked)
        }
        usable = [n for n in results if n <= 2 and results[n][0]] + [
            n for n in results if results[n][1] == 1
        ]
        for choice_no, reply_id, xpath in ranked:
            yield reply_id, capture_id, target, xpath, choice_no, *results[choice_no], [
                choice_no
            ] == usable[:1]
