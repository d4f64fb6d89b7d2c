"""Parse a page into a table of elements with interval labels, so that ancestry checks are integer comparisons."""

from pyspark.sql import Column

from priceproof.functions.python_values import per_value
from priceproof.sources.html import OPEN, TEXT, iter_page_events, parse_attributes

_PAGE_SCHEMA = """struct<
    pieces: array<string>,
    nodes: array<struct<
        tag: string, attributes: map<string, string>, children: array<int>, last: int,
        own_pieces: array<int>, first_piece: int, n_pieces: int>>>"""


def read_nodes(html: Column | str) -> Column:
    """Parse HTML into a struct of text ``pieces`` and ``nodes``: the root, then every element in document order.

    A node's descendants are the nodes after it, up to and including index ``last``. Its text spans ``n_pieces``
    pieces starting at ``first_piece``, and ``own_pieces`` indexes its direct text children. All indices are
    zero-based. No elements are dropped or inserted, and null HTML produces an empty document.
    """
    return per_value(_parse_nodes, _PAGE_SCHEMA)(html)


def _parse_nodes(page: str | None) -> dict:
    pieces, nodes, open_nodes = [], [], []

    def start_node(tag: str | None, attributes: str) -> None:
        attribute_pairs = (
            list(parse_attributes(attributes).items()) if attributes else []
        )
        nodes.append(
            {
                "tag": tag,
                "attributes": attribute_pairs,
                "children": [],
                "own_pieces": [],
                "first_piece": len(pieces),
            }
        )
        open_nodes.append(nodes[-1])

    def end_node() -> None:
        node = open_nodes.pop()
        node.update(last=len(nodes) - 1, n_pieces=len(pieces) - node["first_piece"])

    start_node(None, "")
    for kind, tag, data in iter_page_events(page or "", with_code=True):
        if kind == TEXT:
            open_nodes[-1]["own_pieces"].append(len(pieces))
            pieces.append(data)
        elif kind == OPEN:
            open_nodes[-1]["children"].append(len(nodes))
            start_node(tag, data)
        else:
            end_node()
    end_node()
    return {"pieces": pieces, "nodes": nodes}
