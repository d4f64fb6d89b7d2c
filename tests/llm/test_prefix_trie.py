"""All chat turns here are synthetic test data."""

import random
from collections import defaultdict

import pytest

from priceproof.llm.prefix_trie import number_turns, build_prefix_trie
from priceproof.llm.queries import shared_prefixes, trie_report
from priceproof.llm.range_minima import find_runs
from tests.llm.support import (
    create_df,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def get_conversation_paths(
    log: list[tuple], empty_conv_ids: tuple = ()
) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in log:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: tuple(entry[2:] for entry in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def compute_expected_nodes(paths: dict[int, tuple]) -> list[tuple]:
    """Compute the expected node rows with a depth-first traversal of the trie."""
    nodes = []

    def visit(conv_ids: list[int], depth: int, parent: int | None) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[paths[conv_id][depth : depth + 1]].append(conv_id)
        terminal_ids_hash = sha256(",".join(map(str, children.pop((), []))))
        child_totals = [
            visit(child, depth + 1, conv_ids[0]) for child in children.values()
        ]
        n_bytes = len(paths[conv_ids[0]][depth - 1][1].encode()) if depth else 0
        totals = (
            sum(subtotal[0] for subtotal in child_totals) or 1,
            sum(subtotal[1] for subtotal in child_totals)
            + (len(conv_ids) - 1) * n_bytes,
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                *totals,
                terminal_ids_hash,
            )
        )
        return totals

    visit(sorted(paths), 0, None)
    return nodes


def test_shared_prefixes_match_reference_trie(spark, corpus):
    log = [tuple(row.values()) for row in read_table_rows(corpus, "conversations")]
    assert_same_rows(
        shared_prefixes(spark, str(corpus)),
        compute_expected_nodes(get_conversation_paths(log)),
    )


def test_intervals_spanning_multiple_blocks_and_segments(spark):
    rng, log = random.Random(1), []
    for conv_id in rng.sample(range(-50, 1000), 120):
        prefix_length = rng.choice([0, 0, 4, 9])
        texts = ["stem"] * prefix_length + rng.choices(
            ["a", "é", "ccc"], [6, 2, 1], k=rng.randint(1, 4)
        )
        log += [(conv_id, 10 * n, "user", text) for n, text in enumerate(texts)]
    paths = get_conversation_paths(log, (2000, -70))
    empty_convs_df = create_df(spark, [(2000,), (-70,), (None,)], "conv_id long")
    trie = build_prefix_trie(
        number_turns(create_df(spark, log, LOG_SCHEMA)),
        empty_convs_df,
        block_size=5,
        segment_turns=3,
    )
    assert_same_rows(trie_report(trie), compute_expected_nodes(paths))

    ranked_ids = [row["conv_id"] for row in collect_rows(trie.members.sort("rank"))]
    for node in collect_rows(trie.nodes):
        prefix = paths[node["conv_id"]][: node["depth"]]
        expected_ids = {
            conv_id for conv_id, path in paths.items() if path[: len(prefix)] == prefix
        }
        assert set(ranked_ids[node["first_rank"] :][: node["n_convs"]]) == expected_ids


def test_handles_edge_case_rows_and_heavily_duplicated_conversation(
    spark, without_broadcasts
):
    log = [(n, 0, "user", "hello") for n in range(100, 2600)]
    log += [
        (1, None, "user", "hello"),
        (1, 0, None, None),
        (2, 5, "user", "hello"),
        (2, 6, "", ""),
        (2, 6, "", ""),
    ]
    log += [
        (3, 0, "user", "hello"),
        (3, 0, "user", "x" * 200_000),
        (4, 0, "user", "hello"),
        (4, 1, "user", "x" * 200_000),
    ]
    log += [
        (5, 0, "a:1", "b"),
        (6, 0, "a", "1:b"),
        (7, None, None, None),
        (None, 0, "user", "hello"),
    ]
    trie = build_prefix_trie(
        number_turns(with_conflicting_columns(create_df(spark, log, LOG_SCHEMA)))
    )
    assert_same_rows(
        trie_report(trie), compute_expected_nodes(get_conversation_paths(log))
    )


@pytest.mark.parametrize("conv_ids", [(), (7,)])
def test_no_turns(spark, conv_ids):
    trie = build_prefix_trie(
        number_turns(create_df(spark, [], LOG_SCHEMA)),
        create_df(spark, list(zip(conv_ids)), "conv_id long"),
    )
    assert_same_rows(
        trie_report(trie), [(n, 0, None, 1, 0, 1, 0, sha256("7")) for n in conv_ids]
    )


def test_find_runs_matches_linear_scan(spark):
    rng = random.Random(2)
    positions = [
        (lane, index)
        for lane in (0, 1)
        for index in range(100)
        if lane == 0 or rng.random() < 0.9
    ]
    cells = {
        position: (rng.choices(range(4), [1, 3, 10, 30])[0], rng.randint(-9, 9))
        for position in positions
    }
    expected = []
    for search in (
        (lane, start, step, n)
        for lane in range(3)
        for start in range(100)
        for step in (1, -1)
        for n in range(4)
    ):
        (lane, index, direction, floor), run = search, []
        while (cell := cells.get((lane, index + direction * len(run)))) and cell[
            0
        ] >= floor:
            run.append(cell[1])
        expected.append((*search, len(run), sum(run), min(run, default=2**63 - 1)))
    cell_rows = [
        (*position, value, measure, measure)
        for position, (value, measure) in cells.items()
    ]
    cells_df = create_df(
        spark, cell_rows, "lane long, index long, value long, total long, least long"
    )
    searches_df = create_df(
        spark, expected, "lane long, start long, direction long, floor long"
    )
    assert_same_rows(
        find_runs(
            cells_df, searches_df, {"total": "sum", "least": "min"}, 100, block_size=6
        ),
        expected,
    )
