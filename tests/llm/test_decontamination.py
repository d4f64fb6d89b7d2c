import random
from itertools import product

import pytest

from priceproof.llm.decontamination import drop_contaminated, find_contamination
from priceproof.llm.phrase_index import build_index, find_phrases
from priceproof.llm.queries import benchmark_overlap
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    compute_overlaps,
    generate_prose,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc.doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def test_overlap_matches_brute_force(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    items = [tuple(item.values()) for item in read_table_rows(corpus, "benchmark")]
    expected = [
        (doc["doc_id"], n_words, n_hit, len(ids), sha256(",".join(ids)), contaminated)
        for doc, (n_words, n_hit, ids, contaminated) in zip(
            docs, compute_overlaps([doc["text"] for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, str(corpus)).drop("n_near_items"), expected
    )


def is_subsequence(terms: list[str], words: list[str]) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in terms)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcdefgh", range(1, 9), k=150) for _ in range(12)]
    phrases = [rng.choices("abcdefgh", k=size) for size in (1, 2, 3, 3, 4, 5)] + [
        ["a", "unknown"]
    ]
    phrases += [["h", "h", "h"], ["a", "a"]]
    expected = []
    for doc_id, text in enumerate(texts):
        for start, (phrase_id, terms) in product(range(len(text)), enumerate(phrases)):
            end = start + len(terms)
            allowed = range(1 if text[start:end] in phrases else slop + 1)
            if text[start] == terms[0] and (
                distances := [
                    n for n in allowed if is_subsequence(terms, text[start : end + n])
                ]
            ):
                expected.append(
                    (doc_id, phrase_id, start, end + distances[0], distances[0])
                )
    assert {row[-1] for row in expected} == set(range(slop + 1))
    index = build_index(
        create_df(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    actual = find_phrases(
        index,
        create_df(
            spark, list(enumerate(phrases)), "phrase_id long, terms array<string>"
        ),
        slop,
    )
    assert_same_rows(
        actual.select("doc.doc_id", "phrase_id", "start", "end", "distance"), expected
    )


def test_items_with_only_frequent_terms_and_shared_prompt(spark):
    rng = random.Random(5)

    def generate_digits(n: int) -> str:
        return " ".join(rng.choices("0123456789", k=n))

    prompt = generate_digits(20)
    items = [(n, f"{prompt} {generate_digits(40)}") for n in range(200)]
    texts = [generate_digits(1000) for _ in range(98)] + [
        f"{generate_digits(500)} {items[7][1][40:]} {generate_digits(200)}",
        prompt,
    ]
    expected = [
        (n, *overlap) for n, overlap in enumerate(compute_overlaps(texts, items))
    ]
    assert [len(row[3]) for row in expected if row[-1]] == [1, 200]
    actual = find_contamination(
        create_df(spark, list(enumerate(texts))), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.select(RESULT_COLUMNS), expected)


def test_edge_case_rows_and_threshold_boundary(spark, without_broadcasts):
    passage = generate_prose(1, 13)
    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (3, "école"),
        (4, None),
        (5, "?!"),
        (6, "again " * 30),
    ]
    items.append((None, generate_prose(9008, 20)))
    rows = [
        *make_edge_case_documents(),
        (1, f"{generate_prose(2, 247)} {passage.upper()}"),
        (2, f"{passage} {generate_prose(2, 248)}"),
        (3, generate_prose(1, 12)),
        (4, passage.replace(" ", " inserted ", 1)),
        (5, "L'école"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    benchmark = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    expected = [
        (row[0], *overlap)
        for row, overlap in zip(rows, compute_overlaps([row[1] for row in rows], items))
    ]
    assert expected[-5:-3] == [
        (1, 260, 13, ["10", "2"], True),
        (2, 261, 13, ["10", "2"], False),
    ]
    result = find_contamination(docs, benchmark).select(
        *RESULT_COLUMNS, "near_item_ids"
    )
    assert_same_rows(
        result, [(*row, ["10", "2"] if row[0] == 4 else []) for row in expected]
    )
    cleaned_docs = drop_contaminated(docs, benchmark)
    assert cleaned_docs.columns == docs.columns
    assert_same_rows(
        cleaned_docs.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "a b")])
    items = create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs, items.limit(0)).select(RESULT_COLUMNS),
        [(1, 2, 0, [], False)],
    )
    assert drop_contaminated(docs.limit(0), items).count() == 0
