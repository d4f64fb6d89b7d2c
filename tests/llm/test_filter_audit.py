import re
from collections import Counter
from itertools import permutations

import pytest

from priceproof.llm.filter_audit import IS_DUPLICATE, audit_filters
from priceproof.llm.queries import filter_interactions
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    split_on_whitespace,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def compute_expected_audit(docs: list[tuple], labels: list[tuple]):
    """Yield the expected audit rows by applying the filters sequentially in every possible order."""

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = split_on_whitespace(text)
        duplicate_ids = [
            other_id
            for other_id, other_text, *_ in docs
            if (other_text or "") == text and other_id is not None
        ]
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(set(text) & set("#$%&*|")),
            any(doc_id is None or other_id < doc_id for other_id in duplicate_ids),
        )
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[n] == 1} - {None} for n in (1, 2)
    )
    for lang in {doc[2] or "" for doc in docs}:
        doc_failures = [
            (doc[0], get_failed_filters(doc[0], doc[1] or ""))
            for doc in docs
            if (doc[2] or "") == lang
        ]
        rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, name in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(
                    name in failures for _, failures in doc_failures
                ) - len(removed_ids)
                n_unique = sum(failures == {name} for _, failures in doc_failures)
                losses = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                rows.append(
                    (
                        lang,
                        order,
                        step,
                        name,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *losses,
                    )
                )
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[row[3]]) for row in rows)


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        filter_interactions(spark, str(corpus)),
        run_reference_sql(corpus, "filter_interactions"),
    )


def test_edge_case_rows_and_boundary_values(spark, without_broadcasts):
    def make_text(n_distinct: int, n_words: int) -> str:
        return " ".join(f"w{min(n, n_distinct - 1)}" for n in range(n_words))

    boundary_texts = [
        make_text(99, 99),
        make_text(100, 100),
        make_text(80, 100),
        make_text(79, 100),
        "A" + "é" * 9,
        "A" * 2,
    ]
    docs = [
        *make_edge_case_documents(),
        *((n, text, "en") for n, text in enumerate(boundary_texts)),
    ]
    docs += [
        (n, make_text(200, 200) + " |" * (n % 2), ("de", "", None)[n % 3])
        for n in range(10, 40)
    ]
    docs += [(10, make_text(200, 200), "es"), (None, make_text(200, 200), "es")]
    labels = [(n, n % 2, None if n % 5 else 1) for n in range(50)] + [
        (11, 0, 1),
        (11, 1, 0),
        (None, 1, 1),
        (9006, 1, 0),
    ]
    result = audit_filters(
        with_conflicting_columns(create_df(spark, docs)),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )
    assert_same_rows(result, list(compute_expected_audit(docs, labels)))


def test_shapley_attribution_with_custom_filters(spark):
    docs = create_df(
        spark,
        [
            (1, "short", "en", "a"),
            (2, "short", "de", "a"),
            (3, generate_prose(3), "en", "a"),
        ],
    )
    filters = {"short": "size(words) < 5", "copy": IS_DUPLICATE}
    result = audit_filters(
        docs, create_df(spark, [], LABELS_SCHEMA), filters, losses={}, part="source"
    )
    expected = [
        ("a", ("short", "copy"), 1, "short", 1, 2, 0, 1, 3),
        ("a", ("short", "copy"), 2, "copy", 1, 0, 1, 0, 1),
        ("a", ("copy", "short"), 1, "copy", 2, 1, 0, 0, 1),
        ("a", ("copy", "short"), 2, "short", 1, 1, 1, 1, 3),
    ]
    assert_same_rows(result, expected)


def test_empty_input_and_too_many_filters(spark):
    docs = create_df(spark, [])
    labels = create_df(spark, [], LABELS_SCHEMA)
    assert audit_filters(docs, labels).count() == 0
    with pytest.raises(ValueError, match="1 to 6"):
        audit_filters(docs, labels, dict.fromkeys("ABCDEFG", "true"))
