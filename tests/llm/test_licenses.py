import random

from priceproof.llm.license_texts import NOTICES
from priceproof.llm.licenses import scan_licenses
from priceproof.llm.queries import license_findings
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    plain_words,
    generate_prose,
    read_table_rows,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find_family_positions(text: str | None) -> list[tuple]:
    words = plain_words(text)
    phrases = (
        (pos, " ".join(ngram))
        for size in (2, 4)
        for pos, ngram in enumerate(word_ngrams(words, size))
    )
    return sorted(
        (pos, LICENSE_FAMILIES[phrase])
        for pos, phrase in phrases
        if phrase in LICENSE_FAMILIES
    )


def find_license_matches(spark, texts: list[str], **scan_options) -> list[list[dict]]:
    rows = collect_rows(
        scan_licenses(create_df(spark, list(enumerate(texts))), **scan_options)
    )
    return [
        row["matches"] for row in sorted(rows, key=lambda row: row["doc"]["doc_id"])
    ]


def notices(matches: list[dict]) -> list[tuple]:
    long_matches = (match for match in matches if match["end"] - match["start"] > 8)
    return [
        (match["label"], match["start"], match["end"], match["similarity"])
        for match in long_matches
    ]


def test_family_names_match_brute_force(spark, corpus):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        positions = dict(find_family_positions(doc["text"]))
        bounds = (min(positions, default=None), max(positions, default=None))
        labels = ",".join(sorted(set(positions.values())))
        expected.append(
            (
                doc["doc_id"],
                len(plain_words(doc["text"])),
                len(positions),
                *bounds,
                labels,
            )
        )
    result = license_findings(spark, str(corpus)).toArrow()
    assert_same_rows(result.select(range(6)), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0
    assert "apache,apache-2.0" in result["labels"].to_pylist()


def test_distinguishes_similar_notices_even_when_repeated(spark):
    texts = [notice.text for notice in NOTICES.values()]
    actual = find_license_matches(
        spark,
        [
            f"{generate_prose(1, 30)} {text} {text} {generate_prose(2, 30)}"
            for text in texts
        ],
    )
    for label, text, matches in zip(NOTICES, texts, actual):
        n_words = len(plain_words(text))
        assert notices(matches) == [
            (label, 30, 30 + n_words, 1.0),
            (label, 30 + n_words, 30 + 2 * n_words, 1.0),
        ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = plain_words(NOTICES["mit"].text)
    reworded = [
        *words[:15],
        "two",
        "more",
        *words[15:30],
        *words[31:50],
        "other",
        *words[51:],
    ]
    swapped = [
        word
        for pos in range(0, len(words), 12)
        for word in words[pos + 6 : pos + 12] + words[pos : pos + 6]
    ]
    texts = [
        reworded,
        swapped,
        words[: len(words) // 2],
        random.Random(1).sample(words, len(words)),
    ]
    actual = [
        notices(matches)
        for matches in find_license_matches(spark, list(map(" ".join, texts)))
    ]
    assert actual == [[("mit", 0, len(reworded), 1 - 4 / len(words))], [], [], []]


def test_does_not_mislabel_license_version_or_terms(spark):
    gpl = NOTICES["gpl-2.0"].text
    cc_template = "This work is licensed under a Creative Commons {} License."
    cases = {
        gpl.replace("version 2", "version 1"): {"gpl"},
        gpl.replace("This program", "Our tool"): {"gpl", "gpl-2.0"},
        gpl.replace("GNU", "GNU Lesser"): {"lgpl"},
        gpl.replace("GNU", "GNU Library"): set(),
        NOTICES["apache-2.0"].text.replace("2.0", "1.1"): {"apache"},
        cc_template.format("Attribution 3.0 International"): {"cc-by-3.0"},
        cc_template.format("Attribution-NonCommercial 3.0 Unported"): {"cc-by-nc-3.0"},
        cc_template.format("Attribution-NoDerivs 4.0 International"): {"cc-by-nd-4.0"},
        cc_template.format("Attribution-Non-Commercial-Share Alike 2.5 Generic"): {
            "cc-by-nc-sa-2.5"
        },
        cc_template.format("Attribution-NoPrinting 4.0 International"): set(),
    }
    actual = find_license_matches(spark, list(cases))
    assert [
        {match["label"] for match in matches} - {"cc"} for matches in actual
    ] == list(cases.values())
    assert [[notice[0] for notice in notices(actual[n])] for n in (0, -1)] == [
        ["gpl"],
        ["cc"],
    ]


def test_reworded_notice_edit_distance_matches_brute_force(spark):
    def edit_distance(left: list[str], right: list[str]) -> int:
        prev_row = list(range(len(right) + 1))
        for i, left_word in enumerate(left, start=1):
            row = [i]
            for j, right_word in enumerate(right):
                row.append(
                    min(
                        prev_row[j] + (left_word != right_word),
                        prev_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
            prev_row = row
        return prev_row[-1]

    rng, texts, expected = random.Random(3), [], []
    for label in ["isc", "mit", "unlicense", "bsd-2-clause"] * 10:
        words = plain_words(NOTICES[label].text)
        reworded = words.copy()
        for pos in sorted(
            rng.sample(range(4, len(words) - 4, 5), rng.randint(0, 4)), reverse=True
        ):
            reworded[pos : pos + 1] = rng.choice(
                [[], ["changed"], ["added", words[pos]]]
            )
        texts.append(
            f"{generate_prose(1, 7)} {' '.join(reworded)} {generate_prose(2, 7)}"
        )
        expected.append(
            [
                (
                    label,
                    7,
                    7 + len(reworded),
                    1 - edit_distance(words, reworded) / len(words),
                )
            ]
        )
    assert list(map(notices, find_license_matches(spark, texts))) == expected


def test_custom_templates(spark):
    rows = [
        ("one", "Copyleft", 0, False),
        ("blank", "?", 0, False),
        ("null", None, 0, False),
    ]
    templates = create_df(
        spark,
        rows,
        "label string, text string, max_edit_percent int, is_family boolean",
    )
    (matches,) = find_license_matches(
        spark, ["copyleft, MIT license, COPYLEFT"], templates=templates
    )
    assert [(match["label"], match["start"]) for match in matches] == [
        ("one", 0),
        ("one", 3),
    ]


def test_edge_case_rows(spark, without_broadcasts):
    rows = [*make_edge_case_documents(), *[(1, "CC BY cc-by\nMIT_License")] * 2]
    rows += [(1, "gnu general public"), (None, "cc by " * 3000)]
    rows.append(
        (
            2,
            "general public license, GNU general public gnu general public license; apache licensé",
        )
    )
    result = scan_licenses(with_conflicting_columns(create_df(spark, rows)))
    actual = result.selectExpr(
        "doc.doc_id", "n_words", "filter(matches, each -> each.is_family).start"
    )
    assert_same_rows(
        actual,
        [
            (
                row[0],
                len(plain_words(row[1])),
                list(dict(find_family_positions(row[1]))),
            )
            for row in rows
        ],
    )


def test_empty_input(spark):
    assert find_license_matches(spark, []) == []
