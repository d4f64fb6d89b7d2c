"""All credentials here are fake test data."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from priceproof.llm.queries import secret_findings
from priceproof.llm.secret_scan import SecretScanner, load_encoding, scan_secrets
from priceproof.llm.tokens import vocabulary_file
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def known_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    docs_df = with_conflicting_columns(
        create_df(spark, list(enumerate(texts)))
    ).withColumn("secrets", lit("other"))
    rows = collect_rows(
        scan_secrets(docs_df, vocabulary_file("byte_bpe_50k.tiktoken")).select(
            "doc_id", "secrets"
        )
    )
    sorted_rows = sorted(rows, key=lambda row: row["doc_id"])
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in sorted_rows
    ]


def test_known_patterns_match_brute_force_without_flagging_prose(spark, corpus):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        spans = known_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        )
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans), serialized_spans, 0)
        )
    assert any(row[-2] for row in expected)
    assert_same_rows(secret_findings(spark, str(corpus)), expected)


def test_detects_random_keys_of_unknown_format(spark):
    rng = random.Random(7)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    lengths = [20] * 50 + [32] * 50 + [44] * 50
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    findings = find_secret_spans(spark, [f"use {key} here" for key in keys])
    assert sum(
        ("random", 4, 4 + len(key)) in spans for key, spans in zip(keys, findings)
    ) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "shape, letters",
    [
        ("XXXXX-XXXXX-XXXXX-XXXXX-XXXXX", string.ascii_uppercase + string.digits),
        ("XXXXX-XXXXX-XXXXX-XXXXX-XXXXX", string.ascii_uppercase),
        ("X" * 20, string.ascii_uppercase),
        ("X" * 20, string.ascii_lowercase),
        ("X" * 20, string.ascii_letters + string.digits + "!@#$%^&*"),
        ("X" * 20, string.ascii_letters + string.digits + string.punctuation),
    ],
)
def test_reports_full_span_and_chars_per_token_for_hyphenated_keys_and_passwords(
    shape, letters
):
    rng = random.Random(8)
    encoding = load_encoding(vocabulary_file("byte_bpe_50k.tiktoken"))
    keys = [re.sub("X", lambda _: rng.choice(letters), shape) for _ in range(500)]
    expected_spans = {
        key: ("random", 4, 4 + len(key), len(key) / len(encoding.encode_ordinary(key)))
        for key in keys
    }
    scanner = SecretScanner(encoding)
    assert sum(
        scanner.find_secrets(f"use {key} here") == [expected_spans[key]] for key in keys
    ) >= 0.9 * len(keys)


def test_digests_and_identifiers_are_not_random_secrets(spark):
    digest = hashlib.sha256(b"made up")
    texts = [
        digest.hexdigest().upper(),
        f"commit/{hashlib.sha1(b'made up').hexdigest()}",
        f'integrity="sha256-{base64.b64encode(digest.digest()).decode()}"',
        f"checksum: {base64.b64encode(digest.digest()).decode()}",
        f"data:image/png;base64,{base64.b64encode(digest.digest() * 3).decode()}",
        f"order_{uuid.UUID(bytes=digest.digest()[:16])}",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestEventTarget MAX_BROADCAST_BYTES_PER_TASK",
        "/usr/lib/x86_64-linux-gnu/libssl Donaudampfschifffahrtsgesellschaft 2025-03-28-09-15-00 4000123412341234",
        "HAVE_SYS_LOADAVG_H _ipv4_mapped_ipv6_to_str self._calc_julian(year,week_of_year) ERSCHSCHBERBERTZ",
        *(name for name in dir(F) if len(name) >= 16),
    ]
    findings = zip(texts, find_secret_spans(spark, texts))
    assert [
        text for text, spans in findings if any(span[0] == "random" for span in spans)
    ] == []


def test_handles_edge_case_rows_and_overlapping_patterns(spark):
    texts = [row[1] for row in make_edge_case_documents()] + [
        f"\U0001f600 Api_Key' : \"{'ab12' * 6}\"",
        "token=abc secret=token=abcdefg ſecret=abcdefg",
        f"xAKIA{'Z' * 15} AKIA{'Z' * 16} {'a' * 23} {'f' * 300_000}",
    ]
    findings = find_secret_spans(spark, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in findings
    ] == list(map(known_spans, texts))
    assert findings[-3] == [("assign", 2, 38), ("hex", 14, 38)]
    assert find_secret_spans(spark, []) == []


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    create_df(spark, [(1, "password=abcde é PASSWD: 'abcdef'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:17:32"
    assert_same_rows(
        secret_findings(spark, str(tmp_path)),
        [(1, 1, 0, 0, sha256(serialized_spans), serialized_spans, 0)],
    )
