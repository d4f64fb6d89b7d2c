"""Detect credentials in text by matching known patterns and flagging random-looking strings.

A BPE vocabulary has long tokens for natural text but not for random data. Words and identifiers average three
or more characters per token, while random keys range from 1.2 to 1.8 (when all letters have the same case).
Digests and generated ids are also random but harmless, so their known formats are excluded first.
"""

import base64
import math
import re
import string
from collections.abc import Iterator
from operator import ne
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, transform

from priceproof.functions.python_values import per_value

# Maps each kind to its regex and the minimum length of the first capture group, which holds the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"

_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, chars_per_token: double>>"
)

# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Public values that look random: hex digests (MD5, SHA-1, SHA-2), UUIDs, subresource integrity
# values, IPFS content ids, ULIDs, and numbers or dates.
_BENIGN_RANDOM = re.compile(
    r"""(?<![A-Za-z0-9])
        (?: (?i: (?:0x)? (?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
               | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12} )
          | sha(?:1|256|384|512)-[A-Za-z0-9+/]+
          | Qm[1-9A-HJ-NP-Za-km-z]{44} | baf[a-z2-7]{56}
          | [0-7][0-9A-HJKMNP-TV-Z]{25}
          | [0-9]+ )
        (?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Labels that precede a digest or embedded data, and how many characters to look back for them.
_BENIGN_LABEL = re.compile(
    r"""(?i)(?:;base64,|\b(?:md5|sha-?\d+|checksum|digest|etag)(?:sum)?[\s"':=]+)\Z"""
)
_LABEL_LOOKBEHIND_CHARS = 24

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KEY_LIKE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# Delimiters that may precede and follow a key in prose, code and URLs.
_BEFORE_KEY = "\"'`([{<>=:,.?&"
_AFTER_KEY = "\"'`)]}<>,.;:?&@"
# Minimum fraction of a string that must consist of words for it to count as an identifier.
_WORD_RATIO_THRESHOLD = 0.5
# At this length or above, letter frequencies suffice to detect a word. About 5% of random strings reach these log odds.
_LONG_WORD, _MIN_LOG_ODDS = 12, -2

_Span = tuple[str, int, int, float]


class SecretScanner:
    """Secret detector that ``scan_secrets`` applies to each text."""

    def __init__(
        self,
        encoding: tiktoken.Encoding,
        max_chars_per_token: float = 2.0,
        min_length: int = 16,
    ):
        self.encoding = encoding
        self.max_chars_per_token = max_chars_per_token
        self.min_length = min_length
        vocab_bytes = b"".join(encoding.token_byte_values()).lower()
        counts = {
            letter: vocab_bytes.count(letter.encode()) + 1
            for letter in string.ascii_lowercase
        }
        # Log-likelihood ratio of each letter in natural text versus a random string.
        self._odds = {
            letter: math.log(n * len(counts) / sum(counts.values()))
            for letter, n in counts.items()
        }

    def find_secrets(self, text: str) -> list[_Span]:
        pattern_matches = list(_match_secret_patterns(text))
        pending_spans = sorted(
            (match.span(1) for _, match in pattern_matches), reverse=True
        )
        covered_end = 0
        findings = [
            (kind, *match.span(), self._chars_per_token(match[1]))
            for kind, match in pattern_matches
        ]
        for run in re.finditer(f"[!-~]{{{self.min_length},}}", text):
            for start, end in self._random_spans(text, *run.span()):
                while pending_spans and pending_spans[-1][0] <= start:
                    covered_end = max(covered_end, pending_spans.pop()[1])
                if end > covered_end:
                    findings.append(
                        (
                            RANDOM_KIND,
                            start,
                            end,
                            self._chars_per_token(text[start:end]),
                        )
                    )
        return sorted(findings, key=lambda span: (span[1], _KINDS.index(span[0])))

    def _random_spans(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Return key spans in a run of visible characters, or the whole run if it is a password with punctuation."""
        key_spans = [
            match.span()
            for match in _KEY_LIKE.finditer(text, start, end)
            if len(match[0]) >= self.min_length
        ]
        has_delimited_key = any(
            (key_start == start or text[key_start - 1] in _BEFORE_KEY)
            and (key_end == end or text[key_end] in _AFTER_KEY)
            for key_start, key_end in key_spans
        )
        if (
            not has_delimited_key
            and _alternates_char_classes(text[start:end])
            and self._is_random(text, start, end)
        ):
            return [(start, end)]
        return [span for span in key_spans if self._is_random(text, *span)]

    def _is_random(self, text: str, start: int, end: int) -> bool:
        return (
            self._chars_per_token(text[start:end]) <= self.max_chars_per_token
            and not self._is_identifier(_BENIGN_RANDOM.sub("", text[start:end]))
            and not _BENIGN_LABEL.search(
                text, max(0, start - _LABEL_LOOKBEHIND_CHARS), start
            )
        )

    def _is_identifier(self, text: str) -> bool:
        """Return whether a string is mostly words or has too few alphanumeric characters to be a key.

        For strings made of short segments of uneven length, such as paths or macros, a single word is enough.
        """
        lengths = [len(segment) for segment in re.findall("[A-Za-z0-9]+", text)]
        word_chars = sum(
            map(len, filter(self._is_word, map(str.lower, _WORD.findall(text))))
        )
        if 2 * sum(
            lengths
        ) < self.min_length or word_chars >= _WORD_RATIO_THRESHOLD * sum(lengths):
            return True
        is_segmented = (
            len(lengths) > 2
            and min(lengths) < max(lengths) < self.min_length
            and not _alternates_char_classes(text)
        )
        return is_segmented and word_chars > 0

    def _is_word(self, letters: str) -> bool:
        """Detect a word by its low token count after a space or, for long foreign words, by letter frequencies."""
        if (
            len(letters) >= _LONG_WORD
            and sum(map(self._odds.get, letters)) > _MIN_LOG_ODDS
        ):
            return True
        return len(letters) > 2 and self._chars_per_token(f" {letters}") > 3

    def _chars_per_token(self, text: str, chunk_size: int = 1024) -> float:
        """Return characters per token, encoding in chunks because BPE is quadratic in an unbroken run's length."""
        chunks = (
            text[offset : offset + chunk_size]
            for offset in range(0, len(text), chunk_size)
        )
        return len(text) / sum(
            len(self.encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def load_encoding(ranks_file: str | Path) -> tiktoken.Encoding:
    """Load an encoding from a tiktoken vocabulary file."""
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "secret_scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def scan_secrets(
    docs: DataFrame,
    ranks_file: str | Path,
    max_chars_per_token: float = 2.0,
    min_length: int = 16,
) -> DataFrame:
    """Add a ``secrets`` column to ``docs`` (``text``), replacing any existing column of that name.

    Each secret has a ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``chars_per_token`` under the
    tiktoken vocabulary in ``ranks_file``. Secrets are sorted by start, then kind. ``SECRET_PATTERNS`` matches
    are always reported, even when two kinds overlap. Any other string of at least ``min_length`` key characters
    (or any visible characters, if it mixes cases like a password) is reported as ``RANDOM_KIND`` if it does not
    exceed ``max_chars_per_token``, unless it is a known digest or an identifier made of words.

    A pattern's span covers the full match, so an assignment's span starts at its keyword. Its
    ``chars_per_token`` is computed from the assigned value only.

    Each text is scanned independently and in full, so duplicate rows and nulls elsewhere have no effect. Null or
    empty texts have no secrets, and empty input returns no rows.
    """
    find_secrets = SecretScanner(
        load_encoding(ranks_file), max_chars_per_token, min_length
    ).find_secrets
    return docs.withColumn(
        "secrets", per_value(find_secrets, _SPANS_TYPE)(coalesce("text", lit("")))
    )


def _match_secret_patterns(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _alternates_char_classes(text: str) -> bool:
    """Return whether uppercase, lowercase and digits alternate often, as in passwords but not in code or junk."""
    char_classes = [(char.isupper(), char.islower()) for char in text if char.isalnum()]
    return text.lower() != text != text.upper() and sum(
        map(ne, char_classes, char_classes[1:])
    ) >= max(3, len(char_classes) / 4)


def format_spans(secrets: Column) -> Column:
    """Format secrets as comma-separated ``kind:start:end`` entries, without exposing their values."""
    return concat_ws(
        ",",
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
    )
