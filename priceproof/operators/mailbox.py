"""Search the subscriber's mailbox for each source's latest message, attachments and sign-in code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    posexplode_outer,
    reverse,
    sha2,
    struct,
    zeroifnull,
)

from priceproof.functions.python_values import limit_arrow_batch_size
from priceproof.functions.text import extract_six_digit_code, distinct_words
from priceproof.operators.relational import evaluate_once, fetch_by_id, skew_join
from priceproof.sources.folders import materialize
from priceproof.sources.mime import read_message, read_searchable

# Declared MIME types of attachments that can contain prices.
XLSX_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
PDF_TYPE = "application/pdf"
ATTACHMENT_TYPES = (PDF_TYPE, "text/plain", XLSX_TYPE, "text/csv")

ATTACHMENT_COLUMNS = (
    "spider",
    "filename",
    "message_id",
    "content_type",
    "n_bytes",
    "sha256",
)
SEARCHABLE_SCHEMA = (
    "message_id BIGINT, subject STRING, words ARRAY<STRING>, reason STRING"
)


def open_messages(messages: DataFrame) -> DataFrame:
    """Replace ``raw`` with the parsed ``sender``, ``subject`` and ``parts``, or a rejection ``reason``."""
    passthrough_cols = [name for name in messages.columns if name != "raw"]
    return limit_arrow_batch_size(messages).select(
        *passthrough_cols, inline(array(read_message("raw")))
    )


def extract_message_parts(messages: DataFrame) -> DataFrame:
    """Return one row per MIME part with its ``content``, and one row per rejected message with its ``reason``."""
    parsed_messages = open_messages(messages.select("message_id", "raw"))
    parts = parsed_messages.select(
        "message_id",
        "sender",
        "subject",
        "reason",
        posexplode_outer("parts").alias("part_ix", "part"),
    )
    return _add_size_and_digest(
        parts.selectExpr(
            "message_id",
            "part_ix",
            "part.depth",
            "sender",
            "subject",
            "part.content_type",
            "part.filename",
            "part.payload AS content",
            "reason",
        )
    )


def _add_size_and_digest(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"n_bytes": length("content").cast("bigint"), "sha256": sha2("content", 256)}
    )


def searchable(messages: DataFrame) -> DataFrame:
    """Return each message's ``subject`` and distinct searchable ``words``, or a rejection ``reason``."""
    texts = limit_arrow_batch_size(messages).select(
        "message_id", inline(array(read_searchable("raw")))
    )
    return texts.select(
        "message_id", "subject", evaluate_once(words=distinct_words("text")), "reason"
    )


def _get_search_terms(sources: DataFrame) -> DataFrame:
    return sources.filter("mail_term IS NOT NULL").select(
        "spider", lower("mail_term").alias("word")
    )


def search_messages(tokenized_messages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``spider`` and ``message_id`` for every message containing a source's ``mail_term`` as a whole word."""
    postings = tokenized_messages.select("message_id", explode("words").alias("word"))
    return skew_join(postings, _get_search_terms(sources), ["word"]).select(
        "spider", "message_id"
    )


def search(tokenized_messages: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a ``mail_term``, return the latest message containing that word, and ``n_matches``.

    Message words are joined to the distinct terms and aggregated per term before the join to sources,
    so neither a common word nor a term shared by many sources causes join fan-out.
    """
    postings = tokenized_messages.select(
        "message_id", "subject", explode("words").alias("word")
    )
    terms = _get_search_terms(sources)
    term_matches = (
        skew_join(postings, terms.select("word").distinct(), ["word"], "left_semi")
        .groupBy("word")
        .agg(
            F.max(struct("message_id", "subject")).alias("newest"),
            count("*").alias("n_matches"),
        )
    )
    search_results = skew_join(terms, term_matches, ["word"], "left")
    return search_results.select(
        "spider", "newest.*", zeroifnull("n_matches").alias("n_matches")
    )


def parse_matched_messages(search_results: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``parts`` of each source's matched message, given materialized search results.

    Each message is parsed once, even if several sources match it. Attachments of other messages are not decoded.
    """
    matches = search_results.select("spider", "message_id").dropna()
    raw_messages = fetch_by_id(
        matches.select("message_id").distinct(),
        messages.select("message_id", "raw"),
        "message_id",
    )
    return skew_join(matches, open_messages(raw_messages), ["message_id"])


def get_usable_attachments(parsed_messages: DataFrame) -> DataFrame:
    """Return each source's named top-level attachments of a supported type, with their ``content``.

    Deduplicates by filename, keeping the last. A message with no such attachment yields one row with null ``filename``.
    """
    attachments = F.filter(
        "parts",
        lambda part: (part["depth"] == 1)
        & (part["filename"] != "")
        & part["content_type"].isin(*ATTACHMENT_TYPES),
    )
    deduplicated = F.filter(
        "last_first",
        lambda part, position: array_position("names", part["filename"])
        == position + 1,
    )
    files = (
        parsed_messages.select(
            "spider", "message_id", evaluate_once(last_first=reverse(attachments))
        )
        .withColumn("names", col("last_first.filename"))
        .select("spider", "message_id", inline_outer(deduplicated))
        .withColumnRenamed("payload", "content")
    )
    return _add_size_and_digest(files).select(*ATTACHMENT_COLUMNS, "content")


def extract_sign_in_codes(parsed_messages: DataFrame) -> DataFrame:
    """Return the six-digit ``code`` in each source's message body, or an empty string if there is none."""
    bodies = F.filter(
        "parts", lambda part: (part["depth"] <= 1) & part["text"].isNotNull()
    )
    return parsed_messages.select(
        "spider",
        coalesce(extract_six_digit_code(get(bodies, 0)["text"]), lit("")).alias("code"),
    )
