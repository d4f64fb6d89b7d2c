"""Decoders that parse a raw MIME message into its headers and parts."""

import email
import email.policy
import email.utils
import re
from collections.abc import Iterator
from email.errors import MessageError
from email.message import Message

from pyspark.sql import Column

from priceproof.functions.python_values import per_value

MESSAGE_SCHEMA = """struct<
    reason: string, sender: string, subject: string,
    parts: array<struct<depth: int, content_type: string, filename: string, payload: binary, text: string>>>"""

_PARSE_ERRORS = (
    MessageError,
    AttributeError,
    LookupError,
    RecursionError,
    TypeError,
    ValueError,
)


def read_message(raw: Column | str) -> Column:
    """Parse a raw message into a ``MESSAGE_SCHEMA`` struct. Rejected messages have only ``reason`` set.

    ``payload`` holds a part's bytes after transfer decoding. Body candidates (plain text parts, or the
    only part of a non-multipart message) also have ``text``, the payload decoded with the part's charset.
    """
    return per_value(_parse_message, MESSAGE_SCHEMA)(raw)


def read_searchable(raw: Column | str) -> Column:
    """Parse a raw message into a struct of ``reason``, ``subject`` and the ``text`` used for mailbox search.

    ``text`` joins the From header, the subject and plain text parts without a filename. Attachments are not decoded.
    """
    return per_value(
        _parse_searchable, "struct<reason: string, subject: string, text: string>"
    )(raw)


class _MimePart(Message):
    """A MIME part that preserves attached messages as raw bytes instead of parsing them recursively."""

    def declared_type(self) -> str:
        return super().get_content_type()

    def get_content_type(self) -> str:
        content_type = self.declared_type()
        return (
            "application/octet-stream"
            if content_type.startswith("message/")
            else content_type
        )


class _PlainHeaderPolicy(email.policy.Compat32):
    """A policy that returns headers as unfolded text. The default policy's header objects cost ten times as much."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        return _sanitize_utf8(value.replace("\r", "").replace("\n", ""))


def _parse_message(raw: bytes | None) -> dict:
    try:
        message = _open(raw)
        parts = []
        for depth, part in _iter_leaf_parts(message):
            payload = part.get_payload(decode=True) or b""
            is_body = depth == 0 or part.declared_type() == "text/plain"
            text = _decode_payload(part, payload) if is_body else None
            parts.append(
                (
                    depth,
                    part.declared_type(),
                    _decode_header(part.get_filename()),
                    payload,
                    text,
                )
            )
        return {
            "sender": _parse_address(message["From"]),
            "subject": _decode_header(message["Subject"]),
            "parts": parts,
        }
    except _PARSE_ERRORS as error:
        return {"reason": _sanitize_utf8(str(error))}


def _parse_searchable(raw: bytes | None) -> dict:
    try:
        message = _open(raw)
        subject = _decode_header(message["Subject"])
        bodies = (
            _decode_payload(part, part.get_payload(decode=True) or b"")
            for _, part in _iter_leaf_parts(message)
            if not part.get_filename() and part.declared_type() == "text/plain"
        )
        return {
            "subject": subject,
            "text": "\n".join(
                [_decode_header(message["From"]), subject or "", *bodies]
            ),
        }
    except _PARSE_ERRORS as error:
        return {"reason": _sanitize_utf8(str(error))}


def _open(raw: bytes | None) -> _MimePart:
    if not raw:
        raise ValueError("no content")
    message = email.message_from_bytes(raw, _MimePart, policy=_PlainHeaderPolicy())
    if "From" not in message:
        raise ValueError("no From header")
    return message


def _iter_leaf_parts(
    part: _MimePart, depth: int = 0
) -> Iterator[tuple[int, _MimePart]]:
    if part.is_multipart():
        for child in part.get_payload():
            yield from _iter_leaf_parts(child, depth + 1)
    else:
        yield depth, part


def _parse_address(header: str) -> str:
    addresses = [address for _, address in email.utils.getaddresses([header])]
    return next(
        (address for address in addresses if "@" in address), "".join(addresses[:1])
    ).lower()


def _decode_header(header: str | None) -> str | None:
    """Decode the RFC 2047 encoded words in a header."""
    if header is None or "=?" not in header:
        return header and _sanitize_utf8(header)
    return _sanitize_utf8(str(email.policy.default.header_factory("Subject", header)))


def _decode_payload(part: _MimePart, payload: bytes) -> str:
    try:
        return _sanitize_utf8(
            payload.decode(part.get_content_charset("utf-8"), "replace")
        )
    except (LookupError, ValueError):
        return payload.decode("utf-8", "replace")


def _sanitize_utf8(text: str) -> str:
    """Decode surrogate-escaped bytes as UTF-8 and replace invalid sequences so Spark can store the text."""
    if text.isascii():
        return text
    encodable_text = re.sub("[\ud800-\udc7f\udd00-\udfff]", "\ufffd", text)
    return encodable_text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
