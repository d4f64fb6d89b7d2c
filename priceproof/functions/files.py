"""File type detection and URL resolution."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, when

from priceproof.functions.python_values import per_value

# Maps each file extension to its loader type.
FILE_KINDS = {
    ".txt": "text",
    ".csv": "csv",
    ".xlsx": "workbook",
    ".xls": "workbook",
    ".pdf": "pdf",
}
UNSUPPORTED = "unsupported"

# Captures scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URI = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def file_kind(filename: Column | str) -> Column:
    """Return the loader type for a file based on its extension (case-insensitive)."""
    lower_name = lower(filename)
    kinds = (
        when(lower_name.endswith(extension), kind)
        for extension, kind in FILE_KINDS.items()
    )
    return coalesce(*kinds, lit(UNSUPPORTED))


def is_document_url(url_col: str) -> Column:
    """Check whether a URL points directly to a report file rather than a web page."""
    return col(url_col).contains(".pdf") | col(url_col).contains(".txt")


def resolve_url(base: Column | str, link: Column | str) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL (RFC 3986, section 5.2)."""
    return per_value(_resolve_reference, "string")(base, link)


def _resolve_reference(base: str | None, link: str | None) -> str | None:
    # urljoin is not used because it drops empty path segments and empty queries.
    if base is None or link is None:
        return None
    base_scheme, base_host, base_path, base_query, _ = _URI.fullmatch(base).groups("")
    scheme, host, path, query, fragment = _URI.fullmatch(link.strip()).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            ) + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return root + "/".join([*resolved, ""] if segments[-1] in (".", "..") else resolved)
