"""Extract positioned text from simple, machine-generated PDFs, such as emailed price sheets.

Supports uncompressed and Flate-compressed pages with single-byte fonts. Scans, encrypted files, composite fonts,
rotated text and text in form XObjects require a full PDF library, passed to ``read_text_runs`` as ``decoder``.
"""

import re
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column

from priceproof.functions.python_values import per_value

# Page number, x (from the left), y (from the bottom), font size, and text.
TextRun = tuple[int, float, float, float, str]
Decoder = Callable[[bytes], list[TextRun]]

_RESULT_SCHEMA = "struct<reason: string, runs: array<struct<page_no: int, x: double, y: double, size: double, text: string>>>"

_OBJECT_RE = re.compile(
    rb"(?<!\d)(\d+) \d+ obj(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj", re.DOTALL
)
_TOKEN_RE = re.compile(
    rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|/?[^\s()<>\[\]/]+",
    re.DOTALL,
)
_ESCAPE_RE = re.compile(rb"\\(?:([0-7]{1,3})|\r?\n|(.))", re.DOTALL)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
_SHOW_TEXT_OPERATORS = (b"Tj", b"TJ", b"'", b'"')

_Matrix = tuple[float, float, float, float, float, float]
_IDENTITY_MATRIX = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)

# Gaps within a run that exceed this width, in thousandths of the font size, are treated as spaces.
_WORD_GAP = 200


def plain_pdf_runs(content: bytes) -> list[TextRun]:
    """Extract a PDF's text runs in page order. Raises ``ValueError`` for invalid or unsupported files."""
    if not content.startswith(b"%PDF") or content.rfind(b"%%EOF") <= content.rfind(
        b"endobj"
    ):
        raise ValueError("not a complete PDF")
    if re.search(rb"/(?:Encrypt|Type0|ObjStm)\b", content):
        raise ValueError("needs a full PDF decoder")
    objects = {
        object_id: (entries, stream)
        for object_id, entries, stream in _OBJECT_RE.findall(content)
    }
    forms = (
        _decompress_stream(*obj)
        for obj in objects.values()
        if re.search(rb"/Subtype\s*/Form\b", obj[0])
    )
    if any(
        token in _SHOW_TEXT_OPERATORS
        for form in forms
        for token in _TOKEN_RE.findall(form)
    ):
        raise ValueError("text in a form object needs a full PDF decoder")

    def find_references(entries: bytes, key: bytes) -> list[bytes]:
        match = re.search(key + rb"\s*(\[[^\]]*\]|\d+ \d+ R)", entries)
        return re.findall(rb"(\d+) \d+ R", match[1]) if match else []

    def iter_pages(node_id: bytes) -> Iterator[bytes]:
        entries = objects.pop(node_id)[0]
        for child_id in find_references(entries, b"/Kids") or find_references(
            entries, b"/Pages"
        ):
            yield from iter_pages(child_id)
        if re.search(rb"/Type\s*/Page\b", entries):
            yield b"\n".join(
                _decompress_stream(*objects[object_id])
                for object_id in find_references(entries, b"/Contents")
            )

    (root_id,) = find_references(content[content.rfind(b"/Root") :], b"/Root")
    return [
        (page_no, *run)
        for page_no, page in enumerate(iter_pages(root_id), start=1)
        for run in _iter_text_runs(page)
    ]


def read_text_runs(content: Column | str, decoder: Decoder = plain_pdf_runs) -> Column:
    """Decode a PDF into a struct holding its text ``runs``, or a ``reason`` if the decoder fails."""

    def decode_pdf(data: bytes | None) -> dict:
        try:
            return {"runs": decoder(data or b"")}
        except Exception as error:
            return {"reason": f"{type(error).__name__}: {error}"}

    return per_value(decode_pdf, _RESULT_SCHEMA)(content)


def _decompress_stream(entries: bytes, stream: bytes) -> bytes:
    return zlib.decompress(stream) if b"/FlateDecode" in entries else stream


def _iter_text_runs(page: bytes) -> Iterator[tuple[float, float, float, str]]:
    """Yield a page's text runs, positioned by the current transformation matrix (CTM) and the text line matrix."""
    ctm = _IDENTITY_MATRIX
    line_matrix = _IDENTITY_MATRIX
    leading = 0.0
    font_size = 0.0
    state_stack = []
    operands = []
    for token in _TOKEN_RE.findall(page):
        if token[:1] in b"(</+-.0123456789":
            operands.append(token)
            continue
        if token == b"q":
            state_stack.append((ctm, leading, font_size))
        elif token == b"Q" and state_stack:
            ctm, leading, font_size = state_stack.pop()
        elif token == b"cm":
            ctm = _multiply_matrices(tuple(map(float, operands[-6:])), ctm)
        elif token in (b"BT", b"Tm"):
            line_matrix = (
                tuple(map(float, operands[-6:])) if token == b"Tm" else _IDENTITY_MATRIX
            )
        elif token == b"Tf":
            font_size = float(operands[-1])
        elif token == b"TL":
            leading = float(operands[-1])
        elif token in (b"Td", b"TD"):
            tx, ty = map(float, operands[-2:])
            line_matrix = _multiply_matrices((1, 0, 0, 1, tx, ty), line_matrix)
            leading = -ty if token == b"TD" else leading
        elif token in (b"T*", b"'", b'"'):
            line_matrix = _multiply_matrices((1, 0, 0, 1, 0, -leading), line_matrix)
        if token in _SHOW_TEXT_OPERATORS:
            scale_x, shear_y, _, scale_y, x, y = _multiply_matrices(line_matrix, ctm)
            if abs(shear_y) >= scale_x:
                raise ValueError("turned text needs a full PDF decoder")
            yield x, y, abs(font_size * scale_y), "".join(
                map(_decode_text_operand, operands)
            )
        operands = []


def _multiply_matrices(left: _Matrix, right: _Matrix) -> _Matrix:
    """Return the product of two affine matrices."""
    (a, b, c, d, e, f), (g, h, i, j, x, y) = left, right
    return (
        a * g + b * i,
        a * h + b * j,
        c * g + d * i,
        c * h + d * j,
        e * g + f * i + x,
        e * h + f * j + y,
    )


def _decode_text_operand(operand: bytes) -> str:
    if operand.startswith(b"("):
        data = _ESCAPE_RE.sub(
            lambda m: (
                bytes([int(m[1], 8) % 256])
                if m[1]
                else _ESCAPE_SEQUENCES.get(m[2], m[2])
            ),
            operand[1:-1],
        )
    elif operand.startswith(b"<"):
        digits = "".join(operand[1:-1].decode().split())
        data = bytes.fromhex(digits + "0" * (len(digits) % 2))
    else:
        data = b" " if float(operand) < -_WORD_GAP else b""
    return data.decode("cp1252", "replace")
