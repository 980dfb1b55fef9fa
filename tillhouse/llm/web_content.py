"""Decode HTTP response bodies and extract page text, titles and links.

Every pattern stops at the end of the input, so unclosed markup is processed in linear time.
"""

import re
import zlib
from collections.abc import Mapping
from html import unescape
from typing import NamedTuple

# Bodies that exceed this size when inflated are rejected as decompression bombs.
MAX_INFLATED_BYTES = 2**27

HTML_TYPES = ("text/html", "application/xhtml+xml")

# Elements that start a new line in the extracted text.
BLOCK_ELEMENTS = (
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "br",
        "dd",
        "div",
        "dl",
        "dt",
        "figcaption",
    ),
    *(
        "footer",
        "form",
        "h[1-6]",
        "header",
        "hr",
        "li",
        "main",
        "nav",
        "ol",
        "option",
        "p",
        "pre",
    ),
    *("section", "table", "td", "th", "title", "tr", "ul"),
)

_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})(?![\w-]){_TAG_TAIL_PATTERN}", re.I | re.A
)
_TAG = re.compile(rf"<[A-Za-z/!?]{_TAG_TAIL_PATTERN}")
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.I)
_LINK = re.compile(
    r"""<a\s[^<>]*?(?<![\w-])href\s*=\s*("[^"<]*"|'[^'<]*'|[^\s<>]+)""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})(?:[ ;][^\r\n]*)?\r?\n")

# Number of leading bytes to scan for a charset declaration, per the HTML standard.
_CHARSET_PRESCAN_BYTES = 1024
_LINE_BREAK = "\0"


class Page(NamedTuple):
    """The visible text, title and outgoing links of a web page."""

    text: str
    title: str | None
    links: list[str]


def decode_chunked_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    """Decode chunked transfer encoding, passing through bodies a crawler has already decoded."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def decompress_payload(payload: bytes, headers: Mapping[str, str]) -> bytes | None:
    """Decode the Content-Encoding. Return ``None`` for unsupported, corrupt or oversized data."""
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                content = decompressor.decompress(payload, MAX_INFLATED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return content
    return None


def parse_page(content: bytes, content_type: str) -> Page | None:
    """Parse HTML or plain text; return ``None`` for other media types. No type implies HTML."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type == "text/plain":
        return Page(_decode(content, content_type), None, [])
    if media_type and media_type not in HTML_TYPES:
        return None
    markup = _HIDDEN_CONTENT.sub(
        "", _decode(content, content_type).replace(_LINE_BREAK, "")
    )
    lines = unescape(_TAG.sub("", _BLOCK_TAG.sub(_LINE_BREAK, markup))).split(
        _LINE_BREAK
    )
    title_match = _TITLE.search(markup)
    return Page(
        "\n".join(filter(None, map(_collapse_spaces, filter(None, lines)))),
        _collapse_spaces(unescape(title_match[1])) if title_match else None,
        [unescape(link.strip("\"'")) for link in _LINK.findall(markup)],
    )


def _collapse_spaces(text: str) -> str:
    return " ".join(text.split())


def _decode(content: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, else the page's declared charset, else UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
    )
    try:
        text = content.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, ValueError):
        text = content.decode("utf-8", "replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
