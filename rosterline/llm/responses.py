"""Parse a WARC response record into headers, digests, page text and links."""

import base64
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

HEADERS_SCHEMA = "array<struct<name:string,value:string>>"
RESPONSE_SCHEMA = (
    "warc_type string, record_id string, target_uri string, date string, "
    f"warc_headers {HEADERS_SCHEMA}, status int, http_headers {HEADERS_SCHEMA}, "
    "block_digest string, payload_digest string, digests_match boolean, "
    "title string, links array<string>, text string, problem string"
)

# Payloads that decompress to more than this are reported in the ``problem`` field.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

# Elements whose content is not rendered, and elements that start a new line.
HIDDEN_ELEMENTS = "script style template noscript title".split()
BLOCK_ELEMENTS = (
    """address article aside blockquote br dd div dl dt figcaption figure footer form
    h[1-6] header hr li main nav ol p pre section table td th tr ul""".split()
)

# Each pattern also matches at end of input, so malformed markup is scanned only once.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
_HIDDEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(HIDDEN_ELEMENTS)})\b[^>]*+>?(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK = re.compile(rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})\b{_REST_OF_TAG}", re.I)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_REST_OF_TAG}")
_LINK = re.compile(
    r"""<a\s[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of a WARC file, skipping lines outside any record."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            _, headers, _ = _parse_message(b"".join(header_lines))
            length = _headers_to_dict(headers).get("content-length", "")
            yield b"".join(
                [*header_lines, stream.read(int(length) if length.isdecimal() else 0)]
            )


def read_response(record: bytes | None) -> dict:
    """Parse a record into ``RESPONSE_SCHEMA`` fields.

    On a parse error, return the fields read so far with the error message in ``problem``.
    """
    response: dict = {}
    try:
        for fields in _read(record or b""):
            response |= fields
    except (ValueError, zlib.error) as error:
        response["problem"] = str(error)
    return response


def parse_html(markup: str) -> dict:
    """Extract a page's title, unresolved links and visible text, with one line per block."""
    parts = _HIDDEN.split(markup)
    visible_html = "".join(parts[::3])
    titles = (
        text
        for tag, text in zip(parts[1::3], parts[2::3])
        if str(tag).lower() == "title"
    )
    lines = (_strip_tags(block) for block in _BLOCK.split(visible_html) if block)
    return {
        "title": next(map(_strip_tags, titles), None),
        "links": [
            html.unescape("".join(groups)).strip()
            for groups in _LINK.findall(visible_html)
        ],
        "text": "\n".join(filter(None, lines)),
    }


def _read(record: bytes) -> Iterator[dict]:
    version, warc_headers, block = _parse_message(record)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    warc = _headers_to_dict(warc_headers)
    yield {
        "warc_type": warc.get("warc-type"),
        "record_id": warc.get("warc-record-id"),
        "target_uri": warc.get("warc-target-uri"),
        "date": warc.get("warc-date"),
        "warc_headers": warc_headers,
    }
    if warc.get("warc-type", "response") != "response":
        return
    length = warc.get("content-length", "")
    if not length.isdecimal() or int(length) > len(block):
        raise ValueError("the block is cut short or has no length")
    block = block[: int(length)]

    status_line, http_headers, payload = _parse_message(block)
    actual = {"block": _digest(block), "payload": _digest(payload)}
    expected = {
        part: warc.get(f"warc-{part}-digest", digest) for part, digest in actual.items()
    }
    comparable = [part for part in actual if len(expected[part]) == len(actual[part])]
    yield {f"{part}_digest": digest for part, digest in expected.items()}
    yield {"digests_match": all(expected[part] == actual[part] for part in comparable)}
    if not (status := _STATUS.match(status_line)):
        raise ValueError("not an HTTP response")
    yield {"status": int(status[1]), "http_headers": http_headers}

    http = _headers_to_dict(http_headers)
    mime_type = http.get("content-type", "text/html").lower()
    if status[1].startswith("2") and (
        "html" in mime_type or mime_type.startswith("text/plain")
    ):
        content = _decode_text(_decode_payload(payload, http), mime_type)
        yield parse_html(content) if "html" in mime_type else {"text": content}


def _parse_message(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Return the start line, the unfolded headers in their original order, and the body."""
    head, *body = _BLANK_LINE.split(data, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines if line.strip())
    return (
        start_line,
        [(name.strip(), value.strip()) for name, _, value in fields],
        b"".join(body),
    )


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _decode_payload(payload: bytes, headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding and decompress the payload."""
    if "chunked" in headers.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        payload
    ):
        chunks, pos = [], 0
        while (
            pos < len(payload)
            and (line := _CHUNK_SIZE.match(payload, pos))
            and int(line[1], 16)
        ):
            pos = line.end() + int(line[1], 16)
            chunks.append(payload[line.end() : pos])
        payload = b"".join(chunks)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("the compressed payload is cut short or too large")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's charset and then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        content = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except LookupError:
        content = body.decode("utf-8", "replace")
    # Some codecs emit lone surrogates, which are invalid in UTF-8.
    return content.encode(errors="replace").decode("utf-8-sig")


def _strip_tags(markup: str) -> str:
    return " ".join(html.unescape(_TAG.sub("", markup)).split())
