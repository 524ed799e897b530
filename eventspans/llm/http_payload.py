"""Decode HTTP payloads: chunked transfer encoding, content compression and character encoding.

Many crawlers dechunk and decompress payloads but keep the original headers, so a declared encoding is only applied when
the payload actually matches it.
"""

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

from eventspans.llm.columns import CHUNK_BYTES

_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]++)[ \t]*+(?:;[^\r\n]*+)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_TRAILERS = re.compile(rb"(?:[\w-]++:[^\r\n]*+\r?\n)*+\s*+")
_CHARSET = re.compile(r"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Supported content encodings and their magic bytes (empty if the format has none).
_MAGIC_BYTES = {
    "gzip": b"\x1f\x8b",
    "x-gzip": b"\x1f\x8b",
    "zstd": b"\x28\xb5\x2f\xfd",
    "deflate": b"",
    "br": b"",
}
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1a]")


def decode_chunked(payload: bytes) -> bytes:
    """Decode a chunked payload, allowing truncation after the first chunk. Return any other payload unchanged."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(payload, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks) if _TRAILERS.fullmatch(payload, end) else payload
        if end >= len(payload):
            return b"".join([*chunks, payload[header.end() :]]) if chunks else payload
        if not (line_end := _LINE_END.match(payload, end)):
            return payload
        chunks.append(payload[header.end() : end])
        offset = line_end.end()
    return b"".join(chunks) if offset == len(payload) else payload


def decompress_body(body: bytes, encodings: str, limit: int | None) -> bytes:
    """Decode the content `encodings` in reverse order.

    Raises ValueError if the output exceeds `limit` bytes, or if decompression fails and the body looks binary.
    """
    for encoding in reversed(encodings.replace(",", " ").split()):
        if encoding == "identity" or not body.startswith(
            _MAGIC_BYTES.get(encoding, b"")
        ):
            continue
        decompressed = bytearray()
        try:
            for chunk in _iter_decompressed_chunks(body, encoding):
                decompressed += chunk
                if limit is not None and len(decompressed) > limit:
                    raise ValueError(f"the payload inflates to more than {limit} bytes")
        except (OSError, zlib.error) as error:
            if _CONTROL_BYTE.search(body):
                raise ValueError(
                    f"cannot undo the content encoding {encoding}: {error}"
                ) from error
        else:
            body = bytes(decompressed)
    return body


def find_charsets(declaration: str) -> list[str]:
    return _CHARSET.findall(declaration)


def decode_text(body: bytes, declared_charsets: list[str]) -> str:
    """Decode `body` using its byte order mark, falling back to the first known declared charset and then UTF-8."""
    for name in [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ] + declared_charsets:
        try:
            # Browsers treat ASCII and ISO-8859-1 as Windows-1252, and pages rely on it.
            return body.decode(
                (
                    "cp1252"
                    if codecs.lookup(name).name in ("ascii", "iso8859-1")
                    else name
                ),
                "replace",
            )
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


def _iter_decompressed_chunks(body: bytes, encoding: str) -> Iterator[bytes]:
    if encoding not in _MAGIC_BYTES:
        raise OSError("it is not supported")
    if encoding in ("br", "zstd"):
        stream = pa.CompressedInputStream(
            pa.BufferReader(body), "brotli" if encoding == "br" else encoding
        )
        yield from iter(lambda: stream.read(CHUNK_BYTES), b"")
        return
    # Servers send "deflate" either zlib-wrapped or raw, and gzip streams may have multiple members.
    wbits = (
        -zlib.MAX_WBITS
        if encoding == "deflate" and not body.startswith(b"\x78")
        else zlib.MAX_WBITS | 32
    )
    while True:
        decompressor = zlib.decompressobj(wbits)
        while not decompressor.eof and (
            chunk := decompressor.decompress(body, CHUNK_BYTES)
        ):
            yield chunk
            body = decompressor.unconsumed_tail
        if wbits < 0 and not decompressor.eof:
            raise OSError("the stream does not end")
        if not (body := decompressor.unused_data).startswith(_MAGIC_BYTES["gzip"]):
            return
