"""Derive metadata and plain-text records from WARC responses for downstream text pipelines."""

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from eventspans.llm import warc
from eventspans.llm.html_tree import Page, parse_html, extract_visible_text
from eventspans.llm.http_payload import (
    find_charsets,
    decode_text,
    decompress_body,
    decode_chunked,
)

MAX_DECOMPRESSED_BYTES = 1 << 28

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_DERIVED_SCHEMA = pa.schema({"header": pa.string(), "block": pa.binary()})


class _Response(NamedTuple):
    status_line: str | None
    fields: list[tuple[str, str]]
    payload: bytes

    def field(self, name: str) -> str:
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )


def derive_records(
    records: DataFrame, most_inflated_bytes: int | None = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive metadata and conversion records (`header`, `block`) from the responses in `records`, without a shuffle.

    Every response produces a JSON `metadata` record containing the source's WARC and HTTP headers (preserving order
    and duplicates), its declared digests and their validity, and, for HTML, the title, meta tags and links.
    HTML and plain-text responses also produce a `conversion` record with all visible text in UTF-8, even if it is
    empty. Both records reference the source's ID, URI and date in their `WARC-Refers-To` fields, and the metadata
    record references the conversion record in `WARC-Concurrent-To`.

    Payloads are converted in full regardless of size. The only limit guards against decompression bombs: a
    compressed payload may not expand beyond `most_inflated_bytes`. Pass None to disable it.

    If a payload cannot be decoded, the conversion record is omitted and the error is recorded in the metadata. Other
    record types and rows without a header are skipped, and a null block is treated as empty. Record IDs are hashes of
    the source, so duplicate responses produce identical records.
    """
    responses = records.filter(
        warc.header_field("WARC-Type").rlike(r"(?i)^response\s*$")
    )
    normalized = responses.selectExpr("header", "coalesce(block, X'') AS block")
    return normalized.mapInArrow(
        partial(_derive_batches, limit=most_inflated_bytes),
        "header string, block binary",
    )


def build_derivatives(
    files: DataFrame,
    folder: str,
    most_inflated_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Write records derived from the WARC `files` (`path`) to a new `folder` and return the output file listing."""
    return warc.write_warc(
        derive_records(warc.read_warc(files), most_inflated_bytes), folder
    )


def _derive_batches(
    batches: Iterator[pa.RecordBatch], limit: int | None
) -> Iterator[pa.RecordBatch]:
    derived = starmap(
        partial(_derive_from_record, limit=limit), warc.iter_headers_and_blocks(batches)
    )
    return warc.to_record_batches(chain.from_iterable(derived), _DERIVED_SCHEMA)


def _derive_from_record(header: str, block: bytes, limit: int | None) -> Iterator[dict]:
    fields = warc.parse_fields(header)
    source_headers = {name.lower(): value for name, value in reversed(fields)}
    response = _parse_response(block)
    digests = {
        "block": _check_digest(block, source_headers.get("warc-block-digest")),
        "payload": _check_digest(
            response.payload, source_headers.get("warc-payload-digest")
        ),
    }
    metadata = {
        "warc_headers": fields,
        "status_line": response.status_line,
        "http_headers": response.fields,
        "digests": digests,
    }
    try:
        text, metadata["html"] = _read_content(response, limit)
    except ValueError as error:
        text, metadata["problem"] = None, str(error)

    def build_fields(record_type: str, content_type: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc.make_record_id(
                f"{record_type} {digests['block']['computed']} {header}"
            ),
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Refers-To": source_headers.get("warc-record-id"),
            "WARC-Refers-To-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Refers-To-Date": source_headers.get("warc-date"),
            "Content-Type": content_type,
        }

    metadata_fields = build_fields("metadata", "application/json")
    if text is not None:
        text_fields = build_fields("conversion", "text/plain; charset=utf-8")
        content = text.encode(errors="replace")
        metadata_fields["WARC-Concurrent-To"] = text_fields["WARC-Record-ID"]
        yield {"header": warc.make_header(text_fields, content), "block": content}
    content = json.dumps(metadata, separators=(",", ":")).encode()
    yield {"header": warc.make_header(metadata_fields, content), "block": content}


def _check_digest(content: bytes, declared: str | None) -> dict:
    """Verify a Base32 or hex digest. `valid` is None if the digest is missing or its algorithm is unsupported."""
    computed = warc.digest(content)
    algorithm, _, value = (declared or "").lower().partition(":")
    valid = None
    if declared == computed:
        valid = True
    elif algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        valid = value.rstrip("=") in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )
    return {"declared": declared, "computed": computed, "valid": valid}


def _parse_response(block: bytes) -> _Response:
    """Parse an HTTP response. A non-HTTP block, e.g. from another protocol, is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return _Response(None, [], block)
    head, *payload = _HTTP_HEADER_END.split(block, maxsplit=1)
    head = head.decode("latin-1")
    return _Response(
        head.partition("\n")[0].strip(), warc.parse_fields(head), b"".join(payload)
    )


def _read_content(
    response: _Response, limit: int | None
) -> tuple[str | None, dict | None]:
    """Extract the text and HTML metadata. Either is None if it does not apply to the media type."""
    media_type = response.field("content-type").partition(";")[0].strip()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None, None
    body = (
        decode_chunked(response.payload)
        if "chunked" in response.field("transfer-encoding")
        else response.payload
    )
    body = decompress_body(body, response.field("content-encoding"), limit)
    charsets = find_charsets(response.field("content-type"))
    text = decode_text(body, charsets)
    if media_type == "text/plain":
        return text, None
    if not media_type and not text.lstrip().startswith("<"):
        return None, None
    page = parse_html(text)
    # A charset declaration can appear anywhere in the page, so it is only known after parsing.
    if (declared := _declared_charsets(text, page)) and (
        redecoded := decode_text(body, charsets + declared)
    ) != text:
        page = parse_html(redecoded)
    return extract_visible_text(page), _extract_page_metadata(page)


def _declared_charsets(content: str, page: Page) -> list[str]:
    """Return the charsets specified in the page's meta tags and XML declaration."""
    charsets = []
    for attrs in (
        element.attributes for element in page.elements if element.tag == "meta"
    ):
        if "charset" in attrs:
            charsets.append(attrs["charset"].strip(" /"))
        elif attrs.get("http-equiv", "").lower() == "content-type":
            charsets += find_charsets(attrs.get("content", ""))
    return charsets + (
        find_charsets(content.partition(">")[0]) if content.startswith("<?xml") else []
    )


def _extract_page_metadata(page: Page) -> dict:
    elements_with_attrs = [element for element in page.elements if element.attributes]
    return {
        "title": page.title,
        "metas": [
            element.attributes
            for element in elements_with_attrs
            if element.tag == "meta"
        ],
        "links": [
            {"tag": element.tag, "url": element.attributes[name]}
            for element in elements_with_attrs
            for name in ("href", "src", "action")
            if name in element.attributes
        ],
    }
