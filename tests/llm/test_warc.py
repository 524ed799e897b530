"""Test WARC processing on synthetic crawl responses, some of which are deliberately corrupted."""

import gzip
import hashlib
import json
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from eventspans.llm import warc
from eventspans.llm.storage import list_files
from eventspans.llm.warc_derivatives import build_derivatives, derive_records

SCHEMA = "header string, block binary"
PAGE_HTML = "<title>Caf&eacute;</title><meta name=robots content=all><nav><a href='/a?b&amp;c'>Hjem</a></nav><p>Blåbær"
EXPECTED_TEXT = "Hjem\nBlåbær"
HTML = "Content-Type: text/html"
PLAIN = "Content-Type: text/plain"
CHUNK_LIKE_TEXTS = [
    "A short history of ice\nThe harbour froze.",
    "1\nThe first chapter",
    "2024\nwas cold",
    "0\nis a number",
]


def response(
    record_id: int, payload: bytes, *http_headers: str, **overrides: str
) -> tuple[str, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-02-04T03:00:00Z",
        "WARC-Target-URI": f"https://example.org/{record_id}",
        "WARC-Payload-Digest": warc.digest(payload),
    }
    return warc.make_header(defaults | overrides, block), block


def serialise_record(header: str, block: bytes) -> bytes:
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def index_by_source_and_type(records_df) -> dict[tuple[str, str], tuple[dict, bytes]]:
    parsed = [
        (dict(warc.parse_fields(row.header)), bytes(row.block))
        for row in records_df.collect()
    ]
    return {
        (fields.get("WARC-Refers-To"), fields["WARC-Type"]): (fields, block)
        for fields, block in parsed
    }


def test_records_round_trip_across_multiple_files(spark, tmp_path):
    records = [response(i, Random(i).randbytes(i * 50)) for i in range(40)]
    records += [
        response(40, serialise_record(*records[0])),
        response(41, b"x" * 3_000_000),
        records[1],
    ]
    records_df = spark.createDataFrame([*records, (None, b"skipped")], SCHEMA).coalesce(
        2
    )
    files_df = warc.write_warc(records_df, str(tmp_path / "é x"), file_bytes=5000)
    assert files_df.count() > 4
    actual = warc.read_warc(files_df.union(files_df)).collect()
    assert Counter((row.header, bytes(row.block)) for row in actual) == Counter(records)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1")
            for path in tmp_path.rglob("*.warc.gz")
        )
        == 44
    )
    with pytest.raises(AnalysisException):
        warc.write_warc(records_df, str(tmp_path / "é x"))


def test_corruption_does_not_affect_earlier_records_or_other_files(spark, tmp_path):
    first = serialise_record(*response(1, b"one"))
    second = serialise_record(*response(2, b"two" * 500))
    contents = {
        "plain": first + second,
        "cut": first + second[:-100],
        "cut_header": first + second[:30],
        "cut_gzip": gzip.compress(first) + gzip.compress(second)[:-30],
        "junk": first + b"junk\r\n",
        "absurd_length": first + b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nx",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_warc(list_files(spark, str(tmp_path))).collect()
    actual = {
        (row.path.rpartition("/")[2], row.ordinal): row.problem is None for row in rows
    }
    assert actual == {
        (name, ordinal): ordinal == 0 or name == "plain"
        for name in contents
        for ordinal in (0, 1)
    }


def test_derived_records_reference_source_and_preserve_headers_and_digests(
    spark, tmp_path
):
    header, block = response(
        1,
        PAGE_HTML.encode(),
        HTML,
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Folded: c",
        "\td",
    )
    request = (warc.make_header({"WARC-Type": "request"}, b"GET /"), b"GET /")
    crawl_df = warc.write_warc(
        spark.createDataFrame([request, (header, block)], SCHEMA),
        str(tmp_path / "crawl"),
    )
    derived = index_by_source_and_type(
        warc.read_warc(build_derivatives(crawl_df, str(tmp_path / "derived")))
    )

    assert len(derived) == 2
    (conversion, text), (metadata, content) = (
        derived["<urn:test:1>", "conversion"],
        derived["<urn:test:1>", "metadata"],
    )
    assert text.decode() == EXPECTED_TEXT
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for fields, derived_block in derived.values():
        assert (
            fields["WARC-Target-URI"]
            == fields["WARC-Refers-To-Target-URI"]
            == "https://example.org/1"
        )
        assert fields["WARC-Block-Digest"] == warc.digest(derived_block)

    metadata_json = json.loads(content)
    assert ["WARC/1.1", *map(": ".join, metadata_json["warc_headers"])] == header.split(
        "\r\n"
    )
    assert metadata_json["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
        ["X-Folded", "c d"],
    ]
    digest = warc.digest(block)
    assert metadata_json["digests"]["block"] == {
        "declared": digest,
        "computed": digest,
        "valid": True,
    }
    assert metadata_json["html"] == {
        "title": "Café",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"tag": "a", "url": "/a?b&c"}],
    }


def test_decodes_payloads_or_reports_errors(spark):
    page = PAGE_HTML.encode()
    gzipped = gzip.compress(page)
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = [
        (
            EXPECTED_TEXT,
            chunked,
            HTML,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        (EXPECTED_TEXT, page, HTML, "Transfer-Encoding: chunked"),
        (EXPECTED_TEXT, zlib.compress(page), HTML, "Content-Encoding: deflate"),
        (
            EXPECTED_TEXT,
            zlib.compress(page, wbits=-15),
            HTML,
            "Content-Encoding: deflate",
        ),
        (
            EXPECTED_TEXT,
            PAGE_HTML.encode("latin-1"),
            "content-type: TEXT/HTML; charset=ISO-8859-1",
        ),
        (
            EXPECTED_TEXT,
            f"<meta charset=cp1252>{PAGE_HTML}".encode("cp1252"),
            f"{HTML}; charset=unheard-of",
        ),
        (EXPECTED_TEXT, PAGE_HTML.encode("utf-16")),
        ("<b>", b"<b>", "Content-Type: text/plain"),
        ("", b"", HTML),
        (
            EXPECTED_TEXT,
            f"<!--{' ' * 9000}--><meta charset='latin1'>{PAGE_HTML}".encode("latin-1"),
            HTML,
        ),
        (
            EXPECTED_TEXT,
            f"{PAGE_HTML}<meta http-equiv=Content-Type content='text/html; charset=cp850'>".encode(
                "cp850"
            ),
            HTML,
        ),
        (EXPECTED_TEXT, f"<!-- charset=koi8-r -->{PAGE_HTML}".encode(), HTML),
        *(
            (text, text.encode(), PLAIN, "Transfer-Encoding: chunked")
            for text in CHUNK_LIKE_TEXTS
        ),
        ("cut off", b"4\r\ncut \r\nff\r\noff", PLAIN, "Transfer-Encoding: chunked"),
        *(
            (EXPECTED_TEXT, page, HTML, f"Content-Encoding: {codec}")
            for codec in ("gzip", "deflate", "br", "zstd")
        ),
        (
            EXPECTED_TEXT,
            gzip.compress(page[:9]) + gzip.compress(page[9:]),
            HTML,
            "Content-Encoding: gzip",
        ),
        (
            EXPECTED_TEXT,
            pa.compress(gzipped, "brotli", asbytes=True),
            HTML,
            "Content-Encoding: gzip, br",
        ),
        (
            EXPECTED_TEXT,
            pa.compress(page, "zstd", asbytes=True),
            HTML,
            "Content-Encoding: zstd",
        ),
        (None, b"\x89PNG", "Content-Type: image/png"),
        (None, gzipped[:10] + bytes([7] * 50), HTML, "Content-Encoding: gzip"),
        (None, gzipped, HTML, "Content-Encoding: compress"),
    ]
    records = [response(i, *case[1:]) for i, case in enumerate(cases)]
    derived = index_by_source_and_type(
        derive_records(spark.createDataFrame(records, SCHEMA))
    )
    for i, (text, *_) in enumerate(cases):
        conversion = derived.get((f"<urn:test:{i}>", "conversion"))
        assert (conversion and conversion[1].decode()) == text
        assert ("problem" in json.loads(derived[f"<urn:test:{i}>", "metadata"][1])) == (
            i >= len(cases) - 2
        )


def test_large_payload_is_fully_converted_unless_decompression_limit_is_exceeded(spark):
    text = b"long " * 1_000_000
    rows = [
        response(0, text, PLAIN),
        response(1, gzip.compress(text), PLAIN, "Content-Encoding: gzip"),
    ]
    for limit, expected_ids in [
        (None, [0, 1]),
        (len(text), [0, 1]),
        (len(text) - 1, [0]),
    ]:
        derived = index_by_source_and_type(
            derive_records(
                spark.createDataFrame(rows, SCHEMA), most_inflated_bytes=limit
            )
        )
        converted = {
            source
            for (source, kind), (_, block) in derived.items()
            if kind == "conversion" and block == text
        }
        assert converted == {f"<urn:test:{i}>" for i in expected_ids}
    assert (
        "inflates to more than"
        in json.loads(derived["<urn:test:1>", "metadata"][1])["problem"]
    )


def test_declared_digests_are_preserved_and_validated(spark):
    declared = [
        f"sha256:{hashlib.sha256(b'x').hexdigest()}",
        warc.digest(b"y"),
        "unknown:1",
        None,
    ]
    records = [
        response(i, b"x", **{"WARC-Payload-Digest": digest})
        for i, digest in enumerate(declared)
    ]
    derived = index_by_source_and_type(
        derive_records(spark.createDataFrame(records, SCHEMA))
    )
    checks = [
        json.loads(derived[f"<urn:test:{i}>", "metadata"][1])["digests"]["payload"]
        for i in range(4)
    ]
    assert [(check["declared"], check["valid"]) for check in checks] == list(
        zip(declared, [True, False, None, None])
    )


def test_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    rows = [
        (None, None),
        ("WARC/1.0\r\nwarc-type: response", None),
        *[response(1, b"<p>a", HTML)] * 2,
    ]
    records_df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS path")
    assert sorted(
        Counter(row.header for row in derive_records(records_df).collect()).values()
    ) == [1, 2, 2]
    assert (
        warc.read_warc(
            warc.write_warc(derive_records(records_df.limit(0)), str(tmp_path))
        ).collect()
        == []
    )


def test_make_header_prevents_crlf_injection():
    assert (
        len(
            warc.parse_fields(
                warc.make_header({"WARC-Target-URI": "a\r\nWARC-Type: forged"}, b"")
            )
        )
        == 3
    )
