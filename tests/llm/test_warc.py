"""Test WARC derivatives of synthetic responses with an independent parser, and file round trips."""

import base64
import gzip
import hashlib
import json
import uuid

import pytest

from rosterline.llm.responses import parse_html, read_response
from rosterline.llm.warc import build_derivatives, read_records, write_records
from tests.llm import support
from tests.support import assert_same_rows

SAMPLE_HTML = """<!DOCTYPE html><head><title>A &amp; B</title><script>x = "</p><a href='no'>"</script>
</head><body><!-- <p>hidden --><h1>Caf&eacute;
  <b>news</b></h1><p title="a > b">1 < 2<br>See <A class=x HREF="/a?b=1&amp;c">this</a>.</body>"""
HTML_HEADERS = {"Content-Type": "text/html; charset=utf-8"}
RESPONSE_ID = "<urn:uuid:00000000-0000-4000-8000-000000000001>"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def message(start_line, headers, body):
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + body


def response(
    payload=SAMPLE_HTML.encode(), http_headers=HTML_HEADERS, status="200 OK", warc=None
):
    block = message(f"HTTP/1.1 {status}", http_headers, payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": RESPONSE_ID,
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Payload-Digest": digest(payload),
        "Content-Length": len(block),
    }
    return message("WARC/1.0", headers | (warc or {}), block)


def parse_record(record):
    raw_headers, _, block = bytes(record).partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert (version, int(headers["Content-Length"])) == ("WARC/1.1", len(block))
    assert headers["WARC-Block-Digest"] == digest(block)
    return headers, block.decode()


def create_records_df(spark, records):
    return spark.createDataFrame(zip(records), "record binary")


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(warc={"WARC-IP-Address": "192.0.2.1", "X-Folded": "one\r\n two"})
    rows = build_derivatives(create_records_df(spark, [source])).collect()
    (metadata, summary), (conversion, text) = (parse_record(row.record) for row in rows)
    assert text == "Café news\n1 < 2\nSee this."
    for warc_type, headers in {"metadata": metadata, "conversion": conversion}.items():
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{warc_type}:{RESPONSE_ID}")
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            warc_type,
            f"<{record_id.urn}>",
        )
        assert headers["WARC-Refers-To"] == RESPONSE_ID
        assert headers["WARC-Target-URI"] == "https://example.org/é"
        assert headers["WARC-Date"] == "2026-01-02T03:04:05Z"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]

    summary = json.loads(summary)
    assert summary["warc_headers"][-2:] == [
        {"name": "WARC-IP-Address", "value": "192.0.2.1"},
        {"name": "X-Folded", "value": "one two"},
    ]
    assert summary["http_headers"] == [
        {"name": "Content-Type", "value": HTML_HEADERS["Content-Type"]}
    ]
    assert (
        summary["payload_digest"]
        == rows[1].source_payload_digest
        == digest(SAMPLE_HTML.encode())
    )
    assert summary["block_digest"] == digest(source.partition(b"\r\n\r\n")[2])
    assert (summary["title"], summary["links"]) == ("A & B", ["/a?b=1&c"])
    assert summary["digests_match"]


def test_decodes_chunked_gzip_payload_using_meta_charset():
    compressed = gzip.compress("<meta charset='latin-1'>Señor".encode("latin-1"))
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:17], compressed[17:], b"")
    )
    http_headers = {"Transfer-Encoding": "chunked", "content-encoding": "GZIP"}
    assert read_response(response(chunks, http_headers))["text"] == "Señor"


@pytest.mark.parametrize(
    "fragment", ["<!--", "<script>", "<a ", "<p x='", "<", "&", "<a href="]
)
def test_parses_malformed_html_in_linear_time(fragment):
    assert parse_html("Start " + fragment * 100_000)["text"].startswith("Start")


def test_handles_malformed_and_edge_case_records(spark):
    both_types = ["metadata", "conversion"]
    metadata_only = ["metadata"]
    cases = [
        (None, metadata_only, "not a WARC record", None),
        (b"\xff junk", metadata_only, "not a WARC record", None),
        (
            response()[:-9],
            metadata_only,
            "the block is cut short or has no length",
            None,
        ),
        (
            response(b"x", {"Content-Encoding": "odd"}),
            metadata_only,
            "unknown content encoding odd",
            True,
        ),
        (response(status="404 Not Found"), metadata_only, None, True),
        (
            response(b"\x89PNG", {"Content-Type": "image/png"}),
            metadata_only,
            None,
            True,
        ),
        (
            response(warc={"WARC-Payload-Digest": digest(b"other")}),
            both_types,
            None,
            False,
        ),
        (
            response(b"\xff", {"Content-Type": "text/plain; charset=unheard-of"}),
            both_types,
            None,
            True,
        ),
        (response(b""), both_types, None, True),
        (response(warc={"WARC-Type": "request"}), [], None, None),
    ]
    df = spark.createDataFrame(
        enumerate(case[0] for case in cases), "n int, record binary"
    )
    derived_df = build_derivatives(support.with_conflicting_columns(df))
    expected = [
        (n, warc_type, *rest)
        for n, (_, warc_types, *rest) in enumerate(cases)
        for warc_type in warc_types
    ]
    assert_same_rows(
        derived_df.select("n", "warc_type", "problem", "digests_match"), expected
    )
    assert all(parse_record(row.record) for row in derived_df.collect())
    support.assert_conflicting_columns_preserved(derived_df)
    assert build_derivatives(df.limit(0)).isEmpty()


def test_files_round_trip_with_long_texts_duplicates_and_embedded_warc_headers(
    spark, tmp_path
):
    adversarial_text = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "long 𝔘 " * 500_000
    )
    sources = [
        response(),
        response(),
        response(adversarial_text.encode(), {"Content-Type": "text/plain"}),
    ]
    (tmp_path / "crawl").mkdir()
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in sources[1:]]
    (tmp_path / "crawl" / "a.warc").write_bytes(sources[0] + b"\r\n\r\n")
    (tmp_path / "crawl" / "b.warc.gz").write_bytes(b"".join(gzip_members))

    crawl_df = read_records(spark, f"{tmp_path}/crawl")
    assert_same_rows(crawl_df.select("record"), zip(sources))
    derived_df = build_derivatives(crawl_df).select("record")
    write_records(derived_df, f"{tmp_path}/derived")
    stored_rows = read_records(spark, f"{tmp_path}/derived").select("record").collect()
    assert_same_rows(stored_rows, derived_df)
    assert len(set(stored_rows)) == 4 and adversarial_text in [
        parse_record(record)[1] for [record] in stored_rows
    ]
