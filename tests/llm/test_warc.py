"""Tests for WARC round trips and records derived from responses. All pages are synthetic."""

import gzip
import json
import zlib

from tests.llm.corpus import with_clashing_columns
from tillhouse.llm.derivatives import derive_records
from tillhouse.llm.warc import (
    digest,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from tillhouse.llm.web_content import parse_page
from tillhouse.session import create_local_df

PAGE_HTML = (
    '<html><head><title>Caf&eacute;  menu</title><script>var x = "</p>";</script></head><body>'
    '<!-- <a href="/hidden"> --><p title="a > b">Soup &amp;\n <b>bre</b>ad<br>1 < 2</p>'
    "<a class=x href='/more?a=1&amp;b=2'>More</a></body></html>"
)
PAGE_TEXT = "Café menu\nSoup & bread\n1 < 2\nMore"


def response(
    name: str, body: bytes, headers: str = "Content-Type: text/html", **overrides
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2026-02-03T04:05:06Z",
        "WARC-Target-URI": f"https://shop.example/{name}",
        "WARC-Block-Digest": digest(block),
    }
    return format_record((warc_headers | overrides).items(), block)


def make_records_df(spark, records: list):
    return create_local_df(spark, [(record,) for record in records], "record binary")


def test_files_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    nested_record = response("inner", b"archived")
    bodies = [
        b"",
        bytes(range(256)),
        b"\n" + nested_record + nested_record,
        b"end\n",
        b"x" * 17_000_000,
    ]
    records = [response(str(i), body) for i, body in enumerate(bodies)] + [
        nested_record,
        nested_record,
    ]
    write_warc(make_records_df(spark, [*records, None]), str(tmp_path / "out"), level=1)

    members = []
    for file in (tmp_path / "out").glob("part-*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
    # An empty gzip member follows the only record larger than 16 MB.
    assert sorted(members) == [b"", *sorted(records)]
    actual_records = (
        read_warc(spark, str(tmp_path / "out")).toArrow()["record"].to_pylist()
    )
    assert sorted(actual_records) == sorted(records)


def test_reader_recovers_after_malformed_record(spark, tmp_path):
    valid_records = [response(str(i), b"fine") for i in range(3)]
    # Records with deliberately incorrect Content-Length headers.
    far_too_long = valid_records[0].replace(
        b"Content-Length: ", b"Content-Length: 9999"
    )
    slightly_too_long = valid_records[0].replace(
        b"Content-Length: ", b"Content-Length: 1"
    )
    content = (
        b"junk\n"
        + valid_records[0]
        + far_too_long
        + valid_records[1]
        + slightly_too_long
        + valid_records[2]
        + valid_records[2][:-20]
    )
    (tmp_path / "crawl.warc").write_bytes(content)
    actual_records = [
        bytes(row.record) for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert [
        record for record in actual_records if parse_record(record)
    ] == valid_records and len(actual_records) == 7


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    payload_digest = digest(PAGE_HTML.encode())
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\tc"
    source = response(
        "page", PAGE_HTML.encode(), headers, **{"WARC-Payload-Digest": payload_digest}
    )
    rows = derive_records(
        with_clashing_columns(make_records_df(spark, [source, source]))
    ).collect()
    assert rows[:2] == rows[2:] and rows[0].record_id != rows[1].record_id

    metadata, conversion = (parse_record(bytes(row.record)) for row in rows[:2])
    for row, record, warc_type in zip(
        rows, (metadata, conversion), ("metadata", "conversion")
    ):
        fields = record.by_name()
        assert (fields["warc-type"], row.warc_type, row.problem) == (
            warc_type,
            warc_type,
            None,
        )
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:page>"
        assert fields["warc-target-uri"] == "https://shop.example/page"
        assert fields["warc-date"] == "2026-02-03T04:05:06Z"
        assert fields["warc-block-digest"] == row.block_digest == digest(record.body)
        assert (
            fields["source-payload-digest"]
            == row.source_payload_digest
            == payload_digest
        )
    assert conversion.body.decode() == PAGE_TEXT
    assert conversion.by_name()["metadata-record-id"] == rows[0].record_id
    parsed_metadata = json.loads(metadata.body)
    assert parsed_metadata["warc_headers"] == list(
        map(list, parse_record(source).fields)
    )
    assert parsed_metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b c"],
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "Café menu",
        ["/more?a=1&b=2"],
    )


def test_derive_records_handles_edge_cases(spark):
    compressed = gzip.compress("<p>né</p>".encode("latin-1"))
    chunked_body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    chunked_headers = (
        "Content-Type: text/html; charset=latin-1\r\nTransfer-Encoding: chunked"
    )
    records = [
        response("coded", chunked_body, f"{chunked_headers}\r\nContent-Encoding: gzip"),
        response("empty", b""),
        response(
            "plain", b"<kept> \xff", "Content-Type: text/plain; charset=unheard-of"
        ),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("broken", b"not gzip", "Content-Encoding: gzip"),
        response("forged", b"x", **{"WARC-Block-Digest": digest(b"y")}),
        response("request", b"", **{"WARC-Type": "request"}),
        format_record(
            [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:test:dns>")], b"1.2"
        ),
        *(None, b"", b"WARC/1.1\r\nno length\r\n\r\n"),
    ]
    rows = derive_records(make_records_df(spark, records)).collect()
    texts = [
        parse_record(bytes(row.record)).body
        for row in rows
        if row.warc_type == "conversion"
    ]
    assert [text.decode() for text in texts] == ["né", "", "<kept> \ufffd", "x"]
    error_codes = [row.problem for row in rows if row.warc_type != "conversion"]
    expected_codes = ["content_coding", "block_digest", "not_http"]
    assert error_codes == [None] * 4 + expected_codes + ["malformed"] * 3


def test_parses_long_and_unclosed_markup_in_linear_time():
    for fragment in ("<a ", "<p x='", "<!--", "<script>", "<title ", "<", "&"):
        assert parse_page(f"start<p>{fragment * 100_000}".encode(), "").text.startswith(
            "start"
        )
    assert (
        parse_page(b"<p>word</p>" * 100_000, "text/html").text.count("word") == 100_000
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(make_records_df(spark, []), str(tmp_path / "none"))
    assert derive_records(read_warc(spark, str(tmp_path / "none"))).collect() == []
