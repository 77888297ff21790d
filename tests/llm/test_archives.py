"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, collect_rows
from zonetrail.llm.archive_records import (
    CorruptArchiveError,
    convert_arc_records,
    iter_warc_records,
)
from zonetrail.llm.archives import convert_arc_to_warc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that looks like the start of another record in both ARC and WARC.
EDGE_CASE_PAYLOAD = b"\n\nhttp://fake.test/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\x00\xff"


def build_arc(version, *captures):
    file_header = (
        b"filedesc://test.arc",
        b"19960923142103",
        b"%d 0 Test\nURL ... Archive-length\n" % version,
    )
    extra_fields = b" 200 - - 0 test.arc" if version == 2 else b""
    return b"".join(
        b"%s 192.0.2.1 %s text/plain%s %d\n%s\n"
        % (url, date, extra_fields, len(block), block)
        for url, date, block in [file_header, *captures]
    )


def make_capture(name, payload, year=2001):
    return (
        f"http://{name}.test/".encode(),
        b"%d0203040506" % year,
        HTTP_HEADERS + payload,
    )


@pytest.mark.parametrize("version", [1, 2])
def test_converts_arc_headers_to_warc_fields(version):
    captures = [
        (
            b"http://a.test/with space/\xe9",
            b"19961104142103",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
        ),
        (b"dns:a.test", b"199611041421", b"a.test. 60 IN A 192.0.2.1"),
        (b"ftp://a.test/empty", b"19961104", b""),
    ]
    records = list(
        convert_arc_records(io.BytesIO(build_arc(version, *captures)), "test.arc")
    )
    assert [
        [r.fields.get(f"WARC-{name}") for name in ("Type", "Date", "Target-URI")]
        for r in records
    ] == [
        ["warcinfo", "1996-09-23T14:21:03Z", None],
        ["response", "1996-11-04T14:21:03Z", "http://a.test/with%20space/%E9"],
        ["response", "1996-11-04T14:21:00Z", "dns:a.test"],
        ["resource", "1996-11-04T00:00:00Z", "ftp://a.test/empty"],
    ]
    digest = base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()
    assert (records[1].payload, records[1].fields["WARC-Payload-Digest"]) == (
        EDGE_CASE_PAYLOAD,
        f"sha1:{digest}",
    )
    assert len({record.fields["WARC-Record-ID"] for record in records}) == 4
    assert records == list(
        convert_arc_records(io.BytesIO(build_arc(version, *captures)), "test.arc")
    )

    round_tripped = iter_warc_records(
        io.BytesIO(b"".join(record.encoded() for record in records))
    )
    assert [(r.http_head, r.payload) for r in round_tripped] == [
        (r.http_head, r.payload) for r in records
    ]


def test_reads_concatenated_arc_files_with_different_versions():
    records = convert_arc_records(
        io.BytesIO(
            build_arc(1, make_capture("a", b"1"))
            + build_arc(2, make_capture("b", b"2"))
        ),
        "both.arc",
    )
    assert [r.fields.get("WARC-Target-URI") for r in records] == [
        None,
        "http://a.test/",
        None,
        "http://b.test/",
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (build_arc(1, make_capture("a", b"payload"))[:-4], "shorter than it declares"),
        (build_arc(3, make_capture("a", b"")), "known ARC version"),
        (
            build_arc(1) + b"http://a.test/ 192.0.2.1 20010101000000 text/html many\n",
            "no usable length",
        ),
        (build_arc(1, (b"http://a.test/", b"20011341000000", b"")), "no valid date"),
    ],
    ids=["cut", "version", "length", "date"],
)
def test_corrupt_archive_raises_descriptive_error(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(convert_arc_records(io.BytesIO(content), "damaged.arc"))


def test_modified_block_fails_digest_validation():
    _, record = convert_arc_records(
        io.BytesIO(build_arc(1, make_capture("a", b"right"))), "test.arc"
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(
            iter_warc_records(io.BytesIO(record.encoded().replace(b"right", b"wrong")))
        )


@pytest.fixture
def crawl(tmp_path):
    (tmp_path / "old crawl/inner").mkdir(parents=True)
    captures = [
        make_capture("a", EDGE_CASE_PAYLOAD, 2003),
        make_capture("b", b""),
        make_capture("long", b"long " * 2_000_000),
        make_capture("b", b""),
    ]
    (tmp_path / "old crawl/one.arc").write_bytes(build_arc(1, *captures))
    (tmp_path / "old crawl/inner/one.arc.gz").write_bytes(
        gzip.compress(build_arc(2, make_capture("c", EDGE_CASE_PAYLOAD, 1999)))
    )
    (tmp_path / "old crawl/cut.arc").write_bytes(
        build_arc(
            1, make_capture("d", EDGE_CASE_PAYLOAD), make_capture("lost", b"payload")
        )[:-4]
    )
    return str(tmp_path / "old crawl")


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, crawl, tmp_path):
    assert_rows(
        convert_arc_to_warc(spark, crawl, str(tmp_path / "new")),
        [
            ("one.arc", "one.arc.warc.gz", 5, 2, None),
            ("inner/one.arc.gz", "inner/one.warc.gz", 2, 0, None),
            (
                "cut.arc",
                "cut.arc.warc.gz",
                2,
                1,
                "record 2 is shorter than it declares",
            ),
        ],
    )
    records = {
        row.record_id: row
        for row in read_warc(spark, str(tmp_path / "new")).collect()
        if row.uri
    }
    assert sorted(
        (r.uri[7:-6], r.record_type, records.get(r.refers_to, r).payload[:99])
        for r in records.values()
    ) == [
        ("a", "revisit", EDGE_CASE_PAYLOAD),
        ("b", "response", b""),
        ("b", "revisit", b""),
        ("c", "response", EDGE_CASE_PAYLOAD),
        ("d", "revisit", EDGE_CASE_PAYLOAD),
        ("long", "response", (b"long " * 20)[:99]),
    ]
    assert (
        sum(row.payload_bytes for row in records.values())
        == len(EDGE_CASE_PAYLOAD) + 10_000_000
    )
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, crawl, str(tmp_path / "new"))


def test_respects_custom_precedence_and_min_revisit_bytes(spark, crawl, tmp_path):
    convert_arc_to_warc(
        spark, crawl, str(tmp_path / "new"), min_revisit_bytes=1, precedence=col("uri")
    )
    revisits = read_warc(spark, str(tmp_path / "new"), with_payloads=False).filter(
        "record_type = 'revisit'"
    )
    assert sorted(collect_rows(revisits, "uri")) == [
        ("http://a.test/",),
        ("http://c.test/",),
    ]


def test_empty_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc_to_warc(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
