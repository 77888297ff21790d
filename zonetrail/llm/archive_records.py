"""Web archive record formats: ARC versions 1 and 2, and WARC 1.1 (ISO 28500)."""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# ARC header line fields, keyed by format version.
ARC_FIELDS = {
    b"1": ("url", "address", "date", "media_type", "length"),
    b"2": (
        "url",
        "address",
        "date",
        "media_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
        "length",
    ),
}
ARC_FILE_HEADER = b"filedesc://"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"


class CorruptArchiveError(ValueError):
    """Raised on a malformed record, after which the rest of the file cannot be trusted."""


@dataclass(frozen=True)
class Record:
    """A WARC record, whose block is ``http_head`` (if it is an HTTP message) followed by ``payload``."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def as_revisit(self, record_id: str, uri: str, date: str) -> "Record":
        """Return a revisit record that omits the payload and references the original record containing it."""
        refers_to = {
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
        }
        fields = {
            **self.fields,
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
        }
        return Record(fields | refers_to, self.http_head, b"")

    def encoded(self) -> bytes:
        block = self.http_head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": labelled_digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def convert_arc_records(stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield a WARC record for each ARC record, with a deterministic id based on the archive name and the record."""
    field_names = None
    for record_index, line in enumerate(_nonblank_lines(stream)):
        block = _read_block(stream, line.rpartition(b" ")[2], record_index)
        is_file_header = line.startswith(ARC_FILE_HEADER)
        if is_file_header:
            field_names = ARC_FIELDS.get(block.partition(b" ")[0])
        # Only the URL can contain spaces, so split the fields from the right.
        values = line.rsplit(b" ", len(field_names) - 1) if field_names else []
        if not field_names or len(values) != len(field_names):
            raise CorruptArchiveError(
                f"record {record_index} has no header line of a known ARC version"
            )
        header = {
            name: quote(value, safe="%/:?#[]@!$&'()*+,;=")
            for name, value in zip(field_names, values)
        }

        is_http = not is_file_header and block.startswith(b"HTTP/")
        http_head, payload = _split_http(block) if is_http else (b"", block)
        is_response = is_http or header["url"].startswith("dns:")
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL,
            f"{archive_name}#{record_index} {header['date']} {header['url']}",
        )
        fields = {
            "WARC-Type": (
                "warcinfo"
                if is_file_header
                else "response" if is_response else "resource"
            ),
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": _to_warc_date(header["date"], record_index),
            "Content-Type": HTTP_RESPONSE if is_http else header["media_type"],
        }
        if not is_file_header:
            fields |= {
                "WARC-Target-URI": header["url"],
                "WARC-Payload-Digest": labelled_digest(payload),
            }
            if header["address"] not in ("0.0.0.0", "0", "-"):
                fields["WARC-IP-Address"] = header["address"]
        yield Record(fields, http_head, payload)


def iter_warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC stream with lowercase field names, verifying SHA-1 block digests."""
    for record_index, line in enumerate(_nonblank_lines(stream)):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"record {record_index} does not start with a WARC version"
            )
        header = b"\n".join(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        ).decode(errors="replace")
        field_parts = (
            field.partition(":")
            for field in re.sub(r"\n[ \t]+", " ", header).split("\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        block = _read_block(
            stream, fields.get("content-length", "").encode(), record_index
        )
        expected = fields.get("warc-block-digest", "")
        actual = labelled_digest(block)
        if (
            expected.startswith("sha1:")
            and len(expected) == len(actual)
            and expected != actual
        ):
            raise CorruptArchiveError(
                f"record {record_index} does not match its digest"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, *(_split_http(block) if is_http else (b"", block)))


def open_input_stream(path: str) -> BinaryIO:
    """Open a file on any filesystem that Arrow supports. Files ending in ``.gz`` are decompressed."""
    filesystem, file_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_stream(file_path), 2**20)


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``path`` on success, so failed or retried tasks are safe."""
    filesystem, file_path = _resolve_filesystem(path)
    folder = file_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _nonblank_lines(stream: BinaryIO) -> Iterator[bytes]:
    return filter(None, (line.strip() for line in iter(stream.readline, b"")))


def _read_block(stream: BinaryIO, length: bytes, record_index: int) -> bytes:
    if not length.isdigit() or int(length) >= 2**31:
        raise CorruptArchiveError(f"record {record_index} declares no usable length")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise CorruptArchiveError(f"record {record_index} is shorter than it declares")
    return block


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    blank_line = re.search(rb"\n\r?\n", block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _to_warc_date(arc_date: str, record_index: int) -> str:
    """Convert an ARC date to ISO 8601. Some early crawlers omitted the seconds or the time, or added fractions."""
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError as error:
        raise CorruptArchiveError(f"record {record_index} has no valid date") from error
