"""Naive line-by-line log reader, used as a reference implementation for the Spark jobs.

It shares no regexes or gzip reader with the library.
"""

import re
import zlib
from collections import namedtuple
from datetime import datetime

import pyarrow.parquet as pq

TIMESTAMP = r"\d{4}-\d\d-\d\dT[\d:.]+Z"

# Fields that may follow a record's timestamp, in order. Each regex matches a prefix and a value.
OPTIONAL_FIELDS = {
    "category": r"\s+(\S+)",
    "req_id": r"\s+RequestId:\s*([\w-]+)",
    "ver": r"\s+Version:\s*(\S+)",
    "secondary_time": rf"\t({TIMESTAMP})",
    "secondary_req_id": r"\t([\w-]+)",
    "level": r"\t(\w+)",
}

Record = namedtuple(
    "Record", ["time", *OPTIONAL_FIELDS, "message", "source_file", "record_no"]
)


def split(text: str) -> list[str]:
    chunks = [""]
    for line in re.findall(r"[^\n]*\n|[^\n]+", re.sub(r"\r\n?", "\n", text)):
        if re.match(TIMESTAMP, line):
            chunks.append("")
        chunks[-1] += line
    return [
        "\n".join(chunk.splitlines())
        for chunk in chunks
        if re.search(r"[\S\x1c-\x1f]", chunk)
    ]


def _parse_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r".{10}T\d\d:\d\d:\d\d(\.\d+)?Z", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def _parse_record(path: str, record_no: int, text: str) -> Record:
    header, line_end, body = text.partition("\n")
    if not (match := re.match(TIMESTAMP, header)):
        return Record(*[None] * 7, text, path, record_no)
    fields = [match[0]]
    remaining = header[match.end() :]
    for pattern in OPTIONAL_FIELDS.values():
        match = re.match(pattern, remaining)
        fields.append(match and match[1])
        remaining = remaining[match.end() :] if match else remaining
    raw = Record(*fields, remaining.strip() + line_end + body, path, record_no)
    return raw._replace(
        time=_parse_time(raw.time), secondary_time=_parse_time(raw.secondary_time)
    )


def parse(path: str, text: str) -> list[Record]:
    return [
        _parse_record(path, record_no, chunk)
        for record_no, chunk in enumerate(split(text), start=1)
    ]


def _members(content: bytes) -> dict[int, bytes]:
    members, remaining = {}, content
    while remaining:
        decompressor = zlib.decompressobj(31)
        members[len(content) - len(remaining)] = decompressor.decompress(remaining)
        if not decompressor.eof:
            raise EOFError
        remaining = decompressor.unused_data.lstrip(b"\0")
    return members


def _gunzip(content: bytes) -> bytes:
    return b"".join(_members(content).values())


def read_file(
    path: str, content: bytes, every_file: bool = False
) -> tuple[str, list[Record]]:
    """Return a file's read status and parsed records."""
    if not (every_file or path.endswith(".gz")):
        return "ignored", []
    try:
        is_plain = every_file and not content.startswith(b"\x1f\x8b")
        records = parse(path, (content if is_plain else _gunzip(content)).decode())
    except (EOFError, zlib.error):
        return "bad_gzip", []
    except UnicodeDecodeError:
        return "bad_text", []
    return "read" if records else "empty", records


def locate(path: str, content: bytes) -> list[tuple]:
    """Return each record's file, number, time, offset, length, gzip member offset and raw bytes."""
    if not (records := read_file(path, content, every_file=True)[1]):
        return []
    members = _members(content) if content.startswith(b"\x1f\x8b") else {None: content}
    member_by_byte = [member for member, data in members.items() for _ in data]
    chunks = [b""]
    for line in b"".join(members.values()).splitlines(keepends=True):
        if re.match(TIMESTAMP, line.decode()):
            chunks.append(b"")
        chunks[-1] += line
    rows, offset = [], len(member_by_byte)
    for record, chunk in zip(reversed(records), reversed(chunks)):
        offset -= len(chunk)
        location = offset, len(chunk), member_by_byte[offset]
        rows.append((path, record.record_no, record.time, *location, chunk))
    return rows


def archives(data_dir: str, table_name: str = "log_archives") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_archived_records(data_dir: str, every_file: bool = False) -> list[Record]:
    return [
        record
        for file in archives(data_dir)
        for record in read_file(file["source_file"], file["content"], every_file)[1]
    ]
