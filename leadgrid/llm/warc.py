"""Write WARC files of HTTP responses, list their records, and fetch payloads by offset.

A listed record contains its headers and file location, but not its payload. Joins therefore shuffle only a few
hundred bytes per record, and payload reads are deferred until they are needed.
"""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from http.client import responses
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadgrid.llm.arrays import chunks
from leadgrid.llm.workers import to_record_batches, new_file, open_file
from leadgrid.sources import filesystem

Batches = Iterator[pa.RecordBatch]
Fields = list[tuple[str, str]]

RECORD_SCHEMA = """
    record_id string, warc_type string, url string, date timestamp, profile string, payload_digest string,
    truncated string, status int, headers array<struct<name: string, value: string>>,
    location struct<file: string, offset: long, length: long>, error string"""

# Maps column names to WARC header fields.
_WARC_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
}
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_READ_BYTES = 2**14
_FETCH_BYTES = 2**20
_ROW_BATCH_SIZE = 256


def write_warc(records: DataFrame, directory: str, *, compression: int = 1) -> int:
    """Write one ``.warc.gz`` file per partition to a new directory and return the record count.

    Each record is a separate gzip member. The input has ``status``, ``headers``, a binary ``payload`` and any of the
    first seven columns of ``RECORD_SCHEMA``. Null fields are omitted, and a null status omits the entire HTTP message.
    Line breaks within a field are replaced with spaces. Other columns are ignored.
    """
    spark = records.sparkSession
    if filesystem.exists(spark, directory):
        raise FileExistsError(directory)
    filesystem.make_folder(spark, directory)
    fields = {name: F.col(name) for name in _WARC_FIELDS if name in records.columns}
    if "date" in fields:
        utc_timestamp = F.convert_timezone(None, F.lit("UTC"), fields["date"])
        fields["date"] = F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

    def format_header(name, value):
        return F.concat(
            F.regexp_replace(F.concat(name, F.lit(": "), value), "[\r\n]", " "),
            F.lit("\r\n"),
        )

    formatted_df = records.select(
        F.concat_ws(
            "",
            *(
                format_header(F.lit(_WARC_FIELDS[name]), value)
                for name, value in fields.items()
            ),
        ).alias("fields"),
        "status",
        F.concat_ws(
            "",
            F.transform(
                "headers", lambda header: format_header(header["name"], header["value"])
            ),
        ).alias("headers"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    )
    record_counts = formatted_df.mapInArrow(
        partial(
            _write_partition, filesystem.qualified_uri(spark, directory), compression
        ),
        "records long",
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def list_records(spark: SparkSession, directory: str) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per record in the ``.warc`` and ``.warc.gz`` files under a directory.

    Files are streamed one record at a time. Header names are lowercased, and missing or malformed values are null.
    For a corrupt file, a final row reports the location of the corruption and the ``error``.
    """
    files = spark.read.load(
        directory,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def scan_partition(batches: Batches) -> Batches:
        uris = (
            quote(path, safe="/:@")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        return to_record_batches(chain.from_iterable(map(_scan_file, uris)), schema)

    return files.select("path").mapInArrow(scan_partition, RECORD_SCHEMA)


def with_payloads(df: DataFrame, *, location_col: str = "location") -> DataFrame:
    """Add or replace ``payload`` with the raw HTTP body at each row's location, or null if it has no location."""
    nested_df = df.select(
        F.col(location_col).alias("location"),
        F.struct("*").dropFields("payload").alias("row"),
    )
    schema = StructType([nested_df.schema["row"]]).add("payload", "binary")
    sorted_df = nested_df.sortWithinPartitions("location.file", "location.offset")
    return sorted_df.mapInArrow(_fetch_payloads, schema).select("row.*", "payload")


def _write_partition(uri: str, compression: int, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    with new_file(f"{uri}/{TaskContext.get().partitionId():07}.warc.gz") as file:
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                for row in zip(
                    *batch.slice(start, _ROW_BATCH_SIZE).to_pydict().values(),
                    strict=True,
                ):
                    file.write(
                        zlib.compress(_serialize_record(*row), compression, _GZIP_WBITS)
                    )
            yield pa.record_batch({"records": [len(batch)]})


def _serialize_record(
    warc_headers: str, status: int | None, http_headers: str, payload: bytes
) -> bytes:
    block = b""
    if status is not None:
        warc_headers += "Content-Type: application/http; msgtype=response\r\n"
        block = (
            f"HTTP/1.1 {status} {responses.get(status, '')}\r\n{http_headers}\r\n".encode()
            + payload
        )
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _scan_file(uri: str) -> Iterator[dict]:
    with open_file(uri) as file:
        stream, offset = io.BufferedReader(file, _FETCH_BYTES), 0
        iter_records = (
            _iter_gzip_members
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else _iter_plain_records
        )
        try:
            for record, length in iter_records(stream):
                yield _parse_record_metadata(record) | {
                    "location": (uri, offset, length)
                }
                offset += length
        except (ValueError, zlib.error) as error:
            yield {"location": (uri, offset, None), "error": str(error)}


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (data := pending or stream.read(_READ_BYTES)):
                raise ValueError("the file ends within a record")
            parts.append(decompressor.decompress(data))
            pending = decompressor.unused_data
            length += len(data) - len(pending)
        yield b"".join(parts), length


def _iter_plain_records(stream: BinaryIO) -> Iterator[tuple[bytes, int]]:
    while first_line := stream.readline():
        lines = [first_line]
        while first_line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        header_block = b"".join(lines)
        record = header_block + stream.read(
            _parse_warc_headers(header_block)[1] + len(_BLANK_LINE)
        )
        yield record, len(record)


def _parse_headers(header_block: bytes) -> tuple[str, Fields]:
    """Parse a header block into its first line and fields, unfolding continuation lines."""
    first_line, *lines = header_block.decode(errors="replace").split("\n")
    fields = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        elif colon:
            fields.append((name.strip().lower(), value.strip()))
    return first_line, fields


def _parse_warc_headers(header_block: bytes) -> tuple[dict[str, str], int]:
    version, fields = _parse_headers(header_block)
    fields = dict(fields)
    if not (
        version.startswith("WARC/") and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no record begins here")
    return fields, int(fields["content-length"])


def _split_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Split a record into its WARC fields, HTTP header block (empty if absent) and payload."""
    warc_headers, _, rest = record.partition(_BLANK_LINE)
    fields, length = _parse_warc_headers(warc_headers)
    if len(rest) < length or rest[length:].strip():
        raise ValueError("the record does not have its stated length")
    block = rest[:length]
    if not block.startswith(b"HTTP/"):
        return fields, b"", block
    uses_crlf = block[: block.find(b"\n")].endswith(b"\r")
    http_headers, _, payload = block.partition(_BLANK_LINE if uses_crlf else b"\n\n")
    return fields, http_headers, payload


def _parse_record_metadata(record: bytes) -> dict:
    fields, http_headers, _ = _split_record(record)
    row = {column: fields.get(name.lower()) for column, name in _WARC_FIELDS.items()}
    status_line, row["headers"] = _parse_headers(http_headers)
    status = status_line.partition(" ")[2][:3]
    row["status"] = int(status) if status.isdecimal() else None
    row["date"] = _parse_timestamp(row["date"])
    if (row["url"] or "").startswith("<"):
        row["url"] = row["url"][1:].removesuffix(">")
    return row


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _fetch_payloads(batches: Batches) -> Batches:
    open_cached = lru_cache(1)(open_file)

    @lru_cache(1)
    def read_payload(
        uri: str | None, offset: int | None, length: int | None
    ) -> bytes | None:
        if length is None:
            return None
        record = open_cached(uri).read_at(length, offset)
        return _split_record(
            zlib.decompress(record, _GZIP_WBITS)
            if record.startswith(_GZIP_MAGIC)
            else record
        )[2]

    for batch in batches:
        uris, offsets, lengths = batch["location"].flatten()
        for row_slice in chunks(lengths.fill_null(0).to_numpy(), _FETCH_BYTES):
            payloads = map(
                read_payload,
                *(column[row_slice].to_pylist() for column in (uris, offsets, lengths)),
            )
            yield pa.record_batch(
                {
                    "row": batch["row"][row_slice],
                    "payload": pa.array(payloads, pa.binary()),
                }
            )
