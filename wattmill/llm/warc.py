"""Write pages as WARC files and read WARC files in parallel, tolerating corrupt records.

Tasks open the files through Arrow, so the folder must be accessible to all executors: a shared
mount, HDFS or an object store.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import batched, chain, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.errors import InputError
from wattmill.llm.buffers import as_list, split_batches_by_bytes
from wattmill.llm.corpus import text_bytes, valid_utf8_text
from wattmill.sources import filesystem
from wattmill.sources.task_files import resolve_arrow_path, whole_file
from wattmill.sources.workspace import materialized, ship_package, default_task_count

FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
SEARCH_BYTES = 1 << 16
PROBE_BYTES = 1024
DECOMPRESS_CHUNK_BYTES = 1 << 13
RECORDS_PER_BATCH = 1024

_DOUBLE_CRLF = b"\r\n\r\n"
_PLAIN_RECORD_START = re.compile(rb"(?<=\r\n\r\n)WARC/1\.[01]\r\n")
_GZIP_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "block": pa.binary(),
    }
)


class _WarcRecord(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes | None
    intact: bool


def write_archives(
    pages_df: DataFrame, folder: str, crawled_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each ``url`` and ``html`` to a new folder as an individually gzipped response record.

    Returns one row per ``file`` with its ``records`` and ``bytes`` counts. Each task writes its own files
    and renames them on completion, so a retry overwrites the previous attempt. ``crawled_at`` is in UTC.
    A null URL or page is written as empty, rows are not deduplicated, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    if filesystem.first_data_file(spark, folder):
        raise InputError(
            f"Will not add archives to {folder}, which already holds files."
        )
    ship_package(spark)
    root = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(as_list, batch.columns))
            for batch in split_batches_by_bytes(batches, "html")
        )
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            )
            with whole_file(filesystem.join(root, file_name)) as output:
                for record_count, (url, html) in enumerate(chain([first_row], rows), 1):
                    output.write(
                        gzip.compress(
                            _build_response_record(
                                url, html, crawled_at, f"{file_name} {record_count}"
                            ),
                            3,
                            mtime=0,
                        )
                    )
                    if (bytes_written := output.tell()) >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    source_df = pages_df.select(
        valid_utf8_text("url"), text_bytes("html").alias("html")
    )
    manifest_df = materialized(
        source_df.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )
    filesystem.write_text(spark, filesystem.join(folder, "_SUCCESS"))
    return manifest_df


def read_records(
    spark: SparkSession,
    folder: str,
    with_blocks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read a folder's ``.warc`` and per-record gzipped ``.warc.gz`` files, one row per record.

    Each row has the ``file`` path relative to the folder, the ``offset``, ``length`` and ``sha256`` of the
    stored bytes, the ``record_type``, ``target_uri`` and ``block``, and an ``intact`` flag based on the
    record's declared length and checksums. Corrupt bytes up to the next record become one row with
    ``intact`` set to false, so the rows cover every byte exactly once. Large files are read in splits.
    An empty file or folder produces no rows.
    """
    ship_package(spark)
    root = filesystem.join(filesystem.qualify_path(spark, folder), "")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(folder).where("length > 0").select("path", "length")
    splits_df = files_df.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    repartitioned_df = splits_df.repartition(
        max(
            total_bytes // SPLIT_BYTES,
            min(default_task_count(spark), total_bytes // SEARCH_BYTES + 1),
        )
    )
    read_partition = partial(
        _read_splits, root=root, with_blocks=with_blocks, split_bytes=split_bytes
    )
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _build_response_record(
    url: str, html: bytes, crawled_at: datetime, record_location: str
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}"
    block = http_header.encode() + _DOUBLE_CRLF + html
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {crawled_at} {digest} {record_location}').urn}>",
        "WARC-Date": f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return warc_header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _read_splits(
    batches: Iterator[pa.RecordBatch], root: str, with_blocks: bool, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    def read_split(path: str, length: int, start: int) -> Iterator[tuple]:
        is_compressed = path.endswith(".gz")
        arrow_fs, arrow_path = resolve_arrow_path(path)
        with arrow_fs.open_input_file(arrow_path) as file:
            aligned_start, aligned_end = (
                _seek_record(file, length, boundary, is_compressed)
                for boundary in (start, start + split_bytes)
            )
            data = file.read_at(aligned_end - aligned_start, aligned_start)
        offset = 0
        while offset < len(data):
            record = (_read_gzip_member if is_compressed else _parse_record)(
                data, offset
            )
            if not record.intact:
                record = record._replace(
                    end=_find_record(data, offset + 1, is_compressed)
                )
            digest = hashlib.sha256(data[offset : record.end]).digest()
            header_values = (
                record.headers.get("warc-type"),
                record.headers.get("warc-target-uri"),
            )
            block = record.block if with_blocks else None
            yield path.removeprefix(
                root
            ), aligned_start + offset, record.end - offset, digest, record.intact, *header_values, block
            offset = record.end

    splits = chain.from_iterable(batch.to_pylist() for batch in batches)
    for rows in chain.from_iterable(
        batched(read_split(**split), RECORDS_PER_BATCH) for split in splits
    ):
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _seek_record(
    file: pa.NativeFile, length: int, position: int, is_compressed: bool
) -> int:
    """Return the offset of the first record at or after ``position``. Adjacent splits get the same boundary."""
    for start in range(position, length, SEARCH_BYTES) if position else ():
        lookbehind = min(start, len(_DOUBLE_CRLF))
        data = file.read_at(lookbehind + SEARCH_BYTES + PROBE_BYTES, start - lookbehind)
        if (
            record_offset := _find_record(data, lookbehind, is_compressed) - lookbehind
        ) < SEARCH_BYTES:
            return start + record_offset
    return position and length


def _find_record(data: bytes, start: int, is_compressed: bool) -> int:
    for match in (
        _GZIP_MEMBER_START if is_compressed else _PLAIN_RECORD_START
    ).finditer(data, start):
        if not is_compressed or _is_gzipped_record_start(
            data[match.start() : match.start() + PROBE_BYTES]
        ):
            return match.start()
    return len(data)


def _is_gzipped_record_start(probe: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(probe, 7) == b"WARC/1."
    except zlib.error:
        return False


def _read_gzip_member(data: bytes, start: int) -> _WarcRecord:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    try:
        for offset in count(start, DECOMPRESS_CHUNK_BYTES):
            content += decompressor.decompress(
                chunk := data[offset : offset + DECOMPRESS_CHUNK_BYTES]
            )
            if decompressor.eof or not chunk:
                break
    except zlib.error:
        return _parse_record(bytes(content), 0)._replace(block=None, intact=False)
    record = _parse_record(bytes(content), 0)
    end = offset + len(chunk) - len(decompressor.unused_data)
    return record._replace(
        end=end,
        intact=record.intact and decompressor.eof and record.end == len(content),
    )


def _parse_record(data: bytes, start: int) -> _WarcRecord:
    if (
        not data.startswith(b"WARC/1.", start)
        or (header_end := data.find(_DOUBLE_CRLF, start)) < 0
    ):
        return _WarcRecord(start, {}, None, False)
    fields = (
        line.partition(":")
        for line in data[start:header_end].decode(errors="replace").split("\r\n")
    )
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return _WarcRecord(start, headers, None, False)
    block_end = header_end + len(_DOUBLE_CRLF) + int(headers["content-length"])
    block = data[header_end + len(_DOUBLE_CRLF) : block_end]
    intact = data.startswith(_DOUBLE_CRLF, block_end) and _digest_matches(
        block, headers.get("warc-block-digest", "")
    )
    return _WarcRecord(
        block_end + len(_DOUBLE_CRLF), headers, block if intact else None, intact
    )


def _digest_matches(block: bytes, declared_digest: str) -> bool:
    """Check a block against its declared Base32 or hex digest. Unsupported algorithms pass the check."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
