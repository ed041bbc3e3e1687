"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames.

I/O uses Spark's built-in text reader and writer, so archives can be on any storage that Spark supports, are streamed
regardless of size, and are committed only after all tasks succeed. Headers are built and parsed with Spark
expressions; Python only compresses records and finds record boundaries.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.evaluation import evaluate_once
from lakeload.llm.text import map_texts
from lakeload.session import run_concurrently
from lakeload.sources.storage import Storage, escape_glob

# Maps record columns to WARC header field names. WARC-Page-ID is an extension field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "page_id": "WARC-Page-ID",
}

SUFFIX = ".warc.gz"

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HOLDS_HTTP = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_FRAMES = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_GZIP_LEVEL = 4


def _compress_gzip_members(records: list[bytes]) -> list[bytes]:
    """Compress each record as a gzip member, omitting the final zero byte that the writer adds as its line separator.

    This is the most significant byte of the record's length. If it is nonzero (16 MiB and up), an empty member is
    appended first.
    """
    members = (gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records)
    return [
        (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        for member in members
    ]


def _header_line(name: str, value: Column) -> Column:
    escaped_value = F.replace(
        F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    return F.concat(F.lit(f"{name}: "), escaped_value)


def write_archives(
    records: DataFrame, folder: str, records_per_file: int = 50_000
) -> None:
    """Write ``records`` (the ``FIELDS`` columns plus binary ``http_head`` and ``payload``) to a new ``folder``.

    Each record is compressed separately, as indexing tools expect, and its length and block digest are recomputed.
    Null fields are omitted, null binary values are treated as empty, and line breaks in a field are percent-encoded.
    """
    block = F.col("block")
    content = F.concat(
        *(F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload"))
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(_header_line(name, F.col(column)) for column, name in FIELDS.items()),
        _header_line("WARC-Block-Digest", labelled_digest(block)),
        _header_line("Content-Length", F.length(block)),
    )
    record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)
    )
    member = map_texts(record, _compress_gzip_members, "binary").cast("string")
    members = records.select(*FIELDS, evaluate_once(block=content)).select(member)
    members.write.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep="\0"
    )

    storage = Storage(records.sparkSession, folder)
    part_files = [
        f"{folder}/{name}"
        for name in storage.names_in(folder)
        if name.startswith("part-")
    ]
    rename_tasks = (
        partial(storage.move, path, path.removesuffix(".txt") + SUFFIX)
        for path in part_files
    )
    run_concurrently(records.sparkSession, rename_tasks)


def labelled_digest(data: Column) -> Column:
    """Return the SHA-256 digest of ``data`` in WARC header format (``sha256:<hex>``)."""
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def _iter_archive_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield byte chunks of a task's archives in order, restoring the carriage returns the text reader split on."""
    for batch in batches:
        runs = pc.run_end_encode(batch["archive"])
        run_ends = runs.run_ends.to_pylist()
        for archive, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield archive, b"\r".join([*batch["piece"][start:end].to_pylist(), b""])


def _pop_complete_records(archive: str, buffer: bytearray) -> Iterator[dict]:
    """Consume and yield complete records from the start of ``buffer``, skipping extra blank lines between them."""
    while (header_end := buffer.find(_BLANK_LINE)) >= 0:
        header = bytes(buffer[:header_end]).lstrip()
        start = header_end + len(_BLANK_LINE)
        if not header:
            del buffer[:start]
            continue
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{archive} holds something that is no WARC record")
        end = start + int(length_match[1])
        if len(buffer) < end + len(_BLANK_LINE):
            return
        if not buffer.startswith(_BLANK_LINE, end):
            raise ValueError(f"a record in {archive} does not have its stated length")
        block = bytes(buffer[start:end])
        http_head, separator, payload = (
            block.partition(_BLANK_LINE)
            if _HOLDS_HTTP.search(header)
            else (b"", b"", block)
        )
        yield dict(
            zip(
                _FRAMES.names,
                (
                    archive,
                    header.decode(errors="replace"),
                    http_head + separator,
                    payload,
                ),
            )
        )
        del buffer[: end + len(_BLANK_LINE)]


def _parse_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, chunks in groupby(_iter_archive_chunks(batches), itemgetter(0)):
        buffer = bytearray()
        for _, chunk in chunks:
            buffer += chunk
            yield pa.RecordBatch.from_pylist(
                list(_pop_complete_records(archive, buffer)), _FRAMES
            )
        if buffer.strip():
            raise ValueError(f"{archive} ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``folder``, recursively.

    Each row has the ``archive`` path, the ``FIELDS`` columns (null if absent), and the content block split into
    ``http_head`` and ``payload``. Each file is streamed by a single task, and a corrupt file fails the job.
    """
    reader = spark.read.options(
        lineSep="\r", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    segments = reader.text(escape_glob(folder)).selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS piece"
    )
    frames = segments.mapInArrow(
        _parse_frames, "archive string, header string, http_head binary, payload binary"
    )
    fields = {
        column: F.get(
            F.regexp_extract_all("header", F.lit(rf"\r\n(?i:{name}):[ \t]*([^\r]*)")), 0
        )
        for column, name in FIELDS.items()
    }
    fields["page_id"] = fields["page_id"].try_cast("bigint")
    return frames.withColumns(fields).select("archive", *FIELDS, "http_head", "payload")
