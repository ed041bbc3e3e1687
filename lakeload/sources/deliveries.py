"""Read and write CSV deliveries. A delivery is a single file or a directory of ``part-*`` files sharing a header."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeload.errors import HeaderMismatch, NoInput
from lakeload.functions.conversions import INFERRED_TYPES, type_rank
from lakeload.functions.csv_text import number_fields
from lakeload.functions.names import quote_name
from lakeload.session import run_concurrently, create_small_df
from lakeload.sources.feed import BureauFeed, LookupTable, explode_fields
from lakeload.sources.header import Header
from lakeload.sources.storage import Storage, escape_glob

FILES_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, header_text string"
)
LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

RECEIPT_FILENAME = "_receipt.json"

_LISTING_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, layout string"
)
_EPOCH = datetime(1970, 1, 1)

# Reading headers is I/O-bound.
_MAX_OPEN_FILES = 32

_PART_GLOB = "part-[0-9][0-9][0-9][0-9][0-9]*"
_PART_PATTERN = r"/part-[0-9]{5}[^/]*\z"

# Sort key for lines within a delivery: part number, file name, split offset and row order within the split.
_LINE_ID_EXPR = """struct(
    try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS bigint) AS part,
    _metadata.file_name, _metadata.file_block_start, monotonically_increasing_id() AS row
)"""

# Setting the special characters to ones that cannot occur in a line makes Spark's CSV format pass whole lines through
# unchanged. Unlike the text format, it still skips each file's header on read and adds it on write.
_RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\r",
    "quote": "\n",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With UTF-8, the parser strips a leading BOM (U+FEFF) from the first line of each split. This encoding keeps all bytes.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# Standard CSV that escapes quotes by doubling them and preserves leading and trailing whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Arrival(NamedTuple):
    """Sort key for a delivery's load order: received time (UTC), then ``sequence``, then path."""

    received_at: datetime
    sequence: int
    original_path: str


class Receipt(NamedTuple):
    """Sidecar metadata for a directory written as a unit. ``arrival`` lets a copy keep its original's load order,
    and ``source`` holds the ``version_of`` fingerprint of the delivery it was created from.
    """

    arrival: Arrival
    source: str | None = None


@dataclass(frozen=True, order=True)
class Delivery:
    """A single file, or a directory of part files if ``in_parts`` is set. ``uri`` is the path as encoded in Spark
    scans. ``modified`` is the latest modification time of its files, in microseconds since the Unix epoch.
    """

    arrival: Arrival
    path: str
    uri: str = field(compare=False, repr=False)
    header: Header = field(compare=False, repr=False)
    in_parts: bool = field(compare=False)
    n_bytes: int = field(compare=False)
    modified: int = field(compare=False)


def find_deliveries(spark: SparkSession, *sources: str) -> list[Delivery]:
    """Recursively list the deliveries in ``sources``, in load order. Empty and hidden files are ignored."""
    if not sources:
        return []
    if missing_sources := [
        source for source in sources if not Storage(spark, source).exists(source)
    ]:
        raise NoInput(f"{missing_sources[0]} does not exist")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return group_files_into_deliveries(
        reader.load([escape_glob(source) for source in sources])
    )


def group_files_into_deliveries(files_df: DataFrame) -> list[Delivery]:
    """Group a ``binaryFile`` listing into deliveries and return them in load order.

    Grouping runs in Spark. Only header lines are read, and identical headers are deduplicated. Without a receipt, the
    received time is the latest file modification time, and a part whose header differs from the first is an error.
    """
    spark = files_df.sparkSession
    groups = (
        files_df.groupBy(F.regexp_replace("path", _PART_PATTERN, "").alias("delivery"))
        .agg(
            F.min("path").alias("first_file"),
            F.sum("length").alias("n_bytes"),
            F.max(F.unix_micros("modificationTime")).alias("modified"),
        )
        .collect()
    )
    if not groups:
        return []
    storage = Storage(spark, groups[0].delivery)
    headers = {}
    results = run_concurrently(
        spark,
        (partial(_build_delivery, storage, headers, row) for row in groups),
        _MAX_OPEN_FILES,
    )
    unvalidated = [
        delivery
        for delivery, has_receipt in results
        if delivery.in_parts and not has_receipt
    ]
    checks = (
        partial(_validate_part_header, storage, part, delivery.header)
        for delivery in unvalidated
        for part in _list_delivery_files(storage, delivery)
    )
    run_concurrently(spark, checks, _MAX_OPEN_FILES)
    return sorted(delivery for delivery, _ in results)


def _build_delivery(
    storage: Storage, headers: dict[str, Header], found: Row
) -> tuple[Delivery, bool]:
    """Return a delivery and whether it has a receipt, using and updating the ``headers`` cache."""
    path = found.delivery
    header_text = storage.first_line(found.first_file)
    header = headers.setdefault(header_text, Header(header_text))
    in_parts = found.first_file != path
    receipt = read_receipt(storage, path) if in_parts else None
    arrival = (
        receipt.arrival
        if receipt
        else Arrival(_EPOCH + timedelta(microseconds=found.modified), 0, path)
    )
    return Delivery(
        arrival,
        path,
        storage.uri(path),
        header,
        in_parts,
        found.n_bytes,
        found.modified,
    ), bool(receipt)


def _list_delivery_files(storage: Storage, delivery: Delivery) -> list[str]:
    return (
        storage.matches(f"{escape_glob(delivery.path)}/{_PART_GLOB}")
        if delivery.in_parts
        else [delivery.path]
    )


def _validate_part_header(storage: Storage, part: str, header: Header) -> None:
    if storage.first_line(part).lower() not in (header.text.lower(), ""):
        raise HeaderMismatch(
            f"{part} has another header than the first part of its folder"
        )


def version_of(storage: Storage, delivery: Delivery) -> str:
    """Return a fingerprint that changes whenever any of the delivery's files is rewritten. Only metadata is read."""
    file_versions = sorted(
        map(storage.change_mark, _list_delivery_files(storage, delivery))
    )
    return hashlib.sha256(
        json.dumps([delivery.n_bytes, delivery.modified, file_versions]).encode()
    ).hexdigest()


def read_receipt(storage: Storage, directory: str) -> Receipt | None:
    """Read the receipt in ``directory``, or return ``None`` if there is none."""
    if not storage.exists(f"{directory}/{RECEIPT_FILENAME}"):
        return None
    payload = json.loads(storage.first_line(f"{directory}/{RECEIPT_FILENAME}"))
    arrival = Arrival(
        datetime.fromisoformat(payload["received_at"]),
        payload["sequence"],
        payload["original_path"],
    )
    return Receipt(arrival, payload.get("source"))


def write_receipt(storage: Storage, directory: str, receipt: Receipt) -> None:
    """Write ``receipt`` to ``directory``, whose part files must all have the same header."""
    payload = {**receipt.arrival._asdict(), "source": receipt.source}
    storage.write_text(
        f"{directory}/{RECEIPT_FILENAME}",
        json.dumps(payload, default=datetime.isoformat),
    )


def finalise_delivery(
    storage: Storage, directory: str, header: Header, receipt: Receipt
) -> None:
    """Complete a delivery by writing its receipt. If no part files were written, add a header-only part file."""
    if not storage.exists(directory):
        storage.write_text(f"{directory}/part-00000.csv", header.text + "\n")
    write_receipt(storage, directory, receipt)


def read_deliveries(spark: SparkSession, deliveries: Sequence[Delivery]) -> BureauFeed:
    """Read the lines of ``deliveries``, keeping each delivery's header. Its ``file_id`` is its index in the list.

    Single files share one scan and directories share another, regardless of header. Blank lines are skipped. The read
    fails if a file was modified after it was listed, since its header may have changed.
    """
    header_counts = Counter(delivery.header for delivery in deliveries).most_common()
    layout_ids = {header: str(i) for i, (header, _) in enumerate(header_counts)}
    file_rows = (
        (i, delivery.path, delivery.arrival.received_at, layout_ids[delivery.header])
        for i, delivery in enumerate(deliveries)
    )
    lines_df = (
        _read_lines(spark, deliveries, header_counts[0][0])
        if deliveries
        else create_small_df(spark, [], LINES_SCHEMA)
    )
    headers = {layout_id: header for header, layout_id in layout_ids.items()}
    return BureauFeed(
        LookupTable.of(spark, file_rows, _LISTING_SCHEMA), lines_df, headers
    )


def _read_lines(
    spark: SparkSession, deliveries: Sequence[Delivery], expected_header: Header
) -> DataFrame:
    scans = (
        _scan_lines(
            spark,
            [delivery.path for delivery in deliveries if delivery.in_parts == in_parts],
            expected_header,
            in_parts,
        )
        for in_parts in sorted({delivery.in_parts for delivery in deliveries})
    )
    lookup_rows = (
        (delivery.uri, i, delivery.modified) for i, delivery in enumerate(deliveries)
    )
    lookup = LookupTable.of(
        spark, lookup_rows, "uri string, file_id bigint, found_modified bigint"
    )
    lines_df = lookup.joined_to(reduce(DataFrame.union, scans), "uri")
    text_expr = "if(modified > found_modified, raise_error(uri || ' has changed since it was found'), line_text)"
    return lines_df.selectExpr(f"{text_expr} AS line_text", "line_id", "file_id")


def _scan_lines(
    spark: SparkSession, paths: list[str], expected_header: Header, in_parts: bool
) -> DataFrame:
    """Read raw lines from files or directories. Spark logs each header that differs from ``expected_header``."""
    schema = StructType(
        [
            StructField(
                expected_header.text.encode().decode(_BYTE_PRESERVING_ENCODING),
                StringType(),
            )
        ]
    )
    reader = spark.read.schema(schema).options(
        **_RAW_LINE_CSV_OPTIONS, encoding=_BYTE_PRESERVING_ENCODING
    )
    uri_expr = "_metadata.file_path"
    if in_parts:
        reader = reader.option("pathGlobFilter", _PART_GLOB)
        uri_expr = f"left({uri_expr}, length({uri_expr}) - length(substring_index({uri_expr}, '/', -1)) - 1)"
    raw_df = reader.csv(list(map(escape_glob, paths)))
    lines_df = raw_df.selectExpr(
        "*", _LINE_ID_EXPR, uri_expr, "unix_micros(_metadata.file_modification_time)"
    )
    utf8_text = F.encode("line_text", _BYTE_PRESERVING_ENCODING).cast("string")
    return lines_df.toDF("line_text", "line_id", "uri", "modified").withColumn(
        "line_text", utf8_text
    )


def create_line_writer(
    lines_df: DataFrame, header: Header, *partition_by: str
) -> DataFrameWriter:
    """Return a writer that saves ``line_text`` unchanged as CSV part files, each starting with ``header``."""
    output_df = lines_df.select(*partition_by, F.col("line_text").alias(header.text))
    return (
        output_df.write.format("csv")
        .options(**_RAW_LINE_CSV_OPTIONS)
        .partitionBy(*partition_by)
    )


def read_csv(spark: SparkSession, source: str, infer_types: bool = False) -> DataFrame:
    """Read all deliveries at or under ``source`` into one DataFrame with a column per header name.

    Spark maps CSV fields by position, so headers that differ other than by case raise ``HeaderMismatch`` instead of
    silently misaligning columns. Multiline quoted values require all deliveries to be directories; single files are
    split at any line break for parallel reads. Use for well-formed files; jobs use the stricter ``read_deliveries``.
    """
    deliveries = find_deliveries(spark, source)
    if not deliveries:
        raise NoInput(f"{source} holds no files")
    first = deliveries[0]
    column_names = {
        header: [name.lower() for name in header.names]
        for header in {delivery.header for delivery in deliveries}
    }
    if mismatched := [
        delivery.path
        for delivery in deliveries
        if column_names[delivery.header] != column_names[first.header]
    ]:
        raise HeaderMismatch(
            f"{len(mismatched)} files have another header than {first.path}, such as {mismatched[0]}"
        )
    types = (
        _infer_column_types(read_deliveries(spark, deliveries)) if infer_types else {}
    )
    schema = ", ".join(
        f"{quote_name(name)} {types.get(i, 'string')}"
        for i, name in enumerate(first.header.names)
    )
    reader = spark.read.schema(schema).options(
        **_LOSSLESS_CSV_OPTIONS, enforceSchema=False
    )
    multi_line = all(delivery.in_parts for delivery in deliveries)
    return reader.csv(
        [escape_glob(delivery.path) for delivery in deliveries], multiLine=multi_line
    )


def _infer_column_types(feed: BureauFeed) -> dict[int, str]:
    ranks = (
        explode_fields(feed.records(), number_fields)
        .groupBy("index")
        .agg(F.max(type_rank(F.col("raw"))))
        .collect()
    )
    return {index: INFERRED_TYPES[rank] for index, rank in ranks if rank is not None}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory so that its strings round-trip through ``read_csv``, including line breaks.

    The only exception is empty strings, which this library always reads from CSV as null.
    """
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, quoteAll=True)
