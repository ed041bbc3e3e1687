"""Represent bureau files as two DataFrames, so a single Spark job can parse each file using its own header."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.csv_text import is_record
from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.lines import is_blank, classify_line
from lakeload.session import to_arrow_table
from lakeload.sources.header import Header

# Broadcast threshold. Fits about a million files, at one path and a few numbers per file.
MAX_LOOKUP_BYTES = 256 << 20

# Per-row broadcast overhead, excluding string data.
_ROW_BYTES = 96


class HeaderProperty(NamedTuple):
    """A value derived only from a file's header, such as the position of a field."""

    data_type: str
    of: Callable[[Header], Any]


COLUMN_COUNT = HeaderProperty("int", lambda header: len(header.names))
COLUMN_NAMES = HeaderProperty("array<string>", lambda header: header.names)


def field_position(name: str) -> HeaderProperty:
    """Return a property for the 1-based position of the field ``name``, which is null if the field is missing."""
    return HeaderProperty("int", lambda header: header.position(name))


class LookupTable(NamedTuple):
    """A lookup DataFrame with one row per file or header, and its estimated size in bytes."""

    frame: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls, spark: SparkSession, rows: Iterable[Sequence], schema: str
    ) -> LookupTable:
        """Build a lookup table from driver-side ``rows`` and estimate its size."""
        spark_schema = StructType.fromDDL(schema)
        table = to_arrow_table(rows, spark_schema)
        return cls(
            spark.createDataFrame(table, spark_schema),
            table.nbytes + _ROW_BYTES * table.num_rows,
        )

    def joined_to(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to this lookup table on ``key``. A small enough lookup table is broadcast to avoid a
        shuffle; otherwise Spark shuffles the rows and splits large files."""
        return rows.join(
            F.broadcast(self.frame) if self.n_bytes <= MAX_LOOKUP_BYTES else self.frame,
            key,
            how,
        )


@dataclass(frozen=True)
class BureauFeed:
    """The metadata, lines and headers of a set of bureau files.

    ``listing`` has ``file_id``, ``file_path``, ``received_at`` and ``layout``; file recency is determined by
    ``received_at``, with ``file_id`` as the tiebreaker. ``headers`` maps each layout to the header its files share.
    ``lines`` has ``file_id``, ``line_text`` and a ``line_id`` that increases monotonically within a file.

    Lines are never grouped by file, so a file of any size keeps the parallelism of its scan.
    """

    listing: LookupTable
    lines: DataFrame
    headers: Mapping[str, Header]

    @classmethod
    def of(
        cls,
        files: DataFrame,
        lines: DataFrame,
        parse_header: Callable[[str], Header] = Header,
    ) -> BureauFeed:
        """Build a feed from file and line tables, collecting only one row per distinct ``header_text``."""
        files = files.withColumn("layout", F.sha2("header_text", 256))
        size_bytes = F.sum(
            F.octet_length("file_path") + F.octet_length("layout") + _ROW_BYTES
        ).alias("n_bytes")
        layouts = sorted(
            files.groupBy("header_text", "layout").agg(size_bytes).collect()
        )
        listing = LookupTable(
            files.drop("header_text"), sum(row.n_bytes for row in layouts)
        )
        return cls(
            listing,
            lines,
            {row.layout: parse_header(row.header_text) for row in layouts},
        )

    @property
    def files(self) -> DataFrame:
        """The file metadata DataFrame from ``listing``."""
        return self.listing.frame

    def with_facts(
        self, rows: DataFrame, how: str = "inner", **props: HeaderProperty
    ) -> DataFrame:
        """Add one column per header property to ``rows``, joining on ``layout``."""
        if not props:
            return rows
        schema = ", ".join(
            [
                "layout string",
                *(f"{name} {prop.data_type}" for name, prop in props.items()),
            ]
        )
        values = (
            (layout, *(prop.of(header) for prop in props.values()))
            for layout, header in self.headers.items()
        )
        return LookupTable.of(self.files.sparkSession, values, schema).joined_to(
            rows, "layout", how
        )

    def describe_files(self, **props: HeaderProperty) -> DataFrame:
        """Return the file metadata with the given header properties."""
        return self.with_facts(self.files, **props)

    def with_files(
        self, rows: DataFrame, how: str = "inner", **props: HeaderProperty
    ) -> DataFrame:
        """Join ``rows`` to the file metadata on ``file_id`` and add the given header properties."""
        return self.with_facts(
            self.listing.joined_to(rows, "file_id", how), how, **props
        )

    def classified_lines(self, **props: HeaderProperty) -> DataFrame:
        """Return every line with its file metadata, header properties and ``kind``. Lines from unknown files are
        never classified as records."""
        lines = self.with_files(self.lines, "left", column_count=COLUMN_COUNT, **props)
        text = F.col("line_text")
        return lines.select(
            "*",
            evaluate_once(
                kind=classify_line(text, is_record(text, F.col("column_count")))
            ),
        )

    def records(self, **props: HeaderProperty) -> DataFrame:
        """Return the well-formed lines with their file metadata and header properties."""
        lines = self.with_files(self.lines, column_count=COLUMN_COUNT, **props)
        text = F.col("line_text")
        return lines.where(~is_blank(text) & is_record(text, F.col("column_count")))


def explode_fields(
    records: DataFrame, split_fn: Callable[[Column], Column], *keep: str
) -> DataFrame:
    """Split ``line_text`` with ``split_fn`` and return one row per field, containing the ``keep`` columns, the
    field's 0-based ``index`` and its ``raw`` text."""
    # With an inner explode, Spark would add a non-empty filter that splits each line a second time.
    return records.select(
        *keep, F.posexplode_outer(split_fn(F.col("line_text"))).alias("index", "raw")
    )
