"""Drop PII columns using a deny list, and audit the result for leaked PII.

This is column removal, not anonymisation: the member id and the bureau's person token are retained.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.csv_text import (
    FIELD_REMOVAL_TYPE,
    FieldRemoval,
    field_at,
    raw_fields,
    drop_fields,
)
from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.lines import RECORD
from lakeload.sources.feed import (
    COLUMN_NAMES,
    BureauFeed,
    HeaderProperty,
    explode_fields,
)
from lakeload.sources.header import Header

# Bureau file columns that contain personally identifiable information (PII).
PII_COLUMNS = (
    "First Name",
    "Middle Initial",
    "Last Name",
    "Address",
    "City",
    "State",
    "Zip Code",
    "Social Security Number",
    "Date of Birth",
)

# Matches ddd-dd-dddd with no adjacent digits. Matching starts at the first hyphen because lines are mostly digits.
_SSN_PATTERN = r"-[0-9]{2}-[0-9]{4}(?![0-9])(?<=(?<![0-9])[0-9]{3}.{8})"


def _normalise_column_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


@dataclass(frozen=True)
class DenyList:
    """Column names to drop. Matching is case-insensitive but otherwise exact; missing columns are ignored."""

    names: tuple[str, ...] = PII_COLUMNS

    def denies(self, name: str) -> bool:
        """Return whether the column name is on the deny list."""
        return name.lower() in map(str.lower, self.names)

    def dropped_positions(self, header: Header) -> set[int]:
        """Return the 1-based positions of denied columns in ``header``, including any duplicates."""
        return {
            position
            for position, name in enumerate(header.names, 1)
            if self.denies(name)
        }

    def kept_positions(self, header: Header) -> list[int]:
        """Return the 1-based positions of the retained columns, in order."""
        return [
            position
            for position, name in enumerate(header.names, 1)
            if not self.denies(name)
        ]

    def kept_header(self, header: Header) -> Header:
        """Return ``header`` without the denied columns."""
        return header.only(self.kept_positions(header))

    def missing_from(self, header: Header) -> list[str]:
        """Return the denied names missing from ``header``, which may spell them differently."""
        return [name for name in self.names if header.position(name) is None]


PII_DENY_LIST = DenyList()


def drop_columns(df: DataFrame, deny_list: DenyList = PII_DENY_LIST) -> DataFrame:
    """Drop the denied columns from ``df``. Use this for data that is already parsed into columns."""
    return df.drop(*filter(deny_list.denies, df.columns))


def _build_field_removal(deny_list: DenyList) -> HeaderProperty:
    return HeaderProperty(
        FIELD_REMOVAL_TYPE,
        lambda header: FieldRemoval.of(deny_list.dropped_positions(header)),
    )


def _scrubbed_text_expr() -> Column:
    return drop_fields(
        F.col("line_text"), F.col("cut.pattern"), F.col("cut.replacement")
    )


def scrub_lines(
    feed: BureauFeed, deny_list: DenyList = PII_DENY_LIST, **properties: HeaderProperty
) -> DataFrame:
    """Return ``file_id``, ``kind``, the header ``properties`` and the scrubbed ``line_text`` for every line.

    The text is null for non-record lines, where PII fields may have shifted into retained positions.
    """
    scrubbed_text = F.when(F.col("kind") == RECORD, _scrubbed_text_expr())
    return feed.classified_lines(
        cut=_build_field_removal(deny_list), **properties
    ).select("file_id", "kind", *properties, scrubbed_text.alias("line_text"))


def audit_headers(feed: BureauFeed, deny_list: DenyList = PII_DENY_LIST) -> DataFrame:
    """Report, per file and denied name, whether it is dropped, the first column retained only because its spacing or
    punctuation differs, how many values that column exposes, and whether a strict scrub accepts the file.
    """

    def find_variant_positions(header: Header) -> list[int | None]:
        header_names = [
            (position, name.lower(), _normalise_column_name(name))
            for position, name in enumerate(header.names, 1)
        ]
        denied_names = [
            (name.lower(), _normalise_column_name(name)) for name in deny_list.names
        ]
        return [
            next(
                (
                    position
                    for position, lower, normalised in header_names
                    if normalised == denied_normalised and lower != denied_lower
                ),
                None,
            )
            for denied_lower, denied_normalised in denied_names
        ]

    def build_findings(header: Header) -> list[tuple]:
        return [
            (
                name,
                header.position(name) is not None,
                header.names[position - 1] if position else None,
                position,
            )
            for name, position in zip(deny_list.names, find_variant_positions(header))
        ]

    exposed_positions = HeaderProperty(
        "array<int>",
        lambda header: sorted(set(filter(None, find_variant_positions(header)))),
    )
    exposed_counts = (
        feed.records(exposed_at=exposed_positions)
        .where(F.size("exposed_at") > 0)
        .select("file_id", "line_text", F.explode("exposed_at").alias("position"))
        .groupBy("file_id", "position")
        .agg(F.count(field_at(F.col("line_text"), F.col("position"))).alias("exposed"))
    )
    files = feed.describe_files(
        findings=HeaderProperty(
            "array<struct<pii_name: string, dropped: boolean, respelled_as: string, position: int>>",
            build_findings,
        ),
        strict_ok=HeaderProperty(
            "boolean", lambda header: not deny_list.missing_from(header)
        ),
    )
    findings = files.select("file_id", "strict_ok", F.inline("findings")).join(
        exposed_counts, ["file_id", "position"], "left"
    )
    exposed_values = F.zeroifnull("exposed").alias("exposed_values")
    return findings.select(
        "file_id", "pii_name", "dropped", "respelled_as", exposed_values, "strict_ok"
    )


def find_leaks(feed: BureauFeed, deny_list: DenyList = PII_DENY_LIST) -> DataFrame:
    """Find columns that still contain a social security number after scrubbing. Return the number of matching lines
    and the first matching line id per file and column. The SSNs themselves are not reported.

    Whole lines are filtered first, so only the few that match are split into fields.
    """
    retained_positions = HeaderProperty("array<int>", deny_list.kept_positions)
    scrubbed_lines = feed.records(cut=_build_field_removal(deny_list)).select(
        "file_id", "line_id", evaluate_once(line_text=_scrubbed_text_expr())
    )
    matching_lines = scrubbed_lines.where(F.col("line_text").rlike(_SSN_PATTERN))
    match_counts = (
        explode_fields(matching_lines, raw_fields, "file_id", "line_id")
        .where(F.col("raw").rlike(_SSN_PATTERN))
        .groupBy("file_id", "index")
        .agg(F.count("*").alias("hit_count"), F.min("line_id").alias("first_line_id"))
    )
    position = F.col("kept")[F.col("index")]
    return feed.with_files(
        match_counts, kept=retained_positions, names=COLUMN_NAMES
    ).select(
        "file_id",
        position.alias("column_position"),
        F.element_at("names", position).alias("column_name"),
        "hit_count",
        "first_line_id",
    )
