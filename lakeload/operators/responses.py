"""Parse, flatten and aggregate the screening service's nested JSON responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakeload.functions.conversions import join_codes
from lakeload.functions.lines import MALFORMED, RECORD, classify_line
from lakeload.functions.times import from_epoch_millis, utc_day, utc_hour
from lakeload.lake import CODE_LISTS, RESPONSE_SCHEMA
from lakeload.operators.documents import parse_documents
from lakeload.operators.keys import has_complete_key

ENTITY_ID_COLUMN = "external_entity_id"

# JSON paths of the fields in a screening service response.
TIMESTAMP_PATH = ("timestamp",)
ENTITY_PATH = ("external_entity_id",)
SNAPSHOT_PATH = ("formatted", "snapshot_id")
CODE_LISTS_PATH = ("formatted_responses", "LexisNexis RiskView", "data")

# Fields required in every batch, mapped to their parsed column names.
_REQUIRED_FIELDS = {
    "timestamp": "request_time",
    **{name: name for name in (ENTITY_ID_COLUMN, "snapshot_id", *CODE_LISTS)},
}

STATUS_LOADED = "loaded"


def _build_nested_field(path: Sequence[str], leaf_type: DataType) -> StructField:
    return StructField(
        path[0],
        (
            StructType([_build_nested_field(path[1:], leaf_type)])
            if path[1:]
            else leaf_type
        ),
    )


# Only these fields are read. The parser checks the syntax of the rest without materialising it.
RAW_RESPONSE_SCHEMA = StructType(
    [
        _build_nested_field(TIMESTAMP_PATH, LongType()),
        _build_nested_field(ENTITY_PATH, StringType()),
        _build_nested_field(SNAPSHOT_PATH, StringType()),
        _build_nested_field(
            CODE_LISTS_PATH,
            StructType(
                [StructField(name, ArrayType(StringType())) for name in CODE_LISTS]
            ),
        ),
    ]
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with its parsed ``kind``, ``request_time``, entity and snapshot ids, and three code lists.

    Fields that are missing or have the wrong type are null, as are all parsed fields of a non-record line.
    """
    document = F.col("document")
    fields = {
        "kind": classify_line(F.col("line_text"), document.isNotNull()),
        "request_time": from_epoch_millis(reduce(getitem, TIMESTAMP_PATH, document)),
        ENTITY_ID_COLUMN: reduce(getitem, ENTITY_PATH, document),
        "snapshot_id": reduce(getitem, SNAPSHOT_PATH, document),
        **{
            name: reduce(getitem, CODE_LISTS_PATH, document)[name]
            for name in CODE_LISTS
        },
    }
    return (
        parse_documents(lines, RAW_RESPONSE_SCHEMA)
        .withColumns(fields)
        .drop("line_text", "document")
    )


def filter_valid_responses(parsed_lines: DataFrame) -> DataFrame:
    """Filter the output of ``parse_lines`` to valid records, the ``responses`` input of the functions below."""
    return parsed_lines.where(F.col("kind") == RECORD).drop("kind")


def get_batch_status(batches: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return the load status, record count and malformed line count for each ``prefix`` in ``batches``.

    ``status`` is ``no_files``, ``missing_field`` (a required field is null in every record) or ``STATUS_LOADED``.
    """
    missing_fields = F.concat_ws(
        ",",
        *(
            F.when(F.zeroifnull(name) == 0, F.lit(field))
            for field, name in _REQUIRED_FIELDS.items()
        ),
    )
    status = (
        F.when(F.col("file_count") == 0, "no_files")
        .when(missing_fields != "", "missing_field")
        .otherwise(STATUS_LOADED)
    )
    counts = parsed_lines.groupBy("prefix").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in (RECORD, MALFORMED)
        ),
        *(F.count(name).alias(name) for name in _REQUIRED_FIELDS.values()),
    )
    return batches.join(counts, "prefix", "left").select(
        "prefix",
        status.alias("status"),
        "file_count",
        F.zeroifnull(RECORD).alias("record_count"),
        F.zeroifnull(MALFORMED).alias("malformed_count"),
        missing_fields.alias("missing_fields"),
    )


def flatten_responses(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the response table's columns, with code lists as text and the UTC request date."""
    joined_codes = {name: join_codes(F.col(name)) for name in CODE_LISTS}
    flattened = responses.withColumns(
        {**joined_codes, "request_date": utc_day(F.col("request_time"))}
    )
    return flattened.select(*extra_columns, *RESPONSE_SCHEMA.names)


def count_codes_by_day(responses: DataFrame) -> DataFrame:
    """Count responses and distinct entities per day, code list and code."""
    code_lists = responses.select(
        utc_day(F.col("request_time")).alias("request_date"),
        ENTITY_ID_COLUMN,
        *CODE_LISTS,
    )
    code_lists = code_lists.unpivot(
        ["request_date", ENTITY_ID_COLUMN], list(CODE_LISTS), "code_list", "codes"
    )
    codes = code_lists.withColumn("code", F.explode(F.array_distinct("codes"))).where(
        F.col("code").isNotNull()
    )
    return codes.groupBy("request_date", "code_list", "code").agg(
        F.count("*").alias("response_count"),
        F.count_distinct(ENTITY_ID_COLUMN).alias("entity_count"),
    )


def get_latest_status(responses: DataFrame) -> DataFrame:
    """Return each entity's latest response (highest ``line_id`` breaks ties) and its count of timestamped responses."""
    timestamped = flatten_responses(
        responses.where(has_complete_key([ENTITY_ID_COLUMN, "request_time"])), "line_id"
    )
    latest = F.max(F.struct("request_time", "line_id", "snapshot_id", *CODE_LISTS))
    entities = timestamped.groupBy(ENTITY_ID_COLUMN).agg(
        latest.alias("latest"), F.count("*").alias("response_count")
    )
    return entities.select(ENTITY_ID_COLUMN, "latest.*", "response_count").drop(
        "line_id"
    )


def count_responses_by_hour(responses: DataFrame) -> DataFrame:
    """Count all responses, those with an alert and those with no vendor code lists, per UTC request hour."""
    timestamped = responses.where(F.col("request_time").isNotNull())
    return timestamped.groupBy(utc_hour(F.col("request_time")).alias("hour_start")).agg(
        F.count("*").alias("response_count"),
        F.count(F.array_max("alert_codes")).alias("alerted_count"),
        F.count_if(F.coalesce(*CODE_LISTS).isNull()).alias("no_vendor_count"),
    )
