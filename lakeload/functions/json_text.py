"""Strict JSON parsing of whole lines with an explicit schema. A type mismatch affects only that field.

Spark's parser ignores anything after the first value on a line. To detect this, the line is parsed as the middle
element of an array, between two sentinels containing its hash. They are first and third only if the line is exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeload.functions.lines import has_line_break

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def parse_with_sentinels(line: Column, schema: StructType) -> Column:
    """Parse the line between two sentinels. Use ``extract_strict_object`` to unwrap the result."""
    element_schema = StructType([*schema, StructField("_seal", LongType())])
    envelope_schema = StructType(
        [
            StructField("elements", ArrayType(element_schema)),
            StructField("doubtful", StringType()),
        ]
    )
    sentinel = F.concat(F.lit('{"_seal":'), F.xxhash64(line).cast("string"), F.lit("}"))
    envelope_json = F.concat(
        F.lit('{"elements":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
    )
    is_candidate = F.ltrim(line, F.lit(" \t")).startswith("{") & ~has_line_break(line)
    return F.when(
        is_candidate, F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )


def extract_strict_object(envelope: Column, line: Column) -> Column:
    """Return the parsed fields if the line is exactly one strict JSON object, otherwise null.

    The parser flags both type mismatches and syntax errors as corrupt records. To tell them apart, only the flagged
    lines are parsed again, using a schema with no data fields.
    """
    start_sentinel, record, end_sentinel = (
        F.get(envelope["elements"], index) for index in range(3)
    )
    sentinels_match = (start_sentinel["_seal"] == F.xxhash64(line)) & (
        end_sentinel["_seal"] == start_sentinel["_seal"]
    )
    syntax_error = F.from_json(
        envelope["doubtful"], "doubtful string", _STRICT_JSON_OPTIONS
    )["doubtful"]
    return F.when(sentinels_match & syntax_error.isNull(), record)
