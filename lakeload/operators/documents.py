"""Line parsing and schema discovery for arbitrary JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.json_text import parse_with_sentinels, extract_strict_object

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def parse_documents(lines_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add a ``document`` struct column parsed with ``schema``. The struct is null unless ``line_text`` is exactly one
    strictly valid JSON object."""
    line = F.col("line_text")
    parsed_df = lines_df.withColumn(
        "_sealed", parse_with_sentinels(line, schema or StructType())
    )
    return parsed_df.select(
        "*", evaluate_once(document=extract_strict_object(F.col("_sealed"), line))
    ).drop("_sealed")


def _json_skeleton(text: Column) -> Column:
    """Reduce valid JSON ``text`` to a skeleton: string values become empty, numbers become 0 and keys are preserved."""
    token_pattern = (
        rf'("{_STRING_BODY}")(?=\s*+:)|("){_STRING_BODY}(")|-?[0-9][0-9.eE+-]*+'
    )
    marked_text = F.regexp_replace(
        F.btrim(text, F.lit(" \t")), token_pattern, "$1$2$3\n"
    )
    return F.replace(
        F.replace(marked_text, F.lit('"\n'), F.lit('"')), F.lit("\n"), F.lit("0")
    )


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a skeleton value from the string that ``from_json`` returns for it."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value == "0", "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _children(node: Column) -> Column:
    path, value = node["path"], node["value"]
    members = F.transform(
        F.map_entries(F.from_json(value, "map<string, string>")),
        lambda entry: _node(F.concat_ws(".", path, entry["key"]), entry["value"]),
    )
    elements = F.transform(
        F.from_json(value, "array<string>"),
        lambda item: _node(F.concat(path, F.lit("[]")), item),
    )
    return (
        F.when(value.startswith("{"), members)
        .when(value.startswith("["), elements)
        .otherwise(F.array())
    )


def _max_depth(skeleton: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays in a skeleton."""
    brackets = F.regexp_replace(skeleton, rf'"{_STRING_BODY}"|[^\[\]{{}}"]++', "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, acc["deepest"]).alias("deepest")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest"))
    return F.aggregate(F.split(brackets, ""), initial_state, update_depth)["deepest"]


def _descendants(skeleton: Column) -> Column:
    """Collect all nested values of a skeleton with their paths, using a breadth-first traversal within the row."""

    def append_next_level(acc: Column, _: Column) -> Column:
        return F.concat(
            acc, F.array(F.flatten(F.transform(F.element_at(acc, -1), _children)))
        )

    root = F.array(F.array(_node(F.lit(None), skeleton))).cast(
        "array<array<struct<path: string, value: string>>>"
    )
    levels = F.aggregate(
        F.array_repeat(F.lit(0), _max_depth(skeleton)), root, append_next_level
    )
    return F.filter(F.flatten(levels), lambda node: node["path"].isNotNull())


def discover_schema(lines_df: DataFrame) -> DataFrame:
    """Count the values and lines for each path (such as ``a.b[].c``) and JSON type, at any nesting depth. Malformed
    lines are ignored.

    Lines are first grouped by skeleton and counted, so each distinct skeleton is traversed once.
    """
    valid_df = parse_documents(lines_df.select("line_text")).where(
        F.col("document").isNotNull()
    )
    skeletons_df = valid_df.groupBy(
        _json_skeleton(F.col("line_text")).alias("shape")
    ).agg(F.count("*").alias("lines"))
    path_types = F.transform(
        _descendants(F.col("shape")),
        lambda node: F.struct(
            node["path"].alias("json_path"),
            _json_type(node["value"]).alias("json_type"),
        ),
    )
    # After sorting, a (path, type) pair's first occurrence in a line is the one that differs from its predecessor.
    path_types_df = skeletons_df.select(
        "lines", evaluate_once(found=F.sort_array(path_types))
    )
    flagged_pairs = F.transform(
        "found",
        lambda pair, i: pair.withField(
            "first_in_line", ~pair.eqNullSafe(F.get("found", i - 1))
        ),
    )
    return (
        path_types_df.select("lines", F.inline(flagged_pairs))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("lines").alias("value_count"),
            F.sum(F.when(F.col("first_in_line"), F.col("lines"))).alias("line_count"),
        )
    )
